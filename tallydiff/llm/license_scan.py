"""License detection using ordered regex rules and a keyword prefilter.

The scan uses only built-in functions and runs in one pass without a shuffle. Each text is tokenized
once. Only texts containing a rule keyword are normalized, and only the rules for those keywords are
evaluated, so the cost is nearly independent of the number of rules.
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydiff.llm.license_rules import RULES, Rule
from tallydiff.llm.matches import max_preceding_end, let, find_match_spans

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_RULES_TYPE = "array<struct<rule: int, label: string, keyword: string, pattern: string, priority: int>>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each row's ``text`` for licenses and return ``doc_id``, ``n_words`` and ``detections``.

    A word is an ASCII-lowercased run of ASCII letters, digits and non-ASCII characters. Each
    detection has zero-based ``start`` and exclusive ``end`` word offsets, the ``rule`` index, that
    rule's ``label`` and ``priority``, and a ``suppressed`` flag:

    - A detection contained in another is suppressed, such as "general public license" in "lesser
      general public license". Identical spans are resolved by higher priority, then earlier rule.
    - Among the remaining detections, any that overlaps a higher-priority one is suppressed.

    Null text has no words. Duplicate rows and null IDs are scanned like any other row, and other
    columns are ignored. Long texts are not truncated, and empty input returns no rows.
    """
    text = F.coalesce("text", F.lit(""))
    all_keywords = _build_foldable_literal(
        sorted({rule.keyword for rule in rules}), "array<string>"
    )

    def detect_licenses(keywords: Column) -> Column:
        resolved = _resolve_overlaps(
            _resolve_containment(_find_rule_matches(text, rules, keywords))
        )
        return F.when(F.size(keywords) > 0, resolved).otherwise(F.array())

    def scan(words: Column) -> Column:
        detections = let(F.array_intersect(words, all_keywords), detect_licenses)
        return F.struct(
            F.size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    # Full lowercasing is faster than ASCII-only lowercasing and preserves word counts and keywords.
    words = F.regexp_extract_all(F.lower(text), F.lit(f"[^{_SEPARATORS}]+"), 0)
    return docs.select("doc_id", F.inline(F.transform(F.array(words), scan)))


def _build_foldable_literal(value: list, data_type: str) -> Column:
    """Build a large literal with a single ``from_json`` call that Catalyst constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _find_rule_matches(text: Column, rules: Sequence[Rule], keywords: Column) -> Column:
    """Match the rules selected by ``keywords``, returning structs that sort enclosing spans first."""
    indexed_rules = [{"rule": idx, **rule._asdict()} for idx, rule in enumerate(rules)]
    candidate_rules = F.filter(
        _build_foldable_literal(indexed_rules, _RULES_TYPE),
        lambda rule: F.array_contains(keywords, rule["keyword"]),
    )
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    normalized = F.regexp_replace(
        F.concat(F.lit(" "), lowercased, F.lit(" ")), f"[{_SEPARATORS}]+", " "
    )

    def count_words(segment: Column) -> Column:
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    def match_rule(rule: Column, search_text: Column) -> Column:
        whole_word_pattern = F.concat(F.lit(" (?:"), rule["pattern"], F.lit(")(?= )"))
        return F.transform(
            find_match_spans(search_text, whole_word_pattern, count_words),
            lambda match: F.struct(
                match["start"].alias("start"),
                F.array(-match["end"], -rule["priority"], rule["rule"]).alias(
                    "precedence"
                ),
                match["end"].alias("end"),
                *(rule[name].alias(name) for name in ("rule", "label", "priority")),
            ),
        )

    return let(
        normalized,
        lambda search_text: F.flatten(
            F.transform(candidate_rules, lambda rule: match_rule(rule, search_text))
        ),
    )


def _resolve_containment(matches: Column) -> Column:
    return let(
        F.sort_array(matches),
        lambda sorted_matches: F.zip_with(
            sorted_matches,
            max_preceding_end(sorted_matches),
            lambda match, max_end: _build_detection(match, match["end"] <= max_end),
        ),
    )


def _resolve_overlaps(detections: Column) -> Column:
    def suppress_lower_priority(candidates: Column) -> Column:
        def resolve_candidate(candidate: Column, idx: Column) -> Column:
            def suppresses_candidate(other: Column) -> Column:
                overlaps = (other["start"] < candidate["end"]) & (
                    candidate["start"] < other["end"]
                )
                return overlaps & (other["priority"] > candidate["priority"])

            # Candidates have distinct starts and ends, so only a few neighbors per side can overlap.
            span_length = candidate["end"] - candidate["start"]
            neighbor_indices = F.sequence(
                F.greatest(idx - span_length, F.lit(0)),
                F.least(idx + span_length, F.size(candidates) - 1),
            )
            return _build_detection(
                candidate,
                F.exists(
                    neighbor_indices,
                    lambda i: suppresses_candidate(F.get(candidates, i)),
                ),
            )

        return F.transform(candidates, resolve_candidate)

    def resolve(all_detections: Column) -> Column:
        contained = F.filter(all_detections, lambda detection: detection["suppressed"])
        candidates = F.filter(
            all_detections, lambda detection: ~detection["suppressed"]
        )
        return F.sort_array(
            F.concat(contained, let(candidates, suppress_lower_priority))
        )

    return let(detections, resolve)


def _build_detection(match: Column, suppressed: Column) -> Column:
    fields = (
        match[name].alias(name)
        for name in ("start", "end", "rule", "label", "priority")
    )
    return F.struct(*fields, suppressed.alias("suppressed"))
