"""Secret scans: known credential shapes, and tokens too random to be ordinary text.

Only built-in functions run, and texts are never shuffled. A first pass reduces the p-values of all
long tokens in the corpus to a small histogram, from which the cut-offs follow. A second pass finds
the spans.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydiff.llm.matches import (
    LengthFunction,
    max_preceding_end,
    let,
    find_match_spans,
)
from tallydiff.llm.randomness import (
    TOKEN_CHARACTER,
    infer_encoding,
    natural_text_p_value,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

Cutoffs = Mapping[str, int]
"""For each stratum, an encoding with a band of lengths, the least evidence that is a discovery."""

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_DIGEST_PATTERN = "[0-9a-f]{24,}"
_LONG_TOKEN_PATTERN = TOKEN_CHARACTER + "{20,}"
# Evidence is -log10(p) in steps, rounded down, which can only make the control stricter.
_STEPS_PER_DECADE = 16
_MIN_P_VALUE = 1e-20


def compute_fdr_cutoffs(docs: DataFrame, false_discovery_rate: float = 0.05) -> Cutoffs:
    """Run the Benjamini-Hochberg procedure over all long tokens in ``text``, stratum by stratum.

    Where long words abound, a token must be very random to stand out; among long tokens of an
    encoding that prose never uses, less will do. There are a few hundred strata at most.
    """
    tokens = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(_LONG_TOKEN_PATTERN), 0)).alias(
            "t"
        )
    )
    tested = tokens.select(F.inline(F.array(_score_token(F.col("t")))))
    stratum = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum.orderBy(F.desc("evidence")))
    cutoffs = (
        tested.groupBy("stratum", "evidence")
        .count()
        .withColumn(
            "allowed", false_discovery_rate * rank / F.sum("count").over(stratum)
        )
        .where(F.pow(10, -F.col("evidence") / _STEPS_PER_DECADE) <= F.col("allowed"))
        .groupBy("stratum")
        .agg(F.min("evidence"))
    )
    return dict(cutoffs.collect())


def scan_secrets(docs: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end``, for each row.

    The kinds are ``assign`` (a password, secret, token or API key together with its value),
    ``access`` (a cloud access key id), ``hex`` (a long hexadecimal string) and ``random`` (any
    other token that passes the cut-offs). Positions are code points from 0, the end exclusive.
    Spans are ordered by start and then by kind, and those of different kinds may overlap.

    A null text has no secrets. Repeated rows and null ids are scanned like any other row, and other
    columns are ignored. Long texts are scanned whole, and an empty table gives no rows.
    """
    spans = _find_secret_spans(F.coalesce("text", F.lit("")), cutoffs, F.length)
    # Behind a generator the search runs once per row, however often the column is used.
    return docs.select("doc_id", F.explode(F.array(spans)).alias("secrets"))


def redacted(text: Column, cutoffs: Cutoffs, placeholder: str = "[REDACTED]") -> Column:
    """The text with each stretch of overlapping secrets replaced. Null stays null."""

    def rewrite(utf8: Column, spans: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.substring(utf8, start + 1, end - start).cast("string")

        def lead_in(span: Column, covered: Column) -> Column:
            clean = between(F.greatest(covered, F.lit(0)), span["start"])
            return F.when(span["start"] > covered, F.concat(clean, F.lit(placeholder)))

        pieces = F.zip_with(spans, max_preceding_end(spans), lead_in)
        rest = between(F.array_max(spans["end"]), F.length(utf8))
        return F.concat(F.array_join(pieces, ""), rest)

    # Cutting by byte position takes constant time; by code point it would rescan the text.
    return let(
        _find_secret_spans(F.coalesce(text, F.lit("")), cutoffs, F.octet_length),
        lambda spans: F.when(F.size(spans) == 0, text).otherwise(
            let(text.cast("binary"), lambda utf8: rewrite(utf8, spans))
        ),
    )


def _score_token(token: Column) -> Column:
    """The ``stratum`` of a token, and the ``evidence`` against its being ordinary text."""

    def test(encoding: Column) -> Column:
        length_band = F.floor(2 * F.log2(F.length(token)))
        p_value = natural_text_p_value(token, encoding["alphabet"])
        decades = -F.log10(F.greatest(p_value, F.lit(_MIN_P_VALUE)))
        return F.struct(
            F.concat_ws(":", encoding["name"], length_band).alias("stratum"),
            F.floor(decades * _STEPS_PER_DECADE).alias("evidence"),
        )

    return let(infer_encoding(token), test)


def _is_significant(token: Column, cutoffs: Cutoffs) -> Column:
    least = F.create_map(*(F.lit(part) for entry in cutoffs.items() for part in entry))
    return let(
        _score_token(token),
        lambda t: t["evidence"] >= F.try_element_at(least, t["stratum"]),
    )


def _has_long_value(assignment: Column) -> Column:
    return (
        F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_VALUE_LENGTH
    )


def _find_secret_spans(
    text: Column, cutoffs: Cutoffs, measure: LengthFunction
) -> Column:
    def spans(
        kind: str, pattern: str, accepts: Callable[[Column], Column] = F.isnotnull
    ) -> Column:
        matches = find_match_spans(text, F.lit(pattern), measure)
        return F.transform(
            F.filter(matches, lambda match: accepts(match["value"])),
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(KINDS.index(kind)).alias("order"),
                match["end"].alias("end"),
                F.lit(kind).alias("kind"),
            ),
        )

    def unless_known(span: Column, covered: Column) -> Column:
        is_news = span["kind"].isin(*PATTERN_KINDS) | (span["end"] > covered)
        return F.when(
            is_news, F.struct(*(span[f].alias(f) for f in ("kind", "start", "end")))
        )

    found = [
        spans("assign", _ASSIGNMENT_PATTERN, _has_long_value),
        spans("access", _ACCESS_KEY_PATTERN),
        spans("hex", _HEX_DIGEST_PATTERN),
    ]
    if cutoffs:
        found.append(
            spans(
                "random",
                _LONG_TOKEN_PATTERN,
                lambda token: _is_significant(token, cutoffs),
            )
        )
    return let(
        F.sort_array(F.concat(*found)),
        lambda ordered: F.filter(
            F.zip_with(ordered, max_preceding_end(ordered), unless_known), F.isnotnull
        ),
    )
