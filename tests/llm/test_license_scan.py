"""Test license scanning against applying every rule to every text. All notices are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tallydiff.llm.license_rules import RULES, Rule
from tallydiff.llm.license_scan import scan_licenses
from tallydiff.llm.queries import license_report
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    write_corpus,
)
from tests.support import assert_same_rows, to_tuples

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License v3.0 or later": ["agpl-3.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "cc-by-nc-sa",
        "all-rights-reserved",
    ],
    "see https://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "the 3-Clause BSD License": ["bsd-3-clause"],
    "Tous droits r\u00e9serv\u00e9s": ["all-rights-reserved"],
    "Ich komme mit. The general public may submit license plates.": [],
}
FAMILIES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_detections(text, rules):
    normalized = f" {' '.join(license_words(text))} "
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
            rule,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def rank(match):
        return match[1] - match[0], match[3].priority, -match[2]

    outermost = [
        match
        for match in matches
        if not any(
            m[0] <= match[0] and match[1] <= m[1] and rank(m) > rank(match)
            for m in matches
        )
    ]
    unsuppressed = [
        match
        for match in outermost
        if not any(
            m[0] < match[1] and match[0] < m[1] and rank(m)[1] > rank(match)[1]
            for m in outermost
        )
    ]
    return [(*m[:3], m[3].label, m[3].priority, m not in unsuppressed) for m in matches]


def assert_detections(spark, texts, rules):
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(texts)), rules)
    expected = [
        (i, *detection)
        for i, text in enumerate(texts)
        for detection in reference_detections(text, rules)
    ]
    assert_same_rows(scanned_df.select("doc_id", F.inline("detections")), expected)


def random_matching_text(pattern, rng):
    """Generate random text that matches ``pattern`` by expanding the innermost groups first."""
    pattern = re.sub(r"\(\?<![^)]*\)|\{1,\d+\}", "", pattern).replace(r"\S+", "x")
    pattern = re.sub(r"\[(\w)-?(\w)\]", lambda m: rng.choice(m.groups()), pattern)
    pattern = re.sub(
        r"([\w ])\?", lambda m: rng.choice([m[1], ""]), pattern.replace(r"\d", "4")
    )

    def choose_alternative(match):
        return rng.choice(match[1].split("|") + [""] * len(match[2]))

    pattern = f"(?:{pattern})"
    while "(" in pattern:
        pattern = re.sub(r"\(\?:([^()]*)\)(\??)", choose_alternative, pattern)
    return pattern


def test_notices_resolve_to_most_specific_label(spark):
    unsuppressed_labels = F.filter(
        "detections", lambda detection: ~detection["suppressed"]
    )["label"]
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(NOTICES)))
    assert_same_rows(
        scanned_df.select("doc_id", unsuppressed_labels), enumerate(NOTICES.values())
    )


def test_no_rule_can_match_without_its_keyword():
    rng = random.Random(1)
    assert len(RULES) == len(set(RULES)) > 200
    for rule in RULES:
        for text in {random_matching_text(rule.pattern, rng) for _ in range(60)}:
            assert re.fullmatch(rule.pattern, text)
            assert rule.keyword in text.split(), rule


def test_prefilter_does_not_change_detections(spark):
    rng = random.Random(2)
    examples = [random_matching_text(rule.pattern, rng) for rule in RULES]
    combined_examples = [
        "\U0001f600, ".join(rng.sample(examples, 4)).title() for _ in range(100)
    ]
    assert_detections(spark, [*examples, *combined_examples, *EDGE_CASE_TEXTS], RULES)


def test_containment_and_priority_match_brute_force(spark):
    rng = random.Random(3)
    phrases = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25)]
    rules = [
        Rule(f"r{i}", phrase[0], phrase, rng.randrange(3))
        for i, phrase in enumerate(phrases)
    ]
    assert_detections(
        spark, [" ".join(rng.choices("abcd", k=30)) for _ in range(100)], rules
    )


def test_license_family_phrases_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    fragments = "MIT mit apache License license general public lesser l\u0130cense m\u00eft".split()
    separators = [" ", " ", "-", "_\n", "\u00a0", ""]
    random_texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(40))
        for _ in range(200)
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *NOTICES, *random_texts, "MIT license, " * 20_000]
        )
    ]
    rows += [rows[-2], (None, "Apache License")]
    expected = []
    for doc_id, text in rows:
        words = license_words(text)
        labels_by_offset = {
            offset: label
            for phrase, label in FAMILIES.items()
            for offset in range(len(words))
            if words[offset : offset + len(phrase.split())] == phrase.split()
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        labels = ",".join(sorted(set(labels_by_offset.values())))
        expected.append(
            (doc_id, len(words), len(labels_by_offset), *offset_bounds, labels)
        )

    report = license_report(spark, write_corpus(tmp_path, documents=rows)).toArrow()
    assert_same_rows(report.select(range(6)), expected)
    for families, labels, score in to_tuples(
        report.select(["base_labels", "labels", "score"])
    ):
        assert set(families.split(",")) - {""} <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0
