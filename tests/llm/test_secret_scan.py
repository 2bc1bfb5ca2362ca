"""Test secret scanning against a Python regex reference. All credentials are fake test data."""

import base64
import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydiff.llm.queries import secret_report
from tallydiff.llm.randomness import compute_randomness_scores, infer_encoding
from tallydiff.llm.secret_scan import compute_fdr_cutoffs, redacted, scan_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, write_corpus
from tests.support import assert_same_rows, make_df, to_tuples

ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = {
    "assign": (f"(?ai){ASSIGNMENT}", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "\u017fecret",
        "to\u212aen",
        "AKIA",
        "MADEUP00",
    ],
    *[
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        " ",
        "\n",
        "abc12",
        "0123456789ab",
        "\U0001f600",
        "\u00e9",
    ],
]
ENGLISH = (
    "abstract account address buffer builder cache channel client config context default event "
    "factory handler index input manager message network object option output parser provider "
    "reader request response service session socket stream string table thread update value window"
).split()


def reference_pattern_spans(text):
    spans = [
        (match.start(), order, match.end(), kind)
        for order, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def make_edge_case_rows():
    rng = random.Random(1)
    noise = ["".join(rng.choices(TEXT_FRAGMENTS, k=150)) for _ in range(400)]
    boundary_texts = [
        "token: token : abcdefgh",
        "a" * 23,
        "a" * 24,
        "AKIA" + "0" * 15,
        "AKIA" + "0" * 30,
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *noise,
                "\u00e9 token=made-up " * 10_000,
                *boundary_texts,
            ]
        )
    )
    return [*rows, rows[-1], (None, "secret=made-up")]


def make_high_entropy_tokens(rng, n):
    encoders = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ]
    return [
        rng.choice(encoders)(rng.randbytes(rng.choice([30, 45]))).decode()
        for _ in range(n)
    ]


def make_identifier_tokens(rng, n):
    for _ in range(n):
        words = rng.choices(ENGLISH, k=rng.randint(4, 7))
        style = rng.choice([str.lower, str.upper, str.title])
        yield rng.choice(["", "_", "-", "/"]).join(map(style, words))


def test_pattern_spans_match_regex_reference(spark, tmp_path):
    rows, expected = make_edge_case_rows(), []
    for doc_id, text in rows:
        spans = reference_pattern_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    report = secret_report(spark, write_corpus(tmp_path, documents=rows))
    pattern_spans = F.filter(
        F.split("spans", ","), lambda span: ~span.startswith("random:")
    )
    assert_same_rows(
        report.select(*report.columns[:5], F.array_join(pattern_spans, ",")), expected
    )


def test_redaction_replaces_exactly_the_matched_spans(spark):
    def reference_redact(text):
        characters = list(text)
        for _, start, end in reference_pattern_spans(text):
            characters[start:end] = "\uffff" * (end - start)
        return re.sub("\uffff+", "#", "".join(characters))

    rows = make_edge_case_rows()
    actual = make_documents_df(spark, rows).select(
        "doc_id", redacted(F.col("text"), {}, "#")
    )
    assert_same_rows(
        actual, [(doc_id, text and reference_redact(text)) for doc_id, text in rows]
    )


def test_detects_random_tokens_among_long_identifiers(spark):
    rng = random.Random(2)
    tokens = [*make_high_entropy_tokens(rng, 200), *make_identifier_tokens(rng, 2000)]
    docs = make_documents_df(
        spark, [(i, f"\u00e9 {token} end") for i, token in enumerate(tokens)]
    )
    cutoffs = compute_fdr_cutoffs(docs)
    detections = to_tuples(
        scan_secrets(docs, cutoffs).select("doc_id", F.inline("secrets"))
    )
    true_positives = [row for row in detections if row[0] < 200 and row[1] == "random"]
    assert len(true_positives) >= 0.95 * max(200, len(detections))
    assert all(row[2:] == (2, 2 + len(tokens[row[0]])) for row in true_positives)
    redacted_docs = docs.where(
        redacted(F.col("text"), cutoffs) == "\u00e9 [REDACTED] end"
    )
    assert {row[0] for row in true_positives} <= {
        doc_id for (doc_id,) in to_tuples(redacted_docs.select("doc_id"))
    }


def test_ordinary_text_yields_no_fdr_cutoffs(spark):
    docs = make_documents_df(
        spark,
        enumerate([*make_identifier_tokens(random.Random(3), 2000), *EDGE_CASE_TEXTS]),
    )
    assert compute_fdr_cutoffs(docs) == {}


@pytest.mark.parametrize(
    "alphabet", ["0123456789abcdef", string.digits + string.ascii_letters]
)
def test_each_statistic_is_standard_normal_for_random_tokens(spark, alphabet):
    rng = random.Random(4)
    rows = [("".join(rng.choices(alphabet, k=48)),) for _ in range(1000)]
    tokens = make_df(spark, rows, "t string")
    scores = np.array(
        to_tuples(
            tokens.select(
                F.inline(F.array(compute_randomness_scores(tokens.t, F.lit(alphabet))))
            )
        )
    )
    np.testing.assert_allclose(scores.mean(axis=0), 0, atol=0.12)
    np.testing.assert_allclose(scores.std(axis=0), 1, atol=0.12)


def test_each_statistic_detects_its_non_random_pattern(spark):
    tokens = make_df(
        spark, [("0123456789abcdef" * 3,), ("00ff" * 12,), ("78" * 24,)], "t string"
    )
    scores = compute_randomness_scores(tokens.t, infer_encoding(tokens.t)["alphabet"])
    sequential, skewed, alternating = (
        row[0] for row in tokens.select(scores).collect()
    )
    assert sequential.serial > 4 and sequential.uniformity < 0
    assert skewed.uniformity > 4 and abs(skewed.runs) < 1
    assert alternating.runs > 4 and abs(alternating.serial) < 1
