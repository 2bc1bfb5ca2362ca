"""Test heuristic quality checks against brute force, and both classifiers on held-out texts."""

import random
import string
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallydiff.llm.features import (
    SampleLimits,
    fit_on_sample,
    build_labelled_sample,
    sample_to_matrix,
)
from tallydiff.llm.fitting import minimize
from tallydiff.llm.quality_grades import (
    fit_grade_model,
    grade_documents,
    ordinal_loss,
    ratings_from_labels,
    select_by_grade,
)
from tallydiff.llm.quality_rules import fit_quality_model, evaluate_quality
from tallydiff.llm.queries import read_corpus_table
from tallydiff.llm.text_block import TextBlock
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_documents_df,
    make_labelled_text,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, make_df, to_tuples

LABELLED_DOCS = [(doc_id, *make_labelled_text(doc_id)) for doc_id in range(1600)]
TRAINING = LABELLED_DOCS[:1200]
HELD_OUT = LABELLED_DOCS[1200:]


def make_texts_df(spark, rows):
    return make_documents_df(spark, [row[:2] for row in rows])


def make_labels_df(spark, rows):
    return make_df(
        spark, [(doc_id, *labels) for doc_id, _, *labels in rows], SCHEMAS["labels"]
    )


def reference_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    return fit_quality_model(
        make_texts_df(spark, LABELLED_DOCS), make_labels_df(spark, TRAINING)
    )


@pytest.fixture(scope="module")
def grade_model(spark):
    return fit_grade_model(
        make_texts_df(spark, LABELLED_DOCS),
        ratings_from_labels(make_labels_df(spark, TRAINING)),
    )


def test_heuristic_checks_match_brute_force(spark, quality_model):
    rng = random.Random(1)
    noise = [
        "".join(rng.choices("a\u00e9# \n", k=rng.randrange(120))) for _ in range(500)
    ]
    boundary_texts = [f"a b c d e {random_text(1, n)} a b c d e" for n in (39, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        *boundary_texts,
        random_text(2, 9),
        random_text(2, 10),
        random_text(3, 100_000),
    ]
    rows = [*enumerate(texts), (0, None), (None, "no id")]
    result = evaluate_quality(make_documents_df(spark, rows), quality_model).toArrow()
    assert_same_rows(
        result.select(range(7)), [(i, *reference_text_stats(text)) for i, text in rows]
    )
    for failed, kept, probability in to_tuples(result.select(range(6, 9))):
        assert kept == (not failed and probability >= 0.5)


def test_quality_model_classifies_held_out_texts(spark, quality_model):
    predictions = evaluate_quality(make_texts_df(spark, HELD_OUT), quality_model)
    actual = predictions.select("doc_id", F.col("tier") != "low", "kept")
    assert_same_rows(
        actual,
        [(doc_id, quality == 1, quality == 1) for doc_id, _, quality, _ in HELD_OUT],
    )


def test_probabilities_are_calibrated_under_noisy_labels(spark):
    rng = random.Random(2)
    noisy = [
        (i, text, quality ^ (rng.random() < 0.2), 0) for i, text, quality, _ in TRAINING
    ]
    model = fit_quality_model(
        make_texts_df(spark, noisy), make_labels_df(spark, noisy), penalty=8
    )
    scored = evaluate_quality(make_texts_df(spark, HELD_OUT), model).select(
        "doc_id", "probability"
    )
    probabilities = dict(to_tuples(scored))
    for label, expected_mean in ((0, 0.2), (1, 0.8)):
        mean = np.mean(
            [probabilities[i] for i, _, quality, _ in HELD_OUT if quality == label]
        )
        assert mean == pytest.approx(expected_mean, abs=0.1)


def test_classifier_accuracy_on_held_out_sample_documents(spark, data_root):
    docs, labels = (
        read_corpus_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    training = labels.where("doc_id % 4 > 0")
    held_out = labels.where("doc_id % 4 = 0")
    held_out_docs = docs.join(held_out, "doc_id")

    def accuracy(predictions, label_expr):
        is_correct = (F.col("kept") == F.expr(label_expr)).cast("int")
        return predictions.join(held_out, "doc_id").agg(F.avg(is_correct)).first()[0]

    scored = evaluate_quality(held_out_docs, fit_quality_model(docs, training)).where(
        "NOT base_failed"
    )
    assert accuracy(scored, "quality = 1") > 0.98
    graded = grade_documents(
        held_out_docs, fit_grade_model(docs, ratings_from_labels(training))
    )
    assert accuracy(graded, "quality = 1 AND toxic = 0") > 0.97
    toxic = graded.join(held_out.where("toxic = 1"), "doc_id", "left_semi")
    assert accuracy(toxic, "false") > 0.9


def test_grade_model_predicts_held_out_grades(spark, grade_model):
    assert grade_model.thresholds[0] < grade_model.thresholds[1]
    graded = grade_documents(make_texts_df(spark, HELD_OUT), grade_model)
    actual = graded.select("doc_id", F.round("expected_grade").cast("int"), "kept")
    grades = [
        (doc_id, (1 - toxic) * (1 + quality)) for doc_id, _, quality, toxic in HELD_OUT
    ]
    assert_same_rows(actual, [(doc_id, grade, grade == 2) for doc_id, grade in grades])


def test_detects_toxic_stem_with_unseen_suffix(spark):
    def make_text(seed, is_toxic):
        suffix = "".join(random.Random(seed).choices(string.ascii_lowercase, k=4))
        # "grumpk" is a made-up stand-in for a toxic word.
        return f"{random_text(seed, 40 + seed % 300)} {f'grumpk{suffix}' * is_toxic}"

    rows = [(i, make_text(i, i % 5 == 0), 1, int(i % 5 == 0)) for i in range(400)]
    model = fit_grade_model(
        make_texts_df(spark, rows), ratings_from_labels(make_labels_df(spark, rows))
    )
    unseen = make_documents_df(
        spark,
        [(1, f"{random_text(1000, 3000)} Grumpkish!"), (2, random_text(1000, 3000))],
    )
    predictions = grade_documents(unseen, model).select("doc_id", "kept")
    assert_same_rows(predictions, [(1, False), (2, True)])


def test_stems_match_brute_force():
    texts = [*EDGE_CASE_TEXTS, "Walked WALKS wal walk", "talk"]
    sizes = (1, 4, 8)
    for size, stems in zip(sizes, TextBlock(pa.array(texts)).stems(sizes)):
        words = [
            [word.encode().lower() for word in split_words(text)] for text in texts
        ]
        expected = [
            [word[:size] for word in doc_words if len(word) >= size]
            for doc_words in words
        ]
        assert stems.counts.tolist() == [len(doc_stems) for doc_stems in expected]
        all_stems = list(chain.from_iterable(expected))
        assert (
            len(set(zip(all_stems, stems.hashes)))
            == len(set(all_stems))
            == len(set(stems.hashes))
        )


def test_selection_keeps_all_columns_and_drops_texts_without_words(spark, grade_model):
    clean_rows = [
        (7, random_text(7, 80)),
        (7, random_text(7, 80)),
        (None, random_text(8, 80)),
    ]
    docs = make_documents_df(spark, [(1, None), (2, ""), (3, " \n"), *clean_rows])
    selected = select_by_grade(docs, grade_model)
    assert selected.columns == docs.columns
    assert_same_rows(selected.select("doc_id", "text"), clean_rows)


def test_edge_case_texts_get_valid_grades(spark, grade_model):
    docs = make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, random_text(1, 100_000)])
    )
    for _, expected_grade, tail_probability, kept in to_tuples(
        grade_documents(docs, grade_model)
    ):
        assert 0 <= 2 * tail_probability <= expected_grade + 1e-9 <= 2 + 2e-9
        assert kept == (tail_probability >= 0.5)


def test_labels_map_to_grades_only_when_unambiguous(spark):
    grade_by_labels = {(None, 1): 0, (0, 1): 0, (1, 1): 0, (0, 0): 1, (1, 0): 2}
    grade_by_labels |= dict.fromkeys([(0, None), (1, None), (None, 0), (None, None)])
    labels = make_df(
        spark, [(i, *pair) for i, pair in enumerate(grade_by_labels)], SCHEMAS["labels"]
    )
    assert_same_rows(ratings_from_labels(labels), enumerate(grade_by_labels.values()))


@pytest.mark.parametrize(
    "marks", [[], [(3, None, None), (99, 0, 0)], [(3, 1, 0), (3, 1, 0)]]
)
def test_keeps_clean_texts_when_trained_without_negative_examples(spark, marks):
    docs = make_texts_df(spark, LABELLED_DOCS[3:5])
    labels = make_df(spark, marks, SCHEMAS["labels"])
    scored = evaluate_quality(docs, fit_quality_model(docs, labels))
    graded = grade_documents(docs, fit_grade_model(docs, ratings_from_labels(labels)))
    assert (
        to_tuples(scored.select("kept"))
        == to_tuples(graded.select("kept"))
        == [(True,), (True,)]
    )


def test_sample_respects_limits_regardless_of_partitioning(spark):
    docs = make_texts_df(spark, HELD_OUT)
    labels = make_labels_df(spark, HELD_OUT)
    label = F.col("quality")
    row_limited, _ = sample_to_matrix(
        build_labelled_sample(docs, labels, label, SampleLimits(rows=50)).toArrow()
    )
    small_sample = build_labelled_sample(
        docs.repartition(7), labels, label, SampleLimits(50, features=3000)
    )
    feature_limited, _ = sample_to_matrix(small_sample.toArrow())
    assert len(row_limited.lengths) == 50
    assert 0 < len(feature_limited.columns) <= 3000
    assert np.array_equal(
        feature_limited.columns, row_limited.columns[: len(feature_limited.columns)]
    )


@pytest.mark.parametrize("size", [0, 50])
def test_fit_receives_full_sample_in_sampling_order(spark, size):
    docs = make_texts_df(spark, HELD_OUT)
    labels = make_labels_df(spark, HELD_OUT[:size])
    sample = build_labelled_sample(docs, labels, F.col("quality"), SampleLimits())
    fit_inputs = fit_on_sample(
        sample.repartition(7), lambda features, targets: (features.values, targets)
    )
    features, targets = sample_to_matrix(sample.toArrow())
    assert len(targets) == size
    np.testing.assert_equal(fit_inputs, [features.values, targets])


def test_ordinal_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    point = rng.normal(size=24)
    levels = np.arange(20) % 5

    def loss(params):
        return ordinal_loss(params[:20], params[20:], levels)

    numeric = [
        (loss(point + step)[0] - loss(point - step)[0]) / 2e-6
        for step in np.eye(24) / 1e6
    ]
    np.testing.assert_allclose(np.concatenate(loss(point)[1:]), numeric, atol=1e-6)


def test_minimize_converges_to_soft_threshold_solution():
    target = np.array([3.0, -2.0, 0.5, -0.5])
    solution = minimize(
        lambda x: (((x - target) ** 2).sum() / 2, x - target),
        np.zeros(4),
        np.array([1, 1, 1, 0.0]),
    )
    np.testing.assert_allclose(solution, [2, -1, 0, -0.5], atol=1e-4)
