"""Quality filtering with rule-based text heuristics and a calibrated n-gram logistic regression."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.llm.arrays import lengths_to_offsets, concat_ranges, sum_by_run
from tallydiff.llm.features import (
    BUCKETS,
    SampleLimits,
    SparseRows,
    fit_on_sample,
    build_labelled_sample,
    compute_linear_scores,
)
from tallydiff.llm.fitting import fit_weights, minimize, sigmoid
from tallydiff.llm.text_block import Grams, TextBlock, iter_text_blocks

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 5
_CALIBRATION_FOLD = 5
_VERDICT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, probability double, tier string"
)


@dataclass(frozen=True)
class Thresholds:
    """Heuristic limits, and the probability cutoffs for keeping a text and for the high tier."""

    min_words: int = 10
    max_repeat_percent: int = 20
    keep: float = 0.5
    high: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Calibrated classifier: ``P(good) = sigmoid(slope * (features @ weights) + intercept)``."""

    weights: np.ndarray
    slope: float
    intercept: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    penalty: float = 1.0,
) -> QualityModel:
    """Fit a model to the binary ``quality`` in ``labels``, on a sample bounded by ``limits``.

    An L1-regularized logistic regression is trained on 80% of the sample. The held-out 20% is used
    to calibrate it with Platt scaling, provided it contains both classes. If there are no labelled
    documents, every text gets a probability of 0.5.
    """
    sample = build_labelled_sample(docs, labels, F.col("quality") > 0, limits)
    weights, calibration = fit_on_sample(
        sample, lambda x, y: _fit_calibrated_classifier(x, y, penalty)
    )
    return QualityModel(weights, *calibration.tolist())


def evaluate_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute quality metrics per row of ``doc_id`` and ``text``, in one pass without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by 5-grams that occur more than once in the text.
    - ``base_failed``: the text is too short or too repetitive.
    - ``kept``: the text passed those checks and ``probability`` is at least ``thresholds.keep``.
    - ``tier``: ``high``, ``medium`` or ``low``, based only on the probability.

    Null text is treated as empty and therefore fails. Duplicate rows and null ids are evaluated
    like any other row, and other columns are ignored. Long texts are not truncated, and empty input
    produces an empty result.
    """

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in iter_text_blocks(batch["text"]):
                results = _compute_verdicts(block, model, thresholds)
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], **results})

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(evaluate_batches, _VERDICT_SCHEMA)


def _compute_verdicts(
    block: TextBlock, model: QualityModel, thresholds: Thresholds
) -> dict[str, np.ndarray]:
    words = block.words()
    n_repeat_words = _count_repeated_words(words)
    too_repetitive = 100 * n_repeat_words > thresholds.max_repeat_percent * words.counts
    failed_rules = (words.counts < thresholds.min_words) | too_repetitive
    scores = compute_linear_scores(block, words, model.weights)
    probability = sigmoid(model.slope * scores + model.intercept)
    passed_model = probability >= thresholds.keep
    return {
        "n_words": words.counts,
        "word_chars": block.per_text(block.in_word() & block.opens_character()),
        "n_symbols": block.per_text(_IS_SYMBOL[block.data]),
        "n_dup_lines": _count_duplicate_lines(block),
        "n_repeat_words": n_repeat_words,
        "base_failed": failed_rules,
        "kept": passed_model & ~failed_rules,
        "probability": probability,
        "tier": np.select(
            [probability >= thresholds.high, passed_model], ["high", "medium"], "low"
        ),
    }


def _count_duplicate_lines(block: TextBlock) -> np.ndarray:
    starts, ends = block.runs(block.data != ord("\n"))
    # Reducing from one line start to the next is safe because only newlines separate the lines.
    has_word = np.logical_or.reduceat(block.in_word(), starts)
    lines = block.fingerprints(starts[has_word], ends[has_word])
    return lines.counts - lines.distinct().counts


def _count_repeated_words(words: Grams) -> np.ndarray:
    ngrams = words.windows(_REPEAT_WINDOW)
    ngram_starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], ngrams.counts)
    repeated_starts = ngram_starts[ngrams.occurrences()[1] > 1]
    covered = np.zeros(len(words.hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return sum_by_run(covered, words.counts)


def _fit_calibrated_classifier(
    features: SparseRows, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted weights, and the slope and intercept that convert scores to log odds."""
    if not len(labels):
        return np.zeros(BUCKETS, np.float32), np.array([1.0, 0.0])
    n_train = len(labels) - len(labels) // _CALIBRATION_FOLD
    train = slice(n_train)
    holdout = slice(n_train, None)

    def objective(
        scores: np.ndarray, intercept: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        loss, residuals = _cross_entropy(scores + intercept, labels[train])
        return loss, residuals, residuals.sum(keepdims=True)

    weights, (intercept,) = fit_weights(
        features[train], objective, np.zeros(1), penalty
    )
    if len(np.unique(labels[holdout])) < 2:
        return weights, np.array([1.0, intercept])
    return weights, np.array(
        _fit_platt_scaling(features[holdout].times(weights), labels[holdout])
    )


def _cross_entropy(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    return np.sum(np.logaddexp(0, logits) - targets * logits), sigmoid(logits) - targets


def _fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit the slope and intercept. Label smoothing keeps the slope finite for separable classes."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([scores, np.ones(len(scores))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _cross_entropy(design_matrix @ params, targets)
        return loss, residuals @ design_matrix

    return minimize(objective, np.zeros(2), np.zeros(2)).tolist()
