"""Quality classifier: ordinal cumulative-link regression on graded ratings.

All grades share one weight vector over hashed text features. Ordered thresholds map the linear
score to grades: ``P(grade >= k) = sigmoid(score - threshold of k)``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydiff.llm.features import (
    BUCKETS,
    SampleLimits,
    SparseRows,
    fit_on_sample,
    build_labelled_sample,
    compute_linear_scores,
)
from tallydiff.llm.fitting import fit_weights, sigmoid
from tallydiff.llm.text_block import iter_text_blocks

TOXIC, JUNK, CLEAN = range(3)


@dataclass(frozen=True)
class GradeModel:
    """Ordinal model over ascending training ``grades``, with a threshold for all but the lowest."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return a probability matrix with one row per score and one column per grade."""
        bounds = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return -np.diff(sigmoid(scores[:, None] - bounds))


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Convert binary ``quality`` and ``toxic`` labels to grades: ``TOXIC < JUNK < CLEAN``.

    Toxic is the lowest grade because only the outer grades have an unbounded score range. As a
    middle grade, a text with many insults would overshoot that range, so training would shrink each
    insult's weight until a single one could not flag a text. The grade is null if a label needed to
    determine it is null.
    """
    non_toxic_grade = F.when(F.col("quality") > 0, CLEAN).when(
        F.col("quality") == 0, JUNK
    )
    grade = F.when(F.col("toxic") > 0, TOXIC).when(F.col("toxic") == 0, non_toxic_grade)
    return labels.select("doc_id", grade.alias("grade"))


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    limits: SampleLimits = SampleLimits(),
    penalty: float = 1.0,
) -> GradeModel:
    """Fit a model to the integer ``grade`` in ``ratings``, on a sample bounded by ``limits``.

    Supports any number of grades. ``penalty`` is the L1 penalty on the weights.
    """

    def fit(
        features: SparseRows, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        grades, levels, counts = np.unique(
            targets, return_inverse=True, return_counts=True
        )
        if len(grades) < 2:
            return np.zeros(BUCKETS, np.float32), grades, np.zeros(0)
        cumulative_probs = np.cumsum(counts)[:-1] / len(targets)
        prior_logits = np.log(cumulative_probs / (1 - cumulative_probs))
        weights, spacing = fit_weights(
            features,
            lambda scores, spacing: ordinal_loss(scores, spacing, levels),
            np.append(prior_logits[0], np.log(np.diff(prior_logits))),
            penalty,
        )
        return weights, grades, _spacing_to_thresholds(spacing)

    return GradeModel(
        *fit_on_sample(
            build_labelled_sample(docs, ratings, F.col("grade"), limits), fit
        )
    )


def grade_documents(
    docs: DataFrame,
    model: GradeModel,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each ``text``.

    ``tail_probability`` is ``P(grade >= min_grade)``, and a document is kept if it is at least
    ``min_probability``. Texts without words, including null, get the lowest grade. A model trained
    on no ratings returns nulls and keeps every row. Duplicate rows and null ids are graded like any
    other row, and other columns are ignored. Long texts are not truncated, empty input produces an
    empty result, and no shuffle is required.
    """
    graded = docs.select(
        "doc_id",
        _build_grade_column(model, min_grade, min_probability).alias("grading"),
    )
    return graded.select("doc_id", "grading.*")


def select_by_grade(
    docs: DataFrame,
    model: GradeModel,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that :func:`grade_documents` marks as kept, preserving all columns."""
    return docs.where(_build_grade_column(model, min_grade, min_probability)["kept"])


def ordinal_loss(
    scores: np.ndarray, spacing: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``levels`` and its gradients.

    Gradients are with respect to ``scores`` and ``spacing``. ``spacing`` holds the first threshold
    followed by the logs of the gaps between thresholds, which keeps the thresholds ordered.
    """
    bounds = np.concatenate([[-np.inf], _spacing_to_thresholds(spacing), [np.inf]])
    lower = bounds[levels] - scores
    upper = bounds[levels + 1] - scores
    # Numerically stable: sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * width
    width = -np.expm1(lower - upper)
    loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width))
    grad_lower = sigmoid(lower) + (1 - width) / width
    grad_upper = -sigmoid(-upper) - (1 - width) / width
    n_bounds = len(bounds)
    grad_bounds = np.bincount(levels, grad_lower, n_bounds) + np.bincount(
        levels + 1, grad_upper, n_bounds
    )
    grad_spacing = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
        1, np.exp(spacing[1:])
    )
    return loss, -(grad_lower + grad_upper), grad_spacing


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))


def _build_grade_column(
    model: GradeModel, min_grade: int, min_probability: float
) -> Column:
    schema = "struct<expected_grade: double, tail_probability: double, kept: boolean>"
    if not len(model.grades):
        return F.struct(F.lit(None), F.lit(None), F.lit(True)).cast(schema)

    @F.arrow_udf(schema)
    def predict_grades(texts: pa.Array) -> pa.Array:
        probabilities = np.zeros((len(texts), len(model.grades)))
        for rows, block in iter_text_blocks(texts):
            words = block.words()
            predicted = model.probabilities(
                compute_linear_scores(block, words, model.weights)
            )
            is_lowest_grade = model.grades == model.grades[0]
            probabilities[rows] = np.where(
                words.counts[:, None] > 0, predicted, is_lowest_grade
            )
        tail_probability = np.minimum(probabilities @ (model.grades >= min_grade), 1)
        return pa.StructArray.from_arrays(
            [
                probabilities @ model.grades,
                tail_probability,
                tail_probability >= min_probability,
            ],
            ["expected_grade", "tail_probability", "kept"],
        )

    return predict_grades(F.make_valid_utf8("text"))
