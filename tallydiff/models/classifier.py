"""A multinomial naive Bayes classifier that predicts a text's corpus from its word counts.

The model is a table with one row per observed (corpus, word) pair, and scoring is a join. This
uses the full vocabulary without requiring it to fit on a single machine.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.text import has_word
from tallydiff.operators.counting import count_words
from tallydiff.plans.joins import skew_join
from tallydiff.plans.workspace import materialize

_SMOOTHING_PSEUDOCOUNT = 10


def get_text_labels(lines: DataFrame) -> DataFrame:
    """Return the minimum ``corpus``, or null, for each ``text_id`` with at least one word."""
    return (
        lines.groupBy("text_id")
        .agg(
            F.min("corpus").alias("corpus"),
            F.bool_or(has_word("line")).alias("has_word"),
        )
        .where("has_word")
        .drop("has_word")
    )


@dataclass(frozen=True)
class CorpusModel:
    """Naive Bayes model: a ``weight`` and ``log_prior`` per observed ``word`` and ``corpus``."""

    table: DataFrame

    @classmethod
    def fit(cls, lines: DataFrame, labels: DataFrame) -> "CorpusModel":
        """Train on the texts that have a non-null ``corpus`` in ``labels``.

        Additive smoothing splits a pseudocount for each word across the corpora in proportion to
        their size. A weight is the word's log-likelihood ratio between its corpus and a corpus
        where it is unseen, so unseen pairs have zero weight and need no rows.
        """
        train_labels = labels.where(F.isnotnull("corpus"))
        counts = _count_words_by(lines, train_labels, "corpus")
        smoothing = (
            _SMOOTHING_PSEUDOCOUNT * F.col("size") / counts.agg(F.sum("n")).scalar()
        )
        corpus_stats = (
            train_labels.unionByName(counts, allowMissingColumns=True)
            .groupBy("corpus")
            .agg(F.log(F.count("text_id")).alias("log_prior"), F.sum("n").alias("size"))
            .withColumn("smoothing", smoothing)
        )
        joined = skew_join(counts, materialize(corpus_stats, "corpora"), ["corpus"])
        weight = F.log1p(F.col("n") / F.col("smoothing"))
        table = joined.select("word", "corpus", weight.alias("weight"), "log_prior")
        return cls(materialize(table, "corpus-model"))

    def predict(self, lines: DataFrame, texts: DataFrame) -> DataFrame:
        """Add ``predicted`` to ``texts``, one row per ``text_id``; null if the model is empty."""
        counts = _count_words_by(lines, texts.select("text_id"), "text_id")
        candidate = F.struct("log_prior", "corpus")
        word_scores = skew_join(counts, self.table, ["word"]).select(
            "text_id",
            "log_prior",
            "corpus",
            (F.col("n") * F.col("weight")).alias("support"),
        )
        # Among corpora that share no word with a text, only the highest prior can be the top score.
        fallback_scores = texts.withColumn(
            "commonest", self.table.agg(F.max(candidate)).scalar()
        ).select("text_id", "commonest.*", F.lit(0.0).alias("support"))
        predictions = (
            word_scores.unionByName(fallback_scores)
            .groupBy("text_id", "corpus")
            .agg((F.max("log_prior") + F.sum("support")).alias("score"))
            .groupBy("text_id")
            .agg(F.max_by("corpus", F.struct("score", "corpus")).alias("predicted"))
        )
        return texts.join(predictions, "text_id", "left")


def _count_words_by(lines: DataFrame, texts: DataFrame, group_col: str) -> DataFrame:
    """Count the words in ``texts``, grouped by ``group_col``, and materialize the result."""
    selected_lines = skew_join(lines.select("text_id", "line"), texts, ["text_id"])
    return materialize(count_words(selected_lines, group_col), "classifier-counts")
