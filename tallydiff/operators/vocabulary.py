"""Vocabulary statistics from word counts: frequency ranks, top words, cardinality and skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydiff.operators.counting import count_words, explode_words
from tallydiff.plans.groups import top_per_group
from tallydiff.plans.ordered import with_running_sums
from tallydiff.plans.sizing import shuffle_partitions
from tallydiff.plans.sketches import (
    distinct_sketch,
    estimated_distinct,
    frequent_values,
    merge_bucket,
)

_RANKS_PER_ROW = 65_536


def rank_words(lines: DataFrame) -> DataFrame:
    """Return each word's count ``n``, frequency rank ``place`` and cumulative ``coverage``.

    Ties are broken by word. Coverage is the fraction of all occurrences accounted for by this word
    and all higher-ranked words.
    """
    ranked = with_running_sums(
        count_words(lines), [F.desc("n"), "word"], place=F.lit(1), covered=F.col("n")
    )
    coverage = F.col("covered") / F.col("covered_total")
    return ranked.select("word", "n", "place", coverage.alias("coverage"))


def top_words(lines: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent words per non-null group, with their ``share`` of its total."""
    counts = count_words(lines.where(F.isnotnull(group_col)), group_col)
    totals = counts.groupBy(group_col).agg(F.sum("n").alias("total"))
    return (
        top_per_group(counts, [group_col], [F.desc("n"), "word"], k)
        .join(totals, group_col)
        .select(
            group_col,
            "place",
            "word",
            "n",
            (F.col("n") / F.col("total")).alias("share"),
        )
    )


def fit_power_law(lines: DataFrame, group_col: str) -> DataFrame:
    """Fit ln(count) against ln(rank) by least squares for the words of each non-null group.

    Avoids sorting the words. Words with equal counts occupy a run of consecutive ranks, and
    N occurrences allow at most sqrt(2N) distinct counts, so the runs are derived from a small
    histogram. They are then split into fixed-size chunks and exploded in parallel.
    """
    frequency_window = Window.partitionBy(group_col).orderBy(F.desc("n"))
    runs = (
        count_words(lines.where(F.isnotnull(group_col)), group_col)
        .groupBy(group_col, "n")
        .agg(F.count("*").alias("length"))
        .withColumn("last", F.sum("length").over(frequency_window))
    )
    first, last = F.col("first"), F.col("last")
    chunk_starts = F.sequence(last - F.col("length") + 1, last, F.lit(_RANKS_PER_ROW))
    ranks = (
        runs.withColumn("first", F.explode(chunk_starts))
        .repartition(shuffle_partitions(lines.sparkSession), group_col, "first")
        .withColumn(
            "rank",
            F.explode(F.sequence(first, F.least(first + _RANKS_PER_ROW - 1, last))),
        )
    )
    log_count, log_rank = F.log("n"), F.log("rank")
    has_variance = F.min("n") < F.max("n")
    return ranks.groupBy(group_col).agg(
        F.count("*").alias("n_distinct"),
        F.when(has_variance, F.regr_slope(log_count, log_rank)).alias("slope"),
        F.when(has_variance, F.regr_intercept(log_count, log_rank)).alias("intercept"),
        F.when(has_variance, F.regr_r2(log_count, log_rank)).alias("r_squared"),
    )


def estimate_vocabulary(lines: DataFrame, group_col: str) -> DataFrame:
    """Compute exact ``n_words`` and approximate ``vocabulary`` size per non-null group and overall.

    ``scope`` is the name of the group column, or ``all`` with an empty group for the grand total.
    Both levels are computed in one scan, and only sketches are shuffled.
    """
    sketches = (
        explode_words(lines, group_col)
        .groupBy(group_col, merge_bucket())
        .agg(F.count("*").alias("n"), distinct_sketch("word").alias("sketch"))
        .groupBy(group_col)
        .agg(F.sum("n").alias("n"), F.hll_union_agg("sketch").alias("sketch"))
    )
    # A zero-count seed row guarantees a grand total row even when the input has no words.
    seed = lines.sparkSession.range(1, numPartitions=1).select(F.col("id").alias("n"))
    overall = F.struct(F.lit("all").alias("scope"), F.lit("").alias(group_col))
    per_group = F.struct(F.lit(group_col).alias("scope"), F.col(group_col))
    scopes = F.when(F.isnull(group_col), F.array(overall)).otherwise(
        F.array(overall, per_group)
    )
    return (
        sketches.unionByName(seed, allowMissingColumns=True)
        .select(F.inline(scopes), "n", "sketch")
        .groupBy("scope", group_col)
        .agg(
            F.sum("n").alias("n_words"),
            estimated_distinct("sketch").alias("vocabulary"),
        )
    )


def estimate_heavy_words(lines: DataFrame, min_share: float) -> DataFrame:
    """Return approximate counts for words with at least ``min_share`` of all occurrences."""
    heavy_hitters = frequent_values(explode_words(lines), F.col("word"), min_share)
    return heavy_hitters.withColumnRenamed("value", "word")
