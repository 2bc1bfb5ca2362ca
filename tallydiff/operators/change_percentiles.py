"""Approximate percentiles of relative change over all matching row pairs, without a full join.

Each app's values on each side are split by rank into a fixed number of equal-frequency buckets, and
each non-empty bucket becomes one weighted point. Pairs of points represent the pairs of rows, which
bounds the work for even the largest app. An estimate is always the change of an actual pair, and
its rank error is less than 0.4% of all pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.columns import named
from tallydiff.functions.metrics import KEY, METRICS
from tallydiff.operators.changes import parse_metrics
from tallydiff.operators.reshape import union_snapshots
from tallydiff.plans.groups import with_group_totals
from tallydiff.plans.ordered import with_running_sums
from tallydiff.plans.workspace import materialize

# Each side contributes at most one bucket of rank error.
_NUM_BUCKETS = 512


def change_percentiles(
    current: DataFrame,
    base: DataFrame,
    percentiles: Sequence[int],
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Return the exact ``n_pairs`` and an ``estimate`` of the change per ``metric`` and ``pct``.

    The change is (current - base) / base, for pairs with two numeric values and a positive base.
    """
    is_current = F.col("side") == "current"
    point = F.struct("value", "n")
    values = (
        union_snapshots(parse_metrics(current, metrics), parse_metrics(base, metrics))
        .unpivot(
            [KEY, "side"], [named(metric) for metric in metrics], "metric", "value"
        )
        .where(F.col("value") >= F.when(is_current, 0).otherwise(1))
    )
    curr_value = F.col("now.value")
    base_value = F.col("before.value")
    changes = (
        _weighted_points(values)
        .groupBy(KEY, "metric")
        .agg(
            F.collect_list(F.when(is_current, point)).alias("now"),
            F.collect_list(F.when(~is_current, point)).alias("before"),
        )
        .withColumn("now", F.explode("now"))
        .withColumn("before", F.explode("before"))
        .groupBy("metric", ((curr_value - base_value) / base_value).alias("change"))
        .agg(F.sum(F.col("now.n") * F.col("before.n")).alias("weight"))
    )
    return _weighted_percentiles(changes, percentiles)


def _weighted_points(values: DataFrame) -> DataFrame:
    """Return the most frequent ``value`` and total rows ``n`` per app, metric, side and bucket."""
    series_cols = [KEY, "metric", "side"]
    n = F.col("n")
    counts = values.groupBy(F.struct(*series_cols).alias("series"), "value").agg(
        F.count("*").alias("n")
    )
    ranked = materialize(
        with_running_sums(counts, ["series", "value"], reached=n), "ranked-values"
    )
    with_totals = with_group_totals(
        ranked, "series", start=F.min(F.col("reached") - n), size=F.sum(n)
    )
    bucket = F.floor(
        (F.col("reached") - F.col("start") - n / 2) / F.col("size") * _NUM_BUCKETS
    )
    return (
        with_totals.groupBy("series", bucket)
        .agg(
            F.max_by("value", F.struct(n, "value")).alias("value"), F.sum(n).alias("n")
        )
        .select("series.*", "value", "n")
    )


def _weighted_percentiles(changes: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    cumulative = with_running_sums(
        changes, ["metric", "change"], reached=F.col("weight")
    )
    metric_totals = cumulative.groupBy("metric").agg(
        F.min(F.col("reached") - F.col("weight")).alias("start"),
        F.sum("weight").alias("n_pairs"),
    )
    return (
        cumulative.join(F.broadcast(metric_totals), "metric")
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .where(
            F.col("reached") - F.col("start") >= F.col("pct") / 100 * F.col("n_pairs")
        )
        .groupBy("metric", "pct", "n_pairs")
        .agg(F.min("change").alias("estimate"))
    )
