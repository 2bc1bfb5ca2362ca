"""Changes between two snapshots, per app and in total.

An app's *value* for a metric is the maximum whole number across its rows, which is the final value
for an app that reports running totals. Rows with a null ``app_id`` are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.columns import named
from tallydiff.functions.metrics import BASE_PREFIX, KEY, METRICS, parse_whole_number
from tallydiff.operators.reshape import union_snapshots
from tallydiff.plans.groups import top_per_group
from tallydiff.plans.joins import skew_join


def classify_apps(
    current: DataFrame, base: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Classify each app as ``added``, ``removed``, ``changed`` or ``unchanged``.

    An app is unchanged if it has the same set of raw metric strings in both snapshots.
    """
    columns = [KEY, *map(named, metrics)]
    versions = (
        union_snapshots(current.select(columns), base.select(columns))
        .where(F.isnotnull(KEY))
        .groupBy(columns)
        .agg(
            F.bool_or(_is_current()).alias("in_curr"),
            F.bool_or(~_is_current()).alias("in_base"),
        )
    )
    status = (
        F.when(~F.bool_or("in_base"), "added")
        .when(~F.bool_or("in_curr"), "removed")
        .when(F.bool_and(F.col("in_curr") & F.col("in_base")), "unchanged")
        .otherwise("changed")
    )
    return versions.groupBy(KEY).agg(status.alias("status"))


def upsert_apps(current: DataFrame, base: DataFrame) -> DataFrame:
    """Return the distinct current rows, plus the distinct base rows of apps with no current row.

    ``action`` is ``updated`` or ``inserted`` for a current row and ``kept`` for a base row.
    """
    is_current = F.col("_current")
    is_matched = F.isnotnull("_shared")
    combined = (
        current.withColumn("_current", F.lit(True))
        .unionByName(base.withColumn("_current", F.lit(False)))
        .where(F.isnotnull(KEY))
    )
    in_both = F.bool_or(is_current) & F.bool_or(~is_current)
    matched_keys = combined.groupBy(KEY).agg(in_both.alias("_shared")).where("_shared")
    action = (
        F.when(~is_current, "kept").when(is_matched, "updated").otherwise("inserted")
    )
    return (
        skew_join(combined, matched_keys, [KEY], "left")
        .where(is_current | ~is_matched)
        .select(*map(named, current.columns), action.alias("action"))
        .distinct()
    )


def metric_deltas(
    current: DataFrame, base: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return both values, ``delta`` and ``rel_change`` per metric for apps in both snapshots."""
    delta = F.col("curr_value") - F.col("base_value")
    return (
        _aggregate_metrics_by_side(current, base, metrics)
        .where("in_both")
        .drop("in_both")
        .withColumns({"delta": delta, "rel_change": F.try_divide(delta, "base_value")})
    )


def top_movers(
    current: DataFrame, base: DataFrame, k: int, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return the top ``k`` apps by absolute delta per metric and direction (``up`` or ``down``)."""
    delta = F.col("delta")
    nonzero_deltas = (
        metric_deltas(current, base, metrics)
        .where(delta != 0)
        .withColumn("direction", F.when(delta > 0, "up").otherwise("down"))
    )
    return top_per_group(
        nonzero_deltas, ["metric", "direction"], [F.abs(delta).desc(), KEY], k
    ).select("metric", "direction", "place", KEY, "curr_value", "base_value", "delta")


def totals_bridge(
    current: DataFrame, base: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Break down each metric's total change by ``cause``; the deltas sum to the overall change."""
    curr_value = F.col("curr_value")
    base_value = F.col("base_value")
    cause = (
        F.when(base_value.isNull(), "added")
        .when(curr_value.isNull(), "removed")
        .when(curr_value > base_value, "grew")
        .when(curr_value < base_value, "shrank")
        .otherwise("same")
    )
    return (
        _aggregate_metrics_by_side(current, base, metrics)
        .where(curr_value.isNotNull() | base_value.isNotNull())
        .groupBy("metric", cause.alias("cause"))
        .agg(
            F.count("*").alias("n_apps"),
            F.coalesce(F.sum(curr_value), F.lit(0)).alias("curr_total"),
            F.coalesce(F.sum(base_value), F.lit(0)).alias("base_total"),
        )
        .withColumn("delta", F.col("curr_total") - F.col("base_total"))
    )


def parse_metrics(snapshot: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Select ``app_id`` and the metrics parsed as whole numbers, dropping rows with a null key."""
    valid_df = snapshot.where(F.isnotnull(KEY))
    return valid_df.select(
        KEY, *(parse_whole_number(named(m)).alias(m) for m in metrics)
    )


def unpivot_metrics(metrics: Sequence[str]) -> Column:
    """Unpivot current and base metrics into ``metric``, ``curr_value`` and ``base_value``."""
    stack_args = [
        arg for m in metrics for arg in (F.lit(m), named(m), named(BASE_PREFIX + m))
    ]
    return F.stack(F.lit(len(metrics)), *stack_args).alias(
        "metric", "curr_value", "base_value"
    )


def _aggregate_metrics_by_side(
    current: DataFrame, base: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return ``curr_value``, ``base_value`` and an ``in_both`` flag per app and ``metric``."""
    is_current = _is_current()
    return (
        union_snapshots(parse_metrics(current, metrics), parse_metrics(base, metrics))
        .groupBy(KEY)
        .agg(
            (F.bool_or(is_current) & F.bool_or(~is_current)).alias("in_both"),
            *(F.max(F.when(is_current, named(m))).alias(m) for m in metrics),
            *(
                F.max(F.when(~is_current, named(m))).alias(BASE_PREFIX + m)
                for m in metrics
            ),
        )
        .select(KEY, "in_both", unpivot_metrics(metrics))
    )


def _is_current() -> Column:
    return F.col("side") == "current"
