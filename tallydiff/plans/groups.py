"""Per-group operations that avoid shuffling a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydiff.functions.columns import named
from tallydiff.plans.sizing import shuffle_partitions

_RANK_PUSHDOWN_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_BUDGET_BYTES = 8 << 20
_ENTRY_OVERHEAD_BYTES = 48
_MIN_LARGE_GROUP = 16


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark pushes the limit below the shuffle, so a group's task receives at most ``k`` rows from
    each upstream task. If ``k`` exceeds the pushdown threshold, a salted top-k pass runs first.
    """

    def filter_top_k(input_df: DataFrame, *extra_keys: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*group_cols, *extra_keys).orderBy(*order_by)
        )
        return input_df.withColumn("place", rank).where(F.col("place") <= k)

    if k > int(df.sparkSession.conf.get(_RANK_PUSHDOWN_LIMIT_CONF)):
        salt = F.pmod(
            F.xxhash64(*map(named, df.columns)), shuffle_partitions(df.sparkSession)
        )
        df = filter_top_k(df, salt)
    return filter_top_k(df)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, using map-side aggregation."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(F.struct(*map(named, [*order_by, *other_cols]))).alias("_latest")
    deduplicated = (
        df.groupBy(*map(named, keys)).agg(latest).select(*map(named, keys), "_latest.*")
    )
    return deduplicated.select(*map(named, df.columns))


def with_group_totals(df: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """Add group-level aggregates to each row. Rows with a null ``key`` are dropped.

    A window over ``key`` would put a whole group in one task. Instead, large groups are aggregated
    first and their totals broadcast, so their rows are never shuffled. Only the remaining groups
    use the window.

    A group is large if its share of the rows is at least its share of a fixed broadcast budget.
    Shares sum to 1, so the broadcast stays within budget for any key distribution. With keys of
    typical length, no remaining group holds more than 1/100,000 of the rows.

    ``df`` is scanned several times, so it should be read directly from a materialized table.
    """
    non_null_df = df.where(named(key).isNotNull())
    row_share = F.col("_rows") / df.agg(F.count("*")).scalar()
    key_bytes = F.octet_length(named(key).cast("string"))
    entry_bytes = key_bytes + 8 * len(aggs) + _ENTRY_OVERHEAD_BYTES
    large_groups = (
        non_null_df.groupBy(named(key))
        .agg(
            F.count("*").alias("_rows"),
            *(agg.alias(name) for name, agg in aggs.items())
        )
        .where(
            (F.col("_rows") >= _MIN_LARGE_GROUP)
            & (row_share >= entry_bytes / _BUDGET_BYTES)
        )
    )
    group_window = Window.partitionBy(named(key))
    large_group_rows = non_null_df.join(F.broadcast(large_groups), [key]).drop("_rows")
    small_group_rows = non_null_df.join(
        F.broadcast(large_groups), [key], "left_anti"
    ).withColumns({name: agg.over(group_window) for name, agg in aggs.items()})
    return large_group_rows.unionByName(small_group_rows).select(
        *map(named, [*df.columns, *aggs])
    )
