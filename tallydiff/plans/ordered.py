"""Window calculations over ordered data that is too large for a single task.

Rows are range-partitioned into slices of similar size. Each slice is processed by its own task,
and values that cross slice boundaries come from a summary with one row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydiff.plans.sizing import shuffle_partitions
from tallydiff.plans.workspace import materialize


def with_running_sums(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add an inclusive running sum and a ``<name>_total`` grand total for each named value.

    ``order_by`` must have no ties.
    """
    sliced = _range_partition(df, order_by)
    slice_order = Window.orderBy("_slice")
    prior_slices = slice_order.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = slice_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced.groupBy("_slice")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            "_slice",
            *(
                F.sum(name).over(prior_slices).alias(f"_{name}_before")
                for name in values
            ),
            *(F.sum(name).over(all_slices).alias(f"{name}_total") for name in values),
        )
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _join_slice_summaries(sliced, offsets).select(
        *df.columns,
        *(
            (F.coalesce(f"_{name}_before", F.lit(0)) + F.sum(value).over(window)).alias(
                name
            )
            for name, value in values.items()
        ),
        *(f"{name}_total" for name in values),
    )


def with_previous_row(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in the group, or null for the first row.

    ``order_by`` must have no ties within a group, and ``group_col`` must not contain nulls.
    """
    sort_key = [group_col, *order_by]
    row = F.struct(*sort_key, *(name for name in df.columns if name not in sort_key))
    sliced = _range_partition(df, sort_key)
    boundaries = (
        sliced.groupBy("_slice")
        .agg(F.max(row).alias("_last"))
        .select(
            "_slice", F.lag("_last").over(Window.orderBy("_slice")).alias("_carried")
        )
    )
    window = Window.partitionBy("_slice").orderBy(*sort_key)
    prev_row = F.coalesce(F.lag(row).over(window), "_carried")
    return _join_slice_summaries(sliced, boundaries).select(
        *df.columns,
        F.when(prev_row[group_col] == F.col(group_col), prev_row).alias("previous"),
    )


def with_number_and_next_row(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the 1-based row ``number`` and the ``next`` row (null for the last) within each group.

    ``order_by`` must have no ties within a group, and ``group_col`` must not contain nulls.
    """
    sort_key = [group_col, *order_by]
    row = F.struct(*sort_key, *(name for name in df.columns if name not in sort_key))
    sliced = _range_partition(df, sort_key)
    slice_order = Window.orderBy("_slice")
    tail_group = F.col("_tail")[group_col]
    tail_running_count = F.sum("_tail._rows").over(
        Window.partitionBy(tail_group).orderBy("_slice")
    )
    boundaries = (
        sliced.groupBy("_slice", group_col)
        .agg(F.count("*").alias("_rows"), F.min(row).alias("_first"))
        .groupBy("_slice")
        .agg(
            F.max(F.struct(group_col, "_rows")).alias("_tail"),
            F.min("_first").alias("_first"),
        )
        .withColumn("_rows", tail_running_count)
        .select(
            "_slice",
            F.lag(tail_group).over(slice_order).alias("_continued"),
            F.lag("_rows").over(slice_order).alias("_rows"),
            F.lead("_first").over(slice_order).alias("_following"),
        )
    )
    window = Window.partitionBy("_slice", group_col).orderBy(*order_by)
    row_offset = F.when(
        F.col("_continued") == F.col(group_col), F.col("_rows")
    ).otherwise(0)
    next_row = F.coalesce(F.lead(row).over(window), "_following")
    return _join_slice_summaries(sliced, boundaries).select(
        *df.columns,
        (row_offset + F.row_number().over(window)).alias("number"),
        F.when(next_row[group_col] == F.col(group_col), next_row).alias("next"),
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` and add the partition id as ``_slice``.

    The result is materialized because range bounds are sampled and could change on recomputation.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    return materialize(partitioned, "slices")


def _join_slice_summaries(sliced: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join each row to its slice's summary and partition by slice id to avoid hash collisions."""
    joined = sliced.join(F.broadcast(summaries), "_slice")
    return joined.repartitionById(shuffle_partitions(sliced.sparkSession), "_slice")
