"""Fixed-size column sketches, merged in two stages.

Each scan task produces one sketch. Sketches are merged within buckets and then across buckets, so
no single task has to merge the output of every scan task.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_BUCKETS = 256
# 2^15 registers give a standard error of about 0.6%.
_REGISTER_BITS = 15


def merge_bucket() -> Column:
    """Return the grouping key for the first merge stage."""
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("_lane")


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch."""
    # Hash the values first; otherwise the sketch would skip empty strings, which should count.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
    )


def estimated_distinct(sketches: Column | str) -> Column:
    """Merge HyperLogLog sketches in an aggregate and estimate the cardinality of their union."""
    return F.hll_sketch_estimate(
        F.hll_union_agg(sketches, allowDifferentLgConfigK=True)
    )


def frequent_values(df: DataFrame, column: Column, min_share: float) -> DataFrame:
    """Find the non-null values that make up at least ``min_share`` of a column, in one pass.

    Returns ``value``, ``n_estimate`` and the exact ``n_total``, in at most ``2 / min_share`` rows.
    The sketch is sized to keep the estimation error below a quarter of ``min_share * n_total``, so
    every value that reaches the threshold is reported, and none below half of it.
    """
    max_tracked = F.lit(math.ceil(12 / min_share))
    partial_sketches = df.groupBy(merge_bucket()).agg(
        F.call_function("approx_top_k_accumulate", column, max_tracked).alias("sketch"),
        F.count(column).alias("n"),
    )
    # Group by a constant so that an empty input, which has no sketch to read, yields no rows.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("n").alias("n_total"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    return merged.select(F.inline(top_k).alias("value", "n_estimate"), "n_total").where(
        F.isnotnull("value")
        & (F.col("n_estimate") >= 0.75 * min_share * F.col("n_total"))
    )
