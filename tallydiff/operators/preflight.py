"""Data quality checks to run on two snapshots before comparing them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.columns import named
from tallydiff.functions.metrics import (
    BASE_PREFIX,
    KEY,
    normalize_app_id,
    parse_whole_number,
)
from tallydiff.operators.reshape import union_snapshots
from tallydiff.plans.sketches import distinct_sketch, estimated_distinct, merge_bucket


def count_rows_per_key(current: DataFrame, base: DataFrame) -> DataFrame:
    """Count the rows per non-null ``app_id`` in each snapshot, as ``n_curr`` and ``n_base``."""
    return (
        union_snapshots(current.select(KEY), base.select(KEY))
        .where(F.isnotnull(KEY))
        .groupBy(KEY)
        .agg(
            F.count_if(F.col("side") == "current").alias("n_curr"),
            F.count_if(F.col("side") == "base").alias("n_base"),
        )
    )


def find_join_key_issues(current: DataFrame, base: DataFrame) -> DataFrame:
    """Return join keys that are unmatched or would cause fan-out, classified by ``issue``."""
    n_curr, n_base = F.col("n_curr"), F.col("n_base")
    issue = (
        F.when(n_base == 0, "only_current")
        .when(n_curr == 0, "only_base")
        .when((n_curr > 1) & (n_base > 1), "many_to_many")
        .when(n_curr > 1, "many_current")
        .otherwise("many_base")
    )
    return (
        count_rows_per_key(current, base)
        .withColumns({"n_pairs": n_curr * n_base, "issue": issue})
        .where(F.col("n_pairs") != 1)
    )


def find_near_miss_keys(current: DataFrame, base: DataFrame) -> DataFrame:
    """Pair unmatched current ids with base ids that differ only in leading zeros or spaces.

    The join runs on distinct ids, so duplicate rows do not affect it.
    """
    ids = (
        count_rows_per_key(current, base)
        .withColumn("plain_id", normalize_app_id(KEY))
        .where(F.col("plain_id") != "")
    )
    unmatched_ids = ids.where(F.col("n_base") == 0).select(KEY, "plain_id")
    base_ids = ids.where(F.col("n_base") > 0).select(
        F.col(KEY).alias(BASE_PREFIX + KEY), "plain_id"
    )
    return unmatched_ids.join(base_ids, "plain_id").select(
        KEY, BASE_PREFIX + KEY, "plain_id"
    )


def profile_columns(current: DataFrame, base: DataFrame) -> DataFrame:
    """Count null, empty, numeric and other values per snapshot and string column.

    Values are pre-aggregated, so each distinct string is classified only once.
    """
    column_names = current.columns
    value_counts = (
        union_snapshots(current, base)
        .unpivot("side", [named(name) for name in column_names], "column_name", "text")
        .groupBy("side", "column_name", "text")
        .agg(F.count("*").alias("n"))
    )
    # Zero-count placeholder rows ensure that an empty snapshot still appears in the profile.
    placeholders = (
        current.sparkSession.range(1, numPartitions=1)
        .select(
            F.col("id").alias("n"), F.explode(F.lit(["current", "base"])).alias("side")
        )
        .withColumn("column_name", F.explode(F.lit(column_names)))
    )
    text, number = F.col("text"), F.col("number")
    conditions = {
        "n_null": text.isNull(),
        "n_empty": text == "",
        "n_numbers": number.isNotNull(),
        "n_other": (text != "") & number.isNull(),
    }
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("number", parse_whole_number(text))
        .groupBy("side", "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            *(
                F.sum(F.when(c, F.col("n")).otherwise(0)).alias(name)
                for name, c in conditions.items()
            ),
            F.count(text).alias("n_distinct"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
        )
    )


def estimate_key_overlap(current: DataFrame, base: DataFrame) -> DataFrame:
    """Return one row of exact row counts and estimated key counts in each, either and both snapshots."""
    partial_aggregates = (
        union_snapshots(current.select(KEY), base.select(KEY))
        .groupBy("side", merge_bucket())
        .agg(F.count("*").alias("n"), distinct_sketch(KEY).alias("sketch"))
    )

    def get_side_column(side: str, name: str) -> Column:
        return F.when(F.col("side") == side, F.col(name))

    totals = partial_aggregates.agg(
        F.coalesce(F.sum(get_side_column("current", "n")), F.lit(0)).alias("curr_rows"),
        F.coalesce(F.sum(get_side_column("base", "n")), F.lit(0)).alias("base_rows"),
        estimated_distinct(get_side_column("current", "sketch")).alias("n_curr"),
        estimated_distinct(get_side_column("base", "sketch")).alias("n_base"),
        estimated_distinct("sketch").alias("n_either"),
    )
    overlap = F.col("n_curr") + F.col("n_base") - F.col("n_either")
    return totals.withColumn(
        "n_both", F.greatest(F.least(overlap, "n_curr", "n_base"), F.lit(0))
    )
