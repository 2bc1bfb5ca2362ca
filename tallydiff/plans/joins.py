"""Skew-aware equi-joins that salt hot keys to spread them across tasks."""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tallydiff.functions.columns import named
from tallydiff.plans.sizing import fits_broadcast, shuffle_partitions
from tallydiff.plans.sketches import frequent_values

HotKeys = Mapping[int, int]
"""Maps the hash of each hot key to its number of salt buckets."""

# Detecting rarer keys would need a larger sketch; adaptive execution still splits their partitions.
_SMALLEST_HOT_SHARE = 1 / 4096
_KEEPS_ROWS_APART = ("Project", "Filter", "Repartition", "SubqueryAlias")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Compute ``left.join(right, on, how)`` with hot keys salted, for ``inner`` or ``left`` joins.

    If one side is small enough to broadcast, no shuffle is needed and a plain join is used.
    Otherwise, hot keys are detected in one pass over the join keys. Each hot key's rows are split
    into salt buckets and the matching rows on the other side are replicated to every bucket; all
    other rows are shuffled once. Inner joins are salted in both directions. Materialize an input
    first if it is expensive to compute twice, and pass its :func:`find_hot_keys` result if it is
    joined repeatedly.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Unsupported join type: {how}")
    if fits_broadcast(right) or (how == "inner" and fits_broadcast(left)):
        return left.join(right, list(on), how)

    right = _drop_null_keys(right, on)
    left = _drop_null_keys(left, on) if how == "inner" else left
    if hot_left is None:
        hot_left = find_hot_keys(left, on)
    if how == "left":
        hot_right = {}
    elif hot_right is None:
        hot_right = find_hot_keys(right, on)
    left, right, salt_cols = salt_join_inputs(left, right, on, hot_left, hot_right)
    return left.join(right, [*on, *salt_cols], how).drop(*salt_cols)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys with enough rows to fill half of an average shuffle partition.

    The frequency threshold bounds the number of hot keys regardless of data size.
    """
    min_share = max(0.5 / shuffle_partitions(df.sparkSession), _SMALLEST_HOT_SHARE)
    heavy_hitters = frequent_values(df, _key_hash(keys), min_share).collect()
    return {
        key: math.ceil(2 * n / (min_share * total)) for key, n, total in heavy_hitters
    }


def salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    hot_left: HotKeys,
    hot_right: HotKeys,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both salted inputs and the names of the salt columns to add to the join keys.

    Every pair of rows with equal keys matches on exactly one combination of salts.
    """
    salt_cols = []
    if hot_right:
        right = right.withColumn("_right_piece", _row_hash(right))
    if hot_left:
        left = left.withColumn("_left_piece", _row_hash(left))
        left, right = _salt_and_replicate(left, right, on, hot_left, "_left_piece")
        salt_cols.append("_left_piece")
    if hot_right:
        right, left = _salt_and_replicate(right, left, on, hot_right, "_right_piece")
        salt_cols.append("_right_piece")
    return left, right, salt_cols


def with_salt_bucket(
    df: DataFrame, keys: Sequence[str], hot: HotKeys, name: str, row_hash: Column
) -> DataFrame:
    """Add a salt bucket column, derived from ``row_hash`` for hot keys and 0 for all other keys."""
    num_buckets = F.col("_pieces")
    bucket = F.when(num_buckets.isNull(), 0).otherwise(F.pmod(row_hash, num_buckets))
    return (
        _with_salt(df, keys, hot, name, bucket)
        if hot
        else df.withColumn(name, F.lit(0))
    )


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt ``skewed_df`` by the row hash in ``salt_col`` and replicate ``other_df`` per bucket."""
    all_buckets = F.explode(
        F.sequence(F.lit(0), F.coalesce(F.col("_pieces") - 1, F.lit(0)))
    )
    salted = with_salt_bucket(skewed_df, keys, hot, salt_col, F.col(salt_col))
    return salted, _with_salt(other_df, keys, hot, salt_col, all_buckets)


def _with_salt(
    df: DataFrame, keys: Sequence[str], hot: HotKeys, salt_col: str, value: Column
) -> DataFrame:
    """Set ``salt_col`` to ``value``, which may reference ``_pieces`` (null except for hot keys)."""
    table = pa.table({"_key_hash": list(hot), "_pieces": list(hot.values())})
    lookup = F.broadcast(df.sparkSession.createDataFrame(table))
    joined = df.withColumn("_key_hash", _key_hash(keys)).join(
        lookup, "_key_hash", "left"
    )
    return joined.withColumn(salt_col, value).drop("_key_hash", "_pieces")


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(named, keys))


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash that is stable across task retries, unlike a random number or row counter.

    Rows from a Parquet scan are hashed by file path and row index. This separates exact duplicates,
    reads no data columns, and preserves filter and projection pushdown. Other rows are hashed by
    their values and partition id.
    """
    if position_cols := _file_position_columns(df):
        return F.xxhash64(*position_cols)
    hashable_cols = [
        named(field.name) for field in df.schema if _is_hashable(field.dataType)
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def _file_position_columns(df: DataFrame) -> list[Column]:
    """Return file path and row index columns if each row is a distinct Parquet row, else ``[]``."""
    plan = df._jdf.queryExecution().analyzed()
    metadata_attrs = plan.metadataOutput()
    while plan.nodeName() in _KEEPS_ROWS_APART:
        plan = plan.child()
    is_scan = plan.nodeName() == "LogicalRelation" and metadata_attrs.size() == 1
    if not is_scan or "row_index" not in metadata_attrs.head().dataType().sql():
        return []
    metadata = df.metadataColumn("_metadata")
    return [metadata["file_path"], metadata["row_index"]]


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    for key in keys:
        df = df.where(named(key).isNotNull())
    return df
