"""Transformations that reshape DataFrames without changing their values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.columns import named, require_distinct_names


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union all tables by column name, keeping the column order of the first."""
    return reduce(DataFrame.unionByName, tables)


def union_snapshots(current: DataFrame, base: DataFrame) -> DataFrame:
    """Union two snapshots, adding a ``side`` column set to ``current`` or ``base``.

    Aggregating the result by key compares the snapshots with one shuffle and no join.
    """
    return union_tables(
        current.withColumn("side", F.lit("current")),
        base.withColumn("side", F.lit("base")),
    )


def select_column_at(df: DataFrame, position: int) -> DataFrame:
    """Select the column at a zero-based position."""
    if not 0 <= position < len(df.columns):
        raise IndexError(f"No column at position {position} of {len(df.columns)}")
    return df.select(named(df.columns[position]))


def flatten_list(df: DataFrame, array_col: str, item_col: str) -> DataFrame:
    """Explode an array column into ``item_col``, dropping rows with an empty or null array."""
    other_cols = [named(name) for name in df.columns if name != array_col]
    # A plain explode makes Catalyst infer a filter that evaluates a computed array two more times.
    exploded = df.select(
        *other_cols, F.posexplode_outer(named(array_col)).alias("_pos", item_col)
    )
    return exploded.where(F.isnotnull("_pos")).drop("_pos")


def flatten_structs(df: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    """Expand each struct column in ``prefixes`` into top-level columns with the given prefix."""
    flat_cols = []
    for column in df.schema:
        if column.name in prefixes:
            prefix, struct = prefixes[column.name], named(column.name)
            flat_cols += [
                (prefix + field, struct[field]) for field in column.dataType.names
            ]
        else:
            flat_cols.append((column.name, named(column.name)))
    require_distinct_names(name for name, _ in flat_cols)
    return df.select(*(expr.alias(name) for name, expr in flat_cols))
