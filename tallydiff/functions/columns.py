"""Helpers for columns whose names come from the data or from a caller."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its quoted name, so dotted names such as ``sdk.version`` resolve."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ``ValueError`` on duplicate column names, ignoring case as Spark does."""
    duplicates = sorted(
        name for name, n in Counter(map(str.lower, names)).items() if n > 1
    )
    if duplicates:
        raise ValueError(f"Column names clash: {', '.join(duplicates)}")


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Catalyst inlines an ordinary projection into every downstream filter that references it. It
    cannot inline generator output, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, F.explode(F.array(value)))
