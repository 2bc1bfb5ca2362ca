"""Key-based deduplication for operators that identify rows by an id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.columns import named


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each non-null ``key``."""
    payload = F.struct(*(named(name) for name in df.columns if name != key))
    max_row = F.max_by(payload, F.struct(order_by)).alias("chosen")
    deduplicated = (
        df.where(F.isnotnull(key)).groupBy(key).agg(max_row).select(key, "chosen.*")
    )
    return deduplicated.select(*map(named, df.columns))
