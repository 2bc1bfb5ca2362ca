"""A writer that quarantines rows that failed validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.columns import require_distinct_names


def write_with_quarantine(validated: DataFrame, path: str) -> DataFrame:
    """Write all rows in one pass and read back the accepted ones.

    Rows with a null ``reason`` go to ``<path>/outcome=accepted`` and the others to
    ``<path>/outcome=quarantined``. Fails if the path already exists.
    """
    require_distinct_names([*validated.columns, "outcome"])
    outcome = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    rows = validated.withColumn("outcome", outcome)
    rows.write.partitionBy("outcome").parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.where(F.col("outcome") == "accepted").drop("outcome", "reason")
