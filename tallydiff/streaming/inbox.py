"""Landing folders for file-based streams, and replay of stored tables into them."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydiff.plans.sizing import estimated_bytes, ensure_parallelism
from tallydiff.plans.workspace import scratch_path

_DELIVERY_BYTES = 256 << 30


@dataclass(frozen=True)
class Inbox:
    """A landing folder for Parquet files with a declared schema."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def deliver(self, rows: DataFrame) -> None:
        """Append rows, writing enough files for readers to use all cores."""
        ensure_parallelism(rows).write.mode("append").parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the folder as a stream. Each micro-batch includes all newly arrived files."""
        return self.spark.readStream.schema(self.schema).parquet(self.path)


def replay(table: DataFrame, arrival_col: str, deliveries: int = 3) -> Iterator[Inbox]:
    """Replay a table into a new inbox in ``arrival_col`` order, yielding after each batch.

    This backfills a streaming job with historical data. ``arrival_col`` must not contain nulls.
    The table is split into ``deliveries`` batches of similar size, or more if it is large.
    """
    spark = table.sparkSession
    inbox = Inbox(spark, scratch_path(spark, "inbox"), table.schema)
    deliveries = max(deliveries, math.ceil(estimated_bytes(table) / _DELIVERY_BYTES))
    fractions = [(i + 1) / deliveries for i in range(deliveries)]
    (cutoffs,) = table.agg(
        F.percentile_approx(arrival_col, fractions).cast("array<string>")
    ).first()
    pending = table
    for cutoff in (cutoffs or [])[:-1]:
        in_batch = F.col(arrival_col) <= F.lit(cutoff).cast(
            table.schema[arrival_col].dataType
        )
        inbox.deliver(pending.where(in_batch))
        pending = table.where(~in_batch)
        yield inbox
    inbox.deliver(pending)
    yield inbox
