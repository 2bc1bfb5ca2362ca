"""Bucketed tables that can be combined with new rows by shuffling only the new rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydiff.plans.sizing import shuffle_partitions
from tallydiff.sources.tables import write_bucketed_table

_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"
# With probability e^-32 no candidate key hashes to a given bucket, which then just stays empty.
_TRIES_PER_BUCKET = 32


class Buckets:
    """Round-robin bucketing on the ``number`` column, with one bucket per shuffle partition.

    Spark assigns buckets by hash, so collisions would overload some buckets and leave others empty.
    To avoid this, each row gets a ``bucket`` column with a key that hashes to its intended bucket.
    """

    def __init__(self, spark: SparkSession, number: str):
        self._count = min(
            shuffle_partitions(spark), int(spark.conf.get(_MAX_BUCKETS_CONF))
        )
        candidates = spark.range(_TRIES_PER_BUCKET * self._count)
        key_rows = (
            candidates.groupBy(F.pmod(F.hash("id"), self._count))
            .agg(F.min("id"))
            .collect()
        )
        keys = F.expr(f"array({', '.join(f'{key}L' for _, key in sorted(key_rows))})")
        self._key = keys[F.pmod(number, len(key_rows))]

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` as a new bucketed table and return that table, including ``bucket``."""
        keyed = df.withColumn("bucket", self._key)
        return write_bucketed_table(keyed, path, "bucket", self._count)

    def bring_to(self, bucketed_df: DataFrame, df: DataFrame) -> DataFrame:
        """Co-partition and union both inputs, so grouping by ``bucket`` needs no further shuffle."""
        repartitioned = df.withColumn("bucket", self._key).repartition(
            self._count, "bucket"
        )
        return bucketed_df.unionByName(repartitioned)
