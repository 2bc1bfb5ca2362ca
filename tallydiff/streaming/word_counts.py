"""Word counts over a stream of lines."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallydiff.functions.clock import wall_clock_to_instant, instant_to_wall_clock
from tallydiff.operators.counting import count_tokens, explode_words
from tallydiff.streaming.keyed_table import KeyedTable
from tallydiff.streaming.sinks import Sink

GRACE_PERIOD = timedelta(hours=2)


def start_running_counts(lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Start a query that maintains a running count per token. Late lines are never dropped."""

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        _open_running_counts(batch_df.sparkSession, sink.path).upsert(
            batch_df, batch_name
        )

    return sink.start_batches(count_tokens(lines), upsert_batch, reads_all=True)


def read_running_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``word`` and its count ``n`` over all lines processed so far."""
    return _open_running_counts(spark, path).read()


def start_hourly_counts(
    lines: DataFrame, sink: Sink, grace_period: timedelta = GRACE_PERIOD
) -> StreamingQuery:
    """Count words in hourly event-time windows. Lines must arrive in ``arrived_at`` order.

    A line is counted if it arrived within ``grace_period`` after it was written. This depends only
    on the line itself, so micro-batch boundaries cannot change the result. The watermark uses the
    same delay, so it evicts state for closed windows without dropping any on-time line.
    """
    on_time_df = (
        lines.where(_is_on_time(grace_period))
        .withColumn("written", wall_clock_to_instant(F.col("written_at")))
        .withWatermark("written", f"{grace_period.total_seconds()} seconds")
    )
    counts_df = (
        explode_words(on_time_df, "written")
        .groupBy(F.window("written", "1 hour"), "word")
        .agg(F.count("*").alias("n"))
        .select(
            instant_to_wall_clock(F.col("window.start")).alias("window_start"),
            "word",
            "n",
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        _open_hourly_counts(batch_df.sparkSession, sink.path).upsert(
            batch_df, batch_name
        )

    return sink.start_batches(counts_df, upsert_batch, reads_all=True)


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return ``window_start``, ``word`` and ``n``, including windows that are still open."""
    return _open_hourly_counts(spark, path).read()


def start_setting_aside(
    lines: DataFrame, sink: Sink, grace_period: timedelta = GRACE_PERIOD
) -> StreamingQuery:
    """Append the lines excluded by :func:`start_hourly_counts` to a dead-letter sink."""
    return sink.start_appending(lines.where(~_is_on_time(grace_period)))


def _is_on_time(grace_period: timedelta) -> Column:
    delay = F.col("arrived_at") - F.col("written_at")
    return delay.isNotNull() & delay.between(timedelta(0), grace_period)


def _open_running_counts(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, f"{path}/counts", ["word"])


def _open_hourly_counts(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, f"{path}/counts", ["window_start", "word"], "window_start")
