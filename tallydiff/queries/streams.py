"""Queries that backfill the streaming jobs from the stored tables.

Each table is replayed in arrival order. The job is started once per batch and resumes from its
checkpoint, as it would under a scheduler, and its final output is returned.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydiff.functions.metrics import FIELDS
from tallydiff.plans.sizing import choose_partition_count
from tallydiff.plans.workspace import scratch_path
from tallydiff.queries.sql_parts import (
    DAILY_METRICS,
    COMPARISON_COLUMNS,
    VALID_RECORDS,
    WORDS,
)
from tallydiff.queries.words import WORD_COUNT_SQL
from tallydiff.sources.tables import REPORT_YEAR, read_table
from tallydiff.streaming import records, reports, word_counts
from tallydiff.streaming.inbox import replay
from tallydiff.streaming.sinks import Sink


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute running token counts over the stream of lines."""
    lines_df = read_table(spark, tables_dir, "text_lines")
    sink = _create_sink(lines_df, "running-counts")
    for source in replay(lines_df, "arrived_at"):
        word_counts.start_running_counts(source.stream(), sink).awaitTermination()
    return word_counts.read_running_counts(spark, sink.path)


STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL


def stream_windowed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words in hourly event-time windows, routing late lines to a separate sink."""
    lines_df = read_table(spark, tables_dir, "text_lines")
    sink = _create_sink(lines_df, "hourly-counts")
    late_sink = _create_sink(lines_df, "late-lines")
    for source in replay(lines_df, "arrived_at"):
        counts_query = word_counts.start_hourly_counts(source.stream(), sink)
        word_counts.start_setting_aside(source.stream(), late_sink).awaitTermination()
        counts_query.awaitTermination()
    return word_counts.read_hourly_counts(spark, sink.path)


STREAM_WINDOWED_WORD_COUNT_SQL = f"""
SELECT date_trunc('hour', written_at) AS window_start, word, count(*) AS n
FROM {WORDS} WHERE arrived_at BETWEEN written_at AND written_at + INTERVAL 2 HOURS GROUP BY ALL
"""


def stream_json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the stream of JSON records into a table, deduplicating redelivered messages."""
    records_df = read_table(spark, tables_dir, "metric_records")
    sink = _create_sink(records_df, "ingested")
    for source in replay(records_df, "received_at"):
        records.start_ingest(source.stream(), sink).awaitTermination()
    accepted_df = records.open_output(spark, sink.path, "accepted").read()
    return accepted_df.select("record_id", "side", *FIELDS, "received_at")


STREAM_JSON_INGEST_SQL = f"SELECT DISTINCT * FROM {VALID_RECORDS}"


def stream_snapshot_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare incoming current records with the base snapshot using a stream-static join."""
    base_df = read_table(spark, tables_dir, "base_snapshot")
    records_df = read_table(spark, tables_dir, "metric_records")
    sink = _create_sink(records_df, "compared-with-base")
    for source in replay(records_df, "received_at"):
        current_df, _ = _split_by_side(source.stream())
        records.start_compare_with_base(current_df, base_df, sink).awaitTermination()
    return records.open_output(spark, sink.path, "compared").read().drop("received_at")


STREAM_SNAPSHOT_COMPARE_SQL = f"""
SELECT record_id, {COMPARISON_COLUMNS}
FROM ({STREAM_JSON_INGEST_SQL}) c JOIN base_snapshot b ON c.app_id = b.app_id
WHERE c.side = 'current'
"""


def stream_two_sided_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the current and base streams on app ID for records received at most an hour apart."""
    records_df = read_table(spark, tables_dir, "metric_records")
    sink = _create_sink(records_df, "two-sided")
    for source in replay(records_df, "received_at"):
        records.start_two_sided_compare(
            *_split_by_side(source.stream()), sink
        ).awaitTermination()
    return records.read_two_sided_pairs(spark, sink.path)


STREAM_TWO_SIDED_COMPARE_SQL = f"""
WITH valid AS ({STREAM_JSON_INGEST_SQL})
SELECT c.record_id, b.record_id AS base_record_id, {COMPARISON_COLUMNS}
FROM valid c JOIN valid b ON c.app_id = b.app_id
WHERE c.side = 'current' AND b.side = 'base'
  AND b.received_at BETWEEN c.received_at - INTERVAL 1 HOUR AND c.received_at + INTERVAL 1 HOUR
"""


def stream_latest_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each app's two latest reported days as reports and corrections stream in."""
    reports_df = read_table(spark, tables_dir, "app_reports")
    sink = _create_sink(reports_df, "latest-days")
    for source in replay(reports_df, "received_at"):
        reports.start_latest_compare(
            source.stream(), sink, REPORT_YEAR
        ).awaitTermination()
    return reports.read_latest_compare(spark, sink.path)


STREAM_LATEST_COMPARE_SQL = f"""
SELECT app_id, report_date, order_num, dau, deal_user_cnt, lag(report_date) OVER days AS base_date,
       lag(order_num) OVER days AS base_order_num, lag(dau) OVER days AS base_dau,
       lag(deal_user_cnt) OVER days AS base_deal_user_cnt
FROM {DAILY_METRICS} WINDOW days AS (PARTITION BY app_id ORDER BY report_date)
QUALIFY lead(report_date) OVER days IS NULL
"""


def _create_sink(table: DataFrame, label: str) -> Sink:
    return Sink(
        scratch_path(table.sparkSession, label),
        state_partitions=choose_partition_count(table),
    )


def _split_by_side(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.where(F.col("side") == "current"), rows.where(F.col("side") == "base")
