"""Schemas and readers for the standard input tables, and Parquet table writers."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallydiff.session import session_settings

# The implied year for MMdd dates in the standard tables.
REPORT_YEAR = 2024

SCHEMAS = {
    "text_lines": (
        "text_id bigint, line_no bigint, line string, corpus string, "
        "written_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "text_files": "file_id bigint, file_path string, file_bytes binary, modified_at timestamp_ntz",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "curr_snapshot": "app_id string, order_num string, dau string, deal_user_cnt string, dt string",
    "base_snapshot": "app_id string, dau string, order_num string, deal_user_cnt string, dt string",
    "metric_records": "record_id bigint, side string, body string, received_at timestamp_ntz",
    "metric_pairs": "entry_id bigint, pairs string, received_at timestamp_ntz",
    "snapshot_payloads": (
        "payload_id bigint, feed string, payload string, received_at timestamp_ntz"
    ),
    "compare_requests": (
        "request_id bigint, curr_payload_id bigint, base_payload_id bigint, "
        "formula string, where_text string, submitted_at timestamp_ntz"
    ),
    "app_reports": (
        "report_id bigint, app_id string, order_num string, dau string, deal_user_cnt string, "
        "dt string, received_at timestamp_ntz"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load ``<tables_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_snapshots(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the decoded current and base snapshots."""
    return (
        read_table(spark, tables_dir, "curr_snapshot"),
        read_table(spark, tables_dir, "base_snapshot"),
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_bucketed_table(
    rows: DataFrame, path: str, key: str, num_buckets: int
) -> DataFrame:
    """Write a Parquet table to a new path, bucketed by ``key``, and read it back.

    Spark gets bucketing metadata only from its catalog, so the table is registered there
    temporarily and dropped once the DataFrame is resolved.
    """
    spark = rows.sparkSession
    name = f"tallydiff_{uuid4().hex}"
    try:
        # Avoid a sort in tasks whose rows all belong to one bucket.
        with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
            rows.write.bucketBy(num_buckets, key).saveAsTable(
                name, format="parquet", path=path
            )
        # A union loses the bucketing if the columns remain qualified by the table name.
        return spark.table(name).toDF(*rows.columns)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
