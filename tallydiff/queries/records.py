"""Queries that parse JSON records, array payloads and long-form entries into tables."""

from pyspark.sql import DataFrame, SparkSession

from tallydiff.jobs.consolidate import consolidate_snapshot
from tallydiff.jobs.ingest import ingest_long_form, ingest_payloads, ingest_records
from tallydiff.operators.payloads import detect_column_drift, profile_payload_keys
from tallydiff.operators.records import (
    validate_records,
    get_rejected_records,
    unpack_record,
)
from tallydiff.plans.sizing import ensure_parallelism
from tallydiff.plans.workspace import scratch_path
from tallydiff.queries import sql_parts as sql
from tallydiff.sources.tables import read_table, write_table

_RECORD_MEMBERS = sql.json_members("metric_records", "record_id", "body")


def json_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest valid JSON records into a table of string columns and quarantine invalid ones."""
    records_df = ensure_parallelism(
        read_table(spark, tables_dir, "metric_records")
    ).drop("received_at")
    return ingest_records(records_df, scratch_path(spark, "records"))


JSON_TO_ROWS_SQL = f"SELECT * EXCLUDE (received_at) FROM {sql.VALID_RECORDS}"


def json_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected JSON records to a quarantine table with the reason and the invalid field."""
    rejected_df = get_rejected_records(
        ensure_parallelism(read_table(spark, tables_dir, "metric_records"))
    )
    quarantine_df = rejected_df.select(
        "record_id", "reason", "field_name", "body"
    ).distinct()
    return write_table(quarantine_df, scratch_path(spark, "quarantine"))


JSON_REJECTS_SQL = rf"""
WITH wanted AS (
    SELECT DISTINCT record_id, body, unnest({sql.SNAPSHOT_FIELDS}) AS key, unnest(range(5)) AS turn
    FROM metric_records
),
faults AS (
    SELECT record_id, body, key,
           CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
                WHEN NOT json_valid(body) THEN 'malformed'
                WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
                WHEN type IS NULL THEN 'missing_field'
                WHEN type = 'NULL' THEN 'null_field' ELSE 'not_string' END AS reason
    FROM wanted LEFT JOIN {_RECORD_MEMBERS} USING (record_id, key)
    WHERE string IS NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY turn) = 1
)
SELECT record_id, reason,
       CASE WHEN reason NOT IN ('empty', 'malformed', 'not_object') THEN key END AS field_name, body
FROM faults
"""


def struct_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten every record's five fields into columns, with null for missing or invalid values."""
    validated_df = validate_records(
        ensure_parallelism(read_table(spark, tables_dir, "metric_records"))
    )
    return unpack_record(validated_df.select("record_id", "record"))


STRUCT_TO_COLUMNS_SQL = f"""
SELECT record_id, app_id, order_num, dau, deal_user_cnt, dt
FROM metric_records LEFT JOIN (
    SELECT record_id, {sql.pivot_snapshot_fields("key", "string")}
    FROM {_RECORD_MEMBERS} GROUP BY record_id
) USING (record_id)
"""


def pairs_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot long-form entries, write them as a wide table and quarantine invalid ones."""
    entries_df = ensure_parallelism(read_table(spark, tables_dir, "metric_pairs"))
    return ingest_long_form(entries_df, scratch_path(spark, "wide-records"))


_PAIRS = sql.json_elements("entries", "entry_id", "pairs")
PAIRS_TO_COLUMNS_SQL = f"""
WITH entries AS (SELECT DISTINCT entry_id, pairs FROM metric_pairs),
named AS (
    SELECT entry_id, max(string) FILTER (key = 'column') AS name,
           max(string) FILTER (key = 'value') AS text
    FROM {sql.json_members(_PAIRS, "entry_id, pos", "element")} GROUP BY entry_id, pos
)
SELECT entry_id, {sql.pivot_snapshot_fields("name", "text")}
FROM entries LEFT JOIN named USING (entry_id)
GROUP BY entry_id, pairs
HAVING count(DISTINCT name) = json_array_length({sql.json_of_type("pairs", "ARRAY")})
"""


def snapshot_consolidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the latest current record per app across wide and long-form inputs and flag conflicts."""
    records_df = ensure_parallelism(
        read_table(spark, tables_dir, "metric_records")
    ).where("side = 'current'")
    entries_df = ensure_parallelism(read_table(spark, tables_dir, "metric_pairs"))
    return consolidate_snapshot(
        records_df, entries_df, scratch_path(spark, "consolidated")
    )


SNAPSHOT_CONSOLIDATE_SQL = f"""
WITH messages AS (
    SELECT 'wide' AS form, record_id AS source_id, * EXCLUDE (record_id, side)
    FROM {sql.VALID_RECORDS} WHERE side = 'current'
    UNION
    SELECT 'long', w.*, received_at FROM ({PAIRS_TO_COLUMNS_SQL}) w
    JOIN metric_pairs USING (entry_id)
    WHERE app_id || order_num || dau || deal_user_cnt || dt IS NOT NULL
)
SELECT app_id, order_num, dau, deal_user_cnt, dt, form, source_id, count(*) OVER app AS n_records,
       count(DISTINCT [order_num, dau, deal_user_cnt, dt]) OVER app > 1 AS disputed
FROM messages WINDOW app AS (PARTITION BY app_id)
QUALIFY row_number() OVER (app ORDER BY received_at DESC, form DESC, source_id DESC) = 1
"""


def json_array_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode array payloads into one row per element and also write them as JSON Lines."""
    return ingest_payloads(
        _read_payloads(spark, tables_dir), scratch_path(spark, "payload-elements")
    )


def infer_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each payload's keys, flagging those in the schema inferred from its first record."""
    return profile_payload_keys(_read_payloads(spark, tables_dir))


INFER_COLUMNS_SQL = f"""
SELECT payload_id, key AS column_name, count(*) AS n_records, count(string) AS n_strings,
       bool_or(pos = 0) AS in_first
FROM {sql.PAYLOAD_MEMBERS} GROUP BY payload_id, key
"""


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect columns added or dropped between consecutive payloads of a feed."""
    return detect_column_drift(_read_payloads(spark, tables_dir))


SCHEMA_DRIFT_SQL = f"""
WITH linked AS (
    SELECT payload_id, feed, names, lag(payload_id) OVER earlier AS base_payload_id,
           lag(names) OVER earlier AS base_names
    FROM snapshot_payloads JOIN (
        SELECT payload_id, list(key) AS names FROM {sql.PAYLOAD_MEMBERS} WHERE pos = 0 GROUP BY ALL
        UNION ALL
        SELECT payload_id, [] FROM {sql.PAYLOAD_ELEMENTS} WHERE pos = 0 AND element = '{{}}'
    ) USING (payload_id)
    WHERE feed IS NOT NULL
    WINDOW earlier AS (PARTITION BY feed ORDER BY received_at, payload_id)
)
SELECT payload_id, column_name, feed, base_payload_id,
       CASE WHEN column_name IN names THEN 'added' ELSE 'dropped' END AS drift
FROM (SELECT *, unnest(list_concat(names, base_names)) AS column_name FROM linked)
WHERE (column_name IN names) <> (column_name IN base_names)
"""


def _read_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, tables_dir, "snapshot_payloads"))
