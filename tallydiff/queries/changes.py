"""Snapshot change detection queries and pre-comparison data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallydiff.jobs.upserts import read_baseline, upsert_baseline
from tallydiff.operators import changes, preflight
from tallydiff.operators.change_percentiles import change_percentiles
from tallydiff.plans.workspace import scratch_path
from tallydiff.queries.sql_parts import SNAPSHOT_FIELDS, parse_integer
from tallydiff.sources.tables import read_snapshots

_BOTH_SIDES = """(
    SELECT *, 'current' AS side FROM curr_snapshot
    UNION ALL BY NAME SELECT *, 'base' AS side FROM base_snapshot
)"""
_CELLS = f"""(
    SELECT *, {parse_integer("text")} AS number FROM (
        SELECT side, app_id, unnest({SNAPSHOT_FIELDS}) AS name,
               unnest([app_id, order_num, dau, deal_user_cnt, dt]) AS text
        FROM {_BOTH_SIDES}
    )
)"""
_FIGURES = f"""(
    SELECT app_id, name AS metric, max(number) FILTER (side = 'current') AS curr_value,
           max(number) FILTER (side = 'base') AS base_value, count(DISTINCT side) AS sides
    FROM {_CELLS} WHERE app_id IS NOT NULL AND name NOT IN ('app_id', 'dt') GROUP BY app_id, name
)"""


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each app as added, removed, changed or unchanged."""
    return changes.classify_apps(*read_snapshots(spark, tables_dir))


SNAPSHOT_DIFF_SQL = f"""
SELECT app_id, CASE WHEN before IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
                    WHEN now IS DISTINCT FROM before THEN 'changed' ELSE 'unchanged' END AS status
FROM (
    SELECT app_id, list_sort(list(DISTINCT triple) FILTER (side = 'current')) AS now,
           list_sort(list(DISTINCT triple) FILTER (side = 'base')) AS before
    FROM (SELECT *, [order_num, dau, deal_user_cnt] AS triple FROM {_BOTH_SIDES})
    WHERE app_id IS NOT NULL GROUP BY app_id
)
"""


def snapshot_metric_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each metric's absolute and relative change for apps present in both snapshots."""
    return changes.metric_deltas(*read_snapshots(spark, tables_dir))


SNAPSHOT_METRIC_DELTAS_SQL = f"""
SELECT * EXCLUDE (sides), curr_value - base_value AS delta,
       delta / nullif(base_value, 0) AS rel_change
FROM {_FIGURES} WHERE sides = 2
"""


def snapshot_top_movers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` apps by increase and by decrease for each metric."""
    return changes.top_movers(*read_snapshots(spark, tables_dir), k)


SNAPSHOT_TOP_MOVERS_SQL = f"""
SELECT metric, CASE WHEN delta > 0 THEN 'up' ELSE 'down' END AS direction,
       CAST(row_number() OVER ranked AS INTEGER) AS place, app_id, curr_value, base_value, delta
FROM ({SNAPSHOT_METRIC_DELTAS_SQL}) WHERE delta <> 0
WINDOW ranked AS (PARTITION BY metric, delta > 0 ORDER BY abs(delta) DESC, app_id)
QUALIFY place <= 20
"""


def snapshot_totals_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each metric's total change by added, removed, growing and shrinking apps."""
    return changes.totals_bridge(*read_snapshots(spark, tables_dir))


SNAPSHOT_TOTALS_BRIDGE_SQL = f"""
SELECT metric,
       CASE WHEN base_value IS NULL THEN 'added' WHEN curr_value IS NULL THEN 'removed'
            WHEN curr_value > base_value THEN 'grew' WHEN curr_value < base_value THEN 'shrank'
            ELSE 'same' END AS cause,
       count(*) AS n_apps, CAST(coalesce(sum(curr_value), 0) AS BIGINT) AS curr_total,
       CAST(coalesce(sum(base_value), 0) AS BIGINT) AS base_total, curr_total - base_total AS delta
FROM {_FIGURES} WHERE coalesce(curr_value, base_value) IS NOT NULL GROUP BY metric, cause
"""


def approx_change_quantiles(
    spark: SparkSession,
    tables_dir: str,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of each metric's relative change, for setting alert thresholds."""
    return change_percentiles(*read_snapshots(spark, tables_dir), percentiles)


def snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the current snapshot into the stored baseline and return the result."""
    current_df, base_df = read_snapshots(spark, tables_dir)
    table_path = scratch_path(spark, "baseline")
    upsert_baseline(base_df, table_path, "base")
    upsert_baseline(current_df, table_path, "current")
    return read_baseline(spark, table_path)


SNAPSHOT_UPSERT_SQL = """
SELECT DISTINCT *,
       CASE WHEN app_id IN (SELECT app_id FROM base_snapshot) THEN 'updated' ELSE 'inserted' END
       AS action
FROM curr_snapshot WHERE app_id IS NOT NULL
UNION ALL BY NAME
SELECT DISTINCT *, 'kept' AS action
FROM base_snapshot ANTI JOIN curr_snapshot USING (app_id) WHERE app_id IS NOT NULL
"""


def join_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the join keys that are unmatched or would fan out, with their row counts."""
    return preflight.find_join_key_issues(*read_snapshots(spark, tables_dir))


JOIN_KEY_PROFILE_SQL = f"""
SELECT app_id, count(*) FILTER (side = 'current') AS n_curr,
       count(*) FILTER (side = 'base') AS n_base, n_curr * n_base AS n_pairs,
       CASE WHEN n_base = 0 THEN 'only_current' WHEN n_curr = 0 THEN 'only_base'
            WHEN n_curr > 1 AND n_base > 1 THEN 'many_to_many'
            WHEN n_curr > 1 THEN 'many_current' ELSE 'many_base' END AS issue
FROM {_BOTH_SIDES} WHERE app_id IS NOT NULL GROUP BY app_id HAVING n_pairs <> 1
"""


def near_miss_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find current app IDs that fail to join only because of leading zeros or space padding."""
    return preflight.find_near_miss_keys(*read_snapshots(spark, tables_dir))


NEAR_MISS_KEYS_SQL = """
SELECT DISTINCT c.app_id, b.app_id AS base_app_id, ltrim(trim(c.app_id, ' '), '0') AS plain_id
FROM (SELECT app_id FROM curr_snapshot EXCEPT SELECT app_id FROM base_snapshot) c
JOIN base_snapshot b ON ltrim(trim(c.app_id, ' '), '0') = ltrim(trim(b.app_id, ' '), '0')
WHERE plain_id <> ''
"""


def snapshot_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the columns of both snapshots to show which are safe to treat as numeric."""
    return preflight.profile_columns(*read_snapshots(spark, tables_dir))


SNAPSHOT_COLUMN_PROFILE_SQL = f"""
SELECT side, name AS column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
       count(*) FILTER (text = '') AS n_empty, count(number) AS n_numbers,
       n_rows - n_null - n_empty - n_numbers AS n_other, count(DISTINCT text) AS n_distinct,
       min(number) AS min_number, max(number) AS max_number
FROM {_CELLS} GROUP BY side, name
"""


def approx_key_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how many apps are in both snapshots, as a cheap pre-comparison check."""
    return preflight.estimate_key_overlap(*read_snapshots(spark, tables_dir))
