"""Queries that join and compare the current and base snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tallydiff.functions.metrics import BASE_PREFIX, KEY, METRICS
from tallydiff.jobs.compare import Comparison, compare_records_by_side
from tallydiff.operators import compare
from tallydiff.operators.expressions import apply_formula, apply_where
from tallydiff.operators.long_form import pivot_entries
from tallydiff.operators.reshape import select_column_at, flatten_structs, union_tables
from tallydiff.plans.sizing import ensure_parallelism
from tallydiff.plans.workspace import materialize, scratch_path
from tallydiff.queries.records import PAIRS_TO_COLUMNS_SQL
from tallydiff.queries.sql_parts import (
    UNPIVOTED_METRICS,
    COMPARISON_COLUMNS,
    VALID_RECORDS,
    parse_integer,
)
from tallydiff.sources.tables import read_snapshots, read_table


def snapshot_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate current and base JSON records, join them on app ID and write the comparison."""
    records_df = ensure_parallelism(read_table(spark, tables_dir, "metric_records"))
    return compare_records_by_side(records_df, scratch_path(spark, "comparison"))


SNAPSHOT_COMPARE_SQL = f"""
WITH valid AS {VALID_RECORDS}
SELECT {COMPARISON_COLUMNS} FROM valid c JOIN valid b ON c.app_id = b.app_id
WHERE c.side = 'current' AND b.side = 'base'
"""


def snapshot_exception_report(
    spark: SparkSession,
    tables_dir: str,
    formula_text: str = "gain=order_num-base_order_num",
    where_clause: str = "where dau>base_dau and dau>100 and gain<0",
) -> DataFrame:
    """Compare JSON records, apply a numeric formula and filter, and write the matching rows."""
    records_df = ensure_parallelism(read_table(spark, tables_dir, "metric_records"))
    config = Comparison(formula=formula_text, where=where_clause, numeric=True)
    return compare_records_by_side(
        records_df, scratch_path(spark, "exceptions"), config
    )


SNAPSHOT_EXCEPTION_REPORT_SQL = f"""
SELECT *, {parse_integer("order_num")} - {parse_integer("base_order_num")} AS gain FROM ({SNAPSHOT_COMPARE_SQL})
WHERE {parse_integer("dau")} > {parse_integer("base_dau")} AND {parse_integer("dau")} > 100 AND gain < 0
"""


def snapshot_table_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the parsed current and base snapshots on app ID."""
    return compare.compare_snapshots(*read_snapshots(spark, tables_dir))


SNAPSHOT_TABLE_COMPARE_SQL = f"""
SELECT {COMPARISON_COLUMNS} FROM curr_snapshot c JOIN base_snapshot b ON c.app_id = b.app_id
"""


def inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the app ID, current date and base date for each pair of joined rows."""
    joined_df = compare.join_as_structs(*read_snapshots(spark, tables_dir))
    return joined_df.select(
        "current.app_id", "current.dt", joined_df["base.dt"].alias("base_dt")
    )


INNER_JOIN_SQL = f"SELECT app_id, dt, base_dt FROM ({SNAPSHOT_TABLE_COMPARE_SQL})"


def prefix_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the joined current and base structs, preserving each side's column order."""
    joined_df = compare.join_as_structs(*read_snapshots(spark, tables_dir))
    return flatten_structs(joined_df, {"current": "", "base": BASE_PREFIX})


PREFIX_FLATTEN_SQL = f"""
SELECT app_id, order_num, dau, deal_user_cnt, dt,
       base_app_id, base_dau, base_order_num, base_deal_user_cnt, base_dt
FROM ({SNAPSHOT_TABLE_COMPARE_SQL})
"""


def flat_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the snapshots on app ID and order count without duplicating the join key columns."""
    return compare.flat_join(
        *read_snapshots(spark, tables_dir), keys=[KEY, "order_num"]
    )


FLAT_JOIN_SQL = f"""
SELECT * EXCLUDE (base_app_id, base_order_num) FROM ({SNAPSHOT_TABLE_COMPARE_SQL})
WHERE order_num = base_order_num
"""


def formula(
    spark: SparkSession, tables_dir: str, formula_text: str = "z=dau+base_dau"
) -> DataFrame:
    """Add a derived column, given as ``name=expression``, to the comparison."""
    return apply_formula(snapshot_table_compare(spark, tables_dir), formula_text)


FORMULA_SQL = f"""
SELECT *, {parse_integer("dau")} + {parse_integer("base_dau")} AS z FROM ({SNAPSHOT_TABLE_COMPARE_SQL})
"""


def where(
    spark: SparkSession,
    tables_dir: str,
    where_clause: str = "where order_num=base_order_num",
) -> DataFrame:
    """Filter the comparison with a clause of the form ``where condition``."""
    return apply_where(snapshot_table_compare(spark, tables_dir), where_clause)


WHERE_SQL = (
    f"SELECT * FROM ({SNAPSHOT_TABLE_COMPARE_SQL}) WHERE order_num = base_order_num"
)


def spot_check(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Return the comparison with one randomly sampled field per row formatted for auditing."""
    return compare.with_spot_check(snapshot_table_compare(spark, tables_dir), seed)


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union both snapshots by column name, keeping duplicates."""
    return union_tables(*read_snapshots(spark, tables_dir))


UNION_ALL_SQL = (
    "SELECT * FROM curr_snapshot UNION ALL BY NAME SELECT * FROM base_snapshot"
)


def select_position(
    spark: SparkSession, tables_dir: str, position: int = 1
) -> DataFrame:
    """Select one column of the unioned snapshots by its zero-based position."""
    return select_column_at(union_all(spark, tables_dir), position)


SELECT_POSITION_SQL = f"SELECT order_num FROM ({UNION_ALL_SQL})"


def pairs_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the metrics that differ between each long-form current record and its app's base rows."""
    pivoted_df = pivot_entries(
        ensure_parallelism(read_table(spark, tables_dir, "metric_pairs")),
        [KEY, *METRICS],
    )
    base_df = read_table(spark, tables_dir, "base_snapshot").drop("dt")
    joined_df = compare.flat_join(materialize(pivoted_df, "wide-records"), base_df, KEY)
    return compare.find_field_differences(joined_df, METRICS, keep=["entry_id", KEY])


PAIRS_COMPARE_SQL = f"""
SELECT * FROM (
    SELECT entry_id, app_id, {UNPIVOTED_METRICS}
    FROM ({PAIRS_TO_COLUMNS_SQL}) c JOIN base_snapshot b USING (app_id)
) WHERE curr_value IS DISTINCT FROM base_value
"""
