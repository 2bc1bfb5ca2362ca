"""Time series queries over app metrics from daily reports and raw events."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydiff.functions.metrics import KEY, METRICS
from tallydiff.jobs.history import add_to_history, read_history
from tallydiff.jobs.ingest import publish_snapshots
from tallydiff.jobs.upserts import read_daily_metrics, upsert_daily_metrics
from tallydiff.models.anomalies import score_daily_anomalies
from tallydiff.models.forecast import forecast_orders
from tallydiff.models.segments import segment_apps
from tallydiff.operators import custom, events, reports
from tallydiff.plans.sizing import ensure_parallelism
from tallydiff.plans.workspace import scratch_path
from tallydiff.queries.sql_parts import (
    DAILY_METRICS,
    UNPIVOTED_METRICS,
    TYPED_REPORTS,
    json_members,
)
from tallydiff.sources.tables import REPORT_YEAR, read_table


def flat_map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot each report to long form by flat-mapping a Python function over the rows."""
    return custom.flat_map_rows(
        ensure_parallelism(read_table(spark, tables_dir, "app_reports")).drop(
            "received_at"
        ),
        _unpivot_report,
        "report_id bigint, app_id string, dt string, column_name string, column_value string",
        parameters={"columns": METRICS},
    )


def _unpivot_report(report: dict, columns: Sequence[str]) -> Iterator[dict]:
    if report[KEY] is None:
        return
    for column in columns:
        if report[column] is not None:
            yield {**report, "column_name": column, "column_value": report[column]}


FLAT_MAP_ROWS_SQL = """
SELECT report_id, app_id, dt, column_name, column_value
FROM app_reports UNPIVOT (column_value FOR column_name IN (order_num, dau, deal_user_cnt))
WHERE app_id IS NOT NULL
"""


def daily_metrics_upsert(
    spark: SparkSession, tables_dir: str, second_batch_start: date = date(2024, 3, 1)
) -> DataFrame:
    """Upsert two batches of late and corrected reports and return the daily metrics table."""
    reports_df = read_table(spark, tables_dir, "app_reports")
    is_second_batch = F.col("received_at") >= second_batch_start
    table_path = scratch_path(spark, "daily-metrics")
    upsert_daily_metrics(
        reports_df.where(~is_second_batch), table_path, "first", REPORT_YEAR
    )
    upsert_daily_metrics(
        reports_df.where(is_second_batch), table_path, "second", REPORT_YEAR
    )
    return read_daily_metrics(spark, table_path)


DAILY_METRICS_UPSERT_SQL = f"SELECT * FROM {DAILY_METRICS}"


def report_history(
    spark: SparkSession, tables_dir: str, second_batch_start: date = date(2024, 3, 1)
) -> DataFrame:
    """Load reports in two batches and return the SCD Type 2 history of each app's daily metrics."""
    reports_df = read_table(spark, tables_dir, "app_reports")
    is_second_batch = F.col("received_at") >= second_batch_start
    table_path = scratch_path(spark, "report-history")
    add_to_history(reports_df.where(~is_second_batch), table_path, "first", REPORT_YEAR)
    add_to_history(reports_df.where(is_second_batch), table_path, "second", REPORT_YEAR)
    return read_history(spark, table_path)


REPORT_HISTORY_SQL = f"""
WITH moments AS (
    SELECT t.app_id, report_date, t.received_at, report_id, r.order_num, r.dau, r.deal_user_cnt,
           [r.order_num, r.dau, r.deal_user_cnt] AS figures
    FROM {TYPED_REPORTS} t JOIN app_reports r USING (report_id)
    WINDOW moment AS (PARTITION BY t.app_id, report_date, t.received_at ORDER BY report_id DESC)
    QUALIFY row_number() OVER moment = 1
),
openings AS (
    SELECT * FROM moments WINDOW arrivals AS (PARTITION BY app_id, report_date ORDER BY received_at)
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER arrivals
)
SELECT app_id, report_date, row_number() OVER versions AS version, report_id, order_num, dau,
       deal_user_cnt, received_at AS valid_from, lead(received_at) OVER versions AS valid_to
FROM openings WINDOW versions AS (PARTITION BY app_id, report_date ORDER BY received_at)
"""


def report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find metrics corrected by later reports, to identify earlier comparisons that were wrong."""
    reports_df = ensure_parallelism(read_table(spark, tables_dir, "app_reports"))
    return reports.find_metric_corrections(
        reports.parse_reports(reports_df, REPORT_YEAR)
    )


REPORT_CORRECTIONS_SQL = f"""
WITH earliest AS (
    SELECT * FROM {TYPED_REPORTS}
    QUALIFY row_number() OVER (PARTITION BY app_id, report_date ORDER BY received_at, report_id) = 1
)
SELECT * FROM (
    SELECT app_id, report_date, date_sub('second', b.received_at, c.received_at) AS seconds_later,
           {UNPIVOTED_METRICS}
    FROM {DAILY_METRICS} c JOIN earliest b USING (app_id, report_date)
) WHERE curr_value IS DISTINCT FROM base_value
"""


def period_compare(
    spark: SparkSession, tables_dir: str, lags: Sequence[int] = (1, 7)
) -> DataFrame:
    """Compare each app's daily metrics with earlier days, by default one and seven days back."""
    return reports.compare_with_earlier_days(
        _read_daily_metrics(spark, tables_dir), lags
    )


PERIOD_COMPARE_SQL = f"""
WITH daily AS {DAILY_METRICS}
SELECT app_id, c.report_date, CAST(c.report_date - b.report_date AS INTEGER) AS lag_days,
       c.order_num, c.dau, c.deal_user_cnt,
       b.order_num AS base_order_num, b.dau AS base_dau, b.deal_user_cnt AS base_deal_user_cnt
FROM daily c JOIN daily b USING (app_id) WHERE lag_days IN (1, 7)
"""


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each app's date ranges with no reports, which a daily comparison silently drops."""
    reports_df = read_table(spark, tables_dir, "app_reports")
    return reports.find_date_gaps(reports.parse_reports(reports_df, REPORT_YEAR))


REPORTING_GAPS_SQL = f"""
WITH daily AS {DAILY_METRICS},
expected AS (
    SELECT app_id, last_day,
           first_day + CAST(unnest(range((SELECT max(report_date) FROM daily) - first_day + 1))
                            AS INTEGER) AS report_date
    FROM (
        SELECT app_id, min(report_date) AS first_day, max(report_date) AS last_day
        FROM daily GROUP BY app_id
    )
),
missing AS (
    SELECT *, report_date - CAST(row_number() OVER by_day AS INTEGER) AS run
    FROM expected ANTI JOIN daily USING (app_id, report_date)
    WINDOW by_day AS (PARTITION BY app_id ORDER BY report_date)
)
SELECT app_id, min(report_date) AS first_missing, max(report_date) AS last_missing,
       CAST(count(*) AS INTEGER) AS n_days, bool_or(last_day > report_date) AS resumed
FROM missing GROUP BY app_id, run
"""


def rolling_baseline_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find days when an app's metric is at least double or at most half its prior 7-day mean."""
    return reports.detect_baseline_anomalies(_read_daily_metrics(spark, tables_dir))


ROLLING_BASELINE_ALERTS_SQL = f"""
WITH numbers AS (
    SELECT * FROM {DAILY_METRICS} UNPIVOT (number FOR metric IN (order_num, dau, deal_user_cnt))
)
SELECT app_id, c.report_date, metric, c.number AS curr_value, avg(b.number) AS base_mean,
       CAST(count(*) AS INTEGER) AS n_days,
       CASE WHEN c.number > base_mean THEN 'up' ELSE 'down' END AS direction
FROM numbers c JOIN numbers b USING (app_id, metric)
WHERE c.report_date - b.report_date BETWEEN 1 AND 7
GROUP BY app_id, c.report_date, metric, c.number
HAVING n_days >= 4 AND sum(b.number) >= 10 * n_days
   AND (c.number * n_days >= 2 * sum(b.number) OR 2 * c.number * n_days <= sum(b.number))
"""


def daily_metric_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate daily totals across all apps, with buyer conversion rate and orders per buyer."""
    return reports.aggregate_daily_totals(_read_daily_metrics(spark, tables_dir))


DAILY_METRIC_TOTALS_SQL = f"""
SELECT *, deal_user_cnt / nullif(dau, 0) AS buyer_share,
       order_num / nullif(deal_user_cnt, 0) AS orders_per_buyer
FROM (
    SELECT report_date, count(*) AS n_apps, count(*) FILTER (complete) AS n_complete,
           CAST(sum(if(complete, order_num, 0)) AS BIGINT) AS order_num,
           CAST(sum(if(complete, dau, 0)) AS BIGINT) AS dau,
           CAST(sum(if(complete, deal_user_cnt, 0)) AS BIGINT) AS deal_user_cnt
    FROM (SELECT *, order_num + dau + deal_user_cnt IS NOT NULL AS complete FROM {DAILY_METRICS})
    GROUP BY report_date
)
"""


def snapshot_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build daily app snapshots from raw events and write them as JSON records for comparison."""
    snapshots_df = events.build_daily_snapshots(
        ensure_parallelism(read_table(spark, tables_dir, "events"))
    )
    return publish_snapshots(snapshots_df, scratch_path(spark, "snapshots"))


_APP_EVENTS = f"""(
SELECT events.*, printf('%03d', CAST(k.value AS BIGINT)) AS app_id, CAST(ts AS DATE) AS report_date
FROM events JOIN {json_members("(SELECT DISTINCT props FROM events)", "props", "props")} k USING (props)
WHERE ts IS NOT NULL AND k.key = 'k' AND k.type = 'UBIGINT' AND length(k.value) <= 9
)"""
SNAPSHOT_FROM_EVENTS_SQL = f"""
SELECT app_id, report_date,
       CAST(count(DISTINCT event_id) FILTER (event_type = 'purchase') AS VARCHAR) AS order_num,
       CAST(count(DISTINCT user_id) AS VARCHAR) AS dau,
       CAST(count(DISTINCT user_id) FILTER (event_type = 'purchase') AS VARCHAR) AS deal_user_cnt,
       strftime(report_date, '%m%d') AS dt
FROM {_APP_EVENTS} GROUP BY app_id, report_date
"""


def active_user_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each app's change in DAU into new, retained, reactivated and churned users."""
    return events.compute_user_retention(
        ensure_parallelism(read_table(spark, tables_dir, "events"))
    )


ACTIVE_USER_FLOWS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT app_id, user_id, report_date,
           min(report_date) OVER (PARTITION BY app_id, user_id) AS first_day
    FROM {_APP_EVENTS} WHERE user_id IS NOT NULL
),
yesterday AS (SELECT app_id, user_id, report_date + 1 AS report_date, true AS was_there FROM visits)
SELECT *, dau - n_new - n_stayed AS n_back, base_dau - n_stayed AS n_left
FROM (
    SELECT app_id, report_date, count(first_day) AS dau, count(was_there) AS base_dau,
           count(*) FILTER (first_day = report_date) AS n_new,
           count(first_day) FILTER (was_there) AS n_stayed
    FROM visits FULL JOIN yesterday USING (app_id, user_id, report_date)
    GROUP BY app_id, report_date
) WHERE report_date <= (SELECT max(report_date) FROM visits)
"""


def approx_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day active users per app; daily counts are not additive."""
    return events.estimate_active_users(
        ensure_parallelism(read_table(spark, tables_dir, "events"))
    )


def order_forecast(
    spark: SparkSession, tables_dir: str, start_date: date = date(2024, 3, 11)
) -> DataFrame:
    """Forecast each app's daily orders to provide a better baseline than the previous day."""
    return forecast_orders(_read_daily_metrics(spark, tables_dir), start_date)


def metric_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each reported day for anomalies, given the app's trend and weekly seasonality."""
    return score_daily_anomalies(_read_daily_metrics(spark, tables_dir))


def app_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment apps by audience and sales for peer comparison."""
    return segment_apps(read_table(spark, tables_dir, "curr_snapshot"))


def _read_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.build_daily_metrics(
        ensure_parallelism(read_table(spark, tables_dir, "app_reports")), REPORT_YEAR
    )
