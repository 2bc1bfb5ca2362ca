"""App metrics derived from raw user events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydiff.functions.columns import with_column_evaluated_once
from tallydiff.functions.json_values import with_parsed_json
from tallydiff.functions.metrics import KEY, METRICS
from tallydiff.plans.sketches import distinct_sketch, estimated_distinct
from tallydiff.plans.workspace import materialize

_LARGEST_APP_NUMBER = 999_999_999
_APP_ID_DIGITS = 3


def extract_app_events(events: DataFrame) -> DataFrame:
    """Return events with a timestamp and a valid app id, adding ``app_id`` and ``report_date``.

    The app id is read from key ``k`` of the JSON object in ``props`` and must be an unsigned
    integer of 1 to 9 digits.
    """
    # The parser reads -0 as 0; rewrite it to -1 so it is rejected like any other signed number.
    props = F.regexp_replace("props", r"-0(?![0-9])", "-1")
    parsed = with_parsed_json(
        events.where(F.isnotnull("ts")), "_props", props, keys=["k"]
    )
    extracted = with_column_evaluated_once(
        parsed, "_k", F.try_variant_get("_props", "$.k", "variant")
    )
    app_number = F.when(
        F.schema_of_variant("_k") == "BIGINT", F.col("_k").try_cast("bigint")
    )
    digits = F.col("_app").cast("string")
    return (
        with_column_evaluated_once(extracted, "_app", app_number)
        .where(F.col("_app").between(0, _LARGEST_APP_NUMBER))
        .select(
            *events.columns,
            F.lpad(
                digits, F.greatest(F.length(digits), F.lit(_APP_ID_DIGITS)), "0"
            ).alias(KEY),
            F.col("ts").cast("date").alias("report_date"),
        )
    )


def build_daily_snapshots(events: DataFrame) -> DataFrame:
    """Build the five snapshot string fields per app and day, with exact order, user and buyer counts.

    Distinct counts group by event or user first, which spreads a skewed app across all tasks.
    """
    is_purchase = F.col("event_type") == "purchase"
    counts = (
        extract_app_events(events)
        .groupBy(KEY, "report_date")
        .agg(
            F.count_distinct(F.when(is_purchase, F.col("event_id"))).alias("order_num"),
            F.count_distinct("user_id").alias("dau"),
            F.count_distinct(F.when(is_purchase, F.col("user_id"))).alias(
                "deal_user_cnt"
            ),
        )
    )
    return counts.select(
        KEY,
        "report_date",
        *(F.col(metric).cast("string") for metric in METRICS),
        F.date_format("report_date", "MMdd").alias("dt"),
    )


def compute_user_retention(events: DataFrame) -> DataFrame:
    """Compute day-over-day user retention and churn for each app.

    ``dau`` and ``base_dau`` count active users on the day and the previous day. ``n_new`` counts
    first-time users, ``n_stayed`` users retained from the previous day, ``n_back`` reactivated
    users, and ``n_left`` users active on the previous day but not this one. A day with no active
    users is included if it has churn, up to the latest event date.

    Each window partition holds one user's active days in one app, so neither a high-volume app nor
    a high-volume user causes skew.
    """
    day = F.col("report_date")
    user_days = (
        extract_app_events(events.where(F.isnotnull("user_id")))
        .select(KEY, "user_id", day)
        .distinct()
    )
    days_since_active = F.datediff(
        day, F.lag(day).over(Window.partitionBy(KEY, "user_id").orderBy(day))
    )
    daily_counts = materialize(
        user_days.withColumn("days_away", days_since_active)
        .groupBy(KEY, day)
        .agg(
            F.count("*").alias("dau"),
            F.count_if(F.isnull("days_away")).alias("n_new"),
            F.count_if(F.col("days_away") == 1).alias("n_stayed"),
            F.count_if(F.col("days_away") > 1).alias("n_back"),
        ),
        "active-users",
    )
    previous_day_counts = daily_counts.where(
        day < daily_counts.agg(F.max(day)).scalar()
    ).select(
        KEY, F.date_add(day, 1).alias("report_date"), F.col("dau").alias("base_dau")
    )
    count_cols = ("dau", "base_dau", "n_new", "n_stayed", "n_back")
    return (
        daily_counts.unionByName(previous_day_counts, allowMissingColumns=True)
        .groupBy(KEY, day)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols))
        .withColumn("n_left", F.col("base_dau") - F.col("n_stayed"))
    )


def estimate_active_users(events: DataFrame) -> DataFrame:
    """Estimate daily (``dau``) and trailing seven-day (``wau``) users per app and active day.

    One HyperLogLog sketch is built per app and day, then merged into the seven windows covering it.
    """
    sketches = (
        extract_app_events(events.where(F.isnotnull("user_id")))
        .groupBy(KEY, "report_date")
        .agg(distinct_sketch("user_id").alias("users"))
    )
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(KEY, F.date_add("report_date", "age").alias("report_date"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("users"))).alias(
                "dau"
            ),
            estimated_distinct("users").alias("wau"),
        )
        .where(F.isnotnull("dau"))
        .withColumn("wau", F.greatest("wau", "dau"))
    )
