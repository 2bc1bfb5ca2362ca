"""Field names and parsing rules for app records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# App record schema: the app id, three metrics and the date as MMdd. All fields are strings.
KEY = "app_id"
METRICS = ("order_num", "dau", "deal_user_cnt")
FIELDS = (KEY, *METRICS, "dt")

BASE_PREFIX = "base_"


def parse_whole_number(text: Column | str) -> Column:
    """Parse 1 to 9 ASCII digits as a bigint; null for anything else, such as ``-1`` or ``12.0``."""
    return F.when(F.regexp_like(text, F.lit(r"\A[0-9]{1,9}\z")), _to_column(text)).cast(
        "bigint"
    )


def parse_month_day(month_day: Column | str, year: int) -> Column:
    """Parse a four-digit MMdd string as a date in ``year``; null if invalid."""
    month = F.substring(month_day, 1, 2)
    day = F.substring(month_day, 3, 2)
    iso_date = F.concat_ws("-", F.lit(f"{year:04d}"), month, day)
    return F.when(
        F.regexp_like(month_day, F.lit(r"\A[0-9]{4}\z")), iso_date.try_cast("date")
    )


def normalize_app_id(app_id: Column | str) -> Column:
    """Strip surrounding spaces and leading zeros from an app id."""
    return F.ltrim(F.trim(app_id), F.lit("0"))


def base_name(name: Column) -> Column:
    """Return the prefixed name of a base-side column in a comparison."""
    return F.concat(F.lit(BASE_PREFIX), name)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
