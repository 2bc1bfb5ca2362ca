"""Word count trends over time. Lines with a null ``written_at`` are ignored.

Window functions run over daily counts, so even the most frequent word has only one row per day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydiff.operators.counting import count_words, explode_words
from tallydiff.plans.groups import top_per_group


def compare_periods(lines: DataFrame, cutoff_date: date) -> DataFrame:
    """Compare word counts on or after ``cutoff_date`` (``n``) with those before it (``base_n``).

    ``status`` is ``new``, ``gone`` or ``both``. For words in both periods, ``rate_ratio`` is the
    word's relative frequency in the current period divided by that in the base period.
    """
    periods = _with_written_date(lines).withColumn(
        "is_current", F.col("written_on") >= cutoff_date
    )
    counts = (
        explode_words(periods, "is_current")
        .groupBy("word")
        .agg(
            F.count_if("is_current").alias("n"),
            F.count_if(~F.col("is_current")).alias("base_n"),
        )
    )
    size_ratio = counts.agg(F.try_divide(F.sum("n"), F.sum("base_n"))).scalar()
    n, base_n = F.col("n"), F.col("base_n")
    return counts.withColumns(
        {
            "status": F.when(base_n == 0, "new").when(n == 0, "gone").otherwise("both"),
            "rate_ratio": F.when((n > 0) & (base_n > 0), n / base_n / size_ratio),
        }
    )


def find_trending_words(lines: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` words per day by day-over-day ``growth``, n / (base_n + 1).

    A day is included only if the previous day has words.
    """
    day = F.col("written_on")
    word_window = Window.partitionBy("word").orderBy(day)
    seen_previous_day = F.lag(day).over(word_window) == F.date_sub(day, 1)
    scored = (
        count_words(_with_written_date(lines), "written_on")
        .withColumn(
            "base_n",
            F.when(seen_previous_day, F.lag("n").over(word_window)).otherwise(0),
        )
        .withColumn("growth", F.col("n") / (F.col("base_n") + 1))
    )
    top_k = top_per_group(
        scored, ["written_on"], [F.desc("growth"), F.desc("n"), "word"], k
    )
    # Every day with words appears in the top-k rows, so they suffice to check for the previous day.
    previous_day_window = Window.orderBy(F.unix_date(day)).rangeBetween(-1, -1)
    return (
        top_k.withColumn("has_base", F.count("*").over(previous_day_window) > 0)
        .where("has_base")
        .select("written_on", "place", "word", "n", "base_n", "growth")
    )


def compute_daily_vocabulary(lines: DataFrame) -> DataFrame:
    """Compute daily total, distinct and new word counts, plus the cumulative vocabulary size."""
    first_seen_date = F.min("written_on").over(Window.partitionBy("word"))
    return (
        count_words(_with_written_date(lines), "written_on")
        .withColumn("is_new", F.col("written_on") == first_seen_date)
        .groupBy("written_on")
        .agg(
            F.sum("n").alias("n_words"),
            F.count("*").alias("n_distinct"),
            F.count_if("is_new").alias("n_new"),
        )
        .withColumn("vocabulary", F.sum("n_new").over(Window.orderBy("written_on")))
    )


def _with_written_date(lines: DataFrame) -> DataFrame:
    timestamped = lines.where(F.isnotnull("written_at"))
    return timestamped.withColumn("written_on", F.col("written_at").cast("date"))
