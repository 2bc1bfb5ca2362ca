"""Tests for applying user-defined Python functions to columns and rows."""

from datetime import date

import pytest

from tallydiff.operators.custom import flat_map_rows, map_column
from tests.support import assert_same_rows, make_df


def test_map_column_passes_exact_python_values_and_skips_nulls(spark):
    large_int = 2**62 + 1
    df = make_df(
        spark, [(large_int, date(2024, 2, 29)), (None, None)], "n bigint, day date"
    ).coalesce(1)
    results = df.select(
        map_column("n", lambda n: [n, n + 1], "array<bigint>"),
        map_column("day", lambda day: day.isoformat(), "string"),
    )
    assert_same_rows(
        results, [([large_int, large_int + 1], "2024-02-29"), (None, None)]
    )


def test_flat_map_rows_yields_zero_or_many_rows(spark):
    def generate_range(row, step):
        return ({"n": n} for n in range(0, row["limit"], step))

    limits = make_df(spark, zip([0, 1, 50_000]), "limit int")
    results = flat_map_rows(limits, generate_range, "n int", {"step": 2})
    assert_same_rows(results, zip([0, *range(0, 50_000, 2)]))


def test_teardown_runs_after_success_and_failure(spark, tmp_path):
    log_path = tmp_path / "log"

    def log(message):
        with log_path.open("a") as file:
            print(message, file=file)

    def invert(row):
        log(row["id"])
        yield {"inverse": 1 / row["id"]}

    def run(start):
        numbers = spark.range(start, 3, numPartitions=1)
        flat_map_rows(
            numbers, invert, "inverse double", teardown=lambda: log("end")
        ).collect()

    run(1)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        run(0)
    assert log_path.read_text().split() == ["1", "2", "end", "0", "end"]
