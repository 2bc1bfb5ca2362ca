"""Tests for the CLI, run in the shared test Spark session."""

import json
from datetime import datetime

import pytest

from tallydiff.cli import available_queries, main
from tallydiff.jobs.upserts import read_baseline, read_daily_metrics
from tallydiff.jobs.word_count import read_counts
from tallydiff.streaming.word_counts import read_running_counts
from tests.support import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def text_file(tmp_path):
    path = tmp_path / "in.txt"
    path.write_text("to be,\n or to")
    return str(path)


@pytest.mark.parametrize("form", ["{} {}", "--input={} --output={}"])
def test_word_count_accepts_positional_or_named_paths(text_file, tmp_path, form):
    main(["word-count", *form.format(text_file, tmp_path / "out").split()])
    lines = [
        line
        for part in tmp_path.glob("out/part-*")
        for line in part.read_text().splitlines()
    ]
    assert sorted(lines) == [": 1", "be: 1", "or: 1", "to: 2"]


@pytest.mark.parametrize("arguments", ["", "a", "a b c", "--input=a", "a b --output=c"])
def test_word_count_requires_exactly_two_paths(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["word-count", *arguments.split()])


def test_missing_input_reports_one_line_error(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["word-count", f"{tmp_path}/*.txt", f"{tmp_path}/out"])
    assert (
        f"tallydiff: error: No input file matches {tmp_path}" in capsys.readouterr().err
    )


def test_output_is_replaced_only_in_overwrite_mode(text_file, tmp_path, capsys):
    def read_lines(pattern):
        return sorted(
            line for p in tmp_path.glob(pattern) for line in p.read_text().splitlines()
        )

    (tmp_path / "out").mkdir()
    (tmp_path / "out/part-99999").write_text("stale: 1")
    with pytest.raises(SystemExit, match="1"):
        main(["word-count", text_file, f"{tmp_path}/out"])
    assert "already exists" in capsys.readouterr().err
    assert read_lines("out/part-*") == ["stale: 1"]

    main(["word-count", text_file, f"{tmp_path}/out", "--mode=overwrite"])
    assert read_lines("out/part-*") == [": 1", "be: 1", "or: 1", "to: 2"]
    assert read_lines("_out.replaced-*/part-*") == ["stale: 1"]
    with pytest.raises(SystemExit, match="1"):
        main(["word-count", text_file, str(tmp_path), "--mode=overwrite"])
    assert "not a folder of shards" in capsys.readouterr().err


@pytest.mark.parametrize(
    "options, kept",
    [
        (["--where=where dau>base_dau"], ["100"]),
        (["--where=where dau>100"], ["0200"]),
        (["--where=where dau=base_dau", "--no-numeric"], ["N/A"]),
    ],
)
def test_compare_filters_numerically_by_default(spark, tmp_path, options, kept):
    pairs = [
        ("9", "10"),
        ("100", "20"),
        ("0200", "200"),
        ("N/A", "N/A"),
        ("1,204", "5"),
        ("7", ""),
    ]
    for name, values in zip(("current", "base"), zip(*pairs)):
        records = (
            json.dumps({"app_id": str(i), "dau": dau}) for i, dau in enumerate(values)
        )
        (tmp_path / name).write_text("\n".join(records))
    paths = [f"{tmp_path}/{name}" for name in ("current", "base", "out")]
    main(["compare", *paths, *options, "--columns", "app_id", "dau"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/compared").select("dau"), zip(kept)
    )


def test_recall_writes_point_in_time_snapshot(spark, tmp_path):
    reports = [
        (n, "a", str(n), "1", "1", "0301", datetime(2024, 3, 2, n)) for n in (1, 5)
    ]
    make_df(spark, reports, "app_reports").write.parquet(f"{tmp_path}/reports")
    main(["add-history", f"{tmp_path}/reports", f"{tmp_path}/store", "--batch=1"])
    main(
        [
            "recall",
            f"{tmp_path}/store",
            "2024-03-01",
            "2024-03-02T04:59",
            f"{tmp_path}/out",
        ]
    )
    assert_same_rows(
        spark.read.json(f"{tmp_path}/out").select("order_num", "dt"), [("1", "0301")]
    )


def test_add_counts_is_idempotent_per_batch(spark, text_file, tmp_path):
    for batch_id in ("one", "one", "two"):
        main(["add-counts", text_file, f"{tmp_path}/store", "--batch", batch_id])
    counts = read_counts(spark, f"{tmp_path}/store")
    assert_same_rows(counts, [("", 2), ("be", 2), ("or", 2), ("to", 4)])


def test_store_commands_accept_parquet_batches(spark, awkward_dir, tmp_path):
    main(
        [
            "roll-baseline",
            f"{awkward_dir}/base_snapshot.parquet",
            f"{tmp_path}/a",
            "--batch=1",
        ]
    )
    assert read_baseline(spark, f"{tmp_path}/a").count() > 0
    main(
        [
            "add-reports",
            f"{awkward_dir}/app_reports.parquet",
            f"{tmp_path}/b",
            "--batch=1",
        ]
    )
    assert read_daily_metrics(spark, f"{tmp_path}/b").count() > 0


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    make_df(spark, [(1, 1, "to be")], "text_lines").write.parquet(f"{tmp_path}/inbox")
    for _ in range(2):
        main(["stream", "running-counts", f"{tmp_path}/inbox", f"{tmp_path}/out"])
    assert_same_rows(
        read_running_counts(spark, f"{tmp_path}/out"), [("to", 1), ("be", 1)]
    )


def test_compare_infers_columns_from_first_current_record(spark, tmp_path):
    current = [{"name": "x", "age": "30"}, {"name": "y", "age": "5", "late": "ignored"}]
    (tmp_path / "current.json").write_text(json.dumps(current, indent=2))
    (tmp_path / "base.json").write_text(
        json.dumps([{"age": "20", "name": "x"}, {"name": "y"}])
    )
    paths = [f"{tmp_path}/{name}" for name in ("current.json", "base.json", "out")]
    options = ["--format=array", "--key=name", "--formula=older=age-base_age"]

    main(["compare", *paths, *options])
    compared = spark.read.parquet(f"{tmp_path}/out/compared")
    assert compared.columns == ["name", "age", "base_name", "base_age", "older"]
    assert_same_rows(compared, [("x", "30", "x", "20", 10)])
    with pytest.raises(Exception, match="missing_field age"):
        main(["compare", *paths[:2], f"{tmp_path}/strict", *options, "--strict"])


def test_compare_requests_writes_all_output_tables(spark, awkward_dir, tmp_path):
    tables = [
        f"{awkward_dir}/{name}.parquet"
        for name in ("compare_requests", "snapshot_payloads")
    ]
    main(["compare-requests", *tables, str(tmp_path)])
    for name in ("status", "compared", "evaluated", "unusable_expressions"):
        assert spark.read.parquet(f"{tmp_path}/{name}").count() > 0


def test_queries_can_be_listed_and_run(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    listed = [line.partition(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == list(available_queries())
    main(["query", "snapshot_diff", awkward_dir, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").columns == ["app_id", "status"]
