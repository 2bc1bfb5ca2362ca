"""Command-line interface. Arguments are validated before Spark starts."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallydiff.functions.metrics import BASE_PREFIX, FIELDS, KEY
from tallydiff.jobs.compare import Comparison, compare_json_snapshots, run_requests
from tallydiff.jobs.consolidate import consolidate_snapshot
from tallydiff.jobs.history import add_to_history, read_snapshot_as_of
from tallydiff.jobs.upserts import upsert_baseline, upsert_daily_metrics
from tallydiff.jobs.word_count import add_to_counts, count_words_in_files
from tallydiff.queries import (
    changes,
    comparisons,
    history,
    records,
    requests,
    streams,
    vocabulary,
    words,
)
from tallydiff.session import build_session
from tallydiff.sources.json_files import (
    read_first_record_keys,
    read_json_arrays,
    read_json_lines,
)
from tallydiff.sources.tables import REPORT_YEAR, SCHEMAS
from tallydiff.sources.text_files import OUTPUT_MODES, read_lines
from tallydiff.streaming import word_counts
from tallydiff.streaming.inbox import Inbox
from tallydiff.streaming.records import start_ingest
from tallydiff.streaming.reports import start_latest_compare
from tallydiff.streaming.sinks import Sink

_QUERY_MODULES = (
    words,
    vocabulary,
    records,
    comparisons,
    changes,
    requests,
    history,
    streams,
)
_SNAPSHOT_READERS = {
    "lines": read_json_lines,
    "array": read_json_arrays,
    "table": lambda spark, path: spark.read.parquet(path),
}
# Maps each streaming job to its start function and the standard table defining its input schema.
_STREAMS = {
    "running-counts": (word_counts.start_running_counts, "text_lines"),
    "hourly-counts": (word_counts.start_hourly_counts, "text_lines"),
    "late-lines": (word_counts.start_setting_aside, "text_lines"),
    "ingest": (start_ingest, "metric_records"),
    "latest-days": (partial(start_latest_compare, year=REPORT_YEAR), "app_reports"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in available_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    if options.command == "word-count":
        _resolve_positional_paths(parser, options)
    try:
        options.run(build_session(f"tallydiff {options.command}"), options)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallydiff", description="Count words and compare snapshots."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    count = add_command("word-count", _word_count)
    count.add_argument(
        "paths", nargs="*", metavar="INPUT OUTPUT", help="instead of the options"
    )
    count.add_argument("--input", help="file, folder or glob to read")
    count.add_argument("--output", help="new folder for the counts")
    count.add_argument(
        "--names", help="glob that file names must match, such as '*.txt'"
    )
    count.add_argument(
        "--mode",
        choices=OUTPUT_MODES,
        default="refuse",
        help="what to do if the output exists",
    )

    for update in (
        add_command("add-counts", _add_counts),
        add_command("roll-baseline", _roll_baseline),
        add_command("add-reports", _add_reports),
        add_command("add-history", _add_history),
    ):
        update.add_argument("input", help="file, folder or glob with the new batch")
        update.add_argument("store", help="folder of the stored table")
        update.add_argument(
            "--batch", required=True, help="name under which it is applied once"
        )

    recall = add_command("recall", _recall)
    recall.add_argument("store", help="folder of the history")
    recall.add_argument("day", type=date.fromisoformat, help="such as 2024-03-01")
    recall.add_argument(
        "moment", type=datetime.fromisoformat, help="such as 2024-03-02T08:00"
    )
    recall.add_argument("output", help="new folder for the JSON lines")

    consolidate = add_command("consolidate", _consolidate)
    consolidate.add_argument("records", help="Parquet table of wide JSON records")
    consolidate.add_argument("entries", help="Parquet table of long-form entries")
    consolidate.add_argument(
        "output", help="new folder for the snapshot and the quarantines"
    )

    compare = add_command("compare", _compare)
    compare.add_argument("current")
    compare.add_argument("base")
    compare.add_argument(
        "output", help="new folder for the decoded records and the result"
    )
    compare.add_argument(
        "--format",
        choices=_SNAPSHOT_READERS,
        default="lines",
        help="JSON lines, one JSON array per file, or Parquet with a body column",
    )
    compare.add_argument(
        "--columns",
        nargs="+",
        help="default: the first current record's keys for arrays, else the five app fields",
    )
    compare.add_argument("--key", nargs="+", default=[KEY])
    compare.add_argument("--prefix", default=BASE_PREFIX)
    compare.add_argument("--formula", help="such as 'z=dau+base_dau'")
    compare.add_argument("--where", help="such as 'where dau>base_dau and dau>100'")
    compare.add_argument(
        "--numeric",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether the filter reads fields as whole numbers (the default) or as exact text",
    )
    compare.add_argument(
        "--strict", action="store_true", help="fail on any invalid record"
    )

    batch = add_command("compare-requests", _compare_requests)
    batch.add_argument("requests", help="Parquet table of requests")
    batch.add_argument("payloads", help="Parquet table of payloads")
    batch.add_argument("output", help="new folder for the results")

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("inbox", help="folder to which Parquet files are delivered")
    stream.add_argument("output", help="folder for the job's tables and checkpoint")
    stream.add_argument(
        "--every", help="such as '1 minute'; default: catch up, then stop"
    )

    query = add_command("query", _query)
    query.add_argument("name", choices=available_queries(), metavar="NAME")
    query.add_argument("tables_dir", help="folder of the standard tables")
    query.add_argument("output", help="new folder for the result")

    subparsers.add_parser("list", help="Show the ready-made queries.")
    return parser


def _resolve_positional_paths(
    parser: argparse.ArgumentParser, options: argparse.Namespace
) -> None:
    if len(options.paths) == 2 and not (options.input or options.output):
        options.input, options.output = options.paths
    elif options.paths:
        parser.error("give either two paths or --input and --output")
    if not (options.input and options.output):
        parser.error("an input and an output path are required")


def _word_count(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the words of text files into 'word: count' files."""
    count_words_in_files(
        spark, options.input, options.output, options.names, options.mode
    )


def _add_counts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the words of new text files to stored counts."""
    add_to_counts(read_lines(spark, options.input), options.store, options.batch)


def _roll_baseline(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a decoded snapshot in Parquet into the stored baseline."""
    upsert_baseline(spark.read.parquet(options.input), options.store, options.batch)


def _add_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge app reports in Parquet into the stored daily metrics."""
    reports = spark.read.parquet(options.input)
    upsert_daily_metrics(reports, options.store, options.batch, REPORT_YEAR)


def _add_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge app reports in Parquet into the stored history of all their versions."""
    add_to_history(
        spark.read.parquet(options.input), options.store, options.batch, REPORT_YEAR
    )


def _recall(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a day's snapshot as it was known at a given moment."""
    read_snapshot_as_of(spark, options.store, options.day, options.moment).write.json(
        options.output
    )


def _consolidate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build one snapshot from wide and long-form JSON deliveries."""
    tables = (spark.read.parquet(path) for path in (options.records, options.entries))
    consolidate_snapshot(*tables, options.output)


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Put two JSON snapshots side by side."""
    columns = options.columns
    if columns is None:
        columns = (
            read_first_record_keys(spark, options.current)
            if options.format == "array"
            else FIELDS
        )
    config = Comparison(
        columns,
        options.key,
        options.prefix,
        options.formula,
        options.where,
        strict=options.strict,
        numeric=options.numeric,
    )
    read_snapshot = _SNAPSHOT_READERS[options.format]
    current = read_snapshot(spark, options.current)
    base = read_snapshot(spark, options.base)
    compare_json_snapshots(spark, current, base, options.output, config)


def _compare_requests(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a batch of requests to compare JSON array payloads."""
    tables = (spark.read.parquet(path) for path in (options.requests, options.payloads))
    run_requests(*tables, options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    start_query, table_name = _STREAMS[options.job]
    stream_df = Inbox(spark, options.inbox, SCHEMAS[table_name]).stream()
    start_query(stream_df, Sink(options.output, options.every)).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query and store its result as Parquet."""
    available_queries()[options.name](spark, options.tables_dir).write.parquet(
        options.output
    )
