"""Streaming jobs that decode and compare JSON records.

A record has ``record_id``, ``body`` and ``received_at``. It is counted exactly once, even with
duplicate or late delivery. The jobs' only state is their tables, which are partitioned by arrival
date, and a batch reads only the partitions and time range around its own records.
"""

import json
import math
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallydiff.functions.clock import wall_clock_to_instant, instant_to_wall_clock
from tallydiff.functions.metrics import BASE_PREFIX, FIELDS, KEY
from tallydiff.operators.compare import compare_snapshots
from tallydiff.operators.records import validate_records, decode_records, unpack_record
from tallydiff.operators.reshape import union_snapshots
from tallydiff.plans.joins import HotKeys, find_hot_keys, skew_join
from tallydiff.plans.sizing import shuffle_partitions
from tallydiff.sources.filesystem import Folder
from tallydiff.sources.versioned import VersionedTable
from tallydiff.streaming.sinks import Sink

_HOT_KEYS_FILE = "hot_keys.json"
_KEY_BUCKETS = 1024
# Spark can skip Parquet files and pages using numeric filters, but not timestamp_ntz filters.
_ARRIVAL = "_received_micros"


@dataclass(frozen=True)
class _MessageBatch:
    """The ``rows`` of a micro-batch, with cached arrival time statistics."""

    rows: DataFrame

    @cached_property
    def days(self) -> pa.Table:
        """Message count ``n`` and ``first``/``last`` arrival in epoch microseconds, per ``day``."""
        received = F.col("received_at")
        first = _to_epoch_micros(F.min(received))
        last = _to_epoch_micros(F.max(received))
        return (
            self.rows.where(received.isNotNull())
            .groupBy(_epoch_day().alias("day"))
            .agg(F.count("*").alias("n"), first.alias("first"), last.alias("last"))
            .toArrow()
        )

    def piece_of_day(self, *keys: str) -> Column:
        """Hash ``keys`` to a shard id, giving each day a proportional share of shuffle partitions."""
        row_counts = {stats["day"]: stats["n"] for stats in self.days.to_pylist()}
        shard_size = sum(row_counts.values()) / shuffle_partitions(
            self.rows.sparkSession
        )
        num_shards = {
            day: math.ceil(n / shard_size)
            for day, n in row_counts.items()
            if n > shard_size
        }
        lookup = F.create_map(
            *(F.lit(value) for entry in num_shards.items() for value in entry)
        )
        day_shard_count = lookup.cast("map<int,int>")[_epoch_day()]
        return F.pmod(F.xxhash64(*keys), F.coalesce(day_shard_count, F.lit(1)))


def start_ingest(records: DataFrame, sink: Sink) -> StreamingQuery:
    """Append valid records to the ``accepted`` table and invalid ones to ``quarantined``."""

    def write_batch(validated: DataFrame, batch: str) -> None:
        valid = validated.where(F.isnull("reason")).drop("body", "reason", "field_name")
        invalid = validated.where(F.isnotnull("reason")).drop("record")
        for name, rows in {
            "accepted": unpack_record(valid),
            "quarantined": invalid,
        }.items():
            table = open_output(validated.sparkSession, sink.path, name)
            table.append(_deduplicate_messages(_MessageBatch(rows), table), batch)

    return sink.start_batches(validate_records(records), write_batch)


def start_compare_with_base(
    current: DataFrame, base: DataFrame, sink: Sink
) -> StreamingQuery:
    """Join each valid record to a decoded ``base`` and append to the ``compared`` table.

    The first run stores the base, sorted by a hash of the app id, and detects its hot keys. Later
    runs reuse that copy. A batch reads only the hash buckets for its app ids.
    """
    hot_base = _prepare_base(base, f"{sink.path}/base")

    def write_batch(decoded: DataFrame, batch: str) -> None:
        spark = decoded.sparkSession
        buckets = [
            bucket for (bucket,) in decoded.select(_key_bucket()).distinct().collect()
        ]
        predicate = f"_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
        pruned_base = (
            VersionedTable(spark, f"{sink.path}/base")
            .read()
            .where(predicate)
            .drop("_bucket")
        )
        table = open_output(spark, sink.path, "compared")
        new_rows = _deduplicate_messages(_MessageBatch(decoded), table)
        table.append(compare_snapshots(new_rows, pruned_base, hot_base=hot_base), batch)

    return sink.start_batches(_decode_messages(current), write_batch)


def start_two_sided_compare(
    current: DataFrame,
    base: DataFrame,
    sink: Sink,
    tolerance: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Join two streams on app id, matching records received within ``tolerance`` of each other.

    Records may arrive in any order. Each batch is joined with itself and with the stored records
    around its time range. Hot keys are detected per batch and split across tasks.
    """

    def write_batch(decoded: DataFrame, batch: str) -> None:
        seen, pairs = (
            open_output(decoded.sparkSession, sink.path, n) for n in ("seen", "pairs")
        )
        if batch in seen:
            return
        messages = _MessageBatch(decoded)
        new_rows = _deduplicate_messages(messages, seen, "side").persist()
        try:
            matches = _join_within_interval(
                new_rows, _read_time_range(messages, seen, tolerance), tolerance
            )
            shard_id = messages.piece_of_day("record_id", BASE_PREFIX + "record_id")
            # Commit the pairs first, so that a retried batch still treats its records as new.
            pairs.append(matches, batch, piece=shard_id)
            seen.append(_with_arrival(new_rows, seen), batch)
        finally:
            new_rows.unpersist()

    return sink.start_batches(
        union_snapshots(_decode_messages(current), _decode_messages(base)), write_batch
    )


def read_two_sided_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the pairs matched so far: both record ids, current fields and prefixed base fields."""
    return open_output(spark, path, "pairs").read().drop("received_at")


def open_output(spark: SparkSession, path: str, name: str) -> VersionedTable:
    """Open the output table ``name`` under a job's sink ``path``."""
    return VersionedTable(spark, f"{path}/{name}", day_column="received_at")


def _decode_messages(records: DataFrame) -> DataFrame:
    return decode_records(records.select("record_id", "received_at", "body"))


def _epoch_day() -> Column:
    return F.unix_date(F.col("received_at").cast("date"))


def _to_epoch_micros(timestamp: Column) -> Column:
    return F.unix_micros(wall_clock_to_instant(timestamp))


def _from_epoch_micros(micros: Column) -> Column:
    return instant_to_wall_clock(F.timestamp_micros(micros))


def _with_arrival(rows: DataFrame, table: VersionedTable) -> DataFrame:
    """Add the arrival time in epoch microseconds, unless the existing table lacks that column."""
    if table.version and _ARRIVAL not in table.read_folders([]).columns:
        return rows
    return rows.withColumn(_ARRIVAL, _to_epoch_micros(F.col("received_at")))


def _read_time_range(
    messages: _MessageBatch, table: VersionedTable, margin: timedelta = timedelta(0)
) -> DataFrame:
    """Read stored rows from ``margin`` before the first message to ``margin`` after the last.

    Day partitions that are not within ``margin`` of any message are pruned.
    """
    if not table.version or not messages.days.num_rows:
        return messages.rows.limit(0)

    def pad_range(first: Column, last: Column) -> tuple[Column, Column]:
        return _from_epoch_micros(first) - F.lit(margin), _from_epoch_micros(
            last
        ) + F.lit(margin)

    daily_stats = messages.rows.sparkSession.createDataFrame(messages.days).coalesce(1)
    dates = F.sequence(
        *(bound.cast("date") for bound in pad_range(F.col("first"), F.col("last")))
    )
    days_to_read = daily_stats.select(F.explode(dates).alias("received_at"))
    stored = table.read_folders(table.folders_overlapping(days_to_read))

    first = min(messages.days["first"].to_pylist())
    last = max(messages.days["last"].to_pylist())
    bounds = pad_range(F.lit(first), F.lit(last))
    if _ARRIVAL in stored.columns:
        return stored.where(
            F.col(_ARRIVAL).between(*map(_to_epoch_micros, bounds))
        ).drop(_ARRIVAL)
    return stored.where(F.col("received_at").between(*bounds))


def _deduplicate_messages(
    messages: _MessageBatch, table: VersionedTable, *extra_keys: str
) -> DataFrame:
    """Return distinct messages not yet in ``table``. Assumes duplicates share ``received_at``."""
    keys = ["record_id", *extra_keys]
    existing_keys = _read_time_range(messages, table).select(keys).distinct()
    return messages.rows.distinct().join(existing_keys, keys, "left_anti")


def _join_within_interval(
    new_rows: DataFrame, stored: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return pairs involving a new record by probing its own and the adjacent time buckets."""
    record = F.struct("record_id", "received_at", *FIELDS)
    side = F.col("side")
    seconds = F.unix_seconds(wall_clock_to_instant(F.col("received_at")))
    time_bucket = F.floor(seconds / (int(tolerance.total_seconds()) + 1))
    probes = new_rows.select(
        KEY,
        F.explode(F.sequence(time_bucket - 1, time_bucket + 1)).alias("span"),
        F.when(side == "current", "base").otherwise("current").alias("side"),
        record.alias("seeker"),
    )
    # Of the new records, only the base side is a candidate, so two new records don't match twice.
    candidates = stored.unionByName(new_rows.where(side == "base")).select(
        KEY, time_bucket.alias("span"), "side", record.alias("partner")
    )

    def get_side_record(name: str) -> Column:
        return F.when(side == name, F.col("partner")).otherwise(F.col("seeker"))

    current_record = get_side_record("current")
    base_record = get_side_record("base")
    time_diff = F.abs(F.col("seeker.received_at") - F.col("partner.received_at"))
    return (
        skew_join(probes, candidates, [KEY, "span", "side"])
        .where(time_diff <= F.lit(tolerance))
        .select(
            current_record["record_id"].alias("record_id"),
            base_record["record_id"].alias(BASE_PREFIX + "record_id"),
            *(current_record[name].alias(name) for name in FIELDS),
            *(base_record[name].alias(BASE_PREFIX + name) for name in FIELDS),
            current_record["received_at"].alias("received_at"),
        )
    )


def _key_bucket() -> Column:
    return F.pmod(F.hash(KEY), F.lit(_KEY_BUCKETS))


def _prepare_base(base: DataFrame, path: str) -> HotKeys:
    """Write the base snapshot and its hot keys if not already stored, and return the hot keys."""
    table = VersionedTable(base.sparkSession, path)
    folder = Folder(base.sparkSession, path)
    if not table.version:
        bucketed = base.withColumns({"_bucket": _key_bucket(), "_row": F.xxhash64("*")})
        clustered = bucketed.repartitionByRange("_bucket", "_row").sortWithinPartitions(
            "_bucket"
        )
        table.commit(clustered.drop("_row"), "base")
    if not folder.has(_HOT_KEYS_FILE):
        folder.publish_text(
            _HOT_KEYS_FILE, json.dumps([*find_hot_keys(base, [KEY]).items()])
        )
    return dict(json.loads(folder.read_text(_HOT_KEYS_FILE)))
