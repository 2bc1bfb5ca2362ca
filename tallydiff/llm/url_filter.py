"""URL filters: allow and block rules applied by a sort-merge range join.

The sort key is the host with its labels reversed, a separator and the path: ``org.example?/en/1``.
All keys prefixed by a rule's key form a contiguous interval, and any two intervals are nested or
disjoint. Each URL produces one lookup for its host and one for each parent domain. Rules and
lookups are range-partitioned and sorted together, and a single scan resolves each lookup against a
stack of open intervals. Neither side is broadcast or held in memory, so the rule list may be as
large as the crawl.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydiff.plans.sizing import shuffle_partitions

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SAMPLES_PER_PARTITION = 64
_NON_UTF8_SENTINEL = b"\xff"

PartitionBoundary = tuple[bytes, int]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased; the path
    continues to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains by path prefix.
    The longest rule takes precedence; ties go to the deeper host, then to ``block``. If no rule
    matches, ``rule`` is null and the verdict is ``default``. A rule with a null path matches every
    path, and one without a host or verdict is ignored.

    Duplicate rows and null IDs are evaluated like any other row, and extra columns are ignored.
    Empty input returns no rows.
    """
    intervals = _build_rule_intervals(rules)
    max_depth = intervals.agg(F.max("depth")).first()[0] or 1
    lookups = _build_url_lookups(pages, max_depth)
    num_partitions = shuffle_partitions(pages.sparkSession)
    boundaries = _sample_partition_boundaries(
        lookups, num_partitions, at_most=pages.count() * max_depth
    )
    sorted_df = (
        lookups.unionByName(intervals, allowMissingColumns=True)
        .withColumn("slice", F.explode(_assign_partitions(boundaries)))
        .repartitionById(num_partitions, "slice")
        .sortWithinPartitions("key", F.isnull("verdict"), F.col("verdict") == BLOCK)
        .select("key", "page_id", "host", "path", "depth", "rule", "verdict")
    )
    matches = sorted_df.mapInArrow(_match_innermost_rules, sorted_df.drop("key").schema)
    precedence = F.struct(F.length("rule"), "depth", "rule", "verdict")
    return (
        matches.groupBy("page_id", "host", "path")
        .agg(
            F.max(precedence).alias("best"),
            F.count_if(F.col("depth") == 1).alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            "page_id",
            "host",
            "path",
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _lowercase_ascii(host: Column) -> Column:
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _reverse_host_labels(host: Column | str) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column | str) -> Column:
    """Build the binary sort key from reversed host labels and a path.

    The separator cannot occur in a host, so ``example.org`` never matches ``example.organic``.
    """
    return F.concat(F.array_join(labels, "."), F.lit("?"), path).cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    host = _lowercase_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return (
        rules.where((F.col("host") != "") & F.isnotnull("verdict"))
        .select(
            _key(_reverse_host_labels(host), path).alias("key"),
            F.size(_reverse_host_labels(host)).alias("depth"),
            F.concat(host, path).alias("rule"),
            "verdict",
        )
        .distinct()
    )


def _build_url_lookups(pages: DataFrame, max_depth: int) -> DataFrame:
    """Return one row per URL and domain level. ``tie`` lets a hot URL span several partitions."""
    url = F.coalesce("url", F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        _lowercase_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias(
            "host"
        ),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    depths = F.sequence(
        F.lit(1), F.least(F.size(_reverse_host_labels("host")), F.lit(max_depth))
    )
    return parsed_urls.withColumn("depth", F.explode(depths)).withColumns(
        {
            "key": _key(
                F.slice(_reverse_host_labels("host"), 1, F.col("depth")), "path"
            ),
            "tie": F.xxhash64("page_id"),
        }
    )


def _sample_partition_boundaries(
    lookups: DataFrame, num_partitions: int, at_most: int
) -> list[PartitionBoundary]:
    """Estimate boundaries for evenly sized partitions. Sampling affects balance, not results."""
    stride = 1 + at_most // (num_partitions * _SAMPLES_PER_PARTITION)
    sampled_df = lookups.select("key", "tie").where(
        F.xxhash64("key", "tie") % stride == 0
    )
    sample = sorted(
        (bytes(key), tiebreaker) for key, tiebreaker in sampled_df.distinct().collect()
    )
    return [
        sample[len(sample) * i // num_partitions]
        for i in range(1, num_partitions)
        if sample
    ]


def _assign_partitions(boundaries: list[PartitionBoundary]) -> Column:
    """Return the single partition ID of a lookup, or the IDs that a rule's interval overlaps."""

    def find_partition_ids(key: bytes, tiebreaker: int | None) -> list[int]:
        if tiebreaker is not None:
            return [bisect_right(boundaries, (key, tiebreaker))]
        first, last = (
            bisect_right(boundaries, (bound,))
            for bound in (key, key + _NON_UTF8_SENTINEL)
        )
        return list(range(first, last + 1))

    @F.arrow_udf("array<int>")
    def partition_ids_udf(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        return pa.array(
            map(find_partition_ids, keys.to_pylist(), tiebreakers.to_pylist()),
            pa.list_(pa.int32()),
        )

    return partition_ids_udf("key", "tie")


def _match_innermost_rules(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match each lookup to its innermost enclosing rule. The bottom stack entry means no match."""
    stack = [(b"", None, None)]
    for batch in batches:
        rules, verdicts = [], []
        for row in zip(
            *(batch[name].to_pylist() for name in ("key", "rule", "verdict"))
        ):
            key, rule, _ = row
            while not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is None:
                rules.append(stack[-1][1])
                verdicts.append(stack[-1][2])
            else:
                stack.append(row)
        yield (
            batch.filter(batch["rule"].is_null())
            .drop_columns(["key", "rule", "verdict"])
            .append_column("rule", pa.array(rules, pa.string()))
            .append_column("verdict", pa.array(verdicts, pa.string()))
        )
