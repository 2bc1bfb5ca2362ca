"""Run a batch of JSON array payload comparisons as one Spark job.

A request references a current and a base payload. Its columns are the keys of the first current
record, and it may define its own formula and filter. Requests are rows, so all of this is evaluated
with column expressions: an invalid request gets an error status and does not affect the others.

Payloads are never replicated per request. Each request is validated against a small summary of each
payload. The records of its smaller payload are then joined to the larger one, so a large baseline
shared by many requests is not shuffled once per request. Requests for such a hot payload are salted
across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.columns import with_column_evaluated_once
from tallydiff.functions.metrics import KEY, base_name
from tallydiff.operators.payloads import with_records
from tallydiff.operators.request_expressions import (
    validate_expressions,
    evaluate_expressions,
)
from tallydiff.plans.joins import find_hot_keys, salt_join_inputs, skew_join
from tallydiff.plans.sizing import fits_broadcast
from tallydiff.plans.workspace import materialize


class RequestBatch:
    """A batch of comparison requests whose payloads are parsed once and reused across results."""

    def __init__(self, requests: DataFrame, payloads: DataFrame):
        referenced_ids = requests.select(
            F.explode(F.array("curr_payload_id", "base_payload_id")).alias("payload_id")
        )
        if fits_broadcast(referenced_ids):
            payloads = payloads.join(referenced_ids, "payload_id", "left_semi")
        self._parsed = materialize(_parse_payloads(payloads), "parsed-payloads")
        self._hot_payloads = find_hot_keys(referenced_ids, ["payload_id"])
        self._requests = self._with_status(requests)
        self._good = self._requests.where(F.col("status") == "ok")

    def statuses(self) -> DataFrame:
        """Return each request's ``status`` and, if ``ok``, both record counts and the pair count.

        The other statuses, in order of precedence, are ``missing_payload``, ``malformed``,
        ``empty_current``, ``no_key``, ``name_clash`` and ``bad_record``. Pair counts are derived
        from per-key record counts without building the pairs, and are computed once for all
        requests that compare the same payloads.
        """
        payload_id_cols = ["curr_payload_id", "base_payload_id"]
        validated = self._requests.select(
            "request_id", "status", *payload_id_cols, "n_curr", "n_base"
        )
        requests = materialize(validated, "request-statuses")
        is_ok = F.col("status") == "ok"
        comparisons = requests.where(is_ok).drop("request_id").distinct()
        key_counts = (
            self._records().groupBy("payload_id", KEY).agg(F.count("*").alias("item"))
        )
        pair_counts = (
            self._match(comparisons, key_counts)
            .groupBy(payload_id_cols)
            .agg(F.sum(F.col("current") * F.col("base")).alias("n_pairs"))
        )
        count_cols = (
            F.when(is_ok, F.zeroifnull(name)).alias(name)
            for name in ("n_curr", "n_base", "n_pairs")
        )
        joined = skew_join(requests, pair_counts, payload_id_cols, "left")
        return joined.select("request_id", "status", *count_cols)

    def compared_fields(self) -> DataFrame:
        """Return the record pairs of all valid requests in long form, as columns vary by request.

        Each column produces two rows per pair: its current value, and its base value under the
        prefixed name. Formulas and filters are not applied.
        """
        name = F.col("name")
        current = F.col("current.fields")[name]
        base = F.col("base.fields")[name]
        stacked_values = F.stack(F.lit(2), name, current, base_name(name), base)
        return (
            self._match(self._good, self._records(), _select_compared_fields)
            .withColumn("name", F.explode("columns"))
            .select(*_pair_ids(), stacked_values.alias("column_name", "column_value"))
        )

    def evaluated_pairs(self) -> DataFrame:
        """Return the record pairs that pass their request's filter, with its formula's ``result``.

        Requests returned by :meth:`unusable_expressions` produce no rows.
        """
        valid_requests = validate_expressions(self._good).where(F.isnull("problem"))
        pairs = self._match(valid_requests, self._records(), _select_compared_fields)
        return evaluate_expressions(pairs).select(*_pair_ids(), KEY, "result")

    def unusable_expressions(self) -> DataFrame:
        """Return ``ok`` requests whose formula or filter is malformed or uses an unknown column."""
        invalid_requests = validate_expressions(self._good).where(
            F.isnotnull("problem")
        )
        return invalid_requests.select("request_id", "problem", "formula", "where_text")

    def _records(self) -> DataFrame:
        records = self._parsed.select(
            "payload_id", F.posexplode("records").alias("pos", "fields")
        )
        return records.select(
            "payload_id",
            F.col("fields")[KEY].alias(KEY),
            F.struct("pos", "fields").alias("item"),
        )

    def _with_status(self, requests: DataFrame) -> DataFrame:
        joined = requests
        for side in ("curr", "base"):
            summary = F.struct("n", "columns", "complete_keys").alias(side)
            summaries = self._parsed.select("payload_id", summary)
            joined = self._look_up(
                joined, F.col(f"{side}_payload_id"), summaries, "left"
            )
        return with_column_evaluated_once(joined, "status", _request_status()).select(
            *requests.columns,
            "status",
            "curr.columns",
            F.col("curr.n").alias("n_curr"),
            F.col("base.n").alias("n_base"),
        )

    def _match(
        self,
        requests: DataFrame,
        items: DataFrame,
        prune_fields: Callable[[str], Column] = F.col,
    ) -> DataFrame:
        """Join valid requests to their payloads' ``current`` and ``base`` items with matching keys.

        ``prune_fields`` drops the fields that a request does not need before the second shuffle.
        """
        current_is_smaller = F.col("n_curr") <= F.col("n_base")

        def select_by_size(if_current_smaller: str, otherwise: str) -> Column:
            return F.when(current_is_smaller, F.col(if_current_smaller)).otherwise(
                F.col(otherwise)
            )

        smaller_id = select_by_size("curr_payload_id", "base_payload_id")
        larger_id = select_by_size("base_payload_id", "curr_payload_id")
        probes = self._look_up(
            requests, smaller_id, items.withColumnRenamed("item", "probe"), "inner"
        )
        probes = probes.withColumn("probe", prune_fields("probe"))
        lookup_df = items.withColumnRenamed("item", "partner")
        pairs = self._look_up(probes, larger_id, lookup_df, "inner", KEY)
        return pairs.withColumns(
            {
                "current": select_by_size("probe", "partner"),
                "base": select_by_size("partner", "probe"),
            }
        )

    def _look_up(
        self,
        df: DataFrame,
        payload_id: Column,
        lookup_df: DataFrame,
        how: str,
        *extra_keys: str,
    ) -> DataFrame:
        df = df.withColumn("payload_id", payload_id)
        left, right, salt_cols = salt_join_inputs(
            df, lookup_df, ["payload_id"], self._hot_payloads, {}
        )
        # Spark underestimates the size of nested data, so force a sort-merge join over a broadcast.
        return left.join(
            right.hint("merge"), ["payload_id", *extra_keys, *salt_cols], how
        ).drop(*salt_cols)


def _parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload into ``records``, a record count, ``columns`` and ``complete_keys``.

    A key is complete if every element is an object with a string value for it. Only complete keys
    can be compared, so all others are dropped from the records.
    """

    def get_string_keys(record: Column) -> Column:
        string_fields = F.map_filter(record, lambda _, value: value.isNotNull())
        return F.coalesce(F.map_keys(string_fields), F.array())

    first_record = F.get("records", 0)
    complete_keys = F.aggregate(
        "records",
        get_string_keys(first_record),
        lambda acc, x: F.array_intersect(acc, get_string_keys(x)),
    )

    def drop_incomplete_keys(record: Column) -> Column:
        return F.map_filter(
            record, lambda key, _: F.array_contains("complete_keys", key)
        )

    parsed = with_records(payloads.where(F.isnotnull("payload")))
    return with_column_evaluated_once(parsed, "complete_keys", complete_keys).select(
        "payload_id",
        F.transform("records", drop_incomplete_keys).alias("records"),
        F.array_size("records").cast("bigint").alias("n"),
        F.map_keys(first_record).alias("columns"),
        "complete_keys",
    )


def _select_compared_fields(item: str) -> Column:
    """Return a record with only the fields that its request compares."""
    fields = F.map_filter(
        F.col(item)["fields"], lambda name, _: F.array_contains("columns", name)
    )
    return F.col(item).withField("fields", fields)


def _request_status() -> Column:
    """Derive a request's status from its ``curr`` and ``base`` payload summaries."""
    columns = F.col("curr.columns")

    def has_missing_columns(side: str) -> Column:
        missing_cols = F.array_except(columns, F.col(side)["complete_keys"])
        return (F.col(side)["n"] > 0) & (F.size(missing_cols) > 0)

    return (
        F.when(F.isnull("curr") | F.isnull("base"), "missing_payload")
        .when(F.isnull("curr.n") | F.isnull("base.n"), "malformed")
        .when(F.col("curr.n") == 0, "empty_current")
        .when(columns.isNull() | ~F.array_contains(columns, KEY), "no_key")
        .when(F.arrays_overlap(columns, F.transform(columns, base_name)), "name_clash")
        .when(has_missing_columns("curr") | has_missing_columns("base"), "bad_record")
        .otherwise("ok")
    )


def _pair_ids() -> list[Column]:
    return [
        F.col("request_id"),
        F.col("current.pos").alias("curr_pos"),
        F.col("base.pos").alias("base_pos"),
    ]
