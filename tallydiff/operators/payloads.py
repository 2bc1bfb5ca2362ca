"""Parse and profile full snapshots, each a JSON array of records in the ``payload`` column.

A payload is valid only if it is exactly one well-formed JSON array. Its columns are the keys of
its first record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.columns import with_column_evaluated_once
from tallydiff.functions.json_values import (
    is_blank,
    json_kind,
    extract_string_fields,
    extract_string_maps,
    with_array_elements,
    with_parsed_json,
)
from tallydiff.functions.metrics import KEY
from tallydiff.plans.ordered import with_previous_row
from tallydiff.plans.workspace import materialize


def explode_payloads(payloads: DataFrame, key: str = KEY) -> DataFrame:
    """Explode payloads to one row per element, with one error row per invalid payload.

    An element row has its zero-based ``pos``, its JSON ``kind``, the string value of ``key`` if
    any, and its single-line JSON text in ``element``. An invalid payload retains its raw text in
    ``payload``, and its ``reason`` is ``empty``, ``malformed`` or ``not_array``.
    """
    is_invalid = F.isnull("elements")
    reason = (
        F.when(is_blank("payload"), "empty")
        .when(F.isnull("json"), "malformed")
        .otherwise("not_array")
    )
    validated = with_array_elements(payloads, "payload").select(
        "payload_id",
        "elements",
        F.when(is_invalid, reason).alias("reason"),
        F.when(is_invalid, F.col("payload")).alias("payload"),
    )
    return (
        validated.select("*", F.posexplode_outer("elements").alias("pos", "found"))
        .where(F.isnotnull("pos") | F.isnotnull("reason"))
        .select(
            "payload_id",
            "pos",
            json_kind(F.col("found.item")).alias("kind"),
            extract_string_fields(F.col("found.item"), [key])[key].alias(key),
            "found.element",
            "reason",
            "payload",
        )
    )


def with_records(payloads: DataFrame) -> DataFrame:
    """Add ``records``, one string map per element, or null if the payload is not an array."""
    parsed = with_parsed_json(payloads, "json", "payload")
    return with_column_evaluated_once(
        parsed, "records", extract_string_maps(F.col("json"))
    ).drop("json")


def with_columns(payloads: DataFrame) -> DataFrame:
    """Add ``columns``, the keys of the first element, or null if it is not an object."""
    parsed = with_parsed_json(payloads, "json", "payload")
    first_record = F.try_variant_get("json", "$[0]", "map<string,variant>")
    return with_column_evaluated_once(parsed, "columns", F.map_keys(first_record)).drop(
        "json"
    )


def profile_payload_keys(payloads: DataFrame) -> DataFrame:
    """Count records and string values per payload and key, and flag keys in the first record.

    Keys missing from the first record are excluded from comparisons.
    """
    return (
        with_records(payloads)
        .select("payload_id", F.posexplode("records").alias("pos", "record"))
        .select("payload_id", "pos", F.explode("record").alias("column_name", "text"))
        .groupBy("payload_id", "column_name")
        .agg(
            F.count("*").alias("n_records"),
            F.count("text").alias("n_strings"),
            (F.min("pos") == 0).alias("in_first"),
        )
    )


def detect_column_drift(payloads: DataFrame) -> DataFrame:
    """Return columns ``added`` or ``dropped`` since the previous usable payload of the same feed."""
    schemas = (
        with_columns(payloads.where(F.isnotnull("feed")))
        .where(F.isnotnull("columns"))
        .select("feed", "received_at", "payload_id", "columns")
    )
    # Materialize first: range partitioning samples its input and would parse the JSON again.
    materialized = materialize(schemas, "layouts")
    with_previous = with_previous_row(
        materialized, "feed", ["received_at", "payload_id"]
    )
    current = F.col("columns")
    previous = F.col("previous.columns")
    changes = F.concat(
        _tag_column_difference(current, previous, "added"),
        _tag_column_difference(previous, current, "dropped"),
    )
    return with_previous.select("*", F.inline(changes)).select(
        "payload_id",
        "column_name",
        "feed",
        F.col("previous.payload_id").alias("base_payload_id"),
        "drift",
    )


def _tag_column_difference(
    left_cols: Column, right_cols: Column, drift_type: str
) -> Column:
    return F.transform(
        F.array_except(left_cols, right_cols),
        lambda name: F.struct(
            name.alias("column_name"), F.lit(drift_type).alias("drift")
        ),
    )
