"""Strict decoding of JSON records into all-string rows.

A record is valid if its text is exactly one JSON object with a string value for every required
key. Keys are case-sensitive, extra keys are ignored, and a duplicate key takes its last value.
Values are never trimmed or cast, so ids keep their leading zeros.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.columns import (
    named,
    require_distinct_names,
    with_column_evaluated_once,
)
from tallydiff.functions.json_values import (
    is_blank,
    extract_string_fields,
    with_parsed_json,
)
from tallydiff.functions.metrics import FIELDS
from tallydiff.operators.reshape import flatten_structs


def decode_records(
    records: DataFrame,
    columns: Sequence[str] = FIELDS,
    json_col: str = "body",
    strict: bool = False,
) -> DataFrame:
    """Return the valid records, with ``json_col`` replaced by the decoded ``columns``.

    Invalid records are dropped or, with ``strict``, fail any action that reads them.
    """
    valid_records = validate_records(records, columns, json_col, strict).where(
        F.isnull("reason")
    )
    return unpack_record(valid_records.drop(json_col, "reason", "field_name"))


def get_rejected_records(
    records: DataFrame, columns: Sequence[str] = FIELDS, json_col: str = "body"
) -> DataFrame:
    """Return the original invalid records, with ``reason`` and ``field_name`` added."""
    return (
        validate_records(records, columns, json_col)
        .where(F.isnotnull("reason"))
        .drop("record")
    )


def validate_records(
    records: DataFrame,
    columns: Sequence[str] = FIELDS,
    json_col: str = "body",
    strict: bool = False,
) -> DataFrame:
    """Add ``record`` (a struct of the decoded ``columns``), ``reason`` and ``field_name``.

    For a valid record, ``reason`` and ``json_col`` are null. An invalid record retains its raw text
    and any columns that could be decoded. Its reason is ``empty``, ``malformed`` or ``not_object``,
    or else ``missing_field``, ``null_field`` or ``not_string`` with the first invalid column in
    ``field_name``.
    """
    if not columns:
        raise ValueError("Name at least one column to decode")
    require_distinct_names(columns)
    require_distinct_names([*records.columns, "record", "reason", "field_name"])
    parsed = with_parsed_json(records, "_json", named(json_col), columns)
    decoded = with_column_evaluated_once(
        parsed, "record", extract_string_fields(F.col("_json"), columns)
    )
    validated = with_column_evaluated_once(
        decoded, "_fault", _validation_error(named(json_col), columns)
    )
    if strict:
        message = F.concat_ws(
            " ", F.lit("Invalid record:"), "_fault.*", named(json_col)
        )
        # Assert inside a filter so the check cannot be pruned and even a count() fails.
        validated = validated.where(F.assert_true(F.isnull("_fault"), message).isNull())
    return validated.select(
        *map(named, records.columns), "record", "_fault.*"
    ).withColumn(json_col, F.when(F.isnotnull("reason"), named(json_col)))


def unpack_record(validated: DataFrame) -> DataFrame:
    """Flatten the ``record`` struct into top-level columns."""
    return flatten_structs(validated, {"record": ""})


def _validation_error(raw_json: Column, columns: Sequence[str]) -> Column:
    """Return a struct of ``reason`` and ``field_name``, evaluated only for invalid records."""
    fields = F.col("record")
    is_valid = reduce(and_, (fields[name].isNotNull() for name in columns))
    first_invalid_field = F.coalesce(
        *(F.when(fields[name].isNull(), name) for name in columns)
    )
    value = F.try_element_at(
        F.col("_json").try_cast("map<string,variant>"), first_invalid_field
    )
    reason = (
        F.when(is_blank(raw_json), "empty")
        .when(F.isnull("_json"), "malformed")
        .when(fields.isNull(), "not_object")
        .when(value.isNull(), "missing_field")
        .when(F.is_variant_null(value), "null_field")
        .otherwise("not_string")
    )
    field_name = F.when(fields.isNotNull(), first_invalid_field)
    return F.when(
        ~is_valid, F.struct(reason.alias("reason"), field_name.alias("field_name"))
    )
