"""Parse long-form records: JSON arrays of ``{"column": name, "value": text}`` pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.columns import (
    named,
    require_distinct_names,
    with_column_evaluated_once,
)
from tallydiff.functions.json_values import (
    is_blank,
    extract_string_fields_per_element,
    with_parsed_json,
)
from tallydiff.functions.metrics import FIELDS


def validate_entries(
    entries: DataFrame,
    columns: Sequence[str] = FIELDS,
    keep: Sequence[str] = (),
    complete: bool = False,
) -> DataFrame:
    """Validate entries and pivot them to one row per ``entry_id``.

    The output also has the ``keep`` columns, the pivoted ``columns``, ``reason`` and ``pairs``. For
    a valid entry, ``reason`` and ``pairs`` are null, as is any column that has no pair or whose
    value is not a JSON string. An invalid entry retains its raw text, and its reason is ``empty``,
    ``malformed``, ``not_array``, ``unnamed_pair`` or ``repeated_name``, or ``incomplete`` if
    ``complete`` is set and a column would be null. Messages are deduplicated after decoding, when
    the rows are smaller.
    """
    require_distinct_names(["entry_id", *keep, *columns, "reason", "pairs"])
    parsed = with_parsed_json(entries, "json", "pairs")
    extracted = with_column_evaluated_once(
        parsed,
        "items",
        extract_string_fields_per_element(F.col("json"), ["column", "value"]),
    )
    column_names = F.col("items.column")
    reason = (
        F.when(is_blank("pairs"), "empty")
        .when(F.isnull("json"), "malformed")
        .when(F.isnull("items"), "not_array")
        .when(F.exists(column_names, F.isnull), "unnamed_pair")
        .when(
            F.size(F.array_distinct(column_names)) < F.size(column_names),
            "repeated_name",
        )
    )
    if complete:
        non_null_cols = F.filter("items", lambda pair: pair["value"].isNotNull())[
            "column"
        ]
        reason = reason.when(
            F.size(F.array_except(F.lit(list(columns)), non_null_cols)) > 0,
            "incomplete",
        )
    is_valid = F.isnull("reason")
    return (
        with_column_evaluated_once(extracted, "reason", reason)
        .withColumn("record", F.when(is_valid, F.map_from_entries("items")))
        .select(
            "entry_id",
            *keep,
            *(F.col("record")[name].alias(name) for name in columns),
            "reason",
            F.when(~is_valid, F.col("pairs")).alias("pairs"),
        )
        .distinct()
    )


def pivot_entries(entries: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """Return ``entry_id`` and the pivoted ``columns`` for each valid entry."""
    validated = validate_entries(entries, columns)
    return validated.where(F.isnull("reason")).select("entry_id", *map(named, columns))
