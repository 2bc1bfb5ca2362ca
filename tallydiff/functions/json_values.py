"""Strict JSON parsing on the JVM, built on Spark's variant type.

``from_json`` alone is too permissive for validation: it coerces the number ``12`` to the string
``"12"``, cannot distinguish a missing key from a null, and ignores content after the first value.
A variant preserves the JSON type of every value.

The ``extract_string_*`` functions cast values to binary first. Only a JSON string can be cast to
binary, so every other type becomes null instead of being coerced to a string.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from tallydiff.functions.columns import with_column_evaluated_once
from tallydiff.functions.json_outliers import (
    extract_raw_elements,
    simplify_oversized_json,
)

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Spark's parser also rejects valid JSON beyond its limits, the lowest of which is 1,000 digits.
_MIN_OVERSIZED_LENGTH = 1000
# Exponents, 38-digit numbers and surrogate escapes may not round-trip through a variant.
_LOSSY_ROUND_TRIP_PATTERN = r"[0-9](?:[eE][-+0-9]|[0-9.]{37})|\\u[dD][89a-fA-F]"


def with_parsed_json(
    df: DataFrame, name: str, text: Column | str, keys: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``text`` into a variant column, which is null unless it is exactly one JSON value.

    For duplicate keys, the last value wins. Spark only supports this through a session config,
    which this function enables. Long inputs that Spark's parser rejects fall back to
    :func:`~tallydiff.functions.json_outliers.simplify_oversized_json`. Pass the ``keys`` that will
    be read so that oversized values under other keys cannot cause a failure.
    """
    return _parsed(df, name, text, keys).drop("_refused")


def with_array_elements(df: DataFrame, text_column: str) -> DataFrame:
    """Add the parsed ``json`` and, for arrays, ``elements``: structs of ``item`` and ``element``.

    ``item`` is a variant, and ``element`` is single-line JSON that preserves the exact input value.
    The raw text is used wherever serializing the variant could be lossy.
    """
    parsed = _parsed(df, "json", text_column, keys=None)
    with_items = with_column_evaluated_once(
        parsed, "_items", F.col("json").try_cast("array<variant>")
    )
    needs_raw_text = F.isnotnull("_items") & (
        F.col("_refused") | F.col(text_column).rlike(_LOSSY_ROUND_TRIP_PATTERN)
    )
    elements = F.zip_with(
        "_items",
        F.coalesce("_sources", F.array()),
        lambda item, raw_text: F.struct(
            item.alias("item"), F.coalesce(raw_text, F.to_json(item)).alias("element")
        ),
    )
    with_raw_text = with_items.withColumn(
        "_sources", extract_raw_elements(F.when(needs_raw_text, F.col(text_column)))
    )
    return with_column_evaluated_once(with_raw_text, "elements", elements).drop(
        "_refused", "_items", "_sources"
    )


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or only JSON whitespace."""
    return F.isnull(text) | F.regexp_like(text, F.lit(r"\A[ \t\r\n]*\z"))


def json_kind(value: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    # Schema inference is expensive for objects and arrays, so detect those with casts first.
    scalar_type = F.schema_of_variant(value)
    return (
        F.when(value.try_cast("struct<>").isNotNull(), "object")
        .when(value.try_cast("array<variant>").isNotNull(), "array")
        .when(F.is_variant_null(value), "null")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def extract_string_fields(value: Column, keys: Sequence[str]) -> Column:
    """Extract an object's string values for ``keys`` into a struct; null for non-objects."""
    return value.try_cast(_build_struct_type(keys, BinaryType())).cast(
        _build_struct_type(keys, StringType())
    )


def extract_string_fields_per_element(value: Column, keys: Sequence[str]) -> Column:
    """Apply :func:`extract_string_fields` to each array element; null for non-arrays."""
    as_binary = value.try_cast(ArrayType(_build_struct_type(keys, BinaryType())))
    return as_binary.cast(ArrayType(_build_struct_type(keys, StringType())))


def extract_string_maps(value: Column) -> Column:
    """Convert each array element to a map of all its fields; null for non-arrays.

    Non-object elements become null maps, and non-string values become null.
    """
    return value.try_cast("array<map<string,binary>>").cast("array<map<string,string>>")


def _parsed(
    df: DataFrame, name: str, text: Column | str, keys: Sequence[str] | None
) -> DataFrame:
    """Add the parsed variant and a ``_refused`` flag, set when Spark's parser returned no value.

    Spark's parser stops after the first complete value. To detect trailing content, the text is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as the
    second element only if the text contains exactly one value.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    value = F.when(is_single_value, F.try_variant_get("_sealed", "$[0]", "variant"))
    first_pass = with_column_evaluated_once(
        df.withColumn("_sealed", wrapped), "_value", value
    )
    needs_fallback = F.isnull("_value") & (
        F.octet_length(text) >= _MIN_OVERSIZED_LENGTH
    )
    fallback_value = F.parse_json(
        simplify_oversized_json(F.when(needs_fallback, F.make_valid_utf8(text)), keys)
    )
    parsed = with_column_evaluated_once(
        first_pass, name, F.coalesce("_value", fallback_value)
    )
    return parsed.withColumn("_refused", F.isnull("_value")).drop("_sealed", "_value")


def _build_struct_type(names: Sequence[str], field_type: DataType) -> StructType:
    return StructType([StructField(name, field_type) for name in names])
