"""Fallback to Python's ``json`` module for rare inputs that Spark's parser cannot represent.

Callers pass null for all other rows, so ordinary JSON never leaves the JVM.
"""

import json
import re
from collections.abc import Callable, Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Size limits of Spark's parser.
_MAX_STRING_LENGTH = 20_000_000
_MAX_VARIANT_BYTES = 128 << 20
# No operator reads beyond this nesting depth, except through the raw JSON text.
_MAX_READ_DEPTH = 8
_STRING_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"')
_ELEMENT_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n,]*")


def simplify_oversized_json(text: Column, keys: Collection[str] | None) -> Column:
    """Simplify JSON that exceeds Spark's size, depth or precision limits; null if malformed.

    Strings and JSON types are preserved. Long integers, floats, and containers nested deeper than
    any record field retain only their type. If ``keys`` is given, a top-level object is pruned to
    those keys. Well-formed JSON that still cannot be parsed fails the job with a descriptive error
    instead of being treated as malformed.
    """
    return _apply_to_non_null(
        lambda raw_json: _simplify_json(raw_json, keys), "string", pa.string(), text
    )


def extract_raw_elements(array_text: Column) -> Column:
    """Return the raw text of each element of a well-formed JSON array, without line breaks."""
    return _apply_to_non_null(
        _split_json_array, "array<string>", pa.list_(pa.string()), array_text
    )


def _apply_to_non_null(
    convert: Callable[[str], object],
    spark_type: str,
    arrow_type: pa.DataType,
    text: Column,
) -> Column:
    @F.arrow_udf(spark_type)
    def json_outliers(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), arrow_type)
        return pa.array(
            [text and convert(text) for text in texts.to_pylist()], arrow_type
        )

    return json_outliers(text)


def _build_decoder() -> json.JSONDecoder:
    # Using int() as parse_constant rejects NaN and Infinity, which are not valid JSON.
    return json.JSONDecoder(
        parse_int=lambda digits: int(digits) if len(digits) <= 18 else 0.5,
        parse_float=lambda _: 0.5,
        parse_constant=int,
    )


def _simplify_json(text: str, keys: Collection[str] | None) -> str | None:
    try:
        value = _build_decoder().decode(text)
    except ValueError:
        return None
    except RecursionError:
        stripped = _STRING_PATTERN.sub("", text)
        if stripped.count("[") != stripped.count("]") or stripped.count(
            "{"
        ) != stripped.count("}"):
            return None
        raise ValueError(
            f"JSON text is nested too deeply to read: {text[:60]}"
        ) from None
    if keys is not None and isinstance(value, dict):
        value = {key: item for key, item in value.items() if key in keys}
    simplified = json.dumps(
        _prune_to_depth(value, _MAX_READ_DEPTH), separators=(",", ":")
    )
    if len(simplified) > _MAX_VARIANT_BYTES:
        raise ValueError(
            f"JSON text of {len(text):,} characters is too large to read; split it"
        )
    return simplified


def _prune_to_depth(value: object, depth: int) -> object:
    if isinstance(value, dict):
        return {
            key: _prune_to_depth(item, depth - 1)
            for key, item in value.items()
            if depth
        }
    if isinstance(value, list):
        return [_prune_to_depth(item, depth - 1) for item in value if depth]
    if isinstance(value, str) and len(value) > _MAX_STRING_LENGTH:
        raise ValueError(
            f"A JSON string of {len(value):,} characters is too long to read"
        )
    return value


def _split_json_array(text: str) -> list[str]:
    decoder, elements = _build_decoder(), []
    end = text.index("[") + 1
    while text[start := _ELEMENT_SEPARATOR_PATTERN.match(text, end).end()] != "]":
        _, end = decoder.raw_decode(text, start)
        # Literal line breaks can only occur between tokens, never inside a string.
        elements.append(text[start:end].replace("\r", "").replace("\n", ""))
    return elements
