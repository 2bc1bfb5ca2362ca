"""Apply user-defined Python functions to a DataFrame in Arrow batches.

Use these only for logic that Spark's built-in functions cannot express. A task may be retried, so
a rule should be free of side effects.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

_OUTPUT_BATCH_ROWS = 10_000


def map_column(
    value: Column | str, rule: Callable[[Any], Any], result_type: DataType | str
) -> Column:
    """Apply ``rule`` to each non-null value of a column. Nulls pass through unchanged."""
    data_type = _parsed(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply_rule(values: pa.Array) -> pa.Array:
        results = [
            None if item is None else rule(item) for item in _to_python_list(values)
        ]
        return pa.array(results, arrow_type)

    return F.arrow_udf(apply_rule, data_type)(value)


def flat_map_rows(
    df: DataFrame,
    rule: Callable[..., Iterable[Mapping[str, Any]]],
    schema: StructType | str,
    parameters: Mapping[str, Any] | None = None,
    teardown: Callable[[], None] | None = None,
) -> DataFrame:
    """Replace each row with the zero or more rows that ``rule(row, **parameters)`` yields.

    Rows are dictionaries keyed by column name, and output rows must match ``schema``. Output is
    emitted in fixed-size batches, regardless of how many rows one input row yields. ``teardown``
    runs once at the end of each task that had input, even if the rule fails.
    """
    output_schema = _parsed(schema)
    arrow_type = to_arrow_type(output_schema)
    column_names = df.columns
    rule_kwargs = dict(parameters or {})

    def apply_rule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            dict(zip(column_names, values))
            for batch in batches
            for values in zip(*map(_to_python_list, batch.columns))
        )
        results = (result for row in rows for result in rule(row, **rule_kwargs))
        try:
            for chunk in batched(results, _OUTPUT_BATCH_ROWS):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))
        finally:
            if teardown is not None:
                teardown()

    return df.mapInArrow(apply_rule, output_schema)


def _to_python_list(values: pa.Array) -> list:
    """Convert an Arrow array to a list, using NumPy (several times faster) when it is lossless."""
    is_string = pa.types.is_string(values.type) or pa.types.is_large_string(values.type)
    if is_string or (pa.types.is_integer(values.type) and values.null_count == 0):
        return values.to_numpy(zero_copy_only=False).tolist()
    return values.to_pylist()


def _parsed(data_type: DataType | str) -> DataType:
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type
