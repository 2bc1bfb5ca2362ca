"""Regular-expression matches with their positions, from built-in functions alone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

LengthFunction = Callable[[Column], Column]
"""The size of a piece of text, in the unit that positions are wanted in."""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, even where a lambda uses it per element."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """The running sum or maximum of an array of non-negative integers.

    Each pass merges the array with itself shifted twice as far as before. That takes n log n
    steps, where growing the result one element at a time would take n squared.
    """

    def scan(start: Column) -> Column:
        size = F.size(start)
        passes = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(size, F.lit(1)))).cast("int")
        )

        def shift_and_merge(totals: Column, number: Column) -> Column:
            shift = F.least(F.pow(2, number).cast("int"), size)
            shifted = F.concat(
                F.array_repeat(F.lit(0), shift), F.slice(totals, 1, size - shift)
            )
            return F.zip_with(totals, shifted, merge)

        return F.aggregate(passes, start, shift_and_merge)

    return let(values.cast("array<int>"), scan)


def find_match_spans(
    text: Column, pattern: Column, measure: LengthFunction = F.length
) -> Column:
    """The leftmost non-overlapping matches as structs of ``value``, ``start`` and ``end``.

    Positions count from 0 and the end is exclusive. The pattern must not match empty text. A text
    without a match is searched only once.
    """

    def locate(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: measure(gap) + measure(value)
        )
        spans = F.zip_with(
            values,
            prefix_scan(strides, lambda a, b: a + b),
            lambda value, end: F.struct(
                value.alias("value"),
                (end - measure(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), locate)


def max_preceding_end(spans: Column) -> Column:
    """For each span of an array, the greatest ``end`` among those before it; -1 for the first."""
    furthest = prefix_scan(spans["end"], lambda a, b: F.greatest(a, b))
    return F.slice(F.concat(F.array(F.lit(-1)), furthest), 1, F.size(spans))
