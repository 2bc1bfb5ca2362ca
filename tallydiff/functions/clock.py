"""Conversions between wall-clock times (``TIMESTAMP_NTZ``) and the instants watermarks require.

A plain cast uses the session time zone, where daylight saving skips and repeats hours. These
conversions use the offset from a fixed origin instead, so results are independent of time zone.
Spark's initial watermark is the Unix epoch, and rows at or before it are dropped. The origin is
therefore year 0, which shifts every timestamp past the epoch by the same whole number of days.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ORIGIN = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def wall_clock_to_instant(wall_clock: Column) -> Column:
    """Convert a wall-clock time to a shifted instant for watermarking."""
    return F.timestamp_seconds((wall_clock - F.expr(_ORIGIN)).cast("decimal(20, 6)"))


def instant_to_wall_clock(instant: Column) -> Column:
    """Convert a shifted instant back to its wall-clock time."""
    return F.expr(_ORIGIN) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
        instant
    )
