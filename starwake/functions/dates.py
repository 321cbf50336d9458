"""Date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, weekday

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    seconds = (timestamp - expr(_EPOCH)).cast("decimal(18, 6)")
    return (seconds * MICROS_PER_SECOND).cast("long")
