"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    pmod,
    substring_index,
    year,
)

from tracelake.functions.numbers import integer_divide


def seconds(amount: float) -> Column:
    """Return an interval literal of `amount` seconds."""
    return expr(f"INTERVAL '{amount:f}' SECOND")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`."""
    return integer_divide(end - start, seconds(0.000001))


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from `start` to `end`, truncated toward zero."""
    return integer_divide(end - start, seconds(0.001))


def epoch_micros(ts: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), ts)


def time_bucket_index(ts: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `ts`, counted from the Unix epoch."""
    micros = epoch_micros(ts)
    bucket_micros = lit(bucket_seconds * 1_000_000)
    return integer_divide(micros - pmod(micros, bucket_micros), bucket_micros)


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), lit(0), lit(0))


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return substring_index(ts.cast("string"), ".", 1)
