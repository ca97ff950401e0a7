"""Small column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def distinct_from(a: Column, b: Column) -> Column:
    """``a IS DISTINCT FROM b``: NULL against a value counts as a difference, NULL against NULL does not."""
    return ~a.eqNullSafe(b)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (timestamps with or without time zone)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, rounded down (towards minus infinity)."""
    micros = micros_between(start, end)
    whole = micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))
    return (whole / F.lit(MICROS_PER_SECOND)).cast("bigint")


def text_of(c: Column) -> Column:
    """The value as text; numbers in plain decimal digits, NULL stays NULL."""
    return c.cast("string")
