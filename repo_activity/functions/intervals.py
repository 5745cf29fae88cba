"""Exact whole-second differences between timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds (exact long arithmetic)."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def seconds_truncated(start, end) -> Column:
    """``end - start`` in whole seconds, truncated toward zero."""
    micros = micros_between(start, end)
    # Spark's % keeps the sign of the dividend, so this truncates toward zero.
    return ((micros - micros % F.lit(MICROS)) / F.lit(MICROS)).cast("long")


def seconds_floor(start, end) -> Column:
    """``end - start`` in whole seconds, rounded down (toward minus infinity)."""
    micros = micros_between(start, end)
    return ((micros - F.pmod(micros, F.lit(MICROS))) / F.lit(MICROS)).cast("long")
