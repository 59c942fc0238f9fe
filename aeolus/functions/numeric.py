"""Numeric helpers: NaN handling, rounding, safe floors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN -> NULL, other values unchanged."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def to_double(c: Column) -> Column:
    """Text or number -> DOUBLE; numbers quoted as text count, junk is NULL."""
    return F.regexp_replace(c.cast("string"), '"', "").try_cast("double")


def round_even(c: Column, places: int) -> Column:
    """Round half to even; NULL stays NULL."""
    return F.bround(c, places)


def floor_at_zero(c: Column) -> Column:
    """max(c, 0) that keeps NULL as NULL (``greatest`` alone would invent a 0)."""
    return F.when(c.isNull(), c).otherwise(F.greatest(c, F.lit(0.0)))
