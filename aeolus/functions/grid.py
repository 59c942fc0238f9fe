"""Grid geometry and unit conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeolus.functions.numeric import nan_to_null

CELL_DEGREES = 0.25


def snap(c: Column, step: float = CELL_DEGREES) -> Column:
    """Nearest multiple of ``step``; half-way ties go to the larger value."""
    return F.floor(c / F.lit(step) + F.lit(0.5)) * F.lit(step)


def snap_longitude(lon: Column, step: float = CELL_DEGREES) -> Column:
    """Longitude -> nearest cell on a 0..360 grid, wrapping at 360."""
    snapped = snap(F.pmod(lon, F.lit(360.0)), step)
    return F.when(snapped >= F.lit(360.0), snapped - F.lit(360.0)).otherwise(snapped)


def kelvin_to_celsius(c: Column) -> Column:
    return nan_to_null(c) - F.lit(273.15)


def pa_to_hpa(c: Column) -> Column:
    return nan_to_null(c) / F.lit(100.0)


def wind_speed(u: Column, v: Column) -> Column:
    """sqrt(u^2 + v^2); NULL if either component is NULL or NaN."""
    u, v = nan_to_null(u), nan_to_null(v)
    return F.sqrt(u * u + v * v)


def wind_direction(u: Column, v: Column) -> Column:
    """Compass direction the wind blows from, in [0, 360); NULL when calm."""
    u, v = nan_to_null(u), nan_to_null(v)
    deg = F.pmod(F.lit(270.0) - F.degrees(F.atan2(v, u)), F.lit(360.0))
    return F.when((u == 0) & (v == 0), F.lit(None).cast("double")).otherwise(deg)
