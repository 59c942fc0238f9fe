"""Decoded global grid -> per-location forecast rows.

The grid table is long: one row per (run, horizon, field, layer, cell).  The
decoding path keeps it long for as long as possible: locations are snapped
to integer cell coordinates and the grid is semi-joined to those cells first
(an equi-join, not a nearest-neighbour search), so only the handful of cells
that carry a location survive into the pivot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolus.constants import GRID_FIELDS, GRID_MODEL, MEASURES
from aeolus.functions.grid import kelvin_to_celsius, pa_to_hpa, snap, snap_longitude, wind_direction, wind_speed
from aeolus.functions.numeric import nan_to_null
from aeolus.functions.times import hours

CELL_KEYS = ("run_time", "horizon_hours", "latitude", "longitude")

# Grid field -> (measure, conversion) for fields that map one to one.
UNIT_FIELDS = {
    "t2m": ("temperature_c", kelvin_to_celsius),
    "r2": ("humidity_pct", nan_to_null),
    "sp": ("pressure_hpa", pa_to_hpa),
    "tp": ("precipitation_mm", nan_to_null),
    "tcc": ("cloud_cover_pct", nan_to_null),
}


def normalize_grid_units(grid: DataFrame) -> DataFrame:
    """Rows of the unit-mapped fields, renamed to measures and converted; NaN -> NULL.

    Precipitation is copied as is even though the source accumulates it over
    several hours.
    """
    g = grid.where(F.col("field").isin(list(UNIT_FIELDS)))
    variable = F.lit(None).cast("string")
    value = F.lit(None).cast("double")
    for field, (measure, convert) in UNIT_FIELDS.items():
        variable = F.when(F.col("field") == field, F.lit(measure)).otherwise(variable)
        value = F.when(F.col("field") == field, convert(F.col("value"))).otherwise(value)
    return g.select("run_time", "horizon_hours", "layer", "latitude", "longitude", variable.alias("variable"), value.alias("value"))


def wind_from_components(grid: DataFrame) -> DataFrame:
    """Speed and direction per (run, horizon, layer, cell) having u10 or v10."""
    g = grid.where(F.col("field").isin("u10", "v10"))
    keys = ["run_time", "horizon_hours", "layer", "latitude", "longitude"]
    uv = g.groupBy(*keys).agg(
        F.max(F.when(F.col("field") == "u10", nan_to_null(F.col("value")))).alias("u"),
        F.max(F.when(F.col("field") == "v10", nan_to_null(F.col("value")))).alias("v"),
    )
    return uv.select(*keys, wind_speed(F.col("u"), F.col("v")).alias("wind_speed_ms"), wind_direction(F.col("u"), F.col("v")).alias("wind_direction_deg"))


def pivot_grid_fields(grid: DataFrame, fields: Sequence[str] = GRID_FIELDS) -> DataFrame:
    """One row per (run, horizon, cell) with a column per wanted field; the
    lowest layer wins, NaN kept, NULL when absent."""
    g = grid.where(F.col("field").isin(list(fields)))
    aggs = [F.min_by(F.col("value"), F.when(F.col("field") == f, F.col("layer"))).alias(f) for f in fields]
    return g.groupBy(*CELL_KEYS).agg(*aggs)


def location_cells(locations: DataFrame) -> DataFrame:
    """Each location's nearest 0.25-degree cell, longitude wrapped to 0..360."""
    return locations.select(
        "location_id",
        snap(F.col("latitude")).alias("cell_latitude"),
        snap_longitude(F.col("longitude")).alias("cell_longitude"),
    )


def nearest_grid_cell(locations: DataFrame, grid: DataFrame) -> DataFrame:
    """Cell per location and whether the grid holds any row there."""
    cells = location_cells(locations)
    wanted = cells.select(F.col("cell_latitude").alias("latitude"), F.col("cell_longitude").alias("longitude")).distinct()
    present = grid.select("latitude", "longitude").join(wanted, ["latitude", "longitude"], "left_semi").distinct()
    present = present.select(F.col("latitude").alias("cell_latitude"), F.col("longitude").alias("cell_longitude"), F.lit(True).alias("has_data"))
    out = cells.join(present, ["cell_latitude", "cell_longitude"], "left")
    return out.select("location_id", "cell_latitude", "cell_longitude", F.coalesce("has_data", F.lit(False)).alias("has_data"))


def grid_forecasts(grid: DataFrame, locations: DataFrame, model: str = GRID_MODEL, max_horizon: int | None = None) -> DataFrame:
    """Forecast rows for every run and location at the location's cell.

    With ``max_horizon`` only horizons from 1 to that hour.
    """
    cells = location_cells(locations)
    wanted = cells.select(F.col("cell_latitude").alias("latitude"), F.col("cell_longitude").alias("longitude")).distinct()
    g = grid.where(F.col("field").isin(list(GRID_FIELDS)))
    if max_horizon is not None:
        g = g.where(F.col("horizon_hours").between(1, max_horizon))
    g = g.join(wanted, ["latitude", "longitude"], "left_semi")
    wide = pivot_grid_fields(g)
    at_loc = wide.join(
        cells.withColumnRenamed("cell_latitude", "latitude").withColumnRenamed("cell_longitude", "longitude"),
        ["latitude", "longitude"],
    )
    return at_loc.select(
        "run_time",
        (F.col("run_time") + hours(F.col("horizon_hours"))).alias("valid_time"),
        "location_id",
        F.lit(model).alias("model"),
        F.col("horizon_hours").cast("int").alias("horizon_hours"),
        kelvin_to_celsius(F.col("t2m")).alias("temperature_c"),
        nan_to_null(F.col("tp")).alias("precipitation_mm"),
        wind_speed(F.col("u10"), F.col("v10")).alias("wind_speed_ms"),
        wind_direction(F.col("u10"), F.col("v10")).alias("wind_direction_deg"),
        nan_to_null(F.col("r2")).alias("humidity_pct"),
        pa_to_hpa(F.col("sp")).alias("pressure_hpa"),
        nan_to_null(F.col("tcc")).alias("cloud_cover_pct"),
    )


FORECAST_COLUMNS = ("run_time", "valid_time", "location_id", "model", "horizon_hours", *MEASURES)


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
NORMALIZE_GRID_UNITS_SQL = """
SELECT run_time, horizon_hours, layer, latitude, longitude,
       CASE field WHEN 't2m' THEN 'temperature_c' WHEN 'sp' THEN 'pressure_hpa' WHEN 'r2' THEN 'humidity_pct'
                  WHEN 'tp' THEN 'precipitation_mm' ELSE 'cloud_cover_pct' END AS variable,
       CASE WHEN isnan(value) THEN NULL
            WHEN field = 't2m' THEN value - 273.15 WHEN field = 'sp' THEN value / 100 ELSE value END AS value
FROM grid_values WHERE field IN ('t2m', 'r2', 'sp', 'tp', 'tcc')
"""

PIVOT_GRID_FIELDS_SQL = """
SELECT run_time, horizon_hours, latitude, longitude,
       arg_min_null(value, layer) FILTER (WHERE field = 't2m') AS t2m,
       arg_min_null(value, layer) FILTER (WHERE field = 'r2') AS r2,
       arg_min_null(value, layer) FILTER (WHERE field = 'sp') AS sp,
       arg_min_null(value, layer) FILTER (WHERE field = 'tp') AS tp,
       arg_min_null(value, layer) FILTER (WHERE field = 'tcc') AS tcc,
       arg_min_null(value, layer) FILTER (WHERE field = 'u10') AS u10,
       arg_min_null(value, layer) FILTER (WHERE field = 'v10') AS v10
FROM grid_values WHERE field IN ('t2m', 'r2', 'sp', 'tp', 'tcc', 'u10', 'v10')
GROUP BY run_time, horizon_hours, latitude, longitude
"""

WIND_FROM_COMPONENTS_SQL = """
WITH uv AS (
  SELECT run_time, horizon_hours, layer, latitude, longitude,
         max(CASE WHEN field = 'u10' AND NOT isnan(value) THEN value END) AS u,
         max(CASE WHEN field = 'v10' AND NOT isnan(value) THEN value END) AS v
  FROM grid_values WHERE field IN ('u10', 'v10')
  GROUP BY run_time, horizon_hours, layer, latitude, longitude)
SELECT run_time, horizon_hours, layer, latitude, longitude, sqrt(u * u + v * v) AS wind_speed_ms,
       CASE WHEN u = 0 AND v = 0 THEN NULL
            ELSE ((270 - degrees(atan2(v, u))) % 360 + 360) % 360 END AS wind_direction_deg
FROM uv
"""

NEAREST_GRID_CELL_SQL = """
WITH c AS (
  SELECT location_id, floor(latitude / 0.25 + 0.5) * 0.25 AS cell_latitude,
         floor((((longitude % 360) + 360) % 360) / 0.25 + 0.5) * 0.25 AS lon
  FROM locations)
SELECT location_id, cell_latitude, CASE WHEN lon >= 360 THEN lon - 360 ELSE lon END AS cell_longitude,
       EXISTS (SELECT 1 FROM grid_values g WHERE g.latitude = c.cell_latitude
                 AND g.longitude = CASE WHEN lon >= 360 THEN lon - 360 ELSE lon END) AS has_data
FROM c
"""

GRID_FORECASTS_SQL = """
WITH c AS (
  SELECT location_id, floor(latitude / 0.25 + 0.5) * 0.25 AS lat,
         floor((((longitude % 360) + 360) % 360) / 0.25 + 0.5) * 0.25 AS lon0
  FROM locations),
cells AS (SELECT location_id, lat, CASE WHEN lon0 >= 360 THEN lon0 - 360 ELSE lon0 END AS lon FROM c),
wide AS (
  SELECT run_time, horizon_hours, latitude, longitude,
         arg_min_null(value, layer) FILTER (WHERE field = 't2m') AS t2m,
         arg_min_null(value, layer) FILTER (WHERE field = 'r2') AS r2,
         arg_min_null(value, layer) FILTER (WHERE field = 'sp') AS sp,
         arg_min_null(value, layer) FILTER (WHERE field = 'tp') AS tp,
         arg_min_null(value, layer) FILTER (WHERE field = 'tcc') AS tcc,
         arg_min_null(value, layer) FILTER (WHERE field = 'u10') AS u10,
         arg_min_null(value, layer) FILTER (WHERE field = 'v10') AS v10
  FROM grid_values WHERE field IN ('t2m', 'r2', 'sp', 'tp', 'tcc', 'u10', 'v10')
  GROUP BY run_time, horizon_hours, latitude, longitude),
j AS (
  SELECT w.*, cells.location_id,
         CASE WHEN isnan(u10) THEN NULL ELSE u10 END AS u, CASE WHEN isnan(v10) THEN NULL ELSE v10 END AS v
  FROM wide w JOIN cells ON w.latitude = cells.lat AND w.longitude = cells.lon)
SELECT run_time, run_time + horizon_hours * INTERVAL 1 HOUR AS valid_time, location_id, 'gmx' AS model,
       horizon_hours,
       CASE WHEN isnan(t2m) THEN NULL ELSE t2m - 273.15 END AS temperature_c,
       CASE WHEN isnan(tp) THEN NULL ELSE tp END AS precipitation_mm,
       sqrt(u * u + v * v) AS wind_speed_ms,
       CASE WHEN u = 0 AND v = 0 THEN NULL ELSE ((270 - degrees(atan2(v, u))) % 360 + 360) % 360 END AS wind_direction_deg,
       CASE WHEN isnan(r2) THEN NULL ELSE r2 END AS humidity_pct,
       CASE WHEN isnan(sp) THEN NULL ELSE sp / 100 END AS pressure_hpa,
       CASE WHEN isnan(tcc) THEN NULL ELSE tcc END AS cloud_cover_pct
FROM j
"""
