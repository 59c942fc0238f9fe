"""Jobs over the decoded grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeolus.sources import grid
from aeolus.tables import Tables


def normalize_grid_units(spark: SparkSession, root: str) -> DataFrame:
    return grid.normalize_grid_units(Tables(spark, root).grid_values)


def wind_from_components(spark: SparkSession, root: str) -> DataFrame:
    return grid.wind_from_components(Tables(spark, root).grid_values)


def pivot_grid_fields(spark: SparkSession, root: str) -> DataFrame:
    return grid.pivot_grid_fields(Tables(spark, root).grid_values)


def nearest_grid_cell(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return grid.nearest_grid_cell(t.locations, t.grid_values)


def grid_forecasts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return grid.grid_forecasts(t.grid_values, t.locations)
