"""Reading the stored tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeolus.session import configure

TABLES = (
    "locations",
    "alert_rules",
    "payload_archive",
    "grid_values",
    "observation_stream",
    "observations",
    "nwp_forecasts",
    "predictions",
    "model_champions",
    "alert_history",
    "ensemble_models",
    "correction_models",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables below one folder.

    Opening a folder also applies the session settings the jobs rely on (UTC
    wall clock for zoneless times and hour arithmetic, adaptive execution).
    """

    def __init__(self, spark: SparkSession, root: str):
        configure(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
