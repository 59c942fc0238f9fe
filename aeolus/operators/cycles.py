"""Grid cycle arithmetic: which run is expected, which has landed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolus.constants import CYCLE_HOURS, GRID_MODEL, MAX_STEPS_BACK, PUBLICATION_LAG_HOURS
from aeolus.functions.times import floor_to_cycle, hours, ts


def expected_run(request: F.Column) -> F.Column:
    return floor_to_cycle(request, PUBLICATION_LAG_HOURS, CYCLE_HOURS)


def assign_cycle(nwp_forecasts: DataFrame, model: str = GRID_MODEL) -> DataFrame:
    """Each fetch time of the grid model, its expected cycle, and whether all
    rows of that fetch carry that cycle."""
    f = nwp_forecasts.where(F.col("model") == F.lit(model))
    per_request = f.groupBy(F.col("fetched_at").alias("request_time")).agg(
        F.bool_and(F.col("run_time") == expected_run(F.col("fetched_at"))).alias("matches")
    )
    return per_request.select("request_time", expected_run(F.col("request_time")).alias("expected_run"), "matches")


def hourly_requests(spark, start: datetime, end: datetime) -> DataFrame:
    """Every whole hour from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(ts(start), ts(end), F.expr("INTERVAL 1 HOUR"))).alias("request_time"))


def landed_runs(grid: DataFrame) -> DataFrame:
    """Runs with horizon 1 landed (any cell, any field): one row per run."""
    return grid.where(F.col("horizon_hours") == 1).select("run_time").distinct()


def resolve_available_run(requests: DataFrame, grid: DataFrame, max_steps_back: int = MAX_STEPS_BACK) -> DataFrame:
    """Newest of the expected cycle and up to ``max_steps_back`` earlier ones
    that has landed; otherwise one step further back, flagged unavailable."""
    r = requests.select("request_time", expected_run(F.col("request_time")).alias("expected_run"))
    steps = F.explode(F.sequence(F.lit(0), F.lit(max_steps_back))).alias("step")
    cand = r.select("request_time", "expected_run", steps).select(
        "request_time", "expected_run", (F.col("expected_run") - hours(F.col("step") * CYCLE_HOURS)).alias("run_time")
    )
    hit = cand.join(landed_runs(grid), "run_time", "left_semi").groupBy("request_time").agg(F.max("run_time").alias("found"))
    out = r.join(hit, "request_time", "left")
    fallback = F.col("expected_run") - hours((max_steps_back + 1) * CYCLE_HOURS)
    return out.select(
        "request_time",
        "expected_run",
        F.coalesce(F.col("found"), fallback).alias("run_time"),
        F.col("found").isNotNull().alias("available"),
    )


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
ASSIGN_CYCLE_SQL = """
WITH r AS (
  SELECT fetched_at AS request_time, run_time,
         to_timestamp(floor((epoch(fetched_at) - 5 * 3600) / 21600) * 21600) AS expected_run
  FROM nwp_forecasts WHERE model = 'gmx')
SELECT request_time, any_value(expected_run) AS expected_run, bool_and(run_time = expected_run) AS matches
FROM r GROUP BY request_time
"""

RESOLVE_AVAILABLE_RUN_SQL = """
WITH req AS (
  SELECT unnest(range(TIMESTAMPTZ '2025-03-21 12:00:00+00', TIMESTAMPTZ '2025-03-23 12:00:01+00', INTERVAL 1 HOUR))
         AS request_time),
e AS (SELECT request_time, to_timestamp(floor((epoch(request_time) - 5 * 3600) / 21600) * 21600) AS expected_run FROM req),
landed AS (SELECT DISTINCT run_time FROM grid_values WHERE horizon_hours = 1),
hit AS (
  SELECT e.request_time, max(l.run_time) AS found FROM e JOIN landed l
    ON l.run_time IN (e.expected_run, e.expected_run - INTERVAL 6 HOUR, e.expected_run - INTERVAL 12 HOUR)
  GROUP BY e.request_time)
SELECT e.request_time, e.expected_run, coalesce(h.found, e.expected_run - INTERVAL 18 HOUR) AS run_time,
       h.found IS NOT NULL AS available
FROM e LEFT JOIN hit h USING (request_time)
"""
