"""Lag and rolling features over each location's observed series.

Windows count rows, not hours: a gap in the series shifts the lags, and a
NULL value still occupies its row.  The series is hash-partitioned by
location once; the de-duplication window (per location and time) and the
feature window (per location, ordered by time) then run in the same stage
without a second shuffle.  A location's series is one row per hour of one
source, so a window partition is bounded by the time span, not by how often
the location is polled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeolus.constants import MEASURES, TARGETS, TRUTH_SOURCE
from aeolus.functions.times import hours
from aeolus.operators.latest import latest_by, truth_observations

LAG_COLUMNS = (
    "temperature_c_lag_1",
    "temperature_c_lag_4",
    "temperature_c_diff_1",
    "precipitation_mm_lag_1",
    "wind_speed_ms_lag_1",
    "wind_speed_ms_diff_1",
)
ROLL_COLUMNS = (
    "temperature_c_roll_3",
    "temperature_c_roll_12",
    "precipitation_mm_roll_3",
    "precipitation_mm_roll_12",
    "wind_speed_ms_roll_3",
    "wind_speed_ms_roll_12",
)
# Stored column order of the feature table.
FEATURE_COLUMNS = (
    "temperature_c_lag_1",
    "temperature_c_lag_4",
    "temperature_c_roll_3",
    "temperature_c_roll_12",
    "temperature_c_diff_1",
    "precipitation_mm_lag_1",
    "precipitation_mm_roll_3",
    "precipitation_mm_roll_12",
    "wind_speed_ms_lag_1",
    "wind_speed_ms_roll_3",
    "wind_speed_ms_roll_12",
    "wind_speed_ms_diff_1",
    "humidity_pct",
    "pressure_hpa",
)

# Measures that feature rows are made from.
FEATURE_INPUTS = (*TARGETS, "humidity_pct", "pressure_hpa")

# Rows a feature row looks back over (the longest rolling window).
LOOKBACK_ROWS = 12


def observed_series(
    observations: DataFrame,
    source: str | None = TRUTH_SOURCE,
    until: datetime | None = None,
    measures: tuple[str, ...] = MEASURES,
) -> DataFrame:
    """One source's rows (all rows if None), one per (location, time), partitioned
    by location, with only ``measures`` read."""
    obs = observations if source is None else observations.where(F.col("source") == F.lit(source))
    if until is not None:
        obs = obs.where(F.col("time") <= F.lit(until))
    obs = obs.select("time", "location_id", *measures).repartition("location_id")
    same_key = Window.partitionBy("location_id", "time").orderBy(*[F.col(m).desc_nulls_last() for m in measures])
    return obs.withColumn("_copy", F.row_number().over(same_key)).where(F.col("_copy") == 1).drop("_copy")


def _by_time():
    return Window.partitionBy("location_id").orderBy("time")


def _lag_exprs():
    w = _by_time()
    t, p, ws = F.col("temperature_c"), F.col("precipitation_mm"), F.col("wind_speed_ms")
    return {
        "temperature_c_lag_1": F.lag(t, 1).over(w),
        "temperature_c_lag_4": F.lag(t, 4).over(w),
        "temperature_c_diff_1": t - F.lag(t, 1).over(w),
        "precipitation_mm_lag_1": F.lag(p, 1).over(w),
        "wind_speed_ms_lag_1": F.lag(ws, 1).over(w),
        "wind_speed_ms_diff_1": ws - F.lag(ws, 1).over(w),
    }


def _roll_exprs():
    w = _by_time()
    out = {}
    for target in ("temperature_c", "precipitation_mm", "wind_speed_ms"):
        for n in (3, 12):
            out[f"{target}_roll_{n}"] = F.avg(target).over(w.rowsBetween(1 - n, 0))
    return out


def lag_features(observations: DataFrame, source: str = TRUTH_SOURCE) -> DataFrame:
    """Row lags 1 and 4 and first differences of the targets, per observation."""
    s = observed_series(observations, source, measures=TARGETS)
    exprs = _lag_exprs()
    return s.select("time", "location_id", *[exprs[c].alias(c) for c in LAG_COLUMNS])


def rolling_features(observations: DataFrame, source: str = TRUTH_SOURCE) -> DataFrame:
    """Trailing 3- and 12-row means of the targets (NULLs skipped)."""
    s = observed_series(observations, source, measures=TARGETS)
    exprs = _roll_exprs()
    return s.select("time", "location_id", *[exprs[c].alias(c) for c in ROLL_COLUMNS])


def feature_rows(
    observations: DataFrame,
    source: str | None = TRUTH_SOURCE,
    latest_only: bool = True,
    until: datetime | None = None,
) -> DataFrame:
    """Feature rows (lags, differences, rolling means, humidity, pressure).

    With ``latest_only`` one row per location, for its newest observation;
    only the last 12 rows per location are needed for it, so the series is cut
    to those first (a per-task group limit before the shuffle).  Locations
    with fewer than two observations give no rows.
    """
    s = observed_series(observations, source, until, measures=FEATURE_INPUTS)
    if latest_only:
        newest = Window.partitionBy("location_id").orderBy(F.col("time").desc())
        s = s.withColumn("_newest", F.row_number().over(newest)).where(F.col("_newest") <= LOOKBACK_ROWS)
    exprs = {**_lag_exprs(), **_roll_exprs()}
    n_rows = F.count(F.lit(1)).over(Window.partitionBy("location_id"))
    out = s.select(
        "time", "location_id", *[exprs[c].alias(c) for c in FEATURE_COLUMNS if c in exprs],
        "humidity_pct", "pressure_hpa", n_rows.alias("_n"),
        *(["_newest"] if latest_only else []),
    ).where(F.col("_n") >= 2)
    if latest_only:
        out = out.where(F.col("_newest") == 1)
    return out.select("time", "location_id", *FEATURE_COLUMNS)


def latest_features(features: DataFrame) -> DataFrame:
    """Newest stored feature row per location."""
    return latest_by(features, ["location_id"], ["time"], ["time", *FEATURE_COLUMNS])


def nowcast_training_set(observations: DataFrame, source: str = TRUTH_SOURCE, horizons: int = 6) -> DataFrame:
    """The features known at each hour with the targets observed 1 to ``horizons`` hours later.

    Horizons are hours, not rows of the series: an hour without an observation gives no
    row. NULL features and targets are kept.
    """
    ahead = truth_observations(observations, source).withColumn("horizon_hours", F.explode(F.sequence(F.lit(1), F.lit(horizons))))
    ahead = ahead.select(
        (F.col("time") - hours(F.col("horizon_hours"))).alias("time"), "location_id", "horizon_hours",
        F.col("time").alias("valid_time"), *[F.col(v).alias(f"obs_{v}") for v in TARGETS],
    )
    rows = feature_rows(observations, source, latest_only=False).join(ahead, ["time", "location_id"])
    return rows.select("time", "location_id", "horizon_hours", "valid_time", *FEATURE_COLUMNS, *[f"obs_{v}" for v in TARGETS])


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
LAG_FEATURES_SQL = """
WITH s AS (SELECT DISTINCT time, location_id, temperature_c, precipitation_mm, wind_speed_ms
           FROM observations WHERE source = 'hourly_feed')
SELECT time, location_id,
       lag(temperature_c, 1) OVER w AS temperature_c_lag_1,
       lag(temperature_c, 4) OVER w AS temperature_c_lag_4,
       temperature_c - lag(temperature_c, 1) OVER w AS temperature_c_diff_1,
       lag(precipitation_mm, 1) OVER w AS precipitation_mm_lag_1,
       lag(wind_speed_ms, 1) OVER w AS wind_speed_ms_lag_1,
       wind_speed_ms - lag(wind_speed_ms, 1) OVER w AS wind_speed_ms_diff_1
FROM s WINDOW w AS (PARTITION BY location_id ORDER BY time)
"""

ROLLING_FEATURES_SQL = """
WITH s AS (SELECT DISTINCT time, location_id, temperature_c, precipitation_mm, wind_speed_ms
           FROM observations WHERE source = 'hourly_feed')
SELECT time, location_id,
       avg(temperature_c) OVER w3 AS temperature_c_roll_3, avg(temperature_c) OVER w12 AS temperature_c_roll_12,
       avg(precipitation_mm) OVER w3 AS precipitation_mm_roll_3, avg(precipitation_mm) OVER w12 AS precipitation_mm_roll_12,
       avg(wind_speed_ms) OVER w3 AS wind_speed_ms_roll_3, avg(wind_speed_ms) OVER w12 AS wind_speed_ms_roll_12
FROM s WINDOW w3 AS (PARTITION BY location_id ORDER BY time ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
              w12 AS (PARTITION BY location_id ORDER BY time ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""


def _feature_rows_sql(time_filter: str, newest_only: bool) -> str:
    """Feature rows of the hourly series restricted by ``time_filter``."""
    return """
WITH s AS (SELECT DISTINCT time, location_id, temperature_c, precipitation_mm, wind_speed_ms, humidity_pct, pressure_hpa
           FROM observations WHERE source = 'hourly_feed' AND """ + time_filter + """),
f AS (
  SELECT time, location_id,
         lag(temperature_c, 1) OVER w AS temperature_c_lag_1, lag(temperature_c, 4) OVER w AS temperature_c_lag_4,
         avg(temperature_c) OVER w3 AS temperature_c_roll_3, avg(temperature_c) OVER w12 AS temperature_c_roll_12,
         temperature_c - lag(temperature_c, 1) OVER w AS temperature_c_diff_1,
         lag(precipitation_mm, 1) OVER w AS precipitation_mm_lag_1,
         avg(precipitation_mm) OVER w3 AS precipitation_mm_roll_3, avg(precipitation_mm) OVER w12 AS precipitation_mm_roll_12,
         lag(wind_speed_ms, 1) OVER w AS wind_speed_ms_lag_1,
         avg(wind_speed_ms) OVER w3 AS wind_speed_ms_roll_3, avg(wind_speed_ms) OVER w12 AS wind_speed_ms_roll_12,
         wind_speed_ms - lag(wind_speed_ms, 1) OVER w AS wind_speed_ms_diff_1,
         humidity_pct, pressure_hpa,
         count(*) OVER (PARTITION BY location_id) AS n,
         row_number() OVER (PARTITION BY location_id ORDER BY time DESC) AS newest
  FROM s
  WINDOW w AS (PARTITION BY location_id ORDER BY time),
         w3 AS (PARTITION BY location_id ORDER BY time ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w12 AS (PARTITION BY location_id ORDER BY time ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT time, location_id, temperature_c_lag_1, temperature_c_lag_4, temperature_c_roll_3, temperature_c_roll_12,
       temperature_c_diff_1, precipitation_mm_lag_1, precipitation_mm_roll_3, precipitation_mm_roll_12,
       wind_speed_ms_lag_1, wind_speed_ms_roll_3, wind_speed_ms_roll_12, wind_speed_ms_diff_1, humidity_pct, pressure_hpa
FROM f WHERE n >= 2 AND """ + ("newest = 1" if newest_only else "true") + """
"""


FEATURE_ROWS_SQL = _feature_rows_sql("true", True)

NOWCAST_TRAINING_SET_SQL = """
WITH f AS (""" + _feature_rows_sql("true", False) + """),
o AS (SELECT DISTINCT time, location_id, temperature_c, precipitation_mm, wind_speed_ms FROM observations WHERE source = 'hourly_feed')
SELECT f.time, f.location_id, CAST(h AS INTEGER) AS horizon_hours, o.time AS valid_time, f.* EXCLUDE (time, location_id),
       o.temperature_c AS obs_temperature_c, o.precipitation_mm AS obs_precipitation_mm, o.wind_speed_ms AS obs_wind_speed_ms
FROM f, range(1, 7) AS r(h) JOIN o ON o.location_id = f.location_id AND o.time = f.time + h * INTERVAL 1 HOUR
"""

UPSERT_FEATURES_SQL = """
WITH e AS (""" + _feature_rows_sql("time <= TIMESTAMPTZ '2025-03-22 00:00:00+00'", False) + """),
b AS (""" + FEATURE_ROWS_SQL + """)
SELECT * FROM b
UNION ALL
SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.time = e.time AND b.location_id = e.location_id)
"""

LATEST_FEATURES_SQL = """
SELECT location_id, time, temperature_c_lag_1, temperature_c_lag_4, temperature_c_roll_3, temperature_c_roll_12,
       temperature_c_diff_1, precipitation_mm_lag_1, precipitation_mm_roll_3, precipitation_mm_roll_12,
       wind_speed_ms_lag_1, wind_speed_ms_roll_3, wind_speed_ms_roll_12, wind_speed_ms_diff_1, humidity_pct, pressure_hpa
FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY time DESC) AS k FROM (""" + UPSERT_FEATURES_SQL + """))
WHERE k = 1
"""


def newest_feature_rows_by_source(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """Newest feature row of each ``(location_id, source)`` in ``touched``."""
    pair = ["location_id", "source"]
    rows = stored.join(touched.select(*pair).distinct(), pair, "left_semi")
    # A location's sources are series of their own, so the pair takes the place of the location.
    newest = feature_rows(rows.withColumn("location_id", F.struct(*pair)), source=None)
    return newest.select("time", "location_id.*", *FEATURE_COLUMNS)
