"""Serving views: best forecast, side-by-side comparisons, chart series and
table summaries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeolus.constants import DEFAULT_AS_OF, GRID_CORRECTED, GRID_RAW, MEASURES, TARGETS, TRUTH_SOURCE
from aeolus.functions.times import hours, ts
from aeolus.functions.numeric import nan_to_null
from aeolus.operators.latest import distinct_by_key, latest_predictions, truth_observations

CHAMPION_COLUMNS = ("location_id", "variable", "model_version", "mae", "n_scored", "window_hours", "evaluated_at")
DISPLAYED_MODELS = ("ensemble", "gmx_corrected", "aix_raw", "gmx_raw")


def stored_champions(model_champions: DataFrame) -> DataFrame:
    """The champion table with exact copies collapsed: one row per (location, variable)."""
    return distinct_by_key(model_champions.select(*CHAMPION_COLUMNS), ["location_id", "variable"])


def daily_weather(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per location and day of its own calendar: extremes, means, rain and completeness.

    A day runs from midnight to midnight in the location's time zone (UTC if it has
    none), so it has 23 or 25 hours when the clocks change.  NaN counts as missing.
    """
    measures = ("temperature_c", "precipitation_mm", "wind_speed_ms")
    zones = locations.select("location_id", F.coalesce("timezone", F.lit("UTC")).alias("_zone"))
    rows = truth_observations(observations, TRUTH_SOURCE, measures).join(zones, "location_id")
    rows = rows.select("location_id", "_zone", F.to_date(F.from_utc_timestamp("time", F.col("_zone"))).alias("local_date"), *[nan_to_null(F.col(m)).alias(m) for m in measures])
    midnight = [F.to_utc_timestamp(F.date_add("local_date", d).cast("timestamp"), F.col("_zone")) for d in (0, 1)]
    days = rows.groupBy("location_id", "local_date", "_zone").agg(
        F.min("temperature_c").alias("temperature_min"),
        F.max("temperature_c").alias("temperature_max"),
        F.avg("temperature_c").alias("temperature_mean"),
        F.sum("precipitation_mm").alias("precipitation_total"),
        F.max("wind_speed_ms").alias("wind_max"),
        F.count("*").alias("n_observed"),
    )
    hours_long = (F.unix_seconds(midnight[1]) - F.unix_seconds(midnight[0])) / 3600
    return days.withColumn("day_hours", F.round(hours_long).cast("int")).drop("_zone")


def best_forecast(predictions: DataFrame, model_champions: DataFrame) -> DataFrame:
    """Each variable from its location's champion, merged by valid time.

    Only champion versions are scanned for the latest rows.  When a champion
    has two rows for one valid time, the higher horizon supplies the value;
    horizon_hours comes from the alphabetically first variable present (its
    lowest horizon); ``sources`` records the version behind each variable.
    """
    champs = stored_champions(model_champions).select("location_id", "variable", "model_version")
    wanted = predictions.join(champs.select("location_id", "model_version").distinct(), ["location_id", "model_version"], "left_semi")
    latest = latest_predictions(wanted)
    rows = latest.join(champs, ["location_id", "model_version"])
    value = F.coalesce(*[F.when(F.col("variable") == v, F.col(v)) for v in TARGETS])
    rows = rows.select("location_id", "valid_time", "variable", "model_version", "horizon_hours", value.alias("value"))
    per_var = [F.max_by(F.col("value"), F.when(F.col("variable") == v, F.col("horizon_hours"))).alias(v) for v in TARGETS]
    merged = rows.groupBy("location_id", "valid_time").agg(
        F.min(F.struct("variable", "horizon_hours"))["horizon_hours"].alias("horizon_hours"),
        *per_var,
        F.map_from_entries(F.array_sort(F.collect_set(F.struct("variable", "model_version")))).alias("sources"),
    )
    return merged.select("location_id", "valid_time", F.col("horizon_hours").cast("int"), *TARGETS, "sources")


def raw_vs_corrected(predictions: DataFrame, raw: str = GRID_RAW, corrected: str = GRID_CORRECTED) -> DataFrame:
    """Raw and corrected latest rows side by side per (location, horizon)."""
    p = predictions.where(F.col("model_version").isin(raw, corrected))
    latest = latest_predictions(p)

    def side(version: str, prefix: str) -> DataFrame:
        return latest.where(F.col("model_version") == version).select(
            "location_id", "horizon_hours", *[F.col(t).alias(f"{prefix}_{t}") for t in TARGETS], F.lit(True).alias(f"_{prefix}")
        )

    both = side(raw, "raw").join(side(corrected, "corr"), ["location_id", "horizon_hours"], "full")
    differs = F.col("_corr") & (
        F.col("_raw").isNull()
        | ~(
            F.col("raw_temperature_c").eqNullSafe(F.col("corr_temperature_c"))
            & F.col("raw_precipitation_mm").eqNullSafe(F.col("corr_precipitation_mm"))
            & F.col("raw_wind_speed_ms").eqNullSafe(F.col("corr_wind_speed_ms"))
        )
    )
    per_loc = Window.partitionBy("location_id")
    return both.select(
        "location_id", "horizon_hours",
        *[f"raw_{t}" for t in TARGETS], *[f"corr_{t}" for t in TARGETS],
        F.coalesce(F.bool_or(F.col("_corr").isNotNull()).over(per_loc), F.lit(False)).alias("has_model"),
        F.coalesce(F.bool_or(F.coalesce(differs, F.lit(False))).over(per_loc), F.lit(False)).alias("correction_active"),
    )


def forecast_with_freshness(predictions: DataFrame, observations: DataFrame, source: str = TRUTH_SOURCE) -> DataFrame:
    """Latest predictions per model and horizon with the location's newest
    feature time (NULL when it has fewer than two observations).

    The newest feature time is the newest observation of a location with at
    least two, so it is a plain aggregate, not a window.
    """
    obs = observations.where(F.col("source") == F.lit(source))
    fresh = obs.groupBy("location_id").agg(F.max("time").alias("_t"), F.count_distinct("time").alias("_n"))
    fresh = fresh.select("location_id", F.when(F.col("_n") >= 2, F.col("_t")).alias("features_time"))
    latest = latest_predictions(predictions)
    out = latest.join(fresh, "location_id", "left")
    return out.select("location_id", "model_version", "horizon_hours", "valid_time", "created_at", *TARGETS, "features_time")


def upcoming_series(
    predictions: DataFrame,
    model_champions: DataFrame,
    variable: str = "temperature_c",
    now: datetime = DEFAULT_AS_OF,
    displayed: Sequence[str] = DISPLAYED_MODELS,
) -> DataFrame:
    """Future non-NULL points of the displayed models plus the variable's
    champion, flagged, with the location's time and value extents."""
    champs = stored_champions(model_champions).where(F.col("variable") == variable).select(
        "location_id", F.col("model_version").alias("_champion")
    )
    shown = predictions.join(champs, "location_id", "left").where(
        F.col("model_version").isin(list(displayed)) | (F.col("model_version") == F.col("_champion"))
    ).drop("_champion")
    latest = latest_predictions(shown).where((F.col("valid_time") > ts(now)) & F.col(variable).isNotNull())
    points = _highest_horizon(latest.select("location_id", "model_version", "valid_time", "horizon_hours", F.col(variable).alias("value")))
    flagged = points.join(champs, "location_id", "left").withColumn(
        "champion", F.coalesce(F.col("model_version") == F.col("_champion"), F.lit(False))
    )
    per_loc = Window.partitionBy("location_id")
    return flagged.select(
        "location_id", "model_version", "valid_time", "value", "champion",
        F.min("valid_time").over(per_loc).alias("t_min"), F.max("valid_time").over(per_loc).alias("t_max"),
        F.min("value").over(per_loc).alias("v_min"), F.max("value").over(per_loc).alias("v_max"),
    )


def _highest_horizon(points: DataFrame) -> DataFrame:
    """One point per (location, model, valid_time): the higher horizon's."""
    return points.groupBy("location_id", "model_version", "valid_time").agg(F.max_by("value", "horizon_hours").alias("value"))


def nearest_forecast_point(points: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """For each (location, model) with points and each whole-hour probe in
    [start, end], the point nearest in time (ties: the earlier point).

    An as-of join written as one window pass: probes are generated per series
    and interleaved with its points; the last point at or before and the first
    point after each probe come from running ``last`` / ``first`` aggregates.
    """
    series = points.select("location_id", "model_version").distinct()
    probes = series.select(
        "location_id", "model_version",
        F.explode(F.sequence(ts(start), ts(end), F.expr("INTERVAL 1 HOUR"))).alias("t"),
        F.lit(1).alias("_kind"), F.lit(None).cast("struct<valid_time:timestamp,value:double>").alias("_p"),
    )
    pts = points.select(
        "location_id", "model_version", F.col("valid_time").alias("t"), F.lit(0).alias("_kind"),
        F.struct("valid_time", "value").alias("_p"),
    )
    both = pts.unionByName(probes)
    w = Window.partitionBy("location_id", "model_version").orderBy("t", "_kind")
    before = F.last("_p", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("_p", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    scan = both.select("location_id", "model_version", "t", "_kind", before.alias("_b"), after.alias("_a")).where(F.col("_kind") == 1)
    d_before = F.unix_micros("t") - F.unix_micros("_b.valid_time")
    d_after = F.unix_micros("_a.valid_time") - F.unix_micros("t")
    pick = F.when(F.col("_a").isNull() | (F.col("_b").isNotNull() & (d_before <= d_after)), F.col("_b")).otherwise(F.col("_a"))
    return scan.select("location_id", "model_version", F.col("t").alias("probe_time"), pick["valid_time"].alias("valid_time"), pick["value"].alias("value"))


def champion_summary(model_champions: DataFrame) -> DataFrame:
    """Stored champions per location as a map keyed by variable."""
    c = stored_champions(model_champions)
    entry = F.struct(
        F.col("variable"),
        F.struct("model_version", "mae", "n_scored", "window_hours", "evaluated_at").alias("champion"),
    )
    return c.groupBy("location_id").agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("champions"))


def localize_times(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Local wall-clock hour, minute, day and month of each observation in its
    location's IANA zone (UTC when NULL); unknown locations are dropped."""
    zones = locations.select("location_id", F.coalesce(F.col("timezone"), F.lit("UTC")).alias("timezone"))
    o = observations.select("time", "location_id", "source").join(zones, "location_id")
    local = F.from_utc_timestamp(F.col("time"), F.col("timezone"))
    return o.select(
        "time", "location_id", "source", "timezone",
        F.hour(local).alias("local_hour"), F.minute(local).alias("local_minute"),
        F.dayofmonth(local).alias("local_day"), F.month(local).alias("local_month"),
    )


def observation_series(
    observations: DataFrame,
    source: str = TRUTH_SOURCE,
    start: datetime | None = None,
    end: datetime | None = None,
    variables: Sequence[str] = ("temperature_c", "wind_speed_ms", "precipitation_mm"),
) -> DataFrame:
    """One variable per row over [start, end] (default the 24 h before the
    natural clock), ordered by location, variable and time."""
    end_c = ts(end or DEFAULT_AS_OF)
    start_c = ts(start) if start is not None else end_c - hours(24)
    o = observations.where((F.col("source") == F.lit(source)) & F.col("time").between(start_c, end_c))
    o = distinct_by_key(o.select("location_id", "time", *variables), ["location_id", "time"])
    stack = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value")) for v in variables])).alias("_v")
    long = o.select("location_id", "time", stack).select("location_id", "_v.variable", "time", "_v.value")
    return long.orderBy("location_id", "variable", "time")


def observed_locations(observations: DataFrame) -> DataFrame:
    """Distinct locations with observations, ascending."""
    return observations.select("location_id").distinct().orderBy("location_id")


def row_counts(
    observations: DataFrame | None = None,
    nwp_forecasts: DataFrame | None = None,
    predictions: DataFrame | None = None,
) -> DataFrame:
    """Rows per location and table, split by source, model or version; tables
    not given are left out."""

    def counts(df: DataFrame, table: str, detail: str) -> DataFrame:
        return df.groupBy("location_id", F.col(detail).alias("detail")).agg(F.count(F.lit(1)).alias("n_rows")).select(
            "location_id", F.lit(table).alias("table_name"), "detail", "n_rows"
        )

    parts = [
        counts(df, table, detail)
        for df, table, detail in (
            (observations, "observations", "source"),
            (nwp_forecasts, "nwp_forecasts", "model"),
            (predictions, "predictions", "model_version"),
        )
        if df is not None
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PREDICTION_COLUMNS = ("created_at", "valid_time", "location_id", "horizon_hours", *TARGETS, "model_version")


def union_predictions(*parts: DataFrame) -> DataFrame:
    """Prediction producers in one relation; identical rows count once."""
    out = None
    for p in parts:
        p = p.select(*PREDICTION_COLUMNS)
        out = p if out is None else out.unionByName(p)
    return out.distinct()


OBSERVATION_COLUMNS = ("time", "location_id", "source", *MEASURES)


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
OBSERVED_LOCATIONS_SQL = "SELECT DISTINCT location_id FROM observations ORDER BY location_id"

ROW_COUNTS_SQL = """
SELECT location_id, 'observations' AS table_name, source AS detail, count(*) AS n_rows FROM observations GROUP BY 1, 3
UNION ALL
SELECT location_id, 'nwp_forecasts', model, count(*) FROM nwp_forecasts GROUP BY 1, 3
UNION ALL
SELECT location_id, 'predictions', model_version, count(*) FROM predictions GROUP BY 1, 3
"""

OBSERVATION_SERIES_SQL = """
WITH o AS (SELECT DISTINCT location_id, time, temperature_c, wind_speed_ms, precipitation_mm FROM observations
           WHERE source = 'hourly_feed'
             AND time BETWEEN TIMESTAMPTZ '2025-03-22 00:00:00+00' AND TIMESTAMPTZ '2025-03-23 00:00:00+00')
SELECT location_id, 'temperature_c' AS variable, time, temperature_c AS value FROM o
UNION ALL SELECT location_id, 'wind_speed_ms', time, wind_speed_ms FROM o
UNION ALL SELECT location_id, 'precipitation_mm', time, precipitation_mm FROM o
"""

BEST_FORECAST_SQL = """
WITH champs AS (SELECT DISTINCT location_id, variable, model_version FROM model_champions),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, model_version, horizon_hours
                                              ORDER BY created_at DESC, valid_time DESC) AS rn FROM predictions)
  WHERE rn = 1),
rows AS (
  SELECT l.location_id, l.valid_time, c.variable, l.model_version, l.horizon_hours,
         CASE c.variable WHEN 'temperature_c' THEN l.temperature_c WHEN 'precipitation_mm' THEN l.precipitation_mm
                         ELSE l.wind_speed_ms END AS value
  FROM latest l JOIN champs c USING (location_id, model_version))
SELECT location_id, valid_time,
       CAST(arg_min(horizon_hours, variable || lpad(CAST(horizon_hours AS VARCHAR), 6, '0')) AS INTEGER) AS horizon_hours,
       arg_max(value, horizon_hours) FILTER (WHERE variable = 'temperature_c') AS temperature_c,
       arg_max(value, horizon_hours) FILTER (WHERE variable = 'precipitation_mm') AS precipitation_mm,
       arg_max(value, horizon_hours) FILTER (WHERE variable = 'wind_speed_ms') AS wind_speed_ms,
       map_from_entries(list(DISTINCT {'k': variable, 'v': model_version})) AS sources
FROM rows GROUP BY location_id, valid_time
"""

CHAMPION_SUMMARY_LOCATIONS_SQL = "SELECT DISTINCT location_id FROM model_champions"

LOCALIZE_TIMES_SQL = """
SELECT o.time, o.location_id, o.source, coalesce(l.timezone, 'UTC') AS timezone,
       CAST(hour(timezone(coalesce(l.timezone, 'UTC'), o.time)) AS INTEGER) AS local_hour,
       CAST(minute(timezone(coalesce(l.timezone, 'UTC'), o.time)) AS INTEGER) AS local_minute,
       CAST(day(timezone(coalesce(l.timezone, 'UTC'), o.time)) AS INTEGER) AS local_day,
       CAST(month(timezone(coalesce(l.timezone, 'UTC'), o.time)) AS INTEGER) AS local_month
FROM observations o JOIN locations l ON o.location_id = l.location_id
"""

FORECAST_WITH_FRESHNESS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, model_version, horizon_hours
                                              ORDER BY created_at DESC, valid_time DESC) AS rn FROM predictions)
  WHERE rn = 1),
fresh AS (SELECT location_id, CASE WHEN count(DISTINCT time) >= 2 THEN max(time) END AS features_time
          FROM observations WHERE source = 'hourly_feed' GROUP BY location_id)
SELECT l.location_id, l.model_version, l.horizon_hours, l.valid_time, l.created_at, l.temperature_c,
       l.precipitation_mm, l.wind_speed_ms, f.features_time
FROM latest l LEFT JOIN fresh f USING (location_id)
"""

RAW_VS_CORRECTED_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, model_version, horizon_hours
                                              ORDER BY created_at DESC, valid_time DESC) AS rn
                 FROM predictions WHERE model_version IN ('gmx_raw', 'gmx_corrected'))
  WHERE rn = 1),
r AS (SELECT * FROM latest WHERE model_version = 'gmx_raw'),
c AS (SELECT * FROM latest WHERE model_version = 'gmx_corrected'),
j AS (
  SELECT coalesce(r.location_id, c.location_id) AS location_id, coalesce(r.horizon_hours, c.horizon_hours) AS horizon_hours,
         r.temperature_c AS raw_temperature_c, r.precipitation_mm AS raw_precipitation_mm, r.wind_speed_ms AS raw_wind_speed_ms,
         c.temperature_c AS corr_temperature_c, c.precipitation_mm AS corr_precipitation_mm, c.wind_speed_ms AS corr_wind_speed_ms,
         c.location_id IS NOT NULL AS has_corr,
         c.location_id IS NOT NULL AND (r.location_id IS NULL
           OR r.temperature_c IS DISTINCT FROM c.temperature_c OR r.precipitation_mm IS DISTINCT FROM c.precipitation_mm
           OR r.wind_speed_ms IS DISTINCT FROM c.wind_speed_ms) AS differs
  FROM r FULL OUTER JOIN c ON r.location_id = c.location_id AND r.horizon_hours = c.horizon_hours)
SELECT location_id, horizon_hours, raw_temperature_c, raw_precipitation_mm, raw_wind_speed_ms,
       corr_temperature_c, corr_precipitation_mm, corr_wind_speed_ms,
       bool_or(has_corr) OVER (PARTITION BY location_id) AS has_model,
       bool_or(differs) OVER (PARTITION BY location_id) AS correction_active
FROM j
"""

UPCOMING_SERIES_SQL = """
WITH champ AS (SELECT DISTINCT location_id, model_version AS champion_version FROM model_champions
               WHERE variable = 'temperature_c'),
latest AS (
  SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY p.location_id, p.model_version, p.horizon_hours
                                                ORDER BY p.created_at DESC, p.valid_time DESC) AS rn
                 FROM predictions p LEFT JOIN champ c USING (location_id)
                 WHERE p.model_version IN ('ensemble', 'gmx_corrected', 'aix_raw', 'gmx_raw')
                    OR p.model_version = c.champion_version)
  WHERE rn = 1 AND valid_time > TIMESTAMPTZ '2025-03-23 00:00:00+00' AND temperature_c IS NOT NULL),
pts AS (SELECT location_id, model_version, valid_time, arg_max(temperature_c, horizon_hours) AS value
        FROM latest GROUP BY ALL)
SELECT p.location_id, p.model_version, p.valid_time, p.value, coalesce(p.model_version = c.champion_version, false) AS champion,
       min(p.valid_time) OVER w AS t_min, max(p.valid_time) OVER w AS t_max, min(p.value) OVER w AS v_min, max(p.value) OVER w AS v_max
FROM pts p LEFT JOIN champ c USING (location_id)
WINDOW w AS (PARTITION BY p.location_id)
"""
