"""Provider payloads (bronze) -> observation, prediction and forecast rows.

Bodies are JSON text.  They are parsed with ``from_json`` against declared
schemas (never inferred).  Hourly series are parallel arrays: element ``i`` of
``hourly.time`` lines up with element ``i`` of every measure array, so rows are
produced with ``posexplode(time)`` and safe ``get(array, pos)`` lookups -- a
missing, short or null array yields NULL instead of failing the job.  Measure
arrays are declared as strings so numbers written as quoted text still count.
Unparseable bodies are kept in ``_corrupt_record`` and routed to a quarantine.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.constants import (
    ARCHIVE_SOURCE,
    BASELINE_VERSION,
    CURRENT_SOURCE,
    FORECAST_SOURCE,
    HOURLY_ARRAYS,
    MEASURES,
    POINT_MODEL_ALIASES,
    TARGETS,
    TRUTH_SOURCE,
)
from aeolus.functions.numeric import to_double
from aeolus.functions.times import epoch_hours_between, parse_instant
from aeolus.operators.latest import latest_by

# Providers whose payloads are not point-model forecasts.
PROVIDER_SOURCES = (TRUTH_SOURCE, FORECAST_SOURCE, ARCHIVE_SOURCE, CURRENT_SOURCE)

HOURLY_SCHEMA = (
    "hourly STRUCT<time: ARRAY<STRING>, "
    + ", ".join(f"{a}: ARRAY<STRING>" for a in HOURLY_ARRAYS)
    + ">, _corrupt_record STRING"
)

CURRENT_SCHEMA = (
    "dt STRING, main STRUCT<temp: STRING, humidity: STRING, pressure: STRING>, "
    "wind STRUCT<speed: STRING, deg: STRING>, clouds STRUCT<all: STRING>, "
    "rain STRUCT<`1h`: STRING, `3h`: STRING>, _corrupt_record STRING"
)

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

ARCHIVE_COLUMNS = ("object_key", "source", "location_id", "ingested_at", "body")


def distinct_objects(archive: DataFrame, sources: Iterable[str] | None = None, exclude: Iterable[str] | None = None) -> DataFrame:
    """One row per object_key (objects stored twice count once), optionally
    restricted to some sources.  The filter is applied before the shuffle."""
    a = archive.select(*ARCHIVE_COLUMNS)
    if sources is not None:
        a = a.where(F.col("source").isin(list(sources)))
    if exclude is not None:
        a = a.where(~F.col("source").isin(list(exclude)))
    return latest_by(a, ["object_key"], ["ingested_at"], ["source", "location_id", "ingested_at", "body"])


def parse_hourly(objects: DataFrame) -> DataFrame:
    """Attach the parsed hourly body as ``p`` and a ``parsed`` flag."""
    p = F.from_json("body", HOURLY_SCHEMA, JSON_OPTIONS)
    return objects.withColumn("p", p).withColumn("parsed", F.col("body").isNotNull() & F.col("p._corrupt_record").isNull())


def quarantine(parsed: DataFrame, reason: str = "unparseable body") -> DataFrame:
    """Objects whose body did not parse, with their key and a reason."""
    return parsed.where(~F.col("parsed")).select("object_key", "source", "location_id", "ingested_at", F.lit(reason).alias("reason"))


def _elements(parsed: DataFrame, limit: int | None = None) -> DataFrame:
    """One row per element of ``hourly.time`` (optionally the first ``limit``),
    with ``pos``, ``time_text`` and the seven measures.

    The element rows are built with ``transform`` + ``inline`` so each row
    carries only its own values, not a copy of every array of the payload.
    """
    times = F.col("p.hourly.time")
    if limit is not None:
        times = F.slice(times, 1, limit)

    def element(t: Column, i: Column) -> Column:
        return F.struct(
            i.alias("pos"),
            t.alias("time_text"),
            *[to_double(F.get(F.col(f"p.hourly.{a}"), i)).alias(m) for a, m in zip(HOURLY_ARRAYS, MEASURES)],
        )

    keep = [c for c in parsed.columns if c not in ("p", "parsed", "body")]
    # Unparsed bodies yield no elements; filtering on the parse flag instead
    # would be pushed below the projection and parse every body again.
    return parsed.select(*keep, F.inline(F.when(F.col("parsed"), F.transform(times, element))))


def hourly_observations(archive: DataFrame, sources: Iterable[str] = (TRUTH_SOURCE, ARCHIVE_SOURCE)) -> DataFrame:
    """One observation row per element of ``hourly.time``.

    Backfilled archive payloads are labelled with the live source, so they
    replace live rows when upserted.
    """
    parsed = parse_hourly(distinct_objects(archive, sources))
    rows = _elements(parsed)
    return rows.select(
        "object_key",
        F.col("pos").cast("int").alias("pos"),
        "ingested_at",
        parse_instant(F.col("time_text")).alias("time"),
        "location_id",
        F.lit(TRUTH_SOURCE).alias("source"),
        *MEASURES,
    )


def current_observations(archive: DataFrame, with_ingest: bool = False) -> DataFrame:
    """One observation row per current-conditions payload.

    Rain is the 1-hour amount if present, else a third of the 3-hour amount,
    else 0.0.
    """
    objs = distinct_objects(archive, [CURRENT_SOURCE])
    p = F.from_json("body", CURRENT_SCHEMA, JSON_OPTIONS)
    parsed = objs.withColumn("p", p).where(F.col("p._corrupt_record").isNull() & F.col("p").isNotNull())
    rain_1h = to_double(F.col("p.rain.`1h`"))
    rain_3h = to_double(F.col("p.rain.`3h`"))
    extra = [F.col("ingested_at")] if with_ingest else []
    return parsed.select(
        "object_key",
        *extra,
        F.timestamp_seconds(F.col("p.dt").try_cast("bigint")).alias("time"),
        "location_id",
        F.lit(CURRENT_SOURCE).alias("source"),
        to_double(F.col("p.main.temp")).alias("temperature_c"),
        F.coalesce(rain_1h, rain_3h / F.lit(3.0), F.lit(0.0)).alias("precipitation_mm"),
        to_double(F.col("p.wind.speed")).alias("wind_speed_ms"),
        to_double(F.col("p.wind.deg")).alias("wind_direction_deg"),
        to_double(F.col("p.main.humidity")).alias("humidity_pct"),
        to_double(F.col("p.main.pressure")).alias("pressure_hpa"),
        to_double(F.col("p.clouds.all")).alias("cloud_cover_pct"),
    )


def baseline_predictions(archive: DataFrame, hours: int = 6, version: str = BASELINE_VERSION) -> DataFrame:
    """Baseline nowcast: the first ``hours`` (at most 6) forecast steps of each
    provider forecast payload, horizon = position + 1."""
    parsed = parse_hourly(distinct_objects(archive, [FORECAST_SOURCE]))
    rows = _elements(parsed, min(hours, 6))
    return rows.select(
        F.col("ingested_at").alias("created_at"),
        parse_instant(F.col("time_text")).alias("valid_time"),
        "location_id",
        (F.col("pos") + 1).cast("int").alias("horizon_hours"),
        *TARGETS,
        F.lit(version).alias("model_version"),
    )


def model_alias(source: Column, aliases: Mapping[str, str] = POINT_MODEL_ALIASES) -> Column:
    """Provider id -> short model alias; unmapped ids are their own alias."""
    expr = F.lit(None).cast("string")
    for provider, alias in aliases.items():
        expr = F.when(source == F.lit(provider), F.lit(alias)).otherwise(expr)
    return F.coalesce(expr, source)


def point_model_forecasts(
    archive: DataFrame,
    aliases: Mapping[str, str] = POINT_MODEL_ALIASES,
    provider_sources: Iterable[str] = PROVIDER_SOURCES,
) -> DataFrame:
    """Point-model payloads -> forecast rows.

    run_time is the first element of ``hourly.time``; horizon is the rounded
    number of hours from it.  Duplicate times in one payload keep the last
    element.
    """
    parsed = parse_hourly(distinct_objects(archive, exclude=provider_sources))
    parsed = parsed.withColumn("run_time", parse_instant(F.get(F.col("p.hourly.time"), F.lit(0))))
    rows = _elements(parsed).withColumn("valid_time", parse_instant(F.col("time_text"))).where(F.col("valid_time").isNotNull())
    out = rows.select(
        "object_key",
        F.col("ingested_at").alias("fetched_at"),
        "run_time",
        "valid_time",
        "location_id",
        model_alias(F.col("source"), aliases).alias("model"),
        F.bround(epoch_hours_between(F.col("valid_time"), F.col("run_time")), 0).cast("int").alias("horizon_hours"),
        *MEASURES,
        "pos",
    )
    cols = ["fetched_at", "run_time", "location_id", "model", "horizon_hours", *MEASURES]
    last = latest_by(out, ["object_key", "valid_time"], ["pos"], cols)
    return last.select("object_key", "fetched_at", "run_time", "valid_time", "location_id", "model", "horizon_hours", *MEASURES)


def _hourly_rows_sql(source_filter: str) -> str:
    """Hourly payload elements of the objects selected by ``source_filter``."""
    return """
WITH o AS (
  SELECT DISTINCT ON (object_key) object_key, location_id, ingested_at, body FROM payload_archive
  WHERE """ + source_filter + """ AND json_valid(body)
  ORDER BY object_key, ingested_at DESC),
e AS (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.hourly.time'), 0) AS BIGINT))) AS pos FROM o)
SELECT object_key, CAST(pos AS INTEGER) AS pos, ingested_at,
       TRY_CAST(json_extract_string(body, '$.hourly.time[' || pos || ']') AS TIMESTAMPTZ) AS time,
       location_id, 'hourly_feed' AS source,
       TRY_CAST(json_extract_string(body, '$.hourly.temperature_2m[' || pos || ']') AS DOUBLE) AS temperature_c,
       TRY_CAST(json_extract_string(body, '$.hourly.precipitation[' || pos || ']') AS DOUBLE) AS precipitation_mm,
       TRY_CAST(json_extract_string(body, '$.hourly.windspeed_10m[' || pos || ']') AS DOUBLE) AS wind_speed_ms,
       TRY_CAST(json_extract_string(body, '$.hourly.winddirection_10m[' || pos || ']') AS DOUBLE) AS wind_direction_deg,
       TRY_CAST(json_extract_string(body, '$.hourly.relative_humidity_2m[' || pos || ']') AS DOUBLE) AS humidity_pct,
       TRY_CAST(json_extract_string(body, '$.hourly.surface_pressure[' || pos || ']') AS DOUBLE) AS pressure_hpa,
       TRY_CAST(json_extract_string(body, '$.hourly.cloud_cover[' || pos || ']') AS DOUBLE) AS cloud_cover_pct
FROM e
"""


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
HOURLY_OBSERVATIONS_SQL = _hourly_rows_sql("source IN ('hourly_feed', 'hourly_archive')")

CURRENT_OBSERVATIONS_SQL = """
WITH o AS (
  SELECT DISTINCT ON (object_key) object_key, location_id, body FROM payload_archive
  WHERE source = 'current_feed' AND json_valid(body)
  ORDER BY object_key, ingested_at DESC)
SELECT object_key, to_timestamp(TRY_CAST(json_extract_string(body, '$.dt') AS BIGINT)) AS time, location_id,
       'current_feed' AS source,
       TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) AS temperature_c,
       coalesce(TRY_CAST(json_extract_string(body, '$.rain."1h"') AS DOUBLE),
                TRY_CAST(json_extract_string(body, '$.rain."3h"') AS DOUBLE) / 3, 0.0) AS precipitation_mm,
       TRY_CAST(json_extract_string(body, '$.wind.speed') AS DOUBLE) AS wind_speed_ms,
       TRY_CAST(json_extract_string(body, '$.wind.deg') AS DOUBLE) AS wind_direction_deg,
       TRY_CAST(json_extract_string(body, '$.main.humidity') AS DOUBLE) AS humidity_pct,
       TRY_CAST(json_extract_string(body, '$.main.pressure') AS DOUBLE) AS pressure_hpa,
       TRY_CAST(json_extract_string(body, '$.clouds.all') AS DOUBLE) AS cloud_cover_pct
FROM o
"""

BASELINE_PREDICTIONS_SQL = """
WITH o AS (
  SELECT DISTINCT ON (object_key) object_key, location_id, ingested_at, body FROM payload_archive
  WHERE source = 'hourly_forecast' AND json_valid(body)
  ORDER BY object_key, ingested_at DESC),
e AS (SELECT *, unnest(range(CAST(least(coalesce(json_array_length(body, '$.hourly.time'), 0), 6) AS BIGINT))) AS pos FROM o)
SELECT ingested_at AS created_at,
       TRY_CAST(json_extract_string(body, '$.hourly.time[' || pos || ']') AS TIMESTAMPTZ) AS valid_time,
       location_id, CAST(pos + 1 AS INTEGER) AS horizon_hours,
       TRY_CAST(json_extract_string(body, '$.hourly.temperature_2m[' || pos || ']') AS DOUBLE) AS temperature_c,
       TRY_CAST(json_extract_string(body, '$.hourly.precipitation[' || pos || ']') AS DOUBLE) AS precipitation_mm,
       TRY_CAST(json_extract_string(body, '$.hourly.windspeed_10m[' || pos || ']') AS DOUBLE) AS wind_speed_ms,
       'baseline_v0' AS model_version
FROM e
"""

POINT_MODEL_FORECASTS_SQL = """
WITH o AS (
  SELECT DISTINCT ON (object_key) object_key, source, location_id, ingested_at, body FROM payload_archive
  WHERE source NOT IN ('hourly_feed', 'hourly_forecast', 'hourly_archive', 'current_feed') AND json_valid(body)
  ORDER BY object_key, ingested_at DESC),
e AS (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.hourly.time'), 0) AS BIGINT))) AS pos FROM o),
r AS (
  SELECT object_key, ingested_at AS fetched_at,
         TRY_CAST(json_extract_string(body, '$.hourly.time[0]') AS TIMESTAMPTZ) AS run_time,
         TRY_CAST(json_extract_string(body, '$.hourly.time[' || pos || ']') AS TIMESTAMPTZ) AS valid_time,
         location_id,
         CASE source WHEN 'pm-aix-025' THEN 'aix' WHEN 'pm-rgn-seamless' THEN 'rgn' ELSE source END AS model, pos,
         TRY_CAST(json_extract_string(body, '$.hourly.temperature_2m[' || pos || ']') AS DOUBLE) AS temperature_c,
         TRY_CAST(json_extract_string(body, '$.hourly.precipitation[' || pos || ']') AS DOUBLE) AS precipitation_mm,
         TRY_CAST(json_extract_string(body, '$.hourly.windspeed_10m[' || pos || ']') AS DOUBLE) AS wind_speed_ms,
         TRY_CAST(json_extract_string(body, '$.hourly.winddirection_10m[' || pos || ']') AS DOUBLE) AS wind_direction_deg,
         TRY_CAST(json_extract_string(body, '$.hourly.relative_humidity_2m[' || pos || ']') AS DOUBLE) AS humidity_pct,
         TRY_CAST(json_extract_string(body, '$.hourly.surface_pressure[' || pos || ']') AS DOUBLE) AS pressure_hpa,
         TRY_CAST(json_extract_string(body, '$.hourly.cloud_cover[' || pos || ']') AS DOUBLE) AS cloud_cover_pct
  FROM e)
SELECT object_key, fetched_at, run_time, valid_time, location_id, model,
       CAST(round_even((epoch(valid_time) - epoch(run_time)) / 3600, 0) AS INTEGER) AS horizon_hours,
       temperature_c, precipitation_mm, wind_speed_ms, wind_direction_deg, humidity_pct, pressure_hpa, cloud_cover_pct
FROM (SELECT *, row_number() OVER (PARTITION BY object_key, valid_time ORDER BY pos DESC) AS rn
      FROM r WHERE valid_time IS NOT NULL)
WHERE rn = 1
"""

_MEASURE_LIST = "temperature_c, precipitation_mm, wind_speed_ms, wind_direction_deg, humidity_pct, pressure_hpa, cloud_cover_pct"
_MEASURE_ORDER = ", ".join(f"{m} DESC NULLS LAST" for m in _MEASURE_LIST.split(", "))

UPSERT_OBSERVATIONS_SQL = """
WITH h AS (""" + HOURLY_OBSERVATIONS_SQL + """),
w AS (
  SELECT time, location_id, source, """ + _MEASURE_LIST + """, 0 AS w0, CAST(NULL AS TIMESTAMPTZ) AS w1,
         CAST(NULL AS VARCHAR) AS w2, CAST(NULL AS INTEGER) AS w3 FROM observations
  UNION ALL
  SELECT time, location_id, source, """ + _MEASURE_LIST + """, 1, ingested_at, object_key, pos FROM h WHERE time IS NOT NULL)
SELECT time, location_id, source, """ + _MEASURE_LIST + """
FROM (SELECT *, row_number() OVER (PARTITION BY time, location_id, source
                                   ORDER BY w0 DESC, w1 DESC, w2 DESC, w3 DESC, """ + _MEASURE_ORDER + """) AS rn FROM w)
WHERE rn = 1
"""

def catalogue(archive: DataFrame) -> DataFrame:
    """What each payload holds: the table its rows belong to, how many there are, and their first and last time.

    ``parsed`` is false if the body is no JSON. Rows are counted as the parsers of this
    module make them, those without a time left out.
    """
    hourly, current = F.from_json("body", HOURLY_SCHEMA, JSON_OPTIONS), F.from_json("body", CURRENT_SCHEMA, JSON_OPTIONS)
    source, is_current = F.col("source"), F.col("source") == CURRENT_SOURCE
    read = archive.select(
        *ARCHIVE_COLUMNS,
        F.when(~is_current, hourly).alias("h"),
        F.when(is_current, current).alias("c"),
        F.try_parse_json("body").isNotNull().alias("parsed"),
    )
    texts = F.when(F.col("h._corrupt_record").isNull(), F.col("h.hourly.time"))
    texts = F.when(source == FORECAST_SOURCE, F.slice(texts, 1, 6)).otherwise(texts)
    times = F.transform(texts, parse_instant)
    times = F.when(source.isin(list(PROVIDER_SOURCES)), times).otherwise(F.array_distinct(times))
    seen_at = F.when(F.col("c._corrupt_record").isNull(), F.array(F.timestamp_seconds(F.col("c.dt").try_cast("bigint"))))
    target = (
        F.when(source.isin(TRUTH_SOURCE, ARCHIVE_SOURCE, CURRENT_SOURCE), "observations")
        .when(source == FORECAST_SOURCE, "predictions")
        .otherwise("nwp_forecasts")
    )
    timed = read.withColumn("times", F.coalesce(F.array_compact(F.when(is_current, seen_at).otherwise(times)), F.array().cast("array<timestamp>")))
    return timed.select(
        "object_key", "source", "location_id", "ingested_at", target.alias("target_table"), "parsed",
        F.size("times").cast("long").alias("n_rows"), F.array_min("times").alias("first_time"), F.array_max("times").alias("last_time"),
    )


def _writes_sql(hourly_filter: str, current_filter: str, existing: str) -> str:
    """CTE ``w``: the rows of ``existing`` (a SELECT of observation columns) and of the selected payloads, with write order."""
    return """
WITH h AS (""" + _hourly_rows_sql(hourly_filter) + """),
c AS (
  SELECT DISTINCT ON (object_key) object_key, location_id, ingested_at, body FROM payload_archive
  WHERE """ + current_filter + """ AND json_valid(body) ORDER BY object_key, ingested_at DESC),
cur AS (
  SELECT to_timestamp(TRY_CAST(json_extract_string(body, '$.dt') AS BIGINT)) AS time, location_id, 'current_feed' AS source,
         TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) AS temperature_c,
         coalesce(TRY_CAST(json_extract_string(body, '$.rain."1h"') AS DOUBLE),
                  TRY_CAST(json_extract_string(body, '$.rain."3h"') AS DOUBLE) / 3, 0.0) AS precipitation_mm,
         TRY_CAST(json_extract_string(body, '$.wind.speed') AS DOUBLE) AS wind_speed_ms,
         TRY_CAST(json_extract_string(body, '$.wind.deg') AS DOUBLE) AS wind_direction_deg,
         TRY_CAST(json_extract_string(body, '$.main.humidity') AS DOUBLE) AS humidity_pct,
         TRY_CAST(json_extract_string(body, '$.main.pressure') AS DOUBLE) AS pressure_hpa,
         TRY_CAST(json_extract_string(body, '$.clouds.all') AS DOUBLE) AS cloud_cover_pct,
         ingested_at, object_key, 0 AS pos
  FROM c),
w AS (
  SELECT time, location_id, source, """ + _MEASURE_LIST + """, 0 AS w0, CAST(NULL AS TIMESTAMPTZ) AS ingested_at,
         CAST(NULL AS VARCHAR) AS object_key, CAST(NULL AS INTEGER) AS pos FROM (""" + existing + """) x
  UNION ALL
  SELECT time, location_id, source, """ + _MEASURE_LIST + """, 1, ingested_at, object_key, pos FROM h WHERE time IS NOT NULL
  UNION ALL
  SELECT time, location_id, source, """ + _MEASURE_LIST + """, 1, ingested_at, object_key, pos FROM cur WHERE time IS NOT NULL)
"""


def _merged_observations_sql(hourly_filter: str, current_filter: str, existing: str) -> str:
    """Observations after merging the selected payloads in write order into ``existing`` rows."""
    return _writes_sql(hourly_filter, current_filter, existing) + """
SELECT time, location_id, source, """ + _MEASURE_LIST + """
FROM (SELECT *, row_number() OVER (PARTITION BY time, location_id, source
                                   ORDER BY w0 DESC, ingested_at DESC, object_key DESC, pos DESC, """ + _MEASURE_ORDER + """) AS rn
      FROM w)
WHERE rn = 1
"""


_NO_ROWS = "SELECT * FROM observations WHERE false"
_CYCLE = "ingested_at > TIMESTAMPTZ '2025-03-22 18:00:00+00' AND ingested_at <= TIMESTAMPTZ '2025-03-23 00:00:00+00'"

REBUILD_OBSERVATIONS_SQL = _merged_observations_sql(
    "source IN ('hourly_feed', 'hourly_archive')", "source = 'current_feed'", _NO_ROWS
)

OBSERVATION_HISTORY_SQL = _writes_sql("source IN ('hourly_feed', 'hourly_archive')", "source = 'current_feed'", _NO_ROWS) + """,
last AS (SELECT *, row_number() OVER (PARTITION BY time, location_id, source, ingested_at ORDER BY object_key DESC, pos DESC) AS rn FROM w),
steps AS (SELECT *, lag({""" + ", ".join(f"'{m}': {m}" for m in _MEASURE_LIST.split(", ")) + """}) OVER k AS before FROM last WHERE rn = 1
          WINDOW k AS (PARTITION BY time, location_id, source ORDER BY ingested_at))
SELECT time, location_id, source, CAST(row_number() OVER k AS INTEGER) AS revision, ingested_at AS known_from,
       lead(ingested_at) OVER k AS known_to, """ + _MEASURE_LIST + """
FROM steps WHERE before IS NULL OR """ + " OR ".join(f"{m} IS DISTINCT FROM before.{m}" for m in _MEASURE_LIST.split(", ")) + """
WINDOW k AS (PARTITION BY time, location_id, source ORDER BY ingested_at)
"""

INGEST_CYCLE_SQL = _merged_observations_sql(
    "source = 'hourly_feed' AND " + _CYCLE, "source = 'current_feed' AND " + _CYCLE,
    "SELECT time, location_id, source, " + _MEASURE_LIST + " FROM observations",
)

BACKFILL_OBSERVATIONS_SQL = _merged_observations_sql(
    "source = 'hourly_archive'", "false", "SELECT time, location_id, source, " + _MEASURE_LIST + " FROM observations"
)

APPEND_PREDICTIONS_SQL = """
WITH b AS (""" + BASELINE_PREDICTIONS_SQL + """),
k AS (SELECT created_at, location_id, horizon_hours, model_version, count(*) AS n FROM b GROUP BY ALL)
SELECT b.created_at, b.location_id, b.horizon_hours, b.model_version, b.valid_time,
       CASE WHEN k.n > 1 OR EXISTS (SELECT 1 FROM predictions p WHERE p.created_at = b.created_at
              AND p.location_id = b.location_id AND p.horizon_hours = b.horizon_hours
              AND p.model_version = b.model_version) THEN 'conflict' ELSE 'appended' END AS status
FROM b JOIN k USING (created_at, location_id, horizon_hours, model_version)
"""

POINT_MODEL_CYCLE_SQL = """
SELECT fetched_at AS created_at, valid_time, location_id, horizon_hours, temperature_c, precipitation_mm, wind_speed_ms,
       model || '_raw' AS model_version
FROM (""" + POINT_MODEL_FORECASTS_SQL + """)
"""

UNION_PREDICTIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT created_at, valid_time, location_id, horizon_hours, temperature_c, precipitation_mm, wind_speed_ms, model_version
  FROM predictions
  UNION ALL SELECT * FROM (""" + BASELINE_PREDICTIONS_SQL + """)
  UNION ALL SELECT * FROM (""" + POINT_MODEL_CYCLE_SQL + """))
"""
