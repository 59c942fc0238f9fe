"""Latest-per-key reductions and top-n per group.

"Latest" is expressed as a grouped ``max`` over a struct whose leading fields
are the ordering columns.  Unlike a window with ``row_number`` this aggregates
partially on the map side before the shuffle, so a hot key (one location that
is re-fetched far more often than the others) is reduced inside each input
task instead of being funnelled whole into one reducer.  Because the payload
columns take part in the comparison, the winner is deterministic even when
ordering columns tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolus.constants import ENSEMBLE_MEMBERS, MEASURES, TARGETS, TRUTH_SOURCE


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` items are compared left to right, all descending (negate a
    column to prefer smaller values).  ``payload`` defaults to every
    non-key column; the result has ``keys`` followed by ``payload``.
    """
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    order_fields = [(F.col(o) if isinstance(o, str) else o).alias(f"_order{i}") for i, o in enumerate(order)]
    packed = F.max(F.struct(*order_fields, *[F.col(c) for c in payload])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload])


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; exact copies collapse and the choice among differing
    rows is deterministic (the greatest payload)."""
    return latest_by(df, keys, [])


def truth_observations(observations: DataFrame, source: str = TRUTH_SOURCE, measures: Sequence[str] = TARGETS) -> DataFrame:
    """Ground-truth rows of one source, one per (location_id, time), with only
    the measures asked for (so the scan reads only those columns)."""
    obs = observations.where(F.col("source") == F.lit(source)).select("location_id", "time", *measures)
    return distinct_by_key(obs, ["location_id", "time"])


def latest_predictions(predictions: DataFrame, model_version: str | None = None) -> DataFrame:
    """Newest prediction per (location, model_version, horizon).

    Ties on ``created_at`` go to the later ``valid_time``; results per horizon
    may come from different runs.
    """
    p = predictions
    if model_version is not None:
        p = p.where(F.col("model_version") == F.lit(model_version))
    return latest_by(
        p,
        ["location_id", "model_version", "horizon_hours"],
        ["created_at", "valid_time"],
        ["created_at", "valid_time", *TARGETS],
    )


def newest_predictions(predictions: DataFrame) -> DataFrame:
    """Newest prediction per (location, horizon), whichever model made it.

    Ties on ``created_at`` go to the alphabetically first model version, then to the
    later ``valid_time``. NULL values do not let an older prediction through.
    """
    newest_first = F.struct(-F.unix_micros("created_at"), "model_version", -F.unix_micros("valid_time"), "created_at", "valid_time", *TARGETS)
    first = predictions.groupBy("location_id", "horizon_hours").agg(F.min(newest_first).alias("p"))
    return first.select("location_id", "horizon_hours", *[f"p.{c}" for c in ("model_version", "created_at", "valid_time", *TARGETS)])


def latest_member_forecasts(predictions: DataFrame, members: Sequence[str] = ENSEMBLE_MEMBERS) -> DataFrame:
    """Newest prediction per (location, member, valid_time), future included."""
    p = predictions.where(F.col("model_version").isin(list(members)))
    return latest_by(
        p,
        ["location_id", "model_version", "valid_time"],
        ["created_at", "horizon_hours"],
        ["created_at", "horizon_hours", *TARGETS],
    )


def latest_per_valid_time(predictions: DataFrame) -> DataFrame:
    """Newest prediction per (location, model_version, valid_time), every version."""
    return latest_by(
        predictions,
        ["location_id", "model_version", "valid_time"],
        ["created_at", "horizon_hours"],
        ["created_at", "horizon_hours", *TARGETS],
    )


def current_forecasts(nwp_forecasts: DataFrame) -> DataFrame:
    """Landed forecast rows reduced to one per (run, valid time, location, model):
    the latest landing (greatest ``fetched_at``) wins, NULLs included."""
    keys = ["run_time", "valid_time", "location_id", "model"]
    out = latest_by(nwp_forecasts, keys, ["fetched_at"], ["horizon_hours", *MEASURES, "fetched_at"])
    return out.select(*keys, "horizon_hours", *MEASURES, "fetched_at")


def latest_run(current: DataFrame) -> DataFrame:
    """All rows of the newest run per (location, model).

    A run is a group of rows, so this is ``rank() = 1``: the newest run_time per
    (location, model) is found by a small aggregate and joined back.
    """
    newest = current.groupBy("location_id", "model").agg(F.max("run_time").alias("run_time"))
    return current.join(newest, ["location_id", "model", "run_time"], "left_semi")


def latest_observation(observations: DataFrame, source: str = TRUTH_SOURCE) -> DataFrame:
    """Newest observation per location for one source, measures as stored."""
    obs = observations.where(F.col("source") == F.lit(source))
    return latest_by(obs, ["location_id"], ["time"], ["time", *MEASURES])


def top_n_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per group by ``order``, numbered from 1.

    Catalyst turns ``row_number() <= n`` into a per-task group limit
    (WindowGroupLimit) before the shuffle, so each task sends at most ``n``
    rows per group even for a hot group.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def recent_history(observations: DataFrame, n: int = 72) -> DataFrame:
    """Last ``n`` observations per (location, source), ranked oldest first."""
    newest = top_n_per_group(observations, ["location_id", "source"], [F.col("time").desc()], n, "_newest")
    counts = F.count(F.lit(1)).over(Window.partitionBy("location_id", "source"))
    out = newest.withColumn("rank", (counts - F.col("_newest") + 1).cast("int"))
    return out.select("location_id", "source", "rank", "time", *MEASURES)


def _alerts_between(alert_history: DataFrame, start, end) -> DataFrame:
    a = alert_history
    if start is not None:
        a = a.where(F.col("triggered_at") >= start)
    if end is not None:
        a = a.where(F.col("triggered_at") <= end)
    return a


def recent_alerts(alert_history: DataFrame, limit: int = 50, start=None, end=None) -> DataFrame:
    """Newest ``limit`` alerts per location (ties: greater id), rank 1 newest."""
    a = _alerts_between(alert_history, start, end)
    ranked = top_n_per_group(a, ["location_id"], [F.col("triggered_at").desc(), F.col("id").desc()], limit)
    return ranked.select(
        "location_id", F.col("rank").cast("int").alias("rank"), "id", "triggered_at", "rule_id", "severity",
        "metric", "value", "threshold", "message", "observation_time",
    )


def newest_alerts(alert_history: DataFrame, limit: int = 50, start=None, end=None) -> DataFrame:
    """Newest ``limit`` alerts over all locations (ties: greater id), rank 1 newest."""
    order = [F.col("triggered_at").desc(), F.col("id").desc()]
    # Each task sends on at most ``limit`` rows, so only those are ranked in one place.
    newest = _alerts_between(alert_history, start, end).orderBy(*order).limit(limit)
    return newest.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "id", "triggered_at", "location_id", "rule_id", "severity",
        "metric", "value", "threshold", "message", "observation_time",
    )


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
LATEST_PREDICTIONS_SQL = """
SELECT location_id, model_version, horizon_hours, created_at, valid_time, temperature_c, precipitation_mm, wind_speed_ms
FROM (SELECT *, row_number() OVER (PARTITION BY location_id, model_version, horizon_hours
                                   ORDER BY created_at DESC, valid_time DESC) AS rn FROM predictions)
WHERE rn = 1
"""

LATEST_MEMBER_FORECASTS_SQL = """
SELECT location_id, model_version, valid_time, created_at, horizon_hours, temperature_c, precipitation_mm, wind_speed_ms
FROM (SELECT *, row_number() OVER (PARTITION BY location_id, model_version, valid_time
                                   ORDER BY created_at DESC, horizon_hours DESC) AS rn
      FROM predictions
      WHERE model_version IN ('gmx_corrected', 'gmx_raw', 'aix_raw', 'rgn_raw', 'baseline_v0'))
WHERE rn = 1
"""

LATEST_OBSERVATION_SQL = """
SELECT location_id, time, temperature_c, precipitation_mm, wind_speed_ms, wind_direction_deg, humidity_pct,
       pressure_hpa, cloud_cover_pct
FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY time DESC) AS rn
      FROM (SELECT DISTINCT * FROM observations) WHERE source = 'hourly_feed')
WHERE rn = 1
"""

RECENT_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT * FROM observations),
newest AS (SELECT *, row_number() OVER (PARTITION BY location_id, source ORDER BY time DESC) AS k FROM o)
SELECT location_id, source,
       CAST(row_number() OVER (PARTITION BY location_id, source ORDER BY time) AS INTEGER) AS rank,
       time, temperature_c, precipitation_mm, wind_speed_ms, wind_direction_deg, humidity_pct, pressure_hpa, cloud_cover_pct
FROM newest WHERE k <= 72
"""

RECENT_ALERTS_SQL = """
SELECT location_id, CAST(rank AS INTEGER) AS rank, id, triggered_at, rule_id, severity, metric, value, threshold,
       message, observation_time
FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY triggered_at DESC, id DESC) AS rank
      FROM alert_history)
WHERE rank <= 50
"""

UPSERT_NWP_SQL = """
SELECT run_time, valid_time, location_id, model, horizon_hours, temperature_c, precipitation_mm, wind_speed_ms,
       wind_direction_deg, humidity_pct, pressure_hpa, cloud_cover_pct, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY run_time, valid_time, location_id, model
                                   ORDER BY fetched_at DESC, horizon_hours DESC, temperature_c DESC NULLS LAST,
                                            precipitation_mm DESC NULLS LAST, wind_speed_ms DESC NULLS LAST,
                                            wind_direction_deg DESC NULLS LAST, humidity_pct DESC NULLS LAST,
                                            pressure_hpa DESC NULLS LAST, cloud_cover_pct DESC NULLS LAST) AS rn
      FROM nwp_forecasts)
WHERE rn = 1
"""

LATEST_RUN_SQL = """
WITH cur AS (""" + UPSERT_NWP_SQL + """)
SELECT * FROM cur c
WHERE run_time = (SELECT max(run_time) FROM cur d WHERE d.location_id = c.location_id AND d.model = c.model)
"""

RAW_PREDICTIONS_SQL = """
WITH cur AS (""" + UPSERT_NWP_SQL + """)
SELECT fetched_at AS created_at, valid_time, location_id, horizon_hours, temperature_c, precipitation_mm, wind_speed_ms,
       model || '_raw' AS model_version
FROM cur
"""

NEWEST_PREDICTIONS_SQL = """
SELECT location_id, horizon_hours, model_version, created_at, valid_time, temperature_c, precipitation_mm, wind_speed_ms
FROM (SELECT *, row_number() OVER (PARTITION BY location_id, horizon_hours
                                   ORDER BY created_at DESC, model_version, valid_time DESC) AS rn FROM predictions)
WHERE rn = 1
"""

NEWEST_ALERTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY triggered_at DESC, id DESC) AS INTEGER) AS rank, id, triggered_at, location_id, rule_id,
       severity, metric, value, threshold, message, observation_time
FROM alert_history QUALIFY rank <= 50
"""
