"""Threshold rules, recent-alert suppression and the per-rule cooldown."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolus.constants import ALERT_COOLDOWN_SECONDS, MEASURES, TRUTH_SOURCE
from aeolus.functions.numeric import nan_to_null
from aeolus.functions.times import seconds
from aeolus.session import spread

RULE_COLUMNS = ("rule_id", "metric", "operator", "threshold", "severity", "message")


def unpivot_measures(df: DataFrame, keep: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per (input row, measure) with ``metric`` and ``value``."""
    stack = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in measures])).alias("_m")
    return df.select(*keep, stack).select(*keep, "_m.metric", "_m.value")


def rule_holds(value: Column, operator: Column, threshold: Column) -> Column:
    return (
        F.when(operator == "gt", value > threshold)
        .when(operator == "gte", value >= threshold)
        .when(operator == "lt", value < threshold)
        .when(operator == "lte", value <= threshold)
        .otherwise(F.lit(False))
    )


def evaluate_rules(
    rows: DataFrame, rules: DataFrame, keep: Sequence[str] = ("time", "location_id", "source"), measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Every (row, rule) where the rule's metric is one of ``measures`` with a non-NULL,
    non-NaN value satisfying ``value OP threshold``.

    Measures are unpivoted and joined to the rules on the metric name; the
    rule table is tiny, so Spark broadcasts it by its size estimate.  Rules
    naming unknown metrics simply find no partner.
    """
    long = unpivot_measures(rows, list(keep), measures).withColumn("value", nan_to_null(F.col("value"))).where(F.col("value").isNotNull())
    r = rules.select(*RULE_COLUMNS).withColumn("severity", F.coalesce(F.col("severity"), F.lit("warning")))
    matched = long.join(r, "metric").where(rule_holds(F.col("value"), F.col("operator"), F.col("threshold")))
    return matched.select(*keep, "rule_id", "metric", "value", "threshold", "severity", "message")


def suppress_recent_alerts(
    candidates: DataFrame,
    alert_history: DataFrame,
    now: Column | None = None,
    cooldown_seconds: int = ALERT_COOLDOWN_SECONDS,
) -> DataFrame:
    """Drop candidates whose (location, rule) has an alert with
    ``triggered_at > now - cooldown`` (no upper bound).

    Only the newest stored alert per (location, rule) can decide this, so the
    alert table is reduced to one row per pair before the join: the range
    anti-join becomes an equi-join against a small aggregate.
    """
    now = now if now is not None else F.col("time")
    newest = alert_history.groupBy("location_id", "rule_id").agg(F.max("triggered_at").alias("_last_alert"))
    joined = candidates.join(newest, ["location_id", "rule_id"], "left")
    recent = F.col("_last_alert") > (now - seconds(cooldown_seconds))
    return joined.where(F.col("_last_alert").isNull() | ~recent).drop("_last_alert")


def truth_rule_matches(observations: DataFrame, rules: DataFrame, source: str = TRUTH_SOURCE) -> DataFrame:
    return evaluate_rules(observations.where(F.col("source") == F.lit(source)), rules)


COOLDOWN_SCHEMA = "location_id string, rule_id string, _t long, _part int, _off long, fired boolean"
# Sessions of one (location, rule) scanned together in one pandas call.
SESSIONS_PER_SCAN = 256


def _cooldown_sessions(pdf: pd.DataFrame, cooldown_us: int) -> pd.DataFrame:
    """Sequential cooldown scan; sessions are independent, so the state resets
    at each session start."""
    pdf = pdf.sort_values(["_session", "_t", "_part", "_off"], kind="mergesort")
    times = pdf["_t"].to_numpy(dtype=np.int64)
    seeded = pdf["_prior"].to_numpy(dtype=bool)
    session = pdf["_session"].to_numpy()
    fired = np.zeros(len(times), dtype=bool)
    last, current = None, None
    for i, t in enumerate(times):
        if session[i] != current:
            current, last = session[i], None
        if seeded[i] or last is None or t - last >= cooldown_us:
            fired[i] = True
            last = t
    out = pdf[["location_id", "rule_id", "_t", "_part", "_off"]].copy()
    out["fired"] = fired
    return out


def alert_cooldown(
    matches: DataFrame,
    clock: str = "triggered_at",
    tie_break: Sequence[str] = ("partition", "offset"),
    cooldown_seconds: int = ALERT_COOLDOWN_SECONDS,
    prior: DataFrame | None = None,
) -> DataFrame:
    """Flag each match ``fired`` unless the same (location, rule) fired within
    the cooldown before it (suppressed matches do not extend the cooldown;
    a gap of exactly the cooldown fires).

    Firing depends on the previous firing, so the scan is sequential per
    (location, rule).  Two steps keep that scan small: a gap of at least the
    cooldown between consecutive matches always fires, which cuts each
    (location, rule) chain into independent sessions (found with streaming
    window functions); then each session is scanned in a grouped pandas
    function.  ``prior`` alerts (location_id, rule_id, triggered_at) seed the
    cooldown as if they had fired just before.
    """
    cooldown_us = cooldown_seconds * 1_000_000
    part, off = tie_break
    m = matches.select(
        "*",
        F.unix_micros(F.col(clock)).alias("_t"),
        F.col(part).cast("int").alias("_part"),
        F.col(off).cast("long").alias("_off"),
        F.lit(False).alias("_prior"),
    )
    seq = m.select("location_id", "rule_id", "_t", "_part", "_off", "_prior")
    if prior is not None:
        seeds = prior.select(
            "location_id", "rule_id", F.unix_micros("triggered_at").alias("_t"),
            F.lit(-1).cast("int").alias("_part"), F.lit(-1).cast("long").alias("_off"), F.lit(True).alias("_prior"),
        )
        seq = seq.unionByName(seeds)
    w = Window.partitionBy("location_id", "rule_id").orderBy("_t", "_part", "_off")
    gap = F.col("_t") - F.lag("_t").over(w)
    starts = seq.withColumn("_new", F.when(gap.isNull() | (gap >= cooldown_us), 1).otherwise(0))
    sessions = starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    size = F.count(F.lit(1)).over(Window.partitionBy("location_id", "rule_id", "_session"))
    sessions = sessions.withColumn("_size", size)
    # A match alone in its session always fires; only longer sessions need the scan.
    single = sessions.where(F.col("_size") == 1).select(
        "location_id", "rule_id", "_t", "_part", "_off", F.lit(True).alias("fired")
    )
    chunk = F.floor(F.col("_session") / F.lit(SESSIONS_PER_SCAN)).alias("_chunk")
    multi = sessions.where(F.col("_size") > 1).select("location_id", "rule_id", "_t", "_part", "_off", "_prior", "_session", chunk)
    scanned = (
        spread(multi, ["location_id", "rule_id", "_chunk"])
        .groupBy("location_id", "rule_id", "_chunk")
        .applyInPandas(lambda pdf: _cooldown_sessions(pdf, cooldown_us), COOLDOWN_SCHEMA)
    )
    flagged = single.unionByName(scanned)
    if prior is not None:
        flagged = flagged.where(F.col("_part") >= 0)
    return (
        m.drop("_prior")
        .join(flagged, ["location_id", "rule_id", "_t", "_part", "_off"])
        .drop("_t", "_part", "_off")
    )


def alert_id(location_id: Column, rule_id: Column, triggered_at: Column) -> Column:
    """Stable alert id: a UUID-shaped digest of (location, rule, trigger time),
    so a replayed firing gets the same id."""
    h = F.sha2(F.concat_ws("|", location_id, rule_id, F.unix_micros(triggered_at).cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


ALERT_COLUMNS = (
    "id", "triggered_at", "location_id", "rule_id", "severity", "metric", "value", "threshold", "message", "observation_time",
)
EVENT_FIELDS = (
    "alert_id", "rule_id", "location_id", "severity", "metric", "value", "threshold", "message", "triggered_at", "observation_time",
)


def suppress_by_prior(matches: DataFrame, prior: DataFrame, clock: str = "triggered_at", cooldown_seconds: int = ALERT_COOLDOWN_SECONDS) -> DataFrame:
    """Drop matches with a prior alert of the same (location, rule) in
    (t - cooldown, t].

    A range anti-join made an equi-join by bucketing time into cooldown-long
    buckets: a prior alert can only affect matches in its own bucket and the
    next, so each prior is copied to those two buckets and matches join on
    (location, rule, bucket).  No pair explosion, no hot group.  Written as a
    left outer join plus a NULL filter so it also runs with a streaming left
    side.
    """
    b = F.floor(F.unix_seconds(F.col(clock)) / F.lit(cooldown_seconds))
    pb = F.floor(F.unix_seconds(F.col("_prior_t")) / F.lit(cooldown_seconds))
    p = prior.select("location_id", "rule_id", F.col("triggered_at").alias("_prior_t"))
    p = p.select("*", F.explode(F.array(pb, pb + 1)).alias("_bucket"))
    m = matches.withColumn("_bucket", b)
    cond = (
        (m["location_id"] == p["location_id"]) & (m["rule_id"] == p["rule_id"]) & (m["_bucket"] == p["_bucket"])
        & (p["_prior_t"] <= m[clock]) & (p["_prior_t"] > m[clock] - seconds(cooldown_seconds))
    )
    joined = m.join(p, cond, "left")
    return joined.where(p["_prior_t"].isNull()).select(*[m[c] for c in matches.columns])


def alert_rows(firings: DataFrame) -> DataFrame:
    """Fired matches as alert-table rows with stable ids."""
    return firings.select(
        alert_id(F.col("location_id"), F.col("rule_id"), F.col("triggered_at")).alias("id"),
        "triggered_at", "location_id", "rule_id", "severity", "metric", "value", "threshold", "message",
        F.col("time").alias("observation_time"),
    )


def alert_events(alerts: DataFrame, *more: str) -> DataFrame:
    """The ten-field alert event per alert, keyed by location, as JSON text
    (ISO-8601 UTC times, NULL fields written), with the columns ``more`` as well."""
    iso = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
    body = F.struct(
        F.col("id").alias("alert_id"), "rule_id", "location_id", "severity", "metric", "value", "threshold", "message",
        F.date_format("triggered_at", iso).alias("triggered_at"), F.date_format("observation_time", iso).alias("observation_time"),
        *more,
    )
    return alerts.select(
        F.col("location_id").alias("key"), F.col("id").alias("alert_id"), "rule_id", "location_id", "triggered_at",
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
EVALUATE_RULES_SQL = """
WITH o AS (SELECT DISTINCT * FROM observations),
long AS (
  SELECT time, location_id, source, m.metric, m.value
  FROM o, LATERAL (VALUES ('temperature_c', temperature_c), ('precipitation_mm', precipitation_mm),
                          ('wind_speed_ms', wind_speed_ms), ('wind_direction_deg', wind_direction_deg),
                          ('humidity_pct', humidity_pct), ('pressure_hpa', pressure_hpa),
                          ('cloud_cover_pct', cloud_cover_pct)) AS m(metric, value)
  WHERE m.value IS NOT NULL AND NOT isnan(m.value))
SELECT l.time, l.location_id, l.source, r.rule_id, r.metric, l.value, r.threshold,
       coalesce(r.severity, 'warning') AS severity, r.message
FROM long l JOIN alert_rules r ON l.metric = r.metric
WHERE (r.operator = 'gt' AND l.value > r.threshold) OR (r.operator = 'gte' AND l.value >= r.threshold)
   OR (r.operator = 'lt' AND l.value < r.threshold) OR (r.operator = 'lte' AND l.value <= r.threshold)
"""

SUPPRESS_RECENT_ALERTS_SQL = """
WITH m AS (""" + EVALUATE_RULES_SQL + """)
SELECT time, location_id, rule_id, metric, value, threshold, severity, message
FROM m WHERE source = 'hourly_feed' AND NOT EXISTS (
  SELECT 1 FROM alert_history a
  WHERE a.location_id = m.location_id AND a.rule_id = m.rule_id AND a.triggered_at > m.time - INTERVAL 1800 SECOND)
"""
