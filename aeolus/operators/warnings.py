"""Threshold rules applied to forecasts: warnings ahead of time, and how good they would have been."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeolus.constants import DEFAULT_AS_OF, TARGETS, TRUTH_SOURCE
from aeolus.functions.numeric import nan_to_null
from aeolus.functions.times import epoch_hours_between, ts
from aeolus.operators.alerts import evaluate_rules, rule_holds
from aeolus.operators.latest import truth_observations
from aeolus.operators.serving import BEST_FORECAST_SQL

#: Matches further apart than this belong to different spells.
SPELL_GAP_HOURS = 1


def forecast_warnings(served: DataFrame, rules: DataFrame, now: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Spells of forecast hours after ``now`` that meet a rule, with start, end and peak.

    ``served`` is the best-available forecast. The peak is the value furthest beyond the
    threshold, at the earliest hour that has it. Rules on measures that are not forecast
    never warn.
    """
    ahead = served.where(F.col("valid_time") > ts(now))
    matches = evaluate_rules(ahead, rules, ("valid_time", "location_id", "sources"), TARGETS).join(rules.select("rule_id", "operator"), "rule_id")
    series = Window.partitionBy("location_id", "rule_id").orderBy("valid_time")
    gap = epoch_hours_between(F.col("valid_time"), F.lag("valid_time").over(series))
    spells = matches.withColumn("gap", gap).withColumn("spell", F.count_if(F.col("gap") > SPELL_GAP_HOURS).over(series))
    extremity = F.when(F.col("operator").isin("gt", "gte"), -F.col("value")).otherwise(F.col("value"))
    found = spells.groupBy("location_id", "rule_id", "spell").agg(
        F.min("valid_time").alias("starts_at"),
        F.max("valid_time").alias("ends_at"),
        F.count("*").alias("n_matches"),
        F.min(F.struct(extremity.alias("extremity"), "valid_time", "value")).alias("peak"),
        F.min(F.col("sources")[F.col("metric")]).alias("model_version"),
        F.first("severity").alias("severity"),
        F.first("message").alias("message"),
    )
    return found.select(
        "location_id", "rule_id", "starts_at", "ends_at", "n_matches", F.col("peak.value").alias("peak_value"),
        F.col("peak.valid_time").alias("peak_at"), "model_version", "severity", "message",
    )


def warning_verification(predictions: DataFrame, observations: DataFrame, rules: DataFrame, source: str = TRUTH_SOURCE) -> DataFrame:
    """Hits, misses and false alarms of every rule, by model and full hours of lead time.

    Every prediction made before its valid time is paired with what was observed there;
    pairs without a forecast or an observed value do not count, and NaN is no value.
    """
    truth = truth_observations(observations, source)
    truth = truth.select("location_id", F.col("time").alias("valid_time"), *[F.col(v).alias(f"seen_{v}") for v in TARGETS])
    pairs = predictions.where(F.col("created_at") < F.col("valid_time")).join(truth, ["location_id", "valid_time"])
    lead = F.floor(epoch_hours_between(F.col("valid_time"), F.col("created_at"))).cast("int").alias("lead_hours")
    values = F.array(*[F.struct(F.lit(v).alias("metric"), nan_to_null(F.col(v)).alias("forecast"), nan_to_null(F.col(f"seen_{v}")).alias("seen")) for v in TARGETS])
    long = pairs.select("model_version", lead, F.inline(values)).where(F.col("forecast").isNotNull() & F.col("seen").isNotNull())
    judged = long.join(rules.select("rule_id", "metric", "operator", "threshold"), "metric")
    warned, happened = (rule_holds(F.col(c), F.col("operator"), F.col("threshold")) for c in ("forecast", "seen"))
    counts = judged.groupBy("rule_id", "model_version", "lead_hours").agg(
        F.count_if(warned & happened).alias("hits"),
        F.count_if(~warned & happened).alias("misses"),
        F.count_if(warned & ~happened).alias("false_alarms"),
        F.count_if(~warned & ~happened).alias("correct_negatives"),
    )
    return counts.select(
        "*",
        F.try_divide("hits", F.col("hits") + F.col("misses")).alias("hit_rate"),
        F.try_divide("false_alarms", F.col("hits") + F.col("false_alarms")).alias("false_alarm_ratio"),
    )


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
def _holds_sql(value: str) -> str:
    """Whether ``value`` meets the rule ``r``."""
    return f"""CASE r.operator WHEN 'gt' THEN {value} > r.threshold WHEN 'gte' THEN {value} >= r.threshold
                     WHEN 'lt' THEN {value} < r.threshold WHEN 'lte' THEN {value} <= r.threshold ELSE false END"""


FORECAST_WARNINGS_SQL = """
WITH b AS (""" + BEST_FORECAST_SQL + """),
m AS (
  SELECT b.location_id, b.valid_time, v.variable, v.value, r.rule_id, r.operator, r.severity, r.message
  FROM b, LATERAL (VALUES ('temperature_c', temperature_c), ('precipitation_mm', precipitation_mm),
                          ('wind_speed_ms', wind_speed_ms)) AS v(variable, value)
  JOIN alert_rules r ON r.metric = v.variable
  WHERE b.valid_time > TIMESTAMPTZ '2025-03-23 00:00:00+00' AND v.value IS NOT NULL AND NOT isnan(v.value) AND """ + _holds_sql("v.value") + """),
s AS (SELECT *, valid_time > lag(valid_time) OVER w + INTERVAL 1 HOUR AS starts FROM m
      WINDOW w AS (PARTITION BY location_id, rule_id ORDER BY valid_time)),
g AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY location_id, rule_id ORDER BY valid_time) AS spell FROM s),
p AS (SELECT *, row_number() OVER (PARTITION BY location_id, rule_id, spell
                                   ORDER BY CASE WHEN operator LIKE 'g%' THEN -value ELSE value END, valid_time) AS k FROM g)
SELECT location_id, rule_id, min(valid_time) AS starts_at, max(valid_time) AS ends_at, count(*) AS n_matches,
       max(value) FILTER (WHERE k = 1) AS peak_value, max(valid_time) FILTER (WHERE k = 1) AS peak_at,
       max(c.model_version) AS model_version, coalesce(max(severity), 'warning') AS severity, max(message) AS message
FROM p JOIN (SELECT DISTINCT location_id, variable, model_version FROM model_champions) c USING (location_id, variable)
GROUP BY location_id, rule_id, spell
"""

WARNING_VERIFICATION_SQL = """
WITH truth AS (
  SELECT DISTINCT location_id, time, v.variable, v.value
  FROM observations, LATERAL (VALUES ('temperature_c', temperature_c), ('precipitation_mm', precipitation_mm),
                                     ('wind_speed_ms', wind_speed_ms)) AS v(variable, value)
  WHERE source = 'hourly_feed' AND v.value IS NOT NULL AND NOT isnan(v.value)),
made AS (
  SELECT p.location_id, model_version, created_at, valid_time, v.variable, v.value
  FROM predictions p, LATERAL (VALUES ('temperature_c', temperature_c), ('precipitation_mm', precipitation_mm),
                                      ('wind_speed_ms', wind_speed_ms)) AS v(variable, value)
  WHERE created_at < valid_time AND v.value IS NOT NULL AND NOT isnan(v.value)),
judged AS (
  SELECT r.rule_id, m.model_version, CAST(floor((epoch_us(valid_time) - epoch_us(created_at)) / 3600e6) AS INTEGER) AS lead_hours,
         """ + _holds_sql("m.value") + """ AS warned, """ + _holds_sql("t.value") + """ AS happened
  FROM made m JOIN truth t ON m.location_id = t.location_id AND m.valid_time = t.time AND m.variable = t.variable
  JOIN alert_rules r ON r.metric = m.variable),
counts AS (
  SELECT rule_id, model_version, lead_hours, count(*) FILTER (WHERE warned AND happened) AS hits,
         count(*) FILTER (WHERE NOT warned AND happened) AS misses, count(*) FILTER (WHERE warned AND NOT happened) AS false_alarms,
         count(*) FILTER (WHERE NOT warned AND NOT happened) AS correct_negatives
  FROM judged GROUP BY ALL)
SELECT *, hits / nullif(hits + misses, 0) AS hit_rate, false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio FROM counts
"""
