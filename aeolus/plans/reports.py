"""Read-only jobs: scoring, champions, serving views and table summaries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from aeolus.constants import (
    ALERT_LIST_LIMIT,
    CHAMPION_HOURS,
    COVERAGE_HOURS,
    DEFAULT_AS_OF,
    REPORT_HOURS,
    TARGETS,
    TRUTH_SOURCE,
)
from aeolus.operators import alerts, cycles, features, latest, serving, verification, warnings
from aeolus.operators import predictions as predictions_ops
from aeolus.sources.grid import FORECAST_COLUMNS
from aeolus.tables import Tables


def evaluate_models(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, hours: int = REPORT_HOURS) -> DataFrame:
    """Per (location, model_version) accuracy over the trailing window."""
    t = Tables(spark, root)
    return verification.evaluate_models(t.predictions, t.observations, as_of, hours)


def evaluation_report(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, hours: int = REPORT_HOURS) -> DataFrame:
    """Scores nested by variable, rounded, with the best temperature model."""
    return verification.evaluation_report(evaluate_models(spark, root, as_of, hours), hours)


def model_coverage(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, hours: int = COVERAGE_HOURS) -> DataFrame:
    """Largest horizon per model version among recent predictions."""
    return verification.model_coverage(Tables(spark, root).predictions, as_of, hours)


def select_champions(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, hours: int = CHAMPION_HOURS) -> DataFrame:
    """Champion per location and variable over the champion window."""
    scores = evaluate_models(spark, root, as_of, hours)
    coverage = model_coverage(spark, root, as_of)
    return verification.select_champions(scores, coverage, window_hours=hours)


def leaderboard(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, hours: int = REPORT_HOURS) -> DataFrame:
    """Every version ranked per location and variable."""
    return verification.leaderboard(evaluate_models(spark, root, as_of, hours))


def lead_time_skill(spark: SparkSession, root: str) -> DataFrame:
    """How far ahead each model still beats repeating the last observation."""
    t = Tables(spark, root)
    return verification.lead_time_skill(t.predictions, t.observations)


def champion_backtest(spark: SparkSession, root: str, last: datetime = DEFAULT_AS_OF - timedelta(days=1), days: int = 6) -> DataFrame:
    """How well the champions chosen on each of ``days`` days, up to ``last``, forecast the next."""
    t = Tables(spark, root)
    return verification.champion_backtest(t.predictions, t.observations, [last - timedelta(days=d) for d in reversed(range(days))])


def latest_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Newest prediction per (location, model_version, horizon)."""
    return latest.latest_predictions(Tables(spark, root).predictions).select(
        "location_id", "model_version", "horizon_hours", "created_at", "valid_time", *TARGETS
    )


def latest_member_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Newest forecast per ensemble member and valid time."""
    return latest.latest_member_forecasts(Tables(spark, root).predictions).select(
        "location_id", "model_version", "valid_time", "created_at", "horizon_hours", *TARGETS
    )


def latest_observation(spark: SparkSession, root: str) -> DataFrame:
    """Newest ground-truth observation per location."""
    return latest.latest_observation(Tables(spark, root).observations)


def recent_history(spark: SparkSession, root: str, n: int = 72) -> DataFrame:
    """Last ``n`` observations per location and source, oldest ranked first."""
    return latest.recent_history(Tables(spark, root).observations, n)


def recent_alerts(spark: SparkSession, root: str, limit: int = ALERT_LIST_LIMIT, start=None, end=None) -> DataFrame:
    """Newest alerts per location up to ``limit``."""
    return latest.recent_alerts(Tables(spark, root).alert_history, limit, start, end)


def newest_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Newest prediction per location and horizon over all models together."""
    return latest.newest_predictions(Tables(spark, root).predictions)


def newest_alerts(spark: SparkSession, root: str, limit: int = ALERT_LIST_LIMIT, start=None, end=None) -> DataFrame:
    """Newest alerts over all locations together, up to ``limit``."""
    return latest.newest_alerts(Tables(spark, root).alert_history, limit, start, end)


def best_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return serving.best_forecast(t.predictions, t.model_champions)


def raw_vs_corrected(spark: SparkSession, root: str) -> DataFrame:
    return serving.raw_vs_corrected(Tables(spark, root).predictions)


def forecast_with_freshness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return serving.forecast_with_freshness(t.predictions, t.observations)


def upcoming_series(spark: SparkSession, root: str, variable: str = "temperature_c", now: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return serving.upcoming_series(t.predictions, t.model_champions, variable, now)


def nearest_forecast_point(
    spark: SparkSession,
    root: str,
    start: datetime = DEFAULT_AS_OF,
    end: datetime = DEFAULT_AS_OF + timedelta(hours=48),
) -> DataFrame:
    points = upcoming_series(spark, root)
    return serving.nearest_forecast_point(points, start, end)


def champion_summary(spark: SparkSession, root: str) -> DataFrame:
    return serving.champion_summary(Tables(spark, root).model_champions)


def localize_times(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return serving.localize_times(t.observations, t.locations)


def observation_series(spark: SparkSession, root: str, source: str = TRUTH_SOURCE, start=None, end=None) -> DataFrame:
    return serving.observation_series(Tables(spark, root).observations, source, start, end)


def observed_locations(spark: SparkSession, root: str) -> DataFrame:
    return serving.observed_locations(Tables(spark, root).observations)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return serving.row_counts(t.observations, t.nwp_forecasts, t.predictions)


def forecast_warnings(spark: SparkSession, root: str, now: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Spells in which the served forecast meets an alert rule."""
    return warnings.forecast_warnings(best_forecast(spark, root), Tables(spark, root).alert_rules, now)


def warning_verification(spark: SparkSession, root: str) -> DataFrame:
    """Whether each model would have warned in time, by alert rule and lead time."""
    t = Tables(spark, root)
    return warnings.warning_verification(t.predictions, t.observations, t.alert_rules)


def nowcast_training_set(spark: SparkSession, root: str) -> DataFrame:
    """What was known at each hour, with what was observed in the six hours after it."""
    return features.nowcast_training_set(Tables(spark, root).observations)


def lag_features(spark: SparkSession, root: str, source: str = TRUTH_SOURCE) -> DataFrame:
    return features.lag_features(Tables(spark, root).observations, source)


def rolling_features(spark: SparkSession, root: str, source: str = TRUTH_SOURCE) -> DataFrame:
    return features.rolling_features(Tables(spark, root).observations, source)


def feature_rows(spark: SparkSession, root: str, source: str = TRUTH_SOURCE, latest_only: bool = True) -> DataFrame:
    return features.feature_rows(Tables(spark, root).observations, source, latest_only)


def evaluate_rules(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return alerts.evaluate_rules(t.observations, t.alert_rules)


def suppress_recent_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    candidates = alerts.truth_rule_matches(t.observations, t.alert_rules)
    kept = alerts.suppress_recent_alerts(candidates, t.alert_history)
    return kept.select("time", "location_id", "rule_id", "metric", "value", "threshold", "severity", "message")


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    """All horizons of the newest run per location and model."""
    current = latest.current_forecasts(Tables(spark, root).nwp_forecasts)
    return latest.latest_run(current).select(*FORECAST_COLUMNS, "fetched_at")


def raw_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Current forecast rows labelled as raw predictions of their model."""
    current = latest.current_forecasts(Tables(spark, root).nwp_forecasts)
    return predictions_ops.raw_predictions(current)


def assign_cycle(spark: SparkSession, root: str) -> DataFrame:
    return cycles.assign_cycle(Tables(spark, root).nwp_forecasts)


def resolve_available_run(
    spark: SparkSession,
    root: str,
    start: datetime = DEFAULT_AS_OF - timedelta(hours=36),
    end: datetime = DEFAULT_AS_OF + timedelta(hours=12),
) -> DataFrame:
    requests = cycles.hourly_requests(spark, start, end)
    return cycles.resolve_available_run(requests, Tables(spark, root).grid_values)


def daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather record of each configured location."""
    t = Tables(spark, root)
    return serving.daily_weather(t.observations, t.locations)
