"""Forecast jobs: point-model and grid cycles, backfills, prediction history,
champions and the model registry."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.constants import CHAMPION_HOURS, DEFAULT_AS_OF, GRID_CORRECTED, GRID_MODEL
from aeolus.functions.times import hours, ts
from aeolus.operators import correction, cycles, ensemble, ensemble_models, predictions, serving, verification
from aeolus.operators.serving import CHAMPION_COLUMNS, stored_champions
from aeolus.operators.upsert import merge_last_write
from aeolus.plans import history
from aeolus.plans.ensemble import future_members
from aeolus.session import cut_lineage, new_workspace
from aeolus.sources import grid, payloads
from aeolus.tables import Tables

log = logging.getLogger(__name__)


def append_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Baseline predictions with their status in an append to the stored history.

    If a single one conflicts, none is appended.
    """
    t = Tables(spark, root)
    batch = cut_lineage(payloads.baseline_predictions(t.payload_archive))
    try:
        history.append_predictions(spark, f"{new_workspace(spark, 'append_predictions')}/predictions", batch, t.predictions)
    except history.PredictionConflict as conflict:
        log.warning("%s", conflict)
    return predictions.key_status(t.predictions, batch)


def upsert_nwp(spark: SparkSession, root: str) -> DataFrame:
    """Landed forecast rows reduced to the forecast table, which is written by run date."""
    landed = Tables(spark, root).nwp_forecasts
    return history.store_forecasts(f"{new_workspace(spark, 'upsert_nwp')}/nwp_forecasts", landed)


def point_model_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Point-model payloads -> upserted forecast rows and appended raw predictions.

    Bad payloads are quarantined by the parser and yield no rows, so one bad
    location or model never stops the others.
    """
    t = Tables(spark, root)
    ws = new_workspace(spark, "point_model_cycle")
    rows = cut_lineage(payloads.point_model_forecasts(t.payload_archive))
    history.store_forecasts(f"{ws}/nwp_forecasts", rows, t.nwp_forecasts)
    preds = predictions.raw_predictions(rows).select(*predictions.PREDICTION_COLUMNS)
    history.append_by_model(spark, f"{ws}/predictions", preds)
    return preds


def resolved_grid_forecasts(
    spark: SparkSession, t: Tables, requests: DataFrame, max_horizon: int | None = None
) -> DataFrame:
    """Forecast rows of the runs resolved for ``requests``."""
    resolved = cycles.resolve_available_run(requests, t.grid_values).select("run_time").distinct()
    g = t.grid_values.join(resolved, "run_time", "left_semi")
    rows = grid.grid_forecasts(g, t.locations, GRID_MODEL, max_horizon)
    return rows


def _with_corrections(t: Tables, rows: DataFrame, now: datetime) -> DataFrame:
    """Raw and corrected predictions, dated ``now``, of grid forecast rows."""
    run = rows.select("*", ts(now).alias("created_at"), correction.correction_features(rows).alias("features"))
    return correction.raw_and_corrected(run, correction.current_corrections(t.correction_models), correction.stored_residuals)


def grid_predictions(spark: SparkSession, root: str, now: datetime = DEFAULT_AS_OF + timedelta(hours=6)) -> DataFrame:
    """Score the newest available grid run with the stored corrections and append the result to the prediction history."""
    t = Tables(spark, root)
    requests = spark.range(1).select(ts(now).alias("request_time"))
    scored = cut_lineage(_with_corrections(t, resolved_grid_forecasts(spark, t, requests), now))
    history.append_by_model(spark, f"{new_workspace(spark, 'grid_predictions')}/predictions", scored)
    return scored


def grid_cycle(spark: SparkSession, root: str, request_time: datetime = DEFAULT_AS_OF + timedelta(hours=6)) -> DataFrame:
    """Newest available grid run -> forecast rows for every location.

    Rows are upserted into the forecast table.  Raw predictions are appended for
    all of them, corrected ones for locations with a stored correction.
    """
    t = Tables(spark, root)
    ws = new_workspace(spark, "grid_cycle")
    requests = spark.range(1).select(ts(request_time).alias("request_time"))
    rows = cut_lineage(resolved_grid_forecasts(spark, t, requests))
    history.store_forecasts(f"{ws}/nwp_forecasts", rows.withColumn("fetched_at", ts(request_time)))
    scored = _with_corrections(t, rows, request_time)
    known = scored.join(t.correction_models.select("location_id").distinct(), "location_id", "left_semi")
    appended = scored.where(F.col("model_version") != GRID_CORRECTED).unionByName(known.where(F.col("model_version") == GRID_CORRECTED))
    history.append_by_model(spark, f"{ws}/predictions", appended)
    return rows


def forecast_refresh(spark: SparkSession, root: str, now: datetime = DEFAULT_AS_OF + timedelta(hours=6)) -> DataFrame:
    """From the newest landed grid run to the served forecast.

    The run is stored, corrected with the stored models and added to the prediction
    history; ensemble predictions over that history follow. Each variable is then
    served from its location's stored champion. Locations that the run does not cover
    are served from their earlier predictions.
    """
    t = Tables(spark, root)
    ws = new_workspace(spark, "forecast_refresh")
    rows = cut_lineage(resolved_grid_forecasts(spark, t, spark.range(1).select(ts(now).alias("request_time"))))
    history.store_forecasts(f"{ws}/nwp_forecasts", rows.withColumn("fetched_at", ts(now)), t.nwp_forecasts)
    scored = cut_lineage(_with_corrections(t, rows, now).select(*predictions.PREDICTION_COLUMNS))
    history.append_by_model(spark, f"{ws}/predictions", scored, t.predictions)
    known = t.predictions.select(*predictions.PREDICTION_COLUMNS).unionByName(scored)
    stacked = ensemble.apply_ensemble(future_members(known, now), ensemble_models.current_models(t.ensemble_models), now)
    stacked = cut_lineage(stacked.select(*predictions.PREDICTION_COLUMNS))
    history.append_by_model(spark, f"{ws}/predictions", stacked, t.predictions)
    return serving.best_forecast(known.unionByName(stacked), t.model_champions)


def backfill_runs(
    spark: SparkSession,
    root: str,
    days: int = 8,
    cycle_hour: int = 0,
    horizons: int = 24,
    end: date = date(2025, 3, 23),
) -> DataFrame:
    """One grid cycle per day for ``days`` days ending on ``end``; forecast rows only."""
    t = Tables(spark, root)
    ws = new_workspace(spark, "backfill_runs")
    last = datetime(end.year, end.month, end.day, cycle_hour)
    planned = spark.range(days).select((ts(last) - hours(F.col("id").cast("int") * 24)).alias("planned"))
    requests = planned.select((F.col("planned") + hours(5)).alias("request_time"))
    rows = cut_lineage(resolved_grid_forecasts(spark, t, requests, max_horizon=horizons))
    history.store_forecasts(f"{ws}/nwp_forecasts", rows.withColumn("fetched_at", F.current_timestamp()))
    return rows


def champions_from(predictions_df: DataFrame, observations: DataFrame, stored: DataFrame, as_of: datetime) -> DataFrame:
    """Champions selected at ``as_of`` merged into the stored table."""
    scores = verification.evaluate_models(predictions_df, observations, as_of, CHAMPION_HOURS)
    coverage = verification.model_coverage(predictions_df, as_of)
    batch = verification.select_champions(scores, coverage, window_hours=CHAMPION_HOURS).withColumn("evaluated_at", ts(as_of))
    return merge_last_write(stored_champions(stored), batch, ["location_id", "variable"], CHAMPION_COLUMNS)


def upsert_champions(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Newly selected champions merged into the champion table; nothing is deleted."""
    t = Tables(spark, root)
    return champions_from(t.predictions, t.observations, t.model_champions, as_of)


def champion_cycle(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Score, select and upsert champions; the champion table is rewritten."""
    ws = new_workspace(spark, "champion_cycle")
    merged = upsert_champions(spark, root, as_of)
    merged.write.mode("overwrite").parquet(f"{ws}/model_champions")
    return spark.read.parquet(f"{ws}/model_champions")


def model_registry(spark: SparkSession, root: str) -> DataFrame:
    """Current stacking model per (location, target)."""
    return ensemble_models.current_models(Tables(spark, root).ensemble_models)
