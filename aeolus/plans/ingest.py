"""Observation ingest jobs: cycles, backfills and full rebuilds.

Each job writes its tables below a fresh workspace in the session's
checkpoint folder, observations for the touched dates only, and returns the
observations table as it then is.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus import storage
from aeolus.constants import ARCHIVE_SOURCE, CURRENT_SOURCE, FORECAST_SOURCE, TRUTH_SOURCE
from aeolus.functions.times import ts
from aeolus.operators import features, ingest, serving
from aeolus.operators.predictions import PREDICTION_KEY, point_model_predictions
from aeolus.plans import history
from aeolus.session import cut_lineage, new_workspace
from aeolus.sources import bronze, payloads
from aeolus.tables import Tables

OBS_SORT = ("location_id", "source", "time")


def _upsert_payload_rows(stored: DataFrame, rows: DataFrame, workspace: str) -> DataFrame:
    return storage.upsert_over(
        stored, f"{workspace}/observations", rows, ingest.OBSERVATION_KEY, ingest.OBSERVATION_COLUMNS, "time",
        ingest.PAYLOAD_WRITE_ORDER, OBS_SORT,
    )


def _quarantine(archive: DataFrame, sources: list[str], workspace: str) -> DataFrame:
    """Write the objects whose body does not parse, with their key; returns them."""
    bad = payloads.quarantine(payloads.parse_hourly(payloads.distinct_objects(archive, sources)))
    bad.write.parquet(f"{workspace}/quarantine")
    return archive.sparkSession.read.parquet(f"{workspace}/quarantine")


def hourly_observations(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each hourly payload; bodies that do not parse go to a quarantine."""
    archive = Tables(spark, root).payload_archive
    _quarantine(archive, [TRUTH_SOURCE, ARCHIVE_SOURCE], new_workspace(spark, "hourly_observations"))
    return payloads.hourly_observations(archive)


def upsert_observations(spark: SparkSession, root: str) -> DataFrame:
    """Merge every parsed hourly payload row into the observations table."""
    t = Tables(spark, root)
    rows = cut_lineage(ingest.payload_rows(payloads.hourly_observations(t.payload_archive)))
    return _upsert_payload_rows(t.observations, rows, new_workspace(spark, "upsert_observations"))


def backfill_observations(spark: SparkSession, root: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Load archived day payloads for [start, end] under the live source label."""
    t = Tables(spark, root)
    ws = new_workspace(spark, "backfill_observations")
    hourly = payloads.hourly_observations(t.payload_archive, [ARCHIVE_SOURCE])
    rows = cut_lineage(ingest.in_date_range(ingest.payload_rows(hourly), start, end))
    _quarantine(t.payload_archive, [ARCHIVE_SOURCE], ws)
    return _upsert_payload_rows(t.observations, rows, ws)


def _archive_writes(archive: DataFrame) -> DataFrame:
    """Every observation row of the archive's payloads, with its place in the write order."""
    hourly = payloads.hourly_observations(archive, [TRUTH_SOURCE, ARCHIVE_SOURCE])
    return ingest.payload_rows(hourly, payloads.current_observations(archive, with_ingest=True))


def _archive_observations(archive: DataFrame) -> DataFrame:
    """The observations that all payloads of the archive add up to."""
    rows = _archive_writes(archive)
    return ingest.upsert_observations(rows.select(*ingest.OBSERVATION_COLUMNS).limit(0), rows)


def rebuild_observations_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Replay the whole archive into a fresh observations table."""
    archive = Tables(spark, root).payload_archive
    ws = new_workspace(spark, "rebuild_observations")
    _quarantine(archive, [TRUTH_SOURCE, ARCHIVE_SOURCE, CURRENT_SOURCE], ws)
    storage.write_table(_archive_observations(archive), f"{ws}/observations", "time", OBS_SORT)
    return storage.read_table(spark, f"{ws}/observations", ingest.OBSERVATION_COLUMNS)


def observation_history(spark: SparkSession, root: str) -> DataFrame:
    """Every revision of each observed hour, with when its values were the known ones."""
    archive = Tables(spark, root).payload_archive
    ws = new_workspace(spark, "observation_history")
    _quarantine(archive, [TRUTH_SOURCE, ARCHIVE_SOURCE, CURRENT_SOURCE], ws)
    revisions = ingest.observation_history(_archive_writes(archive))
    storage.write_table(revisions, f"{ws}/observation_history", "time", OBS_SORT)
    return storage.read_table(spark, f"{ws}/observation_history", revisions.columns)


def import_archive(spark: SparkSession, files: str, workspace: str) -> DataFrame:
    """Take over the archive of one JSON file for each payload that lies below ``files``.

    Payloads go to the archive of ``workspace``, and their rows to its observations,
    forecasts and predictions. What an earlier import stored is left as it is, so one that
    broke off can be repeated. Returns the catalogue of all files.
    """
    found = cut_lineage(bronze.scan_json_files(spark, files))
    archive, predictions = f"{workspace}/archive", f"{workspace}/predictions"
    new = found
    if storage.table_exists(spark, archive):
        new = found.join(bronze.scan_json_archive(spark, archive).select("object_key"), "object_key", "left_anti")
    bronze.write_json_archive(new, archive)

    storage.upsert_table(
        spark, f"{workspace}/observations", _archive_writes(found), ingest.OBSERVATION_KEY, ingest.OBSERVATION_COLUMNS, "time",
        ingest.PAYLOAD_WRITE_ORDER, sort=OBS_SORT,
    )
    history.store_forecasts(f"{workspace}/nwp_forecasts", payloads.point_model_forecasts(found))
    baseline = payloads.baseline_predictions(found).where(F.col("valid_time").isNotNull())
    if storage.table_exists(spark, predictions):
        stored = storage.read_table(spark, predictions, PREDICTION_KEY, baseline.select(*PREDICTION_KEY).schema)
        baseline = baseline.join(stored, list(PREDICTION_KEY), "left_anti")
    history.append_predictions(spark, predictions, baseline)
    return payloads.catalogue(found)


def audit_observations(spark: SparkSession, root: str) -> DataFrame:
    """Where the stored observations differ from what the archived payloads say."""
    t = Tables(spark, root)
    return ingest.audit_observations(t.observations, _archive_observations(t.payload_archive))


def ingest_cycle(
    spark: SparkSession,
    root: str,
    start: datetime = datetime(2025, 3, 22, 18, 0),
    end: datetime = datetime(2025, 3, 23, 0, 0),
) -> DataFrame:
    """One ingest cycle over the payloads landed in (start, end].

    Observation payloads are upserted into the observations table; bad bodies
    are quarantined; the newest feature row of every location and source with
    new rows is stored; baseline predictions from the cycle's forecast payloads
    are appended.  ``row_counts`` records the rows of each table, and
    ``source_status`` how many payloads of each source came and failed: a backup
    source that fails altogether does not stop the cycle.
    """
    t = Tables(spark, root)
    ws = new_workspace(spark, "ingest_cycle")
    in_cycle = t.payload_archive.where((F.col("ingested_at") > ts(start)) & (F.col("ingested_at") <= ts(end)))

    hourly = payloads.hourly_observations(in_cycle, [TRUTH_SOURCE])
    batch = cut_lineage(ingest.payload_rows(hourly, payloads.current_observations(in_cycle, with_ingest=True)))
    bad = _quarantine(in_cycle, [TRUTH_SOURCE, CURRENT_SOURCE], ws)
    came = spark.createDataFrame([(TRUTH_SOURCE,), (CURRENT_SOURCE,)], "source string")
    for name, rows in (("payloads", in_cycle), ("unparseable", bad)):
        came = came.join(rows.groupBy("source").agg(F.count_distinct("object_key").alias(name)), "source", "left")
    came.na.fill(0).write.parquet(f"{ws}/source_status")

    stored = _upsert_payload_rows(t.observations, batch, ws)
    storage.write_table(features.newest_feature_rows_by_source(stored, batch), f"{ws}/features", "time", ["location_id", "source", "time"])

    baseline = payloads.baseline_predictions(in_cycle.where(F.col("source") == FORECAST_SOURCE))
    history.append_by_model(spark, f"{ws}/predictions", baseline)
    serving.row_counts(observations=batch, predictions=baseline).write.parquet(f"{ws}/row_counts")
    return stored


def upsert_features(spark: SparkSession, root: str, as_of: datetime = datetime(2025, 3, 23, 0, 0)) -> DataFrame:
    """Merge the newest feature rows into a feature table built from older data."""
    t = Tables(spark, root)
    ws = new_workspace(spark, "upsert_features")
    cols = ["time", "location_id", *features.FEATURE_COLUMNS]
    cutoff = ts(as_of) - F.expr("INTERVAL 24 HOURS")
    existing = features.feature_rows(t.observations.where(F.col("time") <= cutoff), TRUTH_SOURCE, latest_only=False)
    storage.write_table(existing, f"{ws}/features", "time", ["location_id", "time"])
    batch = features.feature_rows(t.observations, TRUTH_SOURCE, latest_only=True)
    return storage.upsert_table(spark, f"{ws}/features", batch, ["time", "location_id"], cols, "time", staging_root=f"{ws}/staging")


def latest_features(spark: SparkSession, root: str) -> DataFrame:
    """Newest stored feature row per location, after the feature upsert."""
    table = upsert_features(spark, root)
    return features.latest_features(table).select("location_id", "time", *features.FEATURE_COLUMNS)


def union_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Stored, baseline and raw point-model predictions, identical rows once."""
    t = Tables(spark, root)
    baseline = payloads.baseline_predictions(t.payload_archive)
    return serving.union_predictions(t.predictions, baseline, point_model_predictions(t.payload_archive))
