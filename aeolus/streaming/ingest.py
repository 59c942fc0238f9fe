"""Streaming ingest: decode envelopes, dead-letter rejects, upsert accepted
observations, keep the newest feature rows current.

Each micro-batch runs in ``foreachBatch``:

1. rejected envelopes are written, with reasons, to a dead-letter folder keyed
   by the batch id (a retried batch overwrites its own output);
2. accepted observations are merged into the observations table.  Every
   stored row keeps its write order (ingest time, partition, offset, element),
   and the merge keeps the greatest order per key, so the result does not
   depend on micro-batch boundaries or on arrival order, and replaying a
   batch changes nothing;
3. the newest feature row of every series (location and source) that an accepted
   envelope names is recomputed and upserted into the feature table whenever rows of
   the location change.  It is made from the series' last few rows, which are kept in
   a small table of their own, so the observations table is not read for it.

No watermark is used: late envelopes are revisions that must still land.
An exception fails the batch, and the restarted query replays it from the
checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeolus import storage
from aeolus.constants import MEASURES
from aeolus.operators import features
from aeolus.operators.latest import latest_by
from aeolus.session import remove_own_folder
from aeolus.sources import stream_codec
from aeolus.streaming import series_tails

OBS_KEY = ("time", "location_id", "source")
OBS_COLUMNS = ("time", "location_id", "source", *MEASURES)
ORDER_COLUMN = "write_order"
FEATURE_KEY = ("time", "location_id", "source")
FEATURE_SCHEMA = "time timestamp, location_id string, source string, " + ", ".join(f"{c} double" for c in features.FEATURE_COLUMNS)


@dataclass
class IngestPaths:
    observations: str
    features: str
    dead_letter: str
    checkpoint: str
    staging: str


def ordered_rows(decoded: DataFrame) -> DataFrame:
    """Accepted observation rows with their write order as a struct column."""
    rows = stream_codec.observation_rows(decoded).where(F.col("time").isNotNull())
    order = F.struct(
        F.lit(1).alias("written"), "ingested_at", F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"), F.col("pos").cast("int").alias("pos"),
    )
    return rows.select(*OBS_COLUMNS, order.alias(ORDER_COLUMN))


def seed_observations(observations: DataFrame, path: str) -> None:
    """Initial load of stored observations; they are older than any envelope."""
    order = F.struct(
        F.lit(0).alias("written"), F.lit(None).cast("timestamp").alias("ingested_at"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"), F.lit(None).cast("int").alias("pos"),
    )
    storage.write_table(observations.select(*OBS_COLUMNS, order.alias(ORDER_COLUMN)), path, "time", ["location_id", "source", "time"])


def merge_ordered(spark: SparkSession, path: str, batch: DataFrame, staging: str) -> None:
    """Merge rows into the ordered observations table, touched partitions only."""
    cols = [*OBS_COLUMNS, ORDER_COLUMN]
    existing = storage.read_touched(spark, path, batch, "time", batch.select(*cols).schema).select(*cols)
    payload = [c for c in cols if c not in OBS_KEY]
    merged = latest_by(existing.unionByName(batch.select(*cols)), OBS_KEY, [ORDER_COLUMN], payload).select(*cols)
    storage.write_table(merged, staging, "time")
    storage.write_table(spark.read.parquet(staging).select(*cols), path, "time", ["location_id", "source", "time"])
    remove_own_folder(spark, staging)


def process_batch(spark: SparkSession, decoded: DataFrame, batch_id: int, paths: IngestPaths) -> None:
    decoded = decoded.persist()
    try:
        rejected = decoded.where(~F.col("accepted")).select(
            "topic", "partition", "offset", "event_id", "location_id", "ingested_at", "reasons", F.col("value").alias("raw_value")
        )
        rejected.write.mode("overwrite").parquet(f"{paths.dead_letter}/batch_id={batch_id}")
        rows = ordered_rows(decoded)
        written = F.struct("ingested_at", "partition", "offset").alias("written")
        named = decoded.where("accepted").select("location_id", F.col("e.source").alias("source"), written)
        series = series_tails.update_named(spark, _named(paths), batch_id, named)
        tails = series_tails.update_tails(spark, f"{paths.features}_tails", batch_id, rows, paths.observations)
        if not rows.isEmpty():
            merge_ordered(spark, paths.observations, rows, f"{paths.staging}/{batch_id}")
        # An envelope may also carry rows of locations that only earlier envelopes named.
        changed = named.select("location_id").union(rows.select("location_id")).distinct()
        newest = features.newest_feature_rows_by_source(tails, series.join(changed, "location_id", "left_semi"))
        storage.upsert_table(
            spark, paths.features, newest, FEATURE_KEY, [*FEATURE_KEY, *features.FEATURE_COLUMNS], "time",
            staging_root=f"{paths.staging}/features-{batch_id}",
        )
    finally:
        decoded.unpersist()


def _named(paths: IngestPaths) -> str:
    return f"{paths.features}_series"


def newest_features(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The newest stored feature row of each location.

    Of two sources with a row for that time, the one counts whose envelope was written last.
    """
    last = series_tails.last_named(spark, _named(paths))
    rows = spark.read.schema(FEATURE_SCHEMA).parquet(paths.features).join(last, ["location_id", "source"])
    return latest_by(rows, ["location_id"], ["time", "written"], ["time", *features.FEATURE_COLUMNS])


def start_stream_ingest(
    spark: SparkSession,
    records: DataFrame,
    locations: DataFrame,
    paths: IngestPaths,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest query over a stream of topic records."""
    decoded = stream_codec.decode_batches(records, locations)
    writer = decoded.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, paths)).option(
        "checkpointLocation", paths.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*OBS_COLUMNS)
