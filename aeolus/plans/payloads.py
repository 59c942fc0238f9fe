"""Jobs over the payload archive and the observation topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.session import new_workspace
from aeolus.sources import bronze, payloads, stream_codec
from aeolus.tables import Tables


def bronze_json(spark: SparkSession, root: str) -> DataFrame:
    """Archive every payload partitioned by source and ingest date, then scan
    it back with the path keys parsed."""
    path = new_workspace(spark, "bronze_json") + "/archive"
    return bronze.bronze_json(spark, Tables(spark, root).payload_archive, path)


def bronze_binary(spark: SparkSession, root: str) -> DataFrame:
    """Archive payload bytes with extension and content type, then scan back."""
    path = new_workspace(spark, "bronze_binary") + "/archive"
    return bronze.bronze_binary(spark, Tables(spark, root).payload_archive, path)


def current_observations(spark: SparkSession, root: str) -> DataFrame:
    return payloads.current_observations(Tables(spark, root).payload_archive)


def baseline_predictions(spark: SparkSession, root: str) -> DataFrame:
    return payloads.baseline_predictions(Tables(spark, root).payload_archive)


def point_model_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return payloads.point_model_forecasts(Tables(spark, root).payload_archive)


def encode_batches(spark: SparkSession, root: str) -> DataFrame:
    """One envelope per ground-truth payload, written to the observation topic as (key, value) records."""
    topic = new_workspace(spark, "encode_batches") + "/topic"
    stream_codec.encode_batches(Tables(spark, root).payload_archive).write.parquet(topic)
    written = spark.read.parquet(topic)
    written.select("key", "value").write.parquet(f"{topic}_records")
    return written


def decode_batches(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject every envelope; rejected ones go to a dead-letter table with the reasons."""
    t = Tables(spark, root)
    decoded = stream_codec.decode_batches(t.observation_stream, t.locations).drop("e")
    decoded.where(~F.col("accepted")).write.parquet(new_workspace(spark, "decode_batches") + "/dead_letter")
    return decoded.drop("value")


def validate_observations(spark: SparkSession, root: str) -> DataFrame:
    return stream_codec.validate_observations(Tables(spark, root).observation_stream)


def known_locations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stream_codec.known_locations(t.observation_stream, t.locations)


def latest_in_batch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stream_codec.latest_in_batch(stream_codec.decode_batches(t.observation_stream, t.locations))


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Hourly payloads whose body does not parse, with their object key."""
    objs = payloads.distinct_objects(Tables(spark, root).payload_archive)
    return payloads.quarantine(payloads.parse_hourly(objs.where(F.col("source") != "current_feed")))
