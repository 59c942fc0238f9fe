"""Model scores that stay current while observations stream in.

Scores come from error sums stored for each day of valid times. After a micro-batch has
gone into the observations table, the sums of the days that it touched are worked out
anew from that table, so a revised or late observation replaces what it had added
before, and a repeated micro-batch changes nothing. Other days are not read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeolus import storage
from aeolus.operators import verification
from aeolus.sources import stream_codec
from aeolus.streaming import ingest


def _on_days(time: str, days: Sequence[date]) -> Column:
    """Whether a time lies on one of ``days``; the bounds reach the scan's filters."""
    after = F.lit(max(days) + timedelta(days=1)).cast("timestamp")
    return (F.col(time) >= F.lit(min(days)).cast("timestamp")) & (F.col(time) < after) & F.to_date(time).isin(list(days))


def store_sums(predictions: DataFrame, observations: DataFrame, path: str, days: Sequence[date] | None = None) -> None:
    """Write the error sums of ``days``, or of all days, to the table at ``path``."""
    if days is not None:
        predictions, observations = predictions.where(_on_days("valid_time", days)), observations.where(_on_days("time", days))
    storage.write_table(verification.daily_error_sums(predictions, observations), path, "day", ["location_id"])


def start_stream_scores(
    spark: SparkSession, records: DataFrame, locations: DataFrame, predictions: DataFrame, paths: ingest.IngestPaths, sums: str, available_now: bool = True
) -> StreamingQuery:
    """Ingest a stream of topic records and keep the error sums at ``sums`` current.

    The observations table and ``sums`` (see ``store_sums``) must have been written before.
    """

    def process(decoded: DataFrame, batch_id: int) -> None:
        ingest.process_batch(spark, decoded, batch_id, paths)
        days = storage.touched_dates(ingest.ordered_rows(decoded), "time")
        if days:
            stored = spark.read.parquet(paths.observations).where(F.col(storage.PARTITION_COLUMN).isin(days))
            store_sums(predictions, stored, sums, days)

    writer = stream_codec.decode_batches(records, locations).writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
