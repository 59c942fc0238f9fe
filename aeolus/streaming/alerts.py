"""Streaming alerts: each accepted envelope's newest observation is matched
against the threshold rules and passed through a cooldown.

An envelope can arrive hours after later ones, and may then fire itself or
change which of the later matches fire. So every match is kept, and a
micro-batch works out anew what follows its oldest match of each (location,
rule), from the last alert before that match on. What differs from the alerts so
far is written as a change: an alert ``raised``, or an earlier one withdrawn.
Alerts read this way equal those of one batch over the whole topic, whatever the
micro-batches were.

Matches and changes are written to folders named for their micro-batch, so a
replayed batch replaces its own output. Changes are also published as JSON to the
alert topic, and raised alerts are handed to an optional best-effort notifier.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeolus.constants import ALERT_COOLDOWN_SECONDS
from aeolus.functions.times import seconds
from aeolus.operators import alerts
from aeolus.operators.latest import latest_by
from aeolus.plans.alerting import envelope_matches, notify

PAIR = ["location_id", "rule_id"]
MATCH_SCHEMA = (
    "topic string, partition int, offset bigint, location_id string, triggered_at timestamp, time timestamp, "
    "rule_id string, metric string, value double, threshold double, severity string, message string"
)
CHANGE_SCHEMA = (
    "id string, triggered_at timestamp, location_id string, rule_id string, severity string, metric string, "
    "value double, threshold double, message string, observation_time timestamp, raised boolean"
)


@dataclass
class AlertPaths:
    alerts: str
    topic: str
    checkpoint: str


def _written(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """What micro-batches, up to ``before`` if given, have written below ``path``."""
    rows = spark.read.schema(f"{schema}, batch_id bigint, day date").parquet(path)
    return rows if before is None else rows.where(F.col("batch_id") < before)


def _write(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.withColumn("day", F.to_date("triggered_at")).write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch_id={batch_id}")


def _standing(changes: DataFrame) -> DataFrame:
    """Alerts that were raised and not withdrawn since."""
    last = latest_by(changes, ["id"], ["batch_id"], [*alerts.ALERT_COLUMNS[1:], "raised"])
    return last.where("raised").select(*alerts.ALERT_COLUMNS)


def read_alerts(spark: SparkSession, paths: AlertPaths) -> DataFrame:
    """The alert table as it stands."""
    return _standing(_written(spark, paths.alerts, CHANGE_SCHEMA))


def alert_changes(new: DataFrame, matches: DataFrame, standing: DataFrame, cooldown_seconds: int) -> DataFrame:
    """Alerts to raise or withdraw, given all ``matches`` so far, the ``new`` ones included."""
    since = new.groupBy(*PAIR).agg(F.min("triggered_at").alias("_since"))
    affected = standing.join(since, PAIR)
    before = affected.where(F.col("triggered_at") < F.col("_since"))
    later = affected.where(F.col("triggered_at") >= F.col("_since")).drop("_since").select(*alerts.ALERT_COLUMNS)
    chain = matches.join(since, PAIR).where(F.col("triggered_at") >= F.col("_since")).drop("_since")
    flagged = alerts.alert_cooldown(chain, cooldown_seconds=cooldown_seconds, prior=before)
    fired = alerts.alert_rows(flagged.where("fired")).select(*alerts.ALERT_COLUMNS)
    withdrawn = later.join(fired.select("id"), "id", "left_anti").withColumn("raised", F.lit(False))
    return fired.exceptAll(later).withColumn("raised", F.lit(True)).unionByName(withdrawn)


def start_stream_alerts(
    spark: SparkSession,
    records: DataFrame,
    locations: DataFrame,
    rules: DataFrame,
    history: DataFrame,
    paths: AlertPaths,
    notifier: Callable[[dict], None] | None = None,
    cooldown_seconds: int = ALERT_COOLDOWN_SECONDS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the alerting query over a stream of topic records."""
    kept = f"{paths.alerts}_matches"
    live = alerts.suppress_by_prior(envelope_matches(records, locations, rules), history, cooldown_seconds=cooldown_seconds)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        _write(batch, kept, batch_id)
        _write(spark.createDataFrame([], CHANGE_SCHEMA), paths.alerts, batch_id)
        new = _written(spark, kept, MATCH_SCHEMA).where(F.col("batch_id") == batch_id)
        oldest = new.agg(F.min("triggered_at")).first()[0]
        if oldest is None:
            return
        # Earlier days can neither change nor suppress anything.
        day = F.col("day") >= F.to_date(F.lit(oldest) - seconds(cooldown_seconds))
        standing = _standing(_written(spark, paths.alerts, CHANGE_SCHEMA, batch_id).where(day))
        matches = _written(spark, kept, MATCH_SCHEMA, batch_id + 1).where(day).drop("batch_id", "day")
        _write(alert_changes(new, matches, standing, cooldown_seconds), paths.alerts, batch_id)
        changes = _written(spark, paths.alerts, CHANGE_SCHEMA).where(F.col("batch_id") == batch_id)
        alerts.alert_events(changes, "raised").select("key", "value").write.mode("overwrite").parquet(f"{paths.topic}/batch_id={batch_id}")
        if notifier is not None:
            notify(alerts.alert_events(changes.where("raised")), notifier)

    writer = live.writeStream.foreachBatch(deliver).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
