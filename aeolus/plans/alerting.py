"""Alerting jobs over the observation topic: rule matches, cooldown, fan-out."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.operators import alerts
from aeolus.operators.upsert import new_by_id
from aeolus.session import cut_lineage, new_workspace
from aeolus.sources import stream_codec
from aeolus.tables import Tables

MATCH_KEEP = ("topic", "partition", "offset", "location_id", "ingested_at", "time")


def envelope_matches(records: DataFrame, locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule matches of each accepted envelope's newest observation, clocked
    at the envelope's ingest time."""
    newest = stream_codec.latest_in_batch(stream_codec.decode_batches(records, locations))
    m = alerts.evaluate_rules(newest, rules, keep=MATCH_KEEP)
    return m.withColumnRenamed("ingested_at", "triggered_at")


def alert_cooldown(spark: SparkSession, root: str) -> DataFrame:
    """Every envelope match flagged fired or suppressed by the cooldown,
    starting from no prior alerts."""
    t = Tables(spark, root)
    m = envelope_matches(t.observation_stream, t.locations, t.alert_rules)
    flagged = alerts.alert_cooldown(m)
    return flagged.select(
        "topic", F.col("partition").cast("int"), F.col("offset").cast("long"), "location_id", "rule_id", "triggered_at",
        F.col("time").alias("observation_time"), "value", "fired",
    )


def stream_firings(records: DataFrame, locations: DataFrame, rules: DataFrame, history: DataFrame) -> DataFrame:
    """Alerts fired over the topic, given the stored alert history."""
    m = envelope_matches(records, locations, rules)
    live = alerts.suppress_by_prior(m, history)
    flagged = alerts.alert_cooldown(live).where("fired")
    return alerts.alert_rows(flagged)


def stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Firings of the alerting job (batch form of the streaming query)."""
    t = Tables(spark, root)
    fired = stream_firings(t.observation_stream, t.locations, t.alert_rules, t.alert_history)
    return fired.select(F.col("id").alias("alert_id"), *[c for c in alerts.ALERT_COLUMNS if c != "id"])


def deliver(
    spark: SparkSession,
    alerts_df: DataFrame,
    workspace: str,
    notifier: Callable[[dict], None] | None = None,
) -> DataFrame:
    """Fan out alert events: append to the alert table, publish to the alert
    topic, and call an optional best-effort notifier per event (its failures
    are logged and never fail the job)."""
    events = alerts.alert_events(alerts_df)
    alerts_df.write.mode("append").parquet(f"{workspace}/alerts")
    events.select("key", "value").write.mode("append").parquet(f"{workspace}/alert_topic")
    if notifier is not None:
        notify(events, notifier)
    return events


def notify(events: DataFrame, notifier: Callable[[dict], None]) -> None:
    """Call ``notifier`` for every event; its failures are logged and never fail the job."""

    def send(rows):
        for r in rows:
            try:
                notifier(r.asDict())
            except Exception as exc:
                logging.getLogger(__name__).warning("notifier failed for %s: %s", r["alert_id"], exc)

    events.foreachPartition(send)


def alert_fanout(spark: SparkSession, root: str, notifier: Callable[[dict], None] | None = None) -> DataFrame:
    t = Tables(spark, root)
    ws = new_workspace(spark, "alert_fanout")
    fired = cut_lineage(stream_firings(t.observation_stream, t.locations, t.alert_rules, t.alert_history))
    deliver(spark, fired, ws, notifier)
    return alerts.alert_events(spark.read.parquet(f"{ws}/alerts"))


def append_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert table after appending new firings (ids already present skipped)."""
    t = Tables(spark, root)
    ws = new_workspace(spark, "append_alerts")
    existing = t.alert_history.select(*alerts.ALERT_COLUMNS)
    fired = stream_firings(t.observation_stream, t.locations, t.alert_rules, t.alert_history)
    fresh = new_by_id(existing, fired.select(*alerts.ALERT_COLUMNS))
    existing.unionByName(fresh).write.mode("overwrite").parquet(f"{ws}/alerts")
    return spark.read.parquet(f"{ws}/alerts")
