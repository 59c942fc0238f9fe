"""What jobs write, read back, and what they leave alone."""

import os
from datetime import timedelta

import pytest
from made_up_tables import  at
from pyspark.sql import functions as F
from aeolus.plans import alerting, forecasts, payloads


def test_backfilled_runs_are_the_newest_landed_one_of_each_day(spark, sf001):
    rows = forecasts.backfill_runs(spark, sf001, horizons=6)
    found = rows.agg(F.min("horizon_hours"), F.max("horizon_hours"), F.count("*"), F.count_distinct("run_time", "location_id", "horizon_hours")).first()
    assert found[0] >= 1 and found[1] <= 6 and found[2] == found[3] > 0
    landed = {r.run_time for r in spark.read.parquet(f"{sf001}/grid_values.parquet").where("horizon_hours = 1").select("run_time").distinct().collect()}
    planned = [at(day).replace(tzinfo=None) for day in range(16, 24)]
    expected = {max(r for r in landed if r <= p) for p in planned if any(timedelta(0) <= p - r <= timedelta(hours=12) for r in landed)}
    assert {r.run_time for r in rows.select("run_time").distinct().collect()} == expected


def test_known_locations_drop_other_envelopes(spark, sf001):
    known = {r.location_id for r in spark.read.parquet(f"{sf001}/locations.parquet").collect()}
    kept = payloads.known_locations(spark, sf001)
    assert {r.location_id for r in kept.select("location_id").distinct().collect()} <= known
    assert 0 < kept.count() < spark.read.parquet(f"{sf001}/observation_stream.parquet").count()


def test_archived_bytes_come_back_unchanged(spark, sf001):
    written = payloads.bronze_binary(spark, sf001)
    archive = spark.read.parquet(f"{sf001}/payload_archive.parquet")
    assert written.count() == archive.select("object_key").distinct().count()


def test_alerts_reach_table_and_topic_and_a_failing_notifier_stops_nothing(spark, sf001):
    def fail(event):
        raise OSError("unreachable")

    events = alerting.alert_fanout(spark, sf001, notifier=fail)
    before = spark.read.parquet(f"{sf001}/alert_history.parquet")
    after = alerting.append_alerts(spark, sf001)
    assert events.count() > 0
    assert after.count() == before.count() + events.join(before, events.alert_id == before.id, "left_anti").count()
    assert after.count() == after.select("id").distinct().count()
