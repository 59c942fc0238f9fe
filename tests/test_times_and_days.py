"""Clock handling: zoneless values are UTC, and days follow each location's calendar."""

from __future__ import annotations

import os
import time
from datetime import date, datetime

import pytest

from aeolus.functions.times import ts
from aeolus.operators.serving import daily_weather


@pytest.fixture
def driver_in_new_york():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_zoneless_values_are_utc_wherever_the_driver_runs(spark, driver_in_new_york):
    values = [ts(datetime(2025, 3, 22, 18)), ts("2025-03-22 18:00:00")]
    assert {tuple(r) for r in spark.range(1).select(*[v.cast("string") for v in values]).collect()} == {("2025-03-22 18:00:00",) * 2}


def test_days_follow_the_local_calendar(spark):
    rows = [
        ("2025-03-30 00:30:00", "A", 5.0, 1.0, 2.0),
        ("2025-03-30 21:30:00", "A", float("nan"), 0.5, None),
        ("2025-03-30 22:30:00", "A", 9.0, None, 4.0),
        ("2025-03-30 22:30:00", "B", None, None, None),
    ]
    observations = spark.createDataFrame(rows, "time string, location_id string, temperature_c double, precipitation_mm double, wind_speed_ms double")
    observations = observations.selectExpr("cast(time as timestamp) time", "location_id", "'hourly_feed' source", "temperature_c", "precipitation_mm", "wind_speed_ms")
    locations = spark.createDataFrame([("A", "Europe/Berlin"), ("B", None)], "location_id string, timezone string")
    found = {tuple(r) for r in daily_weather(observations, locations).collect()}
    assert found == {
        ("A", date(2025, 3, 30), 5.0, 5.0, 5.0, 1.5, 2.0, 2, 23),
        ("A", date(2025, 3, 31), 9.0, 9.0, 9.0, None, 4.0, 1, 24),
        ("B", date(2025, 3, 30), None, None, None, None, None, 1, 24),
    }
