"""Payload parsing edge cases on small hand-built archives.

The payload bodies below are made up for the tests.
"""

import json
from datetime import datetime, timezone

import pytest

from aeolus.sources import payloads

SCHEMA = "object_key string, source string, location_id string, ingested_at timestamp, body string"
T0 = datetime(2025, 3, 8, 0, 1, 12, tzinfo=timezone.utc)


def archive(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def key(source, loc, t=T0):
    return f"{source}/{loc}/year={t:%Y}/month={t:%m}/day={t:%d}/{t:%Y%m%dT%H%M%SZ}.json"


def test_hourly_short_missing_and_null_arrays(spark):
    body = json.dumps({"hourly": {"time": ["2025-03-06T01:00", "2025-03-06T02:00Z", "2025-03-06T05:00+02:00"],
                                  "temperature_2m": [1, None], "windspeed_10m": ["2.5", 3.0, 4.0]}})
    rows = payloads.hourly_observations(archive(spark, [(key("hourly_feed", "L"), "hourly_feed", "L", T0, body)])).orderBy("pos").collect()
    assert [r.temperature_c for r in rows] == [1.0, None, None]
    assert [r.precipitation_mm for r in rows] == [None, None, None]
    assert [r.wind_speed_ms for r in rows] == [2.5, 3.0, 4.0]
    assert [r.time.hour for r in rows] == [1, 2, 3]  # the +02:00 offset is honoured
    assert {r.source for r in rows} == {"hourly_feed"}


def test_truncated_body_is_quarantined_and_duplicates_count_once(spark):
    good = json.dumps({"hourly": {"time": ["2025-03-06T01:00"], "temperature_2m": [5.0]}})
    a = archive(spark, [
        (key("hourly_feed", "L"), "hourly_feed", "L", T0, good),
        (key("hourly_feed", "L"), "hourly_feed", "L", T0, good),
        (key("hourly_archive", "M"), "hourly_archive", "M", T0, good[:20]),
    ])
    assert payloads.hourly_observations(a).count() == 1
    bad = payloads.quarantine(payloads.parse_hourly(payloads.distinct_objects(a))).collect()
    assert [r.object_key for r in bad] == [key("hourly_archive", "M")]


@pytest.mark.parametrize("rain, expected", [({"1h": 0.4, "3h": 6}, 0.4), ({"3h": 6}, 2.0), (None, 0.0)])
def test_current_conditions_rain_rule(spark, rain, expected):
    body = {"dt": 1741395221, "main": {"temp": 7.97, "humidity": 85, "pressure": 1022}, "wind": {"speed": 1.3, "deg": 128}}
    if rain is not None:
        body["rain"] = rain
    r = payloads.current_observations(archive(spark, [(key("current_feed", "L"), "current_feed", "L", T0, json.dumps(body))])).collect()[0]
    assert r.precipitation_mm == pytest.approx(expected)
    assert r.cloud_cover_pct is None
    assert r.time == datetime(2025, 3, 8, 0, 53, 41)


def test_baseline_keeps_six_hours(spark):
    times = [f"2025-03-08T{h:02d}:00" for h in range(1, 9)]
    body = json.dumps({"hourly": {"time": times, "temperature_2m": list(range(8))}})
    rows = payloads.baseline_predictions(archive(spark, [(key("hourly_forecast", "L"), "hourly_forecast", "L", T0, body)])).collect()
    assert sorted(r.horizon_hours for r in rows) == [1, 2, 3, 4, 5, 6]
    assert {r.model_version for r in rows} == {"baseline_v0"}


def test_point_model_horizons_and_alias(spark):
    times = [f"2025-03-08T{h:02d}:00Z" for h in range(0, 8)]
    body = json.dumps({"hourly": {"time": times, "temperature_2m": list(range(8))}})
    empty = json.dumps({"hourly": {"time": []}})
    a = archive(spark, [
        (key("pm-aix-025", "L"), "pm-aix-025", "L", T0, body),
        (key("pm-new", "L"), "pm-new", "L", T0, body),
        (key("pm-rgn-seamless", "L"), "pm-rgn-seamless", "L", T0, empty),
    ])
    rows = payloads.point_model_forecasts(a).collect()
    assert sorted(r.horizon_hours for r in rows if r.model == "aix") == list(range(8))
    assert {r.model for r in rows} == {"aix", "pm-new"}
