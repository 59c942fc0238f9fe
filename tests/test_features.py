from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from aeolus.operators import features

OBS = ("time timestamp, location_id string, source string, temperature_c double, precipitation_mm double, "
       "wind_speed_ms double, wind_direction_deg double, humidity_pct double, pressure_hpa double, cloud_cover_pct double")
T0 = datetime(2025, 3, 1)


def series(spark, temps, loc="L", gap_at=None):
    rows = []
    for i, t in enumerate(temps):
        ts = T0 + timedelta(hours=i + (5 if gap_at is not None and i >= gap_at else 0))
        rows.append((ts, loc, "hourly_feed", t, 0.0, 1.0, None, 50.0, 1000.0, None))
    return spark.createDataFrame(rows, OBS)


def test_newest_feature_row(spark):
    r = features.feature_rows(series(spark, [10.0, 12.0, None, 16.0, 20.0])).collect()[0]
    assert r.temperature_c_lag_1 == 16.0
    assert r.temperature_c_lag_4 == 10.0
    assert r.temperature_c_roll_3 == pytest.approx(18.0)
    assert r.temperature_c_roll_12 == pytest.approx(14.5)
    assert r.temperature_c_diff_1 == 4.0


def test_single_observation_gives_nothing(spark):
    assert features.feature_rows(series(spark, [10.0])).count() == 0
    assert features.feature_rows(series(spark, [10.0]), latest_only=False).count() == 0


def test_lags_count_rows_not_hours(spark):
    rows = features.lag_features(series(spark, [1.0, 2.0, 3.0], gap_at=2)).orderBy("time").collect()
    assert rows[2].temperature_c_lag_1 == 2.0


def test_latest_only_matches_full_series(spark):
    s = series(spark, [float(i % 7) for i in range(40)])
    newest = features.feature_rows(s).collect()[0]
    full = features.feature_rows(s, latest_only=False).orderBy("time").collect()[-1]
    assert newest == full


def test_newest_rows_by_source_equal_those_of_each_source(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    found = features.newest_feature_rows_by_source(obs, obs)
    for source in ("hourly_feed", "current_feed"):
        one = features.feature_rows(obs, source).collect()
        assert one and sorted(map(tuple, found.where(F.col("source") == source).drop("source").collect()), key=repr) == sorted(map(tuple, one), key=repr)
