from datetime import datetime, timezone
from aeolus.operators.upsert import merge_last_write

OBS = ("time timestamp, location_id string, source string, temperature_c double, precipitation_mm double, "
       "wind_speed_ms double, wind_direction_deg double, humidity_pct double, pressure_hpa double, cloud_cover_pct double")
BATCH = OBS + ", ingested_at timestamp, object_key string, pos int"
T0 = datetime(2025, 3, 10, tzinfo=timezone.utc)


def test_merge_keeps_keys_only_in_table(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "k string, v int")
    b = spark.createDataFrame([("y", 3)], "k string, v int")
    assert sorted(map(tuple, merge_last_write(a, b, ["k"], ["k", "v"]).collect())) == [("x", 1), ("y", 3)]
