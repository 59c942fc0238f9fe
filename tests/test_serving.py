from datetime import datetime, timedelta

from aeolus.operators import serving
from aeolus.plans import reports


def test_nearest_point_matches_brute_force(spark, sf001):
    points = reports.upcoming_series(spark, sf001).select("location_id", "model_version", "valid_time", "value")
    start, end = datetime(2025, 3, 23), datetime(2025, 3, 25)
    got = {(r.location_id, r.model_version, r.probe_time): (r.valid_time, r.value)
           for r in serving.nearest_forecast_point(points, start, end).collect()}
    series = {}
    for r in points.collect():
        series.setdefault((r.location_id, r.model_version), []).append((r.valid_time, r.value))
    expected = {}
    for key, pts in series.items():
        for h in range(49):
            probe = start + timedelta(hours=h)
            best = min(pts, key=lambda p: (abs((p[0] - probe).total_seconds()), p[0]))
            expected[(*key, probe)] = best
    assert got == expected


def test_champion_summary_keeps_stored_values(spark, sf001):
    rows = serving.champion_summary(spark.read.parquet(f"{sf001}/model_champions.parquet")).collect()
    stored = spark.read.parquet(f"{sf001}/model_champions.parquet").collect()
    assert len(rows) == len({r.location_id for r in stored})
    by_loc = {r.location_id: r.champions for r in rows}
    for s in stored:
        c = by_loc[s.location_id][s.variable]
        assert (c.model_version, c.mae, c.n_scored, c.window_hours, c.evaluated_at) == (
            s.model_version, s.mae, s.n_scored, s.window_hours, s.evaluated_at)
