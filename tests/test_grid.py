from datetime import datetime, timezone

import pytest

from aeolus.operators import cycles
from aeolus.sources import grid

GRID = "run_time timestamp, horizon_hours int, field string, layer int, latitude double, longitude double, value double"
RUN = datetime(2025, 3, 22, 18, tzinfo=timezone.utc)


def test_wind_examples(spark):
    cases = [(0.0, -5.0, 0.0), (-5.0, 0.0, 90.0), (0.0, 5.0, 180.0), (5.0, 0.0, 270.0), (0.0, 0.0, None)]
    rows = []
    for i, (u, v, _) in enumerate(cases):
        rows += [(RUN, 1, "u10", 0, float(i), 0.0, u), (RUN, 1, "v10", 0, float(i), 0.0, v)]
    rows.append((RUN, 1, "u10", 0, 9.0, 0.0, 3.0))  # v10 absent
    out = {r.latitude: r for r in grid.wind_from_components(spark.createDataFrame(rows, GRID)).collect()}
    for i, (_, _, d) in enumerate(cases):
        assert out[float(i)].wind_direction_deg == (pytest.approx(d) if d is not None else None)
    assert out[4.0].wind_speed_ms == 0.0
    assert out[9.0].wind_speed_ms is None and out[9.0].wind_direction_deg is None


def test_nearest_cell_wraps_longitude(spark):
    locs = spark.createDataFrame(
        [("a", "A", 53.9006, 27.559, None), ("b", "B", 10.0, -0.3, None), ("c", "C", 10.0, -0.1, None), ("d", "D", 10.125, 0.125, None)],
        "location_id string, name string, latitude double, longitude double, timezone string",
    )
    g = spark.createDataFrame([(RUN, 1, "t2m", 0, 54.0, 27.5, 280.0)], GRID)
    out = {r.location_id: r for r in grid.nearest_grid_cell(locs, g).collect()}
    assert (out["a"].cell_latitude, out["a"].cell_longitude, out["a"].has_data) == (54.0, 27.5, True)
    assert out["b"].cell_longitude == 359.75
    assert out["c"].cell_longitude == 0.0
    assert (out["d"].cell_latitude, out["d"].cell_longitude) == (10.25, 0.25)  # ties go up


def test_pivot_first_layer_and_units(spark):
    rows = [
        (RUN, 1, "t2m", 1, 0.0, 0.0, 300.0),
        (RUN, 1, "t2m", 0, 0.0, 0.0, 273.15),
        (RUN, 1, "sp", 0, 0.0, 0.0, 101325.0),
        (RUN, 1, "tp", 0, 0.0, 0.0, float("nan")),
        (RUN, 1, "gust", 0, 0.0, 0.0, 9.0),
        (RUN, 2, "gust", 0, 0.0, 0.0, 9.0),
    ]
    g = spark.createDataFrame(rows, GRID)
    wide = grid.pivot_grid_fields(g).collect()
    assert len(wide) == 1 and wide[0].t2m == 273.15
    locs = spark.createDataFrame([("a", "A", 0.0, 0.0, None)], "location_id string, name string, latitude double, longitude double, timezone string")
    f = grid.grid_forecasts(g, locs).collect()
    assert len(f) == 1
    assert f[0].temperature_c == pytest.approx(0.0)
    assert f[0].pressure_hpa == pytest.approx(1013.25)
    assert f[0].precipitation_mm is None
    assert f[0].valid_time == datetime(2025, 3, 22, 19)


def test_cycle_assignment(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 3, 22, 4, 59, tzinfo=timezone.utc),), (datetime(2025, 3, 22, 5, 0, tzinfo=timezone.utc),),
         (datetime(2025, 3, 22, 11, 0, tzinfo=timezone.utc),)], "t timestamp")
    got = [r[0] for r in df.select(cycles.expected_run(df.t)).collect()]
    assert got == [datetime(2025, 3, 21, 18), datetime(2025, 3, 22, 0), datetime(2025, 3, 22, 6)]


def test_resolve_steps_back_and_falls_back(spark):
    landed = spark.createDataFrame([(datetime(2025, 3, 22, 6, tzinfo=timezone.utc), 1, "t2m", 0, 0.0, 0.0, 1.0)], GRID)
    req = spark.createDataFrame(
        [(datetime(2025, 3, 22, 17, tzinfo=timezone.utc),), (datetime(2025, 3, 23, 5, tzinfo=timezone.utc),)], "request_time timestamp")
    out = {r.request_time.hour: r for r in cycles.resolve_available_run(req, landed).collect()}
    assert (out[17].run_time, out[17].available) == (datetime(2025, 3, 22, 6), True)
    assert (out[5].run_time, out[5].available) == (datetime(2025, 3, 22, 6), False)
