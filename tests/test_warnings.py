from made_up_tables import at
from aeolus.operators.warnings import forecast_warnings


def test_spells_end_after_a_missing_or_calm_hour(spark):
    temperatures = {1: 31.0, 2: 33.0, 3: 33.0, 4: 20.0, 5: 32.0, 7: 32.0, 8: float("nan"), 9: -5.0, 10: -7.0, 11: None}
    sources = {"temperature_c": "m"}
    rows = [(at(23, h), "here", t, None, None, sources) for h, t in {0: 40.0, **temperatures}.items()]
    schema = "valid_time timestamp, location_id string, temperature_c double, precipitation_mm double, wind_speed_ms double, sources map<string,string>"
    rules = spark.createDataFrame(
        [("hot", "temperature_c", "gt", 30.0, None, "Hot"), ("frost", "temperature_c", "lte", -5.0, "severe", "Frost"), ("damp", "humidity_pct", "gt", 0.0, None, "")],
        "rule_id string, metric string, operator string, threshold double, severity string, message string",
    )
    found = forecast_warnings(spark.createDataFrame(rows, schema), rules, at(23)).orderBy("starts_at").collect()
    hour = lambda t: t.hour
    assert [(r.rule_id, hour(r.starts_at), hour(r.ends_at), r.n_matches, r.peak_value, hour(r.peak_at), r.severity) for r in found] == [
        ("hot", 1, 3, 3, 33.0, 2, "warning"),
        ("hot", 5, 5, 1, 32.0, 5, "warning"),
        ("hot", 7, 7, 1, 32.0, 7, "warning"),
        ("frost", 9, 10, 2, -7.0, 10, "severe"),
    ]
