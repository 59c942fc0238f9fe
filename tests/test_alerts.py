import random
from datetime import datetime, timedelta, timezone

from aeolus.operators import alerts
from aeolus.plans import alerting

RULES = "rule_id string, metric string, operator string, threshold double, severity string, message string"
DEFAULT_RULES = [
    ("heavy_rain", "precipitation_mm", "gt", 2.0, "warning", "Heavy rain"),
    ("high_wind", "wind_speed_ms", "gt", 10.0, "warning", "High wind"),
    ("freezing", "temperature_c", "lt", 0.0, "critical", "Freezing"),
    ("heat_wave", "temperature_c", "gt", 30.0, None, "Heat"),
    ("fog", "visibility_m", "lt", 500.0, "info", "Fog"),
]
OBS = ("time timestamp, location_id string, source string, temperature_c double, precipitation_mm double, "
       "wind_speed_ms double, wind_direction_deg double, humidity_pct double, pressure_hpa double, cloud_cover_pct double")
T0 = datetime(2025, 3, 10, tzinfo=timezone.utc)


def test_rule_example(spark):
    obs = spark.createDataFrame([(T0, "L", "hourly_feed", -1.0, 2.0, None, None, None, None, None),
                                 (T0, "M", "hourly_feed", float("nan"), 2.5, None, None, None, None, None)], OBS)
    out = sorted((r.location_id, r.rule_id, r.severity) for r in alerts.evaluate_rules(obs, spark.createDataFrame(DEFAULT_RULES, RULES)).collect())
    assert out == [("L", "freezing", "critical"), ("M", "heavy_rain", "warning")]


MATCH = "location_id string, rule_id string, triggered_at timestamp, partition int, offset long"


def test_cooldown_example(spark):
    rows = [("L", "r", T0 + timedelta(seconds=s), 0, i) for i, s in enumerate(range(0, 3601, 600))]
    out = alerts.alert_cooldown(spark.createDataFrame(rows, MATCH)).where("fired").collect()
    assert sorted(int((r.triggered_at.replace(tzinfo=timezone.utc) - T0).total_seconds()) for r in out) == [0, 1800, 3600]


def brute_force(matches, prior, cooldown=1800):
    """Straight sequential cooldown per (location, rule), for comparison."""
    fired = {}
    for p in prior:
        fired.setdefault((p[0], p[1]), []).append(p[2])
    out = set()
    for m in sorted(matches, key=lambda m: (m[2], m[3], m[4])):
        f = fired.setdefault((m[0], m[1]), [])
        if not any(m[2] - timedelta(seconds=cooldown) < x <= m[2] for x in f):
            f.append(m[2])
            out.add((m[0], m[1], m[3], m[4]))
    return out


def test_cooldown_matches_brute_force_with_prior_alerts(spark):
    rnd = random.Random(3)
    matches, prior = [], []
    for i in range(400):
        t = T0 + timedelta(seconds=rnd.choice([0, 300, 900, 1800, 1799, 3600]) * rnd.randint(0, 30))
        matches.append((rnd.choice("AB"), rnd.choice(["x", "y"]), t, rnd.randint(0, 2), i))
    for _ in range(10):
        prior.append((rnd.choice("AB"), rnd.choice(["x", "y"]), T0 + timedelta(seconds=rnd.randint(0, 60000)), "id"))
    m = spark.createDataFrame(matches, MATCH)
    p = spark.createDataFrame(prior, "location_id string, rule_id string, triggered_at timestamp, id string")
    got = {(r.location_id, r.rule_id, r.partition, r.offset) for r in alerts.alert_cooldown(m, prior=p).where("fired").collect()}
    assert got == brute_force(matches, prior)
    live = alerts.suppress_by_prior(m, p)
    got2 = {(r.location_id, r.rule_id, r.partition, r.offset) for r in alerts.alert_cooldown(live, prior=p).where("fired").collect()}
    assert got2 == got


def test_recent_alert_suppression_has_no_upper_bound(spark):
    cand = spark.createDataFrame([(T0, "L", "r"), (T0 + timedelta(hours=2), "L", "r")], "time timestamp, location_id string, rule_id string")
    hist = spark.createDataFrame([("L", "r", T0 + timedelta(hours=1))], "location_id string, rule_id string, triggered_at timestamp")
    kept = alerts.suppress_recent_alerts(cand, hist).collect()
    assert [r.time.hour for r in kept] == [2]


def test_cooldown_jobs_match_sequential_scan_on_stored_topic(spark, sf001):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("locations", "alert_rules", "alert_history", "observation_stream")}
    m = alerting.envelope_matches(t["observation_stream"], t["locations"], t["alert_rules"])
    matches = [(r.location_id, r.rule_id, r.triggered_at, r.partition, r.offset) for r in m.collect()]
    fired = {(r.location_id, r.rule_id, r.partition, r.offset) for r in alerting.alert_cooldown(spark, sf001).where("fired").collect()}
    assert fired == brute_force(matches, [])
    history = [(r.location_id, r.rule_id, r.triggered_at, r.id) for r in t["alert_history"].collect()]
    expected = {(x[0], x[1], x[2]) for x in matches if (x[0], x[1], x[3], x[4]) in brute_force(matches, history)}
    got = {(r.location_id, r.rule_id, r.triggered_at) for r in alerting.stream_alerts(spark, sf001).collect()}
    assert got == expected
