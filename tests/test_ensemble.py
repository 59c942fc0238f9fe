from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeolus.operators import ensemble

FRAME = "location_id string, target string, valid_time timestamp, features array<double>, label double"
T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)


def brute_force_ridge(x, y, alphas=(0.1, 1, 10, 100, 1000)):
    """Direct ridge with explicit leave-one-out refits, for comparison."""
    means = np.array([np.nanmean(c) if np.isfinite(c).any() else 0.0 for c in x.T])
    xi = np.where(np.isnan(x), means, x)
    sd = xi.std(axis=0)
    sd[sd < 10 * np.finfo(float).eps] = 1.0
    z = (xi - means) / sd
    n, d = z.shape
    best = None
    for a in alphas:
        errs = []
        for i in range(n):
            m = np.arange(n) != i
            zm, ym = z[m], y[m]
            zc, yc = zm - zm.mean(axis=0), ym - ym.mean()
            w = np.linalg.solve(zc.T @ zc + a * np.eye(d), zc.T @ yc)
            pred = ym.mean() + (z[i] - zm.mean(axis=0)) @ w
            errs.append((y[i] - pred) ** 2)
        score = np.mean(errs)
        if best is None or score < best[0] - 1e-15:
            best = (score, a)
    a = best[1]
    w = np.linalg.solve(z.T @ z + a * np.eye(d), z.T @ (y - y.mean()))
    return a, y.mean(), means, sd, w


def test_ridge_matches_brute_force_leave_one_out(spark):
    rng = np.random.default_rng(1)
    n = 60
    x = rng.normal(size=(n, 8))
    x[:, 0] = np.nan  # a member that never forecasts
    x[rng.random(n) < 0.2, 2] = np.nan
    x[:, 7] = 3.0  # constant column
    y = 2 * np.nan_to_num(x[:, 1]) - x[:, 3] + rng.normal(scale=0.3, size=n)
    rows = [("L", "t", T0 + timedelta(hours=i), [None if np.isnan(v) else float(v) for v in x[i]], float(y[i])) for i in range(n)]
    fit = ensemble.fit_ridge(spark.createDataFrame(rows, FRAME)).collect()[0]
    a, b, means, sd, w = brute_force_ridge(x, y)
    assert fit.alpha == a
    assert fit.intercept == pytest.approx(b)
    assert np.allclose(fit.means, means) and np.allclose(fit.scales, sd)
    assert np.allclose(fit.coefs, w, atol=1e-8)


def split_frame(spark, errors_by_member, n_hold):
    rows = []
    for i in range(n_hold):
        feats = [None if e is None else 10.0 + e[i % len(e)] for e in errors_by_member] + [1.0, 0.0, 1.0]
        rows.append(("L", "t", T0 + timedelta(hours=i), feats, 10.0, "holdout"))
    return spark.createDataFrame(rows, FRAME + ", split string")


def test_best_member_ties_keep_member_order(spark):
    f = split_frame(spark, [None, [0.5], [-0.5], [1.0], [0.2]], 25)
    r = ensemble.best_member_mae(f).collect()[0]
    assert (r.best_member, r.best_member_mae, r.n_holdout) == ("baseline_v0", pytest.approx(0.2), 25)
    f = split_frame(spark, [[0.5], [0.5], [-0.5], None, None], 25)
    assert ensemble.best_member_mae(f).collect()[0].best_member == "gmx_corrected"


def test_best_member_needs_twenty_values(spark):
    r = ensemble.best_member_mae(split_frame(spark, [[0.5], None, None, None, None], 19)).collect()[0]
    assert (r.best_member, r.best_member_mae) == ("none", float("inf"))


def test_gate_skip_reasons(spark):
    rows = [("L", "t", T0 + timedelta(hours=i), [float(i), None, None, None, None, 1.0, 0.0, 1.0], float(i)) for i in range(99)]
    d, models = ensemble.ensemble_gate(spark.createDataFrame(rows, FRAME))
    r = d.collect()[0]
    assert (r.reason, r.promoted, r.ensemble_mae) == ("too_few_samples", False, None)
    assert models.count() == 0


def test_gate_promotes_a_clear_winner_and_refits(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(150):
        truth = float(rng.normal(10, 3))
        a, b = truth + 1.0 + rng.normal(scale=0.1), truth - 1.0 + rng.normal(scale=0.1)
        rows.append(("L", "t", T0 + timedelta(hours=i), [a, b, None, None, None, 1.0, 0.0, 1.0], truth))
    d, models = ensemble.ensemble_gate(spark.createDataFrame(rows, FRAME))
    r = d.collect()[0]
    assert r.promoted and r.reason == "promoted" and r.ensemble_mae < r.best_member_mae
    assert (r.n_samples, r.n_holdout) == (150, 30)
    m = models.collect()[0]
    assert m.n_samples == 150 and list(m.members) == list(ensemble.ENSEMBLE_MEMBERS)


def test_apply_ensemble_nulls_floors_and_member_list(spark):
    future = spark.createDataFrame(
        [("L", T0 + timedelta(hours=1), 1, [1.0, None, None, None, None], [None] * 5, [2.0, None, None, None, None]),
         ("L", T0, 1, [1.0] * 5, [1.0] * 5, [1.0] * 5)],
        "location_id string, valid_time timestamp, horizon_hours int, temperature_c array<double>, "
        "precipitation_mm array<double>, wind_speed_ms array<double>",
    )
    members = list(ensemble.ENSEMBLE_MEMBERS)
    models = spark.createDataFrame(
        [("L", "temperature_c", members, [0.0] * 8, [1.0] * 8, [2.0] + [0.0] * 7, 1.0),
         ("L", "wind_speed_ms", members, [0.0] * 8, [1.0] * 8, [-5.0] + [0.0] * 7, 1.0),
         ("L", "precipitation_mm", members[:4], [0.0] * 8, [1.0] * 8, [1.0] * 8, 1.0)],
        "location_id string, target string, members array<string>, means array<double>, scales array<double>, "
        "coefs array<double>, intercept double",
    )
    out = ensemble.apply_ensemble(future, models, T0).collect()
    assert len(out) == 1
    r = out[0]
    assert r.temperature_c == pytest.approx(3.0)
    assert r.wind_speed_ms == 0.0
    assert r.precipitation_mm is None
    assert r.created_at == datetime(2025, 3, 1) and r.model_version == "ensemble"


def test_temporal_split_counts(spark):
    df = spark.range(11).select(F.lit("L").alias("k"), F.col("id").alias("t"))
    out = ensemble.temporal_split(df, ["k"], ["t"], 0.2).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in out} == {"train": 8, "holdout": 3}
