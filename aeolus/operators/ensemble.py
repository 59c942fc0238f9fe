"""Stacked ensembles: member frames, ridge fitting by aggregates, gating and
application.

The ridge fit never gathers a (location, target) frame into one task.  It is
three aggregation passes over the frame rows, each combined map-side before
the shuffle:

1. per-feature means (over non-NULL values) and counts;
2. per-feature scales and the 8 x 8 Gram matrix Z'Z and Z'(y - ybar) of the
   standardised, mean-imputed features;
3. after solving (Z'Z + aI) w = Z'(y - ybar) for each candidate a (an 8 x 8
   solve per key on one row per key), the leave-one-out error
   mean((e_i / (1 - h_i))^2) with h_i = 1/n + z_i'(Z'Z + aI)^-1 z_i.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolus.constants import (
    DEFAULT_AS_OF,
    ENSEMBLE_MEMBERS,
    ENSEMBLE_MIN_SAMPLES,
    ENSEMBLE_VERSION,
    HOLDOUT_FRACTION,
    MIN_HOLDOUT,
    RIDGE_ALPHAS,
    TARGETS,
)
from aeolus.functions.numeric import floor_at_zero
from aeolus.functions.times import hour_harmonics, ts
from aeolus.session import cut_lineage

N_FEATURES = len(ENSEMBLE_MEMBERS) + 3
FEATURE_NAMES = (*ENSEMBLE_MEMBERS, "horizon_hours", "hour_sin", "hour_cos")
FRAME_KEY = ("location_id", "target")
# A feature whose standard deviation is below this is constant and is not scaled.
CONSTANT_SCALE = 10 * np.finfo(float).eps


def member_training_rows(members: DataFrame, truth: DataFrame) -> DataFrame:
    """Latest member forecasts joined to ground truth at their valid time."""
    obs = truth.select(
        "location_id", F.col("time").alias("valid_time"),
        *[F.col(t).alias(f"obs_{t}") for t in TARGETS],
    )
    rows = members.join(obs, ["location_id", "valid_time"])
    return rows.select("location_id", "valid_time", "model_version", "horizon_hours", *TARGETS, *[f"obs_{t}" for t in TARGETS])


def pivot_members(rows: DataFrame, members: Sequence[str] = ENSEMBLE_MEMBERS, with_truth: bool = True) -> DataFrame:
    """One row per (location, valid time) with each target as an array of
    member values in member order (NULL where absent).  horizon_hours comes
    from the alphabetically first member with a horizon."""
    mv = F.col("model_version")
    arrays = [F.array(*[F.max(F.when(mv == m, F.col(t))) for m in members]).alias(t) for t in TARGETS]
    horizon = F.min(F.when(F.col("horizon_hours").isNotNull(), F.struct(mv.alias("m"), F.col("horizon_hours").alias("h"))))["h"]
    obs = [F.max(f"obs_{t}").alias(f"obs_{t}") for t in TARGETS] if with_truth else []
    return rows.groupBy("location_id", "valid_time").agg(horizon.cast("int").alias("horizon_hours"), *arrays, *obs)


def feature_array(member_values: Column, horizon: Column, valid_time: Column) -> Column:
    s, c = hour_harmonics(valid_time)
    return F.concat(member_values, F.array(horizon.cast("double"), s, c))


def ensemble_frame(pivoted: DataFrame) -> DataFrame:
    """Per target, the stacking rows with a label and at least one member value."""
    parts = []
    for t in TARGETS:
        has_member = F.exists(F.col(t), lambda x: x.isNotNull())
        parts.append(
            pivoted.where(F.col(f"obs_{t}").isNotNull() & has_member).select(
                "location_id", F.lit(t).alias("target"), "valid_time",
                feature_array(F.col(t), F.col("horizon_hours"), F.col("valid_time")).alias("features"),
                F.col(f"obs_{t}").alias("label"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def temporal_split(frame: DataFrame, keys: Sequence[str], order: Sequence[str], fraction: float = HOLDOUT_FRACTION) -> DataFrame:
    """Oldest floor(n * (1 - fraction)) rows of each key train, the rest hold out."""
    w = Window.partitionBy(*keys).orderBy(*order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    rn = F.row_number().over(w)
    cut = F.floor(n.cast("double") * F.lit(1.0 - fraction))
    return frame.withColumn("row_number", rn.cast("long")).withColumn("_n", n).withColumn(
        "split", F.when(F.col("row_number") <= cut, F.lit("train")).otherwise(F.lit("holdout"))
    )


# --- ridge by aggregates -----------------------------------------------------

def _x(j: int) -> Column:
    return F.col("features")[j]


def _standardise(frame: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Attach z (mean-imputed, standardised features) and y - ybar; also return
    the per-key statistics (n, ybar, means, scales)."""
    keys = list(keys)
    first = frame.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("label").alias("ybar"),
        *[F.coalesce(F.avg(_x(j)), F.lit(0.0)).alias(f"m{j}") for j in range(N_FEATURES)],
    )
    with_m = frame.join(first, keys)
    # Population variance of the imputed column: imputed entries sit on the mean.
    second = with_m.groupBy(*keys).agg(
        *[F.sum(F.coalesce((_x(j) - F.col(f"m{j}")) * (_x(j) - F.col(f"m{j}")), F.lit(0.0))).alias(f"ss{j}") for j in range(N_FEATURES)]
    )
    def scale(j: int) -> Column:
        sd = F.sqrt(F.col(f"ss{j}") / F.col("n"))
        return F.when(sd < F.lit(CONSTANT_SCALE), F.lit(1.0)).otherwise(sd)

    stats = first.join(second, keys).select(
        *keys, "n", "ybar",
        F.array(*[F.col(f"m{j}") for j in range(N_FEATURES)]).alias("means"),
        F.array(*[scale(j) for j in range(N_FEATURES)]).alias("scales"),
    )
    z = [F.coalesce((_x(j) - F.col("means")[j]) / F.col("scales")[j], F.lit(0.0)) for j in range(N_FEATURES)]
    rows = frame.join(stats, keys).select(*keys, F.array(*z).alias("z"), (F.col("label") - F.col("ybar")).alias("yc"), "label")
    return rows, stats


def _gram(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    z = F.col("z")
    return rows.groupBy(*keys).agg(
        F.array(*[F.sum(z[j] * z[k]) for j in range(N_FEATURES) for k in range(N_FEATURES)]).alias("gram"),
        F.array(*[F.sum(z[j] * F.col("yc")) for j in range(N_FEATURES)]).alias("zty"),
    )


def _gauss_jordan(m: Column, b: Column, d: int) -> Column:
    """Solve the symmetric positive-definite system [M | I | b] by Gauss-Jordan
    elimination without pivoting, as array expressions evaluated in the JVM.
    Returns the reduced augmented matrix, row-major with width 2d + 1: columns
    d..2d-1 hold M^-1 and column 2d holds M^-1 b."""
    w = 2 * d + 1

    def init(idx: Column) -> Column:
        r, c = F.floor(idx / w).cast("int"), (idx % w).cast("int")
        return (
            F.when(c < d, m[r * d + c])
            .when(c == 2 * d, b[r])
            .when(c - d == r, F.lit(1.0))
            .otherwise(F.lit(0.0))
        )

    cells = F.sequence(F.lit(0), F.lit(d * w - 1))

    def step(acc: Column, k: Column) -> Column:
        def cell(idx: Column) -> Column:
            r, c = F.floor(idx / w).cast("int"), (idx % w).cast("int")
            pivot_row = acc[k * w + c] / acc[k * w + k]
            return F.when(r == k, pivot_row).otherwise(acc[idx] - acc[r * w + k] * pivot_row)

        return F.transform(cells, cell)

    return F.aggregate(F.sequence(F.lit(0), F.lit(d - 1)), F.transform(cells, init), step)


def _solve_alphas(stats: DataFrame, gram: DataFrame, keys: Sequence[str], alphas: Sequence[float]) -> DataFrame:
    """For each key and alpha, the reduced system of (Z'Z + aI) w = Z'(y - ybar),
    computed in the JVM on one row per key and alpha (see ``_unpack_solution``)."""
    d = N_FEATURES
    per_alpha = gram.select(*keys, "gram", "zty", F.explode(F.array(*[F.lit(float(a)) for a in alphas])).alias("alpha"))
    ridge = F.transform(
        F.sequence(F.lit(0), F.lit(d * d - 1)),
        lambda i: F.col("gram")[i] + F.when(F.floor(i / d) == i % d, F.col("alpha")).otherwise(F.lit(0.0)),
    )
    return per_alpha.select(*keys, "alpha", _gauss_jordan(ridge, F.col("zty"), d).alias("solution"))


def _unpack_solution(solved: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split a materialised solution into ``coefs`` and the flattened ``inv``."""
    d = N_FEATURES
    w = 2 * d + 1
    sol = F.col("solution")
    inv = F.transform(F.sequence(F.lit(0), F.lit(d * d - 1)), lambda i: sol[(F.floor(i / d) * w + d + i % d).cast("int")])
    coefs = F.transform(F.sequence(F.lit(0), F.lit(d - 1)), lambda j: sol[j * w + 2 * d])
    return solved.select(*keys, "alpha", coefs.alias("coefs"), inv.alias("inv"))


def fit_ridge(frame: DataFrame, keys: Sequence[str] = FRAME_KEY, alphas: Sequence[float] = RIDGE_ALPHAS) -> DataFrame:
    """Ridge weights per key with alpha chosen by leave-one-out error (the
    smaller alpha on a tie).  Returns n_samples, alpha, intercept, means,
    scales and coefs."""
    keys = list(keys)
    rows, stats = _standardise(cut_lineage(frame.select(*keys, "features", "label")), keys)
    rows = cut_lineage(rows.join(stats.select(*keys, "n"), keys))
    stats = cut_lineage(stats)
    solved = _unpack_solution(cut_lineage(_solve_alphas(stats, _gram(rows, keys), keys, alphas)), keys)
    d = N_FEATURES
    z, coefs, inv = F.col("z"), F.col("coefs"), F.col("inv")
    # Written out term by term (d is fixed) so the row-level arithmetic stays
    # in generated code rather than interpreted lambdas: u = A^-1 z first,
    # then the leverage z'u.
    pred = sum((z[j] * coefs[j] for j in range(d)), F.lit(0.0))
    u = [sum((inv[j * d + k] * z[k] for k in range(d)), F.lit(0.0)).alias(f"_u{j}") for j in range(d)]
    step = rows.join(solved, keys).select(*keys, "alpha", "n", "z", (F.col("yc") - pred).alias("_e"), *u)
    quad = sum((F.col("z")[j] * F.col(f"_u{j}") for j in range(d)), F.lit(0.0))
    loo = step.select(*keys, "alpha", F.try_divide(F.col("_e"), F.lit(1.0) - (F.lit(1.0) / F.col("n") + quad)).alias("loo"))
    score = loo.groupBy(*keys, "alpha").agg(F.avg(F.col("loo") * F.col("loo")).alias("loo_mse"))
    best = score.groupBy(*keys).agg(F.min(F.struct("loo_mse", "alpha")).alias("b")).select(*keys, F.col("b.alpha").alias("alpha"))
    chosen = solved.join(best, [*keys, "alpha"])
    return chosen.join(stats, keys).select(
        *keys, F.col("n").cast("int").alias("n_samples"), "alpha", F.col("ybar").alias("intercept"), "means", "scales", "coefs"
    )


def predict_ridge(features: Column, means: Column, scales: Column, coefs: Column, intercept: Column) -> Column:
    """intercept + sum_j coefs_j * (x_j - means_j) / scales_j; a NULL x_j adds 0."""
    terms = F.zip_with(
        F.zip_with(features, means, lambda x, m: F.struct(x.alias("x"), m.alias("m"))),
        F.zip_with(scales, coefs, lambda s, c: F.struct(s.alias("s"), c.alias("c"))),
        lambda xm, sc: F.coalesce(sc["c"] * (xm["x"] - xm["m"]) / sc["s"], F.lit(0.0)),
    )
    return intercept + F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)


# --- gates -------------------------------------------------------------------

def best_member_mae(split: DataFrame, members: Sequence[str] = ENSEMBLE_MEMBERS, min_values: int = MIN_HOLDOUT) -> DataFrame:
    """Best single-member MAE on each frame's holdout rows (members with at
    least ``min_values`` values; ties keep the earlier member; none gives
    ('none', +inf))."""
    hold = split.where(F.col("split") == "holdout")
    aggs = []
    for j, m in enumerate(members):
        err = F.abs(F.col("features")[j] - F.col("label"))
        aggs += [F.avg(err).alias(f"mae{j}"), F.count(err).alias(f"n{j}")]
    per = hold.groupBy(*FRAME_KEY).agg(F.count(F.lit(1)).alias("n_holdout"), *aggs)
    # Compared at 10 decimal places so equal error sums accumulated in a
    # different order still tie (and the earlier member keeps the tie).
    cands = F.array(*[
        F.when(
            F.col(f"n{j}") >= min_values,
            F.struct(F.bround(F.col(f"mae{j}"), 10).alias("key"), F.lit(j).alias("j"), F.lit(m).alias("member"), F.col(f"mae{j}").alias("mae")),
        )
        for j, m in enumerate(members)
    ])
    best = F.array_min(F.array_compact(cands))
    return per.select(
        *FRAME_KEY,
        F.coalesce(best["member"], F.lit("none")).alias("best_member"),
        F.coalesce(best["mae"], F.lit(float("inf"))).alias("best_member_mae"),
        F.col("n_holdout").cast("int").alias("n_holdout"),
    )


def ensemble_gate(
    frame: DataFrame,
    min_samples: int = ENSEMBLE_MIN_SAMPLES,
    min_holdout: int = MIN_HOLDOUT,
    fraction: float = HOLDOUT_FRACTION,
) -> tuple[DataFrame, DataFrame]:
    """Gate decisions per frame, and the promoted models refitted on all rows.

    A frame with fewer than ``min_samples`` rows is skipped, as is one with
    fewer than ``min_holdout`` holdout rows; otherwise a model fitted on the
    train rows must strictly beat the best single member on the holdout.
    """
    split = cut_lineage(temporal_split(frame, FRAME_KEY, ["valid_time"], fraction))
    sizes = split.groupBy(*FRAME_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("split") == "holdout", 1).otherwise(0)).alias("n_hold")
    )
    fit_keys = sizes.where((F.col("n") >= min_samples) & (F.col("n_hold") >= min_holdout)).select(*FRAME_KEY)
    eligible = split.join(fit_keys, list(FRAME_KEY), "left_semi")
    # The train-split fit and the all-rows refit run as one multi-pass job over
    # (location, target, variant); only promoted frames keep their refit.
    variants = eligible.where(F.col("split") == "train").withColumn("variant", F.lit("train")).unionByName(
        eligible.withColumn("variant", F.lit("all"))
    )
    fits = cut_lineage(fit_ridge(variants.select(*FRAME_KEY, "variant", "features", "label"), [*FRAME_KEY, "variant"]))
    trained = fits.where(F.col("variant") == "train").drop("variant")
    hold = eligible.where(F.col("split") == "holdout").join(trained, list(FRAME_KEY))
    pred = predict_ridge(F.col("features"), F.col("means"), F.col("scales"), F.col("coefs"), F.col("intercept"))
    ens = hold.groupBy(*FRAME_KEY).agg(F.avg(F.abs(pred - F.col("label"))).alias("ensemble_mae"))
    bar = best_member_mae(eligible)
    fitted = sizes.join(ens, list(FRAME_KEY), "left").join(bar.drop("n_holdout"), list(FRAME_KEY), "left")
    promoted = F.col("ensemble_mae") < F.col("best_member_mae")
    reason = (
        F.when(F.col("n") < min_samples, F.lit("too_few_samples"))
        .when(F.col("n_hold") < min_holdout, F.lit("holdout_too_small"))
        .when(promoted, F.lit("promoted"))
        .otherwise(F.lit("loses_to_best_member"))
    )
    decisions = fitted.select(
        *FRAME_KEY,
        F.col("n").cast("int").alias("n_samples"),
        F.when(F.col("n") >= min_samples, F.col("n_hold")).cast("int").alias("n_holdout"),
        "ensemble_mae", "best_member", "best_member_mae",
        F.coalesce(promoted, F.lit(False)).alias("promoted"),
        reason.alias("reason"),
    )
    # Decisions feed both the decision table and the promoted models.
    decisions = cut_lineage(decisions)
    winners = decisions.where("promoted").select(*FRAME_KEY, F.col("ensemble_mae").alias("holdout_mae"), "best_member", "best_member_mae")
    refit = fits.where(F.col("variant") == "all").drop("variant")
    models = refit.join(winners, list(FRAME_KEY)).select(
        *FRAME_KEY,
        F.array(*[F.lit(m) for m in ENSEMBLE_MEMBERS]).alias("members"),
        F.array(*[F.lit(f) for f in FEATURE_NAMES]).alias("feature_columns"),
        "means", "scales", "coefs", "intercept", "alpha", "n_samples", "holdout_mae", "best_member", "best_member_mae",
    )
    return decisions, models


def apply_ensemble(
    future: DataFrame,
    models: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    members: Sequence[str] = ENSEMBLE_MEMBERS,
) -> DataFrame:
    """Ensemble predictions for pivoted future member forecasts.

    Models whose member list differs from ``members`` are ignored; a target
    whose members are all NULL is NULL; rain and wind are floored at 0; rows
    with nothing predicted are dropped.
    """
    current = models.where(F.col("members") == F.array(*[F.lit(m) for m in members]))
    wide = future.where(F.col("valid_time") > ts(as_of))
    out = wide
    for t in TARGETS:
        m = current.where(F.col("target") == t).select(
            "location_id", *[F.col(c).alias(f"{t}_{c}") for c in ("means", "scales", "coefs", "intercept")]
        )
        out = out.join(m, "location_id", "left")
    cols = []
    for t in TARGETS:
        x = feature_array(F.col(t), F.col("horizon_hours"), F.col("valid_time"))
        v = predict_ridge(x, F.col(f"{t}_means"), F.col(f"{t}_scales"), F.col(f"{t}_coefs"), F.col(f"{t}_intercept"))
        v = F.when(F.exists(F.col(t), lambda e: e.isNotNull()), v)
        if t != "temperature_c":
            v = floor_at_zero(v)
        cols.append(v.alias(t))
    pred = out.select(
        ts(as_of).alias("created_at"), "valid_time", "location_id",
        F.coalesce(F.col("horizon_hours"), F.lit(0)).cast("int").alias("horizon_hours"),
        *cols, F.lit(ENSEMBLE_VERSION).alias("model_version"),
    )
    return pred.where(F.col("temperature_c").isNotNull() | F.col("precipitation_mm").isNotNull() | F.col("wind_speed_ms").isNotNull())


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
MEMBER_TRAINING_ROWS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, model_version, valid_time
                                              ORDER BY created_at DESC, horizon_hours DESC) AS rn
                 FROM predictions
                 WHERE model_version IN ('gmx_corrected', 'gmx_raw', 'aix_raw', 'rgn_raw', 'baseline_v0'))
  WHERE rn = 1),
truth AS (SELECT DISTINCT location_id, time, temperature_c, precipitation_mm, wind_speed_ms
          FROM observations WHERE source = 'hourly_feed')
SELECT l.location_id, l.valid_time, l.model_version, l.horizon_hours, l.temperature_c, l.precipitation_mm,
       l.wind_speed_ms, t.temperature_c AS obs_temperature_c, t.precipitation_mm AS obs_precipitation_mm,
       t.wind_speed_ms AS obs_wind_speed_ms
FROM latest l JOIN truth t ON l.location_id = t.location_id AND l.valid_time = t.time
"""

PIVOT_MEMBERS_SQL = """
WITH m AS (""" + MEMBER_TRAINING_ROWS_SQL + """)
SELECT location_id, valid_time,
       CAST(arg_min(horizon_hours, model_version) FILTER (WHERE horizon_hours IS NOT NULL) AS INTEGER) AS horizon_hours,
       [max(temperature_c) FILTER (WHERE model_version = 'gmx_corrected'), max(temperature_c) FILTER (WHERE model_version = 'gmx_raw'),
        max(temperature_c) FILTER (WHERE model_version = 'aix_raw'), max(temperature_c) FILTER (WHERE model_version = 'rgn_raw'),
        max(temperature_c) FILTER (WHERE model_version = 'baseline_v0')] AS temperature_c,
       [max(precipitation_mm) FILTER (WHERE model_version = 'gmx_corrected'), max(precipitation_mm) FILTER (WHERE model_version = 'gmx_raw'),
        max(precipitation_mm) FILTER (WHERE model_version = 'aix_raw'), max(precipitation_mm) FILTER (WHERE model_version = 'rgn_raw'),
        max(precipitation_mm) FILTER (WHERE model_version = 'baseline_v0')] AS precipitation_mm,
       [max(wind_speed_ms) FILTER (WHERE model_version = 'gmx_corrected'), max(wind_speed_ms) FILTER (WHERE model_version = 'gmx_raw'),
        max(wind_speed_ms) FILTER (WHERE model_version = 'aix_raw'), max(wind_speed_ms) FILTER (WHERE model_version = 'rgn_raw'),
        max(wind_speed_ms) FILTER (WHERE model_version = 'baseline_v0')] AS wind_speed_ms,
       max(obs_temperature_c) AS obs_temperature_c, max(obs_precipitation_mm) AS obs_precipitation_mm,
       max(obs_wind_speed_ms) AS obs_wind_speed_ms
FROM m GROUP BY location_id, valid_time
"""

ENSEMBLE_FRAME_SQL = """
WITH p AS (""" + PIVOT_MEMBERS_SQL + """),
t AS (
  SELECT location_id, 'temperature_c' AS target, valid_time, horizon_hours, temperature_c AS members, obs_temperature_c AS label FROM p
  UNION ALL
  SELECT location_id, 'precipitation_mm', valid_time, horizon_hours, precipitation_mm, obs_precipitation_mm FROM p
  UNION ALL
  SELECT location_id, 'wind_speed_ms', valid_time, horizon_hours, wind_speed_ms, obs_wind_speed_ms FROM p)
SELECT location_id, target, valid_time,
       list_concat(members, [CAST(horizon_hours AS DOUBLE), sin(2 * pi() * hour(valid_time) / 24),
                             cos(2 * pi() * hour(valid_time) / 24)]) AS features,
       label
FROM t WHERE label IS NOT NULL AND len(list_filter(members, lambda x: x IS NOT NULL)) > 0
"""

BEST_MEMBER_MAE_SQL = """
WITH f AS (""" + ENSEMBLE_FRAME_SQL + """),
s AS (SELECT *, row_number() OVER (PARTITION BY location_id, target ORDER BY valid_time) AS rn,
             count(*) OVER (PARTITION BY location_id, target) AS n FROM f),
h AS (SELECT * FROM s WHERE rn > floor(n * CAST(0.8 AS DOUBLE))),
per AS (SELECT location_id, target, j, avg(abs(features[j] - label)) AS mae, count(features[j] - label) AS cnt
        FROM h, range(1, 6) r(j) GROUP BY ALL),
nh AS (SELECT location_id, target, count(*) AS n_holdout FROM h GROUP BY ALL),
best AS (SELECT location_id, target, arg_min(j, (round_even(mae, 10), j)) AS j FROM per WHERE cnt >= 20 GROUP BY ALL)
SELECT nh.location_id, nh.target,
       coalesce(['gmx_corrected', 'gmx_raw', 'aix_raw', 'rgn_raw', 'baseline_v0'][best.j], 'none') AS best_member,
       coalesce(p.mae, CAST('Infinity' AS DOUBLE)) AS best_member_mae, CAST(nh.n_holdout AS INTEGER) AS n_holdout
FROM nh LEFT JOIN best USING (location_id, target)
LEFT JOIN per p ON p.location_id = nh.location_id AND p.target = nh.target AND p.j = best.j
"""
