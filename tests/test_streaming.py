"""Streaming jobs equal their batch results across micro-batches and restarts."""

import json
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aeolus.operators import features
from aeolus.streaming import cooldown

MEASURES = ["temperature_c", "precipitation_mm", "wind_speed_ms", "wind_direction_deg", "humidity_pct", "pressure_hpa", "cloud_cover_pct"]


def split_topic(spark, root, folder, parts):
    """Land the topic as several files, by offset, to force several micro-batches."""
    recs = spark.read.parquet(f"{root}/observation_stream.parquet")
    bounds = recs.selectExpr("percentile_approx(offset, array(0.25, 0.5, 0.75)) AS q").first().q
    cuts = [None, *bounds, None]
    files = []
    for i in range(4):
        cond = F.lit(True)
        if cuts[i] is not None:
            cond = cond & (F.col("offset") > cuts[i])
        if cuts[i + 1] is not None:
            cond = cond & (F.col("offset") <= cuts[i + 1])
        files.append(recs.where(cond))
    for i in parts:
        files[i].coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def as_set(pdf):
    return {tuple(None if pd.isna(v) else (round(v, 9) if isinstance(v, float) else v) for v in r)
            for r in pdf[["time", "location_id", "source", *MEASURES]].itertuples(index=False)}


class KeptState:
    """Stands in for the state that Spark keeps for a key."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_cooldown_state_forgets_old_matches():
    """Seconds of matches in the order they arrive, with the decisions each arrival changes."""
    state, step = KeptState(), cooldown.decide(1800, 10_000)
    arrivals = [
        ([0, 600], {0: True, 600: False}),
        ([1800], {1800: True}),
        ([1700, 3599], {1700: False, 3599: False}),
        ([20_000], {20_000: True}),
        ([1900], {1900: False}),  # The forgotten firing at 1800 still counts.
        ([500], {500: True}),
        ([19_000], {19_000: True, 20_000: False}),
    ]
    for seconds, expected in arrivals:
        frame = pd.DataFrame({"at": [s * 1_000_000 for s in seconds], "partition": 0, "offset": seconds, "topic": "t", "observed": 0, "value": 1.0})
        (changed,) = step(("L", "r"), iter([frame, frame]), state)
        assert {r.offset: r.fired for r in changed.itertuples()} == expected
        assert len(json.loads(state.get[0])) <= 5
