"""The alert cooldown as keyed streaming state.

Each location and rule has a state of its own: its recent matches with what was decided
about them. A match that arrives late takes its place in time, and later decisions that
change with it are written again, so the flags equal those of one run over the whole
topic. Matches older than ``REMEMBER_SECONDS`` before the pair's newest one are forgotten,
all but the time at which the last of them fired.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aeolus.constants import ALERT_COOLDOWN_SECONDS
from aeolus.operators.latest import latest_by
from aeolus.plans.alerting import envelope_matches

#: Envelopes reach the topic hours late at most; the broker keeps them for days.
REMEMBER_SECONDS = 2 * 86_400
MATCH_KEY = ["topic", "partition", "offset", "rule_id"]
#: What a state remembers of a match, in the order in which matches are decided.
MATCH = ["at", "partition", "offset", "topic", "observed", "value"]
DECIDED_SCHEMA = "location_id string, rule_id string, at long, partition int, offset long, topic string, observed long, value double, fired boolean"


def decide(cooldown_seconds: int, remember_seconds: int) -> Callable:
    """The state function of one location and rule; times are in microseconds."""
    cooldown, remember = cooldown_seconds * 1_000_000, remember_seconds * 1_000_000

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        recent, forgotten = state.get if state.exists else ("[]", None)
        decided = {tuple(match): fired for match, fired in json.loads(recent)}
        for frame in frames:
            for match in zip(*(frame[c].tolist() for c in MATCH), strict=True):
                decided.setdefault(match, None)
        changed, last = [], forgotten
        for match in sorted(decided):
            late = forgotten is not None and match[0] < forgotten
            fires = late or last is None or match[0] - last >= cooldown
            if fires is not decided[match]:
                changed.append((*key, *match, fires))
                decided[match] = fires
            if fires and not late:
                last = match[0]
        oldest = max(match[0] for match in decided) - remember
        gone = [match[0] for match, fired in decided.items() if fired and match[0] < oldest]
        forgotten = max([t for t in (forgotten, *gone) if t is not None], default=None)
        state.update((json.dumps([(m, fired) for m, fired in decided.items() if m[0] >= oldest]), forgotten))
        yield pd.DataFrame(changed, columns=["location_id", "rule_id", *MATCH, "fired"])

    return update


def start_stream_cooldown(
    records: DataFrame,
    locations: DataFrame,
    rules: DataFrame,
    path: str,
    checkpoint: str,
    cooldown_seconds: int = ALERT_COOLDOWN_SECONDS,
    remember_seconds: int = REMEMBER_SECONDS,
    available_now: bool = True,
) -> StreamingQuery:
    """Flag every rule match of a stream of topic records, writing decisions below ``path``.

    A match that is older than the last forgotten firing fires, and changes no other.
    """
    matches = envelope_matches(records, locations, rules).select(
        "location_id", "rule_id", F.unix_micros("triggered_at").alias("at"), F.col("partition").cast("int"),
        F.col("offset").cast("long"), "topic", F.unix_micros("time").alias("observed"), "value",
    )
    flags = matches.groupBy("location_id", "rule_id").applyInPandasWithState(
        decide(cooldown_seconds, remember_seconds), DECIDED_SCHEMA, "recent string, forgotten long", "update", GroupStateTimeout.NoTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = flags.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_flags(spark: SparkSession, path: str) -> DataFrame:
    """Every match with what was decided about it last."""
    written = spark.read.schema(f"{DECIDED_SCHEMA}, batch_id long").parquet(path)
    last = latest_by(written, MATCH_KEY, ["batch_id"], ["location_id", "at", "observed", "value", "fired"])
    return last.select(
        "topic", "partition", "offset", "location_id", "rule_id", F.timestamp_micros("at").alias("triggered_at"),
        F.timestamp_micros("observed").alias("observation_time"), "value", "fired",
    )
