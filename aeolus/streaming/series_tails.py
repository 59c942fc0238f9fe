"""The newest rows of every observed series, kept beside the observations table.

A feature row looks back over a few rows only. With those rows of each series at hand, a
micro-batch computes feature rows without reading the observations table. Rows keep
their write order, so that late envelopes and revisions leave the tails as they would
leave the table's newest rows: a row that falls out of a tail never comes back, because
a series only grows.

Two slots hold the tails after the last micro-batch and after the one before. A
micro-batch reads the other slot than it writes, so one that fails halfway can be
repeated. Their size follows the number of series, not their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.operators.features import FEATURE_INPUTS, LOOKBACK_ROWS
from aeolus.operators.latest import latest_by, top_n_per_group
from aeolus.storage import table_exists

SERIES = ("location_id", "source")
WRITE_ORDER = "struct<written: int, ingested_at: timestamp, partition: int, offset: bigint, pos: int>"
TAIL_COLUMNS = ("time", *SERIES, *FEATURE_INPUTS, "write_order")
TAIL_SCHEMA = "time timestamp, location_id string, source string, " + ", ".join(f"{c} double" for c in FEATURE_INPUTS) + f", write_order {WRITE_ORDER}"
NAMED_SCHEMA = "location_id string, source string, written struct<ingested_at: timestamp, partition: int, offset: bigint>"


def _slot(path: str, batch_id: int) -> str:
    return f"{path}/slot={batch_id % 2}"


def newest_rows(rows: DataFrame) -> DataFrame:
    """The last write of each of the newest times of every series."""
    written = latest_by(rows.select(*TAIL_COLUMNS), ["time", *SERIES], ["write_order"], [*FEATURE_INPUTS, "write_order"])
    return top_n_per_group(written, SERIES, [F.col("time").desc()], LOOKBACK_ROWS, "_newest").select(*TAIL_COLUMNS)


def update_tails(spark: SparkSession, path: str, batch_id: int, rows: DataFrame, observations: str) -> DataFrame:
    """Add a micro-batch's rows to the tails and return the new ones.

    Where there are none yet, they start from the table at ``observations``, the only
    time that it is read.
    """
    before = _slot(path, batch_id - 1)
    known = spark.read.schema(TAIL_SCHEMA).parquet(before if table_exists(spark, before) else observations)
    newest_rows(known.select(*TAIL_COLUMNS).unionByName(rows.select(*TAIL_COLUMNS))).write.mode("overwrite").parquet(_slot(path, batch_id))
    return spark.read.schema(TAIL_SCHEMA).parquet(_slot(path, batch_id))


def update_named(spark: SparkSession, path: str, batch_id: int, named: DataFrame) -> DataFrame:
    """The series that envelopes have named so far, each with the last envelope that did."""
    before = _slot(path, batch_id - 1)
    if table_exists(spark, before):
        named = named.unionByName(spark.read.schema(NAMED_SCHEMA).parquet(before))
    named.groupBy(*SERIES).agg(F.max("written").alias("written")).write.mode("overwrite").parquet(_slot(path, batch_id))
    return spark.read.schema(NAMED_SCHEMA).parquet(_slot(path, batch_id))


def last_named(spark: SparkSession, path: str) -> DataFrame:
    """The named series after the last micro-batch: the later of both slots."""
    rows = spark.read.schema(f"{NAMED_SCHEMA}, slot int").parquet(path)
    return rows.groupBy(*SERIES).agg(F.max("written").alias("written"))
