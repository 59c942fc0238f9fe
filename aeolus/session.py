"""Session settings and scratch locations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# handling, Arrow for the few pandas stages.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Folders that cut_lineage wrote inside the innermost temporary_tables block.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def build_session(master: str | None = None, app_name: str = "aeolus", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, stream checkpoints and lineage cuts below it.  It
    must be set by whoever owns the cluster (or by a test harness).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/aeolus/{job}/{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet below the checkpoint folder and return a
    DataFrame that reads it back.

    Later stages re-plan from a short lineage, and a lost executor recomputes
    from the shared copy rather than from the sources.  Writing a table (rather
    than ``DataFrame.checkpoint``) computes ``df`` once instead of twice.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/aeolus/lineage/{uuid.uuid4().hex}"
    written = _WRITTEN.get()
    if written is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``cut_lineage`` writes inside the block once it ends.

    Results are lazy and may read those tables, so save them inside the block. Tables
    written before it, or by a stream's own thread, stay.
    """
    written: list[str] = []
    token = _WRITTEN.set(written)
    try:
        yield
    finally:
        _WRITTEN.reset(token)
        for path in written:
            remove_own_folder(spark, path)


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` over every core of the cluster.

    Used in front of compute-heavy grouped Python stages: their inputs are
    small in bytes, so adaptive execution would otherwise coalesce them into a
    few tasks and run the groups one after another.  A later grouping on the
    same keys reuses this partitioning without another shuffle.
    """
    n = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    return df.repartition(n, *keys)
