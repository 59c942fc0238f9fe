"""Last-write-wins merges and append-only checks, as DataFrame operations.

An upsert is expressed as a union of the stored rows and the batch, each row
carrying its write order, reduced to the last write per key.  The last write
replaces every column, NULLs included.  Because the reduction depends only
on the write order, applying a batch twice equals applying it once, and the
result does not depend on partitioning or on how the batch was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.operators.latest import latest_by


def merge_last_write(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    batch_order: Sequence[Column | str] = (),
) -> DataFrame:
    """Stored rows first, then batch rows in ``batch_order``; last write per key wins."""
    n = len(batch_order)
    old = existing.select(
        *keys, *[c for c in columns if c not in keys],
        F.lit(0).alias("_w0"), *[F.lit(None).alias(f"_w{i + 1}") for i in range(n)],
    )
    new = batch.select(
        *keys, *[c for c in columns if c not in keys],
        F.lit(1).alias("_w0"), *[(F.col(o) if isinstance(o, str) else o).alias(f"_w{i + 1}") for i, o in enumerate(batch_order)],
    )
    both = old.unionByName(new)
    payload = [c for c in columns if c not in keys]
    merged = latest_by(both, keys, [f"_w{i}" for i in range(n + 1)], payload)
    return merged.select(*columns)


def key_conflicts(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each batch row with ``status``: 'conflict' when its key is already stored
    or repeats within the batch, else 'appended'.  Rows compare by key only."""
    keys = list(keys)
    # Only stored keys that the batch could collide with matter.
    batch_keys = batch.select(*keys).distinct()
    stored = existing.select(*keys).join(batch_keys, keys, "left_semi").distinct().withColumn("_stored", F.lit(True))
    counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    flagged = batch.join(counts, keys).join(stored, keys, "left")
    status = F.when(F.col("_stored") | (F.col("_n") > 1), F.lit("conflict")).otherwise(F.lit("appended"))
    return flagged.withColumn("status", status).drop("_stored", "_n")


def new_by_id(existing: DataFrame, batch: DataFrame, id_col: str = "id") -> DataFrame:
    """Batch rows whose id is not stored yet, each id once."""
    fresh = batch.join(existing.select(id_col), id_col, "left_anti")
    cols = [c for c in batch.columns if c != id_col]
    return latest_by(fresh, [id_col], [], cols).select(*batch.columns)
