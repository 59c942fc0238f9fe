"""Shared steps for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and has only finite, non-null components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def stack(vectors, width: int | None = None) -> np.ndarray:
    """Vectors as rows of a double matrix, shorter ones filled up with zeros."""
    vectors = [np.asarray(v, dtype=np.float64) for v in vectors]
    width = width or max(map(len, vectors), default=0)
    if all(len(v) == width for v in vectors):
        return np.stack(vectors) if vectors else np.zeros((0, width))
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out
