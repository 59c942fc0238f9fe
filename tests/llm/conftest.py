"""Helpers for small tables that hold the odd cases every operator must take."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with columns whose names clash with those operators use inside."""

    def make(texts, ids=None):
        ids = ids or range(len(texts))
        rows = [(i, t, None, "x", "y", 0) for i, t in zip(ids, texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, mark string, rank int")

    return make
