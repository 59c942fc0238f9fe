from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest

from aeolus.session import cut_lineage, temporary_tables


def folder(df):
    return os.path.dirname(urlparse(df.inputFiles()[0]).path)


def test_only_tables_written_inside_the_block_are_deleted(spark):
    before = cut_lineage(spark.range(3))
    with temporary_tables(spark):
        inside = folder(cut_lineage(before))
        assert os.path.isdir(inside)
    after = cut_lineage(spark.range(2))
    assert not os.path.exists(inside)
    assert (before.count(), after.count()) == (3, 2)


def test_tables_are_deleted_when_the_block_fails(spark):
    with pytest.raises(ValueError), temporary_tables(spark):
        inside = folder(cut_lineage(spark.range(3)))
        raise ValueError
    assert not os.path.exists(inside)
