"""Staging preserves all rows and avoids writing unnecessary small files."""

import pytest

from tillbook.sources import workspace
from tillbook.sources.workspace import cached, stage_coalesced


@pytest.mark.parametrize(("n_rows", "n_files"), [(0, 1), (99, 1), (250, 3), (5000, 12)])
def test_only_small_partitions_are_coalesced(spark, monkeypatch, n_rows, n_files):
    monkeypatch.setattr(workspace, "MIN_FILE_ROWS", 100)
    df = spark.range(n_rows).repartition(12, "id")
    staged = stage_coalesced(df)
    assert sorted(row.id for row in staged.collect()) == list(range(n_rows))
    assert len(staged.inputFiles()) == n_files
    assert not df.storageLevel.useMemory


def test_cached_unpersists_on_exception(spark):
    df = spark.range(7)
    with pytest.raises(RuntimeError), cached(df):
        assert df.storageLevel.useMemory
        raise RuntimeError
    assert not df.storageLevel.useMemory
