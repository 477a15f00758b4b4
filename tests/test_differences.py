"""Tests that Merkle tree pruning produces a complete diff without shuffling identical key ranges."""

from math import nan

import pytest

from tests.comparing import assert_same_rows
from tillbook.operators import differences
from tillbook.operators.differences import (
    TableVersion,
    difference,
    build_merkle_tree,
    find_diff_candidates,
)
from tillbook.plans.ledger.versions import compare_ledgers, ledger_difference
from tillbook.sources.outputs import OutputFolder

RANGE_KEY_EXPR = "id DIV 10"


def build_versions(*dfs) -> list[TableVersion]:
    return [TableVersion(df, build_merkle_tree(df, RANGE_KEY_EXPR)) for df in dfs]


def test_diff_handles_nulls_nans_and_duplicates(spark):
    unchanged_rows = [(0, None, nan), (None, 1.0, 1.0), (10, 0.1, None)]
    old_rows = [
        *unchanged_rows,
        (10, 0.1, None),
        (20, None, 1.0),
        (30, 0.3, 0.0),
        (40, 1.0, 1.0),
        (40, 1.0, 1.0),
        (50, 1.0, 2.0),
    ]
    new_rows = [
        (60, 1.0, 2.0),
        (40, 2.0, 2.0),
        (40, 2.0, 2.0),
        (30, 0.1 + 0.2, 0.0),
        (20, 1.0, None),
        *unchanged_rows,
    ]
    dfs = (
        spark.createDataFrame(rows, "id bigint, a double, b double")
        for rows in (old_rows, new_rows)
    )
    changed_rows = [
        (side, "changed", key) for key in (20, 30, 40) for side in ("old", "new")
    ]
    diff_df = difference(*build_versions(*dfs), ["id"], RANGE_KEY_EXPR).select(
        "side", "change", "id"
    )
    assert_same_rows(
        diff_df, [*changed_rows, ("old", "removed", 50), ("new", "added", 60)]
    )


@pytest.mark.parametrize(
    ("limit", "least", "most"),
    [(10**6, 4000, 4000), (399, 4001, 100_000), (0, 200_000, 200_000)],
)
def test_compares_only_differing_ranges_at_any_traversal_depth(
    spark, monkeypatch, limit, least, most
):
    monkeypatch.setattr(differences, "MAX_BROADCAST_KEYS", limit)
    old_df = spark.range(200_000).selectExpr("id", "id AS value")
    new_df = (
        spark.range(200_000)
        .selectExpr("id", "id + int(id % 500 = 7) AS value")
        .repartition(3)
    )
    versions = build_versions(old_df, new_df)
    assert least <= find_diff_candidates(*versions, RANGE_KEY_EXPR)[0].count() <= most
    diff_df = difference(*versions, ["id"], RANGE_KEY_EXPR).select("id", "value")
    assert_same_rows(diff_df, old_df.exceptAll(new_df).union(new_df.exceptAll(old_df)))


def test_compares_stored_ledgers_without_source_commands(
    spark, tmp_path, sample_dir, capsys
):
    forward_diff_df = ledger_difference(spark, sample_dir, tmp_path)
    read_latest = OutputFolder(spark, tmp_path).latest
    new_version = TableVersion(
        read_latest("new_ledger"), read_latest("new_ledger_digests")
    )
    reverse_diff_df = forward_diff_df.replace(
        {"old": "new", "new": "old", "added": "removed"}, subset=["side", "change"]
    )
    assert_same_rows(
        compare_ledgers(new_version, read_latest("old_ledger")), reverse_diff_df
    )
    compare_ledgers(new_version, read_latest("new_ledger")).explain()
    assert (
        "LocalTableScan <empty>" in capsys.readouterr().out
        and not forward_diff_df.isEmpty()
    )
