"""Hard negative mining with the block index matches brute-force scoring of all pairs."""

import math
import random
from itertools import product

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpus import table, with_conflicting_columns
from tillbook.llm import vector_blocks
from tillbook.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tillbook.llm.hilbert import hilbert_keys
from tillbook.llm.tables import EMBEDDINGS
from tillbook.llm.vector_blocks import build_block_index

SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_keys_are_unique_and_consecutive_cells_are_adjacent(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = list(map(bytes, hilbert_keys(cells, bits)))
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()
    )


def test_sample_data_matches_reference_with_small_tiles(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(vector_blocks, "GROUP_COMPONENTS", 64 * 7)
    monkeypatch.setattr(vector_blocks, "SHELF_COMPONENTS", 64 * 64)
    monkeypatch.setattr(vector_blocks, "MAX_NAMED_BLOCKS", 3)
    embeddings = EMBEDDINGS.read(spark, sample_dir)
    actual = mine_hard_negatives(embeddings, "vec_id % 10 = 0", block_rows=16)
    assert (
        sorted(actual.collect())
        == plain.find_hard_negatives(
            embeddings.collect(), lambda vec_id: vec_id % 10 == 0
        )
        != []
    )


@pytest.mark.parametrize(
    ("unit", "rules"),
    [(1 / 256, MiningConfig()), (2.0**19 + 1 / 256, MiningConfig(2, 7, 33, 95))],
)
def test_handles_ties_duplicates_and_edge_case_rows(spark, unit, rules):
    rng = random.Random(11)
    ids = rng.sample(range(-500, 5000), 700)
    rows = [
        (i, [rng.randint(-4, 4) * unit for _ in range(3)], rng.randrange(3))
        for i in ids[:450]
    ]
    rows += [(i, [3 * unit, unit, 0.0], rng.randrange(3)) for i in ids[450:]]
    edge_cases = [
        None,
        [],
        [unit],
        [unit] * 4,
        [None, unit, unit],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
        [-1e-9] * 3,
    ]
    rows += [(6000 + i, vector, 1) for i, vector in enumerate(edge_cases)]
    rows += [(7000, [unit] * 3, None), (None, [unit] * 3, 1), (7001, [unit] * 3, 8)]
    rows += [(7002, [unit, 0.0, 0.0], 9), (7003, [-unit, 0.0, 0.0], 9), *rows[:30]]
    actual = mine_hard_negatives(
        with_conflicting_columns(table(spark, SCHEMA, rows)),
        "true",
        rules,
        block_rows=32,
    )
    counts = (rules.n_positives, rules.n_negatives)
    percents = (rules.low_percent, rules.high_percent)
    assert sorted(actual.collect()) == plain.find_hard_negatives(
        rows, lambda _: True, *counts, percents
    )


def test_zone_maps_prune_blocks_outside_score_windows(spark, capsys):
    ring = [
        (
            i,
            i % 2,
            i == 0,
            [int(1000 * f(i * math.tau / 4000)) for f in (math.cos, math.sin)],
        )
        for i in range(4000)
    ]
    index = build_block_index(
        table(
            spark,
            "vec_id bigint, label bigint, is_anchor boolean, vector array<bigint>",
            ring,
        ),
        40,
    )
    probes = index.anchors(1).selectExpr(
        "*", "array(800000L, -5000L) AS lows", "array(810000L, 0L) AS highs"
    )
    assert (
        4
        <= index.blocks_to_read(probes, same_label=False).count()
        <= index.blocks.count() / 8
    )
    actual = index.search(probes, same_label=False, n_best=2)
    actual.explain("formatted")
    assert "In(block" in capsys.readouterr().out
    for window, (low, high) in enumerate([(800_000, 810_000), (-5000, 0)]):
        in_window = sorted(
            (-1000 * x, i)
            for i, label, _, (x, _) in ring
            if label and low <= 1000 * x <= high
        )
        assert (
            actual.filter(f"window = {window}")
            .sort("rank")
            .selectExpr("-score", "vec_id")
            .collect()
            == in_window[:2]
        )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [], 1)]])
def test_returns_no_triples_for_too_few_rows(spark, rows):
    assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_raises_when_scores_may_overflow(spark):
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(table(spark, SCHEMA, [(1, [1e30], 1)]))
