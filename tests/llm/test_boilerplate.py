"""Tests that a line is removed if and only if it appears on enough distinct sites."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tillbook.llm import frames
from tillbook.llm.boilerplate import remove_boilerplate


def test_threshold_counts_distinct_sites_not_documents(spark):
    rows = [
        (1, "menu\nown one\n\n menu \r\ntwo sites", None, "a"),
        (2, "two sites\nmenu\n\nfooter", None, "b"),
        (3, "menu", None, "c"),
        (4, "menu\ntwo sites\n", None, None),
        *((n, "footer", None, "b") for n in range(5, 50)),
    ]
    actual = collect_by_doc_id(remove_boilerplate(documents(spark, rows), min_sites=3))
    assert [
        (actual[n].text, actual[n].n_lines, actual[n].n_removed) for n in range(1, 6)
    ] == [
        ("own one\n\ntwo sites", 5, 2),
        ("two sites\n\nfooter", 4, 1),
        ("", 1, 1),
        ("two sites\n", 3, 1),
        ("footer", 1, 0),
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1], ids=["broadcast", "salted"]
)
def test_threshold_is_exact_despite_sketch_error(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    site_counts = [5, 20, *range(95, 106), *range(95, 106), 300]
    sites_by_line = {
        f"line {n}": set(rng.sample(range(300), n_sites))
        for n, n_sites in enumerate(site_counts)
    }
    pages = [
        [line for line in sites_by_line if site in sites_by_line[line]]
        for site in range(300)
    ]
    rows = [
        (site, "\n".join(page), None, f"site {site}") for site, page in enumerate(pages)
    ]
    actual = collect_by_doc_id(
        remove_boilerplate(documents(spark, rows), min_sites=100, sketch_bits=7)
    )
    for site, page in enumerate(pages):
        assert actual[site].text == "\n".join(
            line for line in page if len(sites_by_line[line]) < 100
        )


def test_spare_first_keeps_boilerplate_in_first_document(spark):
    rows = [(n, f"story\nby {n}", None, f"site {n}") for n in (8, 3, 5)]
    actual = collect_by_doc_id(
        remove_boilerplate(documents(spark, rows), min_sites=3, spare_first=True)
    )
    assert [actual[n].text for n in (3, 5, 8)] == ["story\nby 3", "by 5", "by 8"]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    unique_lines = [f"line {n}" for n in range(30_000)]
    rows = [(1, text, None, "a") for text in EDGE_CASE_TEXTS]
    rows += [(None, "ad\nmine", None, "b")] * 2 + [
        (None, "\nad\n".join(unique_lines), None, "c")
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_boilerplate(docs, min_sites=2)
    actual = cleaned_df.collect()
    assert cleaned_df.columns == [*docs.columns, "n_lines", "n_removed", "is_remnant"]
    assert Counter(row.text for row in actual) == Counter(
        [*EDGE_CASE_TEXTS, "mine", "mine", "\n".join(unique_lines)]
    )
    assert {(row.lines, row.document, row.site) for row in actual} == {("mine",) * 3}
