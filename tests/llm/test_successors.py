"""Tests that each row is paired with its successor by ID, across block boundaries and with wraparound."""

import pytest

from tests.llm.corpus import documents, with_conflicting_columns
from tillbook.llm.successors import with_next_row


@pytest.mark.parametrize("n_docs", [0, 1, 90])
def test_pairs_each_row_with_its_successor(spark, n_docs):
    rows = [
        (2**62 + n if n > 60 else n**3 - 99, f"text {n}" if n % 9 else None)
        for n in range(n_docs)
    ]
    paired_df = with_next_row(
        with_conflicting_columns(
            documents(spark, [(*row, None, None) for row in rows[::-1]])
        ),
        "doc_id",
        "text",
    )
    expected = [
        (row[0], next_row, "mine") for row, next_row in zip(rows, rows[1:] + rows[:1])
    ]
    assert sorted(paired_df.select("doc_id", "next", "row").collect()) == expected
