"""Tests for statement archive lookups, including bucket pruning for small key sets."""

import re
import shutil

import pytest

from tests.building import session, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tillbook.operators import ordering
from tillbook.plans.exports.lookup import (
    STATEMENT_ARCHIVE,
    archive_statements,
    fetch_statements,
)
from tillbook.sources import archive
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import COMMANDS, OPENING_STATE


@pytest.fixture(scope="module")
def archive_dir(spark, sample_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("archive")
    archive_statements(COMMANDS.read(spark, sample_dir), out_dir)
    return out_dir


def test_small_lookup_prunes_buckets(spark, archive_dir, tmp_path, capsys):
    # The query plan only reports selected buckets when Spark uses a bucketed scan.
    bucketed_spark = spark.newSession()
    bucketed_spark.conf.set(
        "spark.sql.sources.bucketing.autoBucketedScan.enabled", False
    )
    archive_folder = OutputFolder(bucketed_spark, archive_dir)
    buckets_df = STATEMENT_ARCHIVE.open(archive_folder).selectExpr(
        "session_id", f"pmod(hash(session_id), {archive.MIN_BUCKETS})"
    )
    bucket_by_session = dict(buckets_df.distinct().take(3))
    requests_df = spark.createDataFrame(
        [(key,) for key in bucket_by_session], "session_id bigint"
    )
    expected_df = fetch_statements(archive_folder, requests_df)
    expected_df.explain("formatted")
    assert (
        f"SelectedBucketsCount: {len(set(bucket_by_session.values()))} out of 32"
        in capsys.readouterr().out
    )

    # Corrupt all other buckets in a copy of the archive to verify that they are never read.
    for file in shutil.copytree(archive_dir, tmp_path / "copy").rglob("part-*.parquet"):
        if (
            int(re.search(r"_(\d{5})\.", file.name)[1])
            not in bucket_by_session.values()
        ):
            file.write_bytes(b"not Parquet")
    assert_same_rows(
        fetch_statements(
            OutputFolder(spark.newSession(), tmp_path / "copy"), requests_df
        ),
        expected_df,
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize("max_broadcast_keys", [10**6, 0])
def test_large_lookup_joins_requests_to_archive(
    spark, archive_dir, sample_dir, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(archive, "MAX_NAMED_KEYS", 2)
    monkeypatch.setattr(ordering, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    result_df = fetch_statements(
        OutputFolder(spark, archive_dir), OPENING_STATE.read(spark, sample_dir)
    )
    assert_matches_sql(result_df, "statement_lookup", sample_dir)


def test_archiving_is_idempotent_and_lookup_returns_every_requested_key(
    spark, tmp_path
):
    command_rows = session(
        1, ("show_interest", "1"), ("withdraw", "1", "1"), ("register", "A\né")
    ) + session(2, (None,))
    commands_df = COMMANDS.read(spark, write_tables(tmp_path, commands=command_rows))
    requests_df = spark.createDataFrame(
        [(1,), (1,), (2,), (3,), (None,)], "session_id int"
    )
    with pytest.raises(FileNotFoundError):
        fetch_statements(OutputFolder(spark, tmp_path / "out"), requests_df)
    for _ in range(2):
        archive_statements(commands_df, tmp_path / "out")
    interest_lines = [
        "Total Number of Days: 1 days",
        "Day | Interest | Balance |",
        "1 | 0.00 | 0.00 |",
    ]
    matched_rows = [
        *(
            (1, line_no, True, 1, text)
            for line_no, text in enumerate(interest_lines, 1)
        ),
        (1, 4, True, 3, "Registered: A\né"),
    ]
    unmatched_rows = [(key, 0, False, None, None) for key in (2, 3, None)]
    assert_same_rows(
        fetch_statements(OutputFolder(spark, tmp_path / "out"), requests_df),
        matched_rows + unmatched_rows,
    )
