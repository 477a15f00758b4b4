"""Test that micro-batch I/O does not grow with stream history and results do not depend on where state is stored."""

from itertools import groupby
from operator import itemgetter
from random import Random
from statistics import median
from threading import Barrier

import numpy as np
import pyarrow as pa
import pytest

from tests.building import at, make_script_lines, session, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.running import started
from tillbook.catalog import jobs, statements
from tillbook.operators.ordering import MAX_KEY_ROWS_SETTING
from tillbook.sources import outputs
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import COMMANDS
from tillbook.streaming import keyed
from tillbook.streaming.ledger import stream_balances
from tillbook.streaming.runner import TriggerConfig

KEYED_STREAMS = "stream_ledger stream_session_replies stream_balances stream_visits stream_console_scripts".split()


def with_lane_size(spark, size: int):
    spark_session = spark.newSession()
    spark_session.conf.set(MAX_KEY_ROWS_SETTING, size)
    spark_session.conf.set("spark.sql.shuffle.partitions", 2)
    return spark_session


def renumber_positions(rows: list[dict], key_col: str, position_col: str) -> list[dict]:
    """Replace each position with its zero-based dense rank within the key, preserving order and duplicates."""
    by_key = groupby(
        sorted(rows, key=itemgetter(key_col, position_col)), itemgetter(key_col)
    )
    ranked = (
        group
        for _, key_rows in by_key
        for group in enumerate(groupby(key_rows, itemgetter(position_col)))
    )
    return [
        row | {position_col: rank}
        for rank, (_, duplicates) in ranked
        for row in duplicates
    ]


def test_batch_io_does_not_grow_with_stream_history(spark, tmp_path, monkeypatch):
    rng = Random(40)
    existing_keys = []
    command_counts = {}
    for batch in range(40):
        new_keys = [rng.getrandbits(62) for _ in range(120 - 20 * bool(batch))]
        commands, lines = [], []
        for key in rng.sample(existing_keys, 120 - len(new_keys)) + new_keys:
            count = command_counts[key] = command_counts.get(key, 0) + 1
            timestamps = dict.fromkeys(["entered_at", "received_at"], at(minutes=batch))
            commands += [
                row | timestamps
                for row in session(
                    key, *[("deposit", "1", str(key % 997 + 1))] * count
                )[-1:]
            ]
            lines += make_script_lines(key, *["2", "PHP", str(key % 997), "Y"] * count)[
                -4:
            ]
        existing_keys += new_keys
        data_dir = write_tables(tmp_path, commands=commands, console_lines=lines)
    write_tables(tmp_path, opening_state=[])

    # Synchronize the streams with a barrier so the file system counters can be read between micro-batches.
    counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    io_totals, mark_complete = [], outputs.touch

    def record_counters():
        io_totals.append(
            [
                counters.get("file").getLong(name)
                for name in ("bytesRead", "bytesWritten")
            ]
        )

    def mark_complete_and_wait(spark_session, name):
        mark_complete(spark_session, name)
        barrier.wait()

    barrier = Barrier(len(KEYED_STREAMS), record_counters, timeout=120)
    stream_spark = with_lane_size(spark, 1000)
    stream_spark.conf.set("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(outputs, "touch", mark_complete_and_wait)
    with started(
        lambda name: jobs()[name](
            stream_spark, data_dir, pace=TriggerConfig(1)
        ).toArrow(),
        KEYED_STREAMS,
    ) as results:
        for name in statements().keys() & results.keys():
            assert_matches_sql(results[name].result(), name, data_dir)
        assert len(results["stream_session_replies"].result()) == 40 * 120
    for batch_bytes in np.diff(io_totals, axis=0).T:
        assert len(batch_bytes) == 39 and median(batch_bytes[-10:]) < 1.1 * median(
            batch_bytes[:10]
        )
        # Allow for Spark compacting its file source log every tenth batch and periodically snapshotting state.
        assert batch_bytes.mean() < 1.5 * median(batch_bytes[:10])


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory, awkward_rows) -> str:
    """Write the edge-case rows in three batches, renumbered so that sessions exceed a small lane size mid-stream."""
    folder = tmp_path_factory.mktemp("dense")
    commands = sorted(
        renumber_positions(awkward_rows["commands"], "session_id", "seq"),
        key=itemgetter("seq", "session_id"),
    )
    delays = {
        (row["session_id"], row["seq"]): 9
        * (hash((row["session_id"], row["seq"])) % 8 == 0)
        for row in commands
    }
    commands = [
        row
        | {"received_at": at(hours=row["seq"] + delays[row["session_id"], row["seq"]])}
        for row in commands
    ]
    lines = renumber_positions(awkward_rows["console_lines"], "script_id", "line_no")
    for cutoff in (13, 26, 9999):
        batch = [row for row in commands if row["received_at"] <= at(hours=cutoff)]
        write_tables(
            folder,
            commands=batch,
            console_lines=[row for row in lines if row["line_no"] <= cutoff],
        )
    return write_tables(folder, opening_state=awkward_rows["opening_state"])


@pytest.fixture(scope="module")
def by_lane_size(spark, dense_dir):
    def run_job(case):
        name, size = case
        return jobs()[name](
            with_lane_size(spark, size),
            dense_dir,
            f"{dense_dir}/{name}/{size}",
            TriggerConfig(1),
        ).toArrow()

    with started(
        run_job, [(name, size) for size in (20, 2000) for name in KEYED_STREAMS]
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", KEYED_STREAMS)
def test_offloading_session_state_preserves_results(by_lane_size, dense_dir, name):
    assert_same_rows(
        by_lane_size[name, 20].result(), by_lane_size[name, 2000].result(), tolerance=0
    )
    if name in statements():
        assert_matches_sql(by_lane_size[name, 2000].result(), name, dense_dir)


@pytest.mark.parametrize("name", KEYED_STREAMS[:2])
def test_only_long_sessions_are_offloaded_and_state_is_preserved(
    spark, by_lane_size, dense_dir, name
):
    assert all(by_lane_size[name, size].result() for size in (20, 2000))
    small_lane_output, large_lane_output = (
        OutputFolder(spark, f"{dense_dir}/{name}/{size}") for size in (20, 2000)
    )
    long_sessions = (
        COMMANDS.read(spark, dense_dir)
        .filter("seq = 20")
        .select("session_id")
        .distinct()
    )
    assert_same_rows(
        small_lane_output.merged("long_states", ["session_id"]).select("session_id"),
        long_sessions,
    )
    assert large_lane_output.folders("long_states") == []
    assert_same_rows(
        small_lane_output.merged("states", ["session_id"]),
        large_lane_output.merged("states", ["session_id"]),
        tolerance=0,
    )
    side_table = "ledger" if name == "stream_ledger" else "quarantined_commands"
    assert_same_rows(
        small_lane_output.appended(side_table),
        large_lane_output.appended(side_table),
        tolerance=0,
    )


def test_packing_deduplicates_before_shuffle_and_splits_skewed_keys():
    positions = [5] * 50_000 + list(range(1000, 4000))
    columns = {
        "key": [1] * len(positions),
        "lane": [p // 1000 for p in positions],
        "position": positions,
    }
    packed = keyed._pack_batches(
        pa.table(columns | {"row": list(map(str, positions))}).to_batches(4096)
    )
    actual = [
        (row["lane"], row["rows"] and row["rows"].count(",") + 1)
        for batch in packed
        for row in batch.to_pylist()
    ]
    assert_same_rows(actual, [(0, 1), (0, None), (1, 1000), (2, 1000), (3, 1000)])


def test_stream_resumes_with_original_lane_size_after_compaction(spark, tmp_path):
    commands = session(1, *[("deposit", "1", "1")] * 30)
    stream_balances(
        spark, write_tables(tmp_path, commands=commands[10:]), tmp_path / "out"
    )
    with OutputFolder(spark, tmp_path / "out").new_run() as run:
        run.compact("balances", ["session_id"])
    balances = stream_balances(
        with_lane_size(spark, 7),
        write_tables(tmp_path, commands=commands),
        tmp_path / "out",
    )
    assert_same_rows(balances, [(1, "(not registered)", 30.0, 30, 0)])
    assert len(OutputFolder(spark, tmp_path / "out").folders("balances")) == 2
    assert all(spark.conf.get(name, None) is None for name in keyed.STATE_STORE_CONF)
