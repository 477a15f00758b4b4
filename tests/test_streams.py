"""Streaming output is unaffected by micro-batch boundaries, duplicate deliveries and crashes."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, make_script_lines, session, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_records,
    run_reference_sql,
)
from tests.running import get_selected_params, started
from tillbook.catalog import jobs, statements
from tillbook.sources import outputs
from tillbook.sources.outputs import OutputFolder
from tillbook.streaming.console import stream_console_scripts
from tillbook.streaming.monitors import stream_rejection_windows, stream_visits
from tillbook.streaming.pricing import stream_conversion_pricing
from tillbook.streaming.quotes import stream_rate_card
from tillbook.streaming.runner import TriggerConfig

# Each stream's input tables, with the sort keys that define their required arrival order.
ARRIVAL_ORDERS = {
    "stream_balances": {"commands": []},
    "stream_ledger": {"commands": ["received_at", "seq"]},
    "stream_session_replies": {"commands": ["received_at", "seq"]},
    "stream_console_scripts": {"console_lines": ["line_no"]},
    "stream_conversion_pricing": {
        "conversions": ["received_at"],
        "rate_quotes": ["received_at"],
    },
    "stream_visits": {"commands": ["received_at"]},
    "stream_rejection_windows": {"commands": ["received_at"]},
    "stream_command_intake": {"commands": []},
    "stream_rate_card": {"rate_quotes": []},
    "stream_rate_jumps": {"rate_quotes": ["received_at", "quote_id"]},
}
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def split_with_redelivery(rows: list[dict], sort_keys: list[str]) -> list[list[dict]]:
    """Split rows into three consecutive batches, redelivering some earlier rows in the later ones."""
    rows = sorted(rows, key=itemgetter(*sort_keys)) if sort_keys else rows
    boundaries = [0, len(rows) // 3, len(rows) * 3 // 5, len(rows)]
    return [rows[start:end] + rows[:start:40] for start, end in pairwise(boundaries)]


@pytest.fixture(scope="module")
def crashing_outputs():
    """In a folder named 'crashing', fail batch 1 once just before its commit and batch 2 once just after."""
    mark_complete, crashed = outputs.touch, set()

    def touch_with_crash(spark, path):
        folder, _, run = path.partition("/crashing/")
        pending_crashes = (
            batch
            for batch in ("batch-1", "batch-2")
            if batch in run and (folder, batch) not in crashed
        )
        crash_batch = next(pending_crashes, None)
        if crash_batch != "batch-1":
            mark_complete(spark, path)
        if crash_batch:
            crashed.add((folder, crash_batch))
            raise InterruptedError("staged crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(outputs, "touch", touch_with_crash)
        yield


@pytest.fixture(scope="module")
def resumed(request, splitting, tmp_path_factory, awkward_rows, crashing_outputs):
    root = tmp_path_factory.mktemp("streams")

    def run_with_restarts(case):
        (name,) = case
        write_tables(root / name, opening_state=awkward_rows["opening_state"])
        for table, sort_keys in ARRIVAL_ORDERS[name].items():
            for rows in split_with_redelivery(awkward_rows[table], sort_keys):
                data_dir = write_tables(root / name, **{table: rows})
        args = (splitting, data_dir, root / name / "crashing", ONE_FILE_PER_BATCH)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="staged crash"):
                jobs()[name](*args)
        final_kwargs = (
            {"quotes_ended": True} if name == "stream_conversion_pricing" else {}
        )
        return jobs()[name](*args, **final_kwargs).toArrow(), data_dir

    with started(run_with_restarts, get_selected_params(request, "name")) as futures:
        yield futures


@pytest.mark.parametrize("name", ARRIVAL_ORDERS)
def test_stream_recovers_from_crashes_before_and_after_commit(spark, resumed, name):
    result, data_dir = resumed[name,].result()
    if name in statements():
        assert_matches_sql(result, name, data_dir)
    else:
        assert_same_rows(result, jobs()[name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "table", "judge", "refused"),
    [
        ("stream_command_intake", "commands", "validate_commands", False),
        ("stream_command_intake", "quarantine", "validate_commands", True),
        ("stream_ledger", "rejects", "stream_ledger", True),
        ("stream_rate_card", "quarantine", "validate_rates", True),
    ],
)
def test_side_outputs_contain_each_row_exactly_once_after_crashes(
    spark, resumed, name, table, judge, refused
):
    _, data_dir = resumed[name,].result()
    stored = OutputFolder(spark, f"{data_dir}/crashing").appended(table)
    columns = [
        column
        for column in ("session_id", "seq", "quote_id", "reason")
        if column in stored.columns
    ]
    expected = [
        row
        for row in to_records(run_reference_sql(judge, data_dir))
        if bool(row["reason"]) == refused
    ]
    assert expected
    assert_same_rows(
        stored.select(columns),
        [tuple(row[column] for column in columns) for row in expected],
    )


@pytest.mark.parametrize(
    ("job", "rows_per_command"), [(stream_visits, 1), (stream_rejection_windows, 4)]
)
def test_monitors_keep_late_and_future_dated_commands(
    spark, tmp_path, job, rows_per_command
):
    recent, far_future, late = (
        command | dict.fromkeys(["entered_at", "received_at"], at(days=day))
        for command, day in zip(
            session(1, *[("show_interest", "1")] * 3), [60, 36_500, 1]
        )
    )
    for commands in ([recent, far_future], [late], [recent, late]):
        data_dir = write_tables(tmp_path, commands=commands)
    assert (
        job(spark, data_dir, pace=ONE_FILE_PER_BATCH).select("n_commands").collect()
        == [(1,)] * 3 * rows_per_command
    )


def test_stream_fails_when_checkpoint_is_lost(spark, tmp_path):
    quote = {
        "quote_id": 1,
        "code": "USD",
        "rate": 50.0,
        "quoted_at": at(),
        "received_at": at(),
    }
    stream_rate_card(
        spark, write_tables(tmp_path, rate_quotes=[quote]), tmp_path / "out"
    )
    shutil.copytree(
        tmp_path / "out",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_progress"),
    )
    with pytest.raises(StreamingQueryException, match="_progress folder does not know"):
        stream_rate_card(
            spark,
            write_tables(tmp_path, rate_quotes=[quote | {"quote_id": 2}]),
            tmp_path / "restored",
        )


def test_every_stream_is_covered():
    """``stream_script_files`` has no input table to split, so its crash recovery is tested separately."""
    assert {*ARRIVAL_ORDERS, "stream_script_files"} == {
        name for name in jobs() if name.startswith("stream_")
    }


def test_stream_input_directory_must_exist_but_may_be_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_rate_card(spark, str(tmp_path))
    (tmp_path / "rate_quotes.parquet").mkdir()
    assert stream_rate_card(spark, str(tmp_path)).collect() == []


def test_running_stream_ingests_new_files_regardless_of_modification_time(
    spark, tmp_path
):
    def deliver_quote_and_get_rate(quote_id):
        quote = {
            "quote_id": quote_id,
            "code": "USD",
            "rate": 50.0 + quote_id,
            "quoted_at": at(),
            "received_at": at(),
        }
        (file,) = Path(
            write_tables(tmp_path / str(quote_id), rate_quotes=[quote])
        ).rglob("part-*")
        os.utime(file, (at(days=-30 * quote_id).timestamp(),) * 2)
        os.link(file, tmp_path / "rate_quotes.parquet" / f"{quote_id}.parquet")
        deadline = time.monotonic() + 120
        while (
            len(OutputFolder(spark, tmp_path / "out").runs) < quote_id
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
        return (
            OutputFolder(spark, tmp_path / "out")
            .merged("rates", ["desk", "code"])
            .first()
            .rate
        )

    (tmp_path / "rate_quotes.parquet").mkdir()
    stream_spark = spark.newSession()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_rate_card,
            stream_spark,
            str(tmp_path),
            tmp_path / "out",
            TriggerConfig(interval="1 second"),
        )
        while not (stream_spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = stream_spark.streams.active
        try:
            assert [deliver_quote_and_get_rate(1), deliver_quote_and_get_rate(2)] == [
                51.0,
                52.0,
            ]
        finally:
            query.stop()
    assert future.result().count() == 1


def test_command_is_applied_once_when_its_last_field_arrives(spark, tmp_path):
    lines = make_script_lines(1, "2", "PHP", "10", "N", "2", "PHP", "99")
    steps = [
        (lines[:2], (0.0, 0, True)),
        (lines[2:3], (10.0, 1, True)),
        (lines[1:], (10.0, 1, False)),
    ]
    for batch, expected in steps:
        scripts = stream_console_scripts(
            spark, write_tables(tmp_path, console_lines=batch), tmp_path / "out"
        )
        assert_same_rows(
            scripts.select("balance_php", "n_applied", "is_open"), [expected]
        )


def test_request_is_pending_until_later_quote_arrives_or_feed_ends(spark, tmp_path):
    def make_quote(quote_id, minute):
        timestamps = {"quoted_at": at(), "received_at": at(minutes=minute)}
        return {
            "quote_id": quote_id,
            "code": "USD",
            "rate": 10.0 * quote_id,
        } | timestamps

    def make_request(conversion_id, minute):
        timestamps = {"requested_at": at(), "received_at": at(minutes=minute)}
        return {
            "conversion_id": conversion_id,
            "amount": 1.0,
            "src": "USD",
            "dst": "PHP",
        } | timestamps

    def run_pricing(*quotes, quotes_ended=False):
        data_dir = write_tables(tmp_path, rate_quotes=list(quotes))
        result = stream_conversion_pricing(
            spark, data_dir, tmp_path / "out", quotes_ended=quotes_ended
        )
        stored = (
            OutputFolder(spark, tmp_path / "out")
            .appended("priced")
            .select("conversion_id", "converted")
        )
        assert_same_rows(result.select(stored.columns), stored)
        return stored

    write_tables(tmp_path, conversions=[make_request(1, 5), make_request(2, 9)])
    assert_same_rows(run_pricing(), [])
    assert_same_rows(run_pricing(make_quote(1, 5)), [])
    assert_same_rows(run_pricing(make_quote(2, 5), make_quote(3, 6)), [(1, 20.0)])
    assert_same_rows(run_pricing(quotes_ended=True), [(1, 20.0), (2, 30.0)])


def test_late_command_merges_two_stored_visits(spark, tmp_path):
    commands = session(
        1, ("show_interest", "1"), ("show_interest", "1"), ("show_interest", "x")
    )
    for command, minute in zip(commands, [0, 60, 30]):
        command["entered_at"] = at(minutes=minute)
    assert (
        stream_visits(
            spark, write_tables(tmp_path, commands=commands[:2]), tmp_path / "out"
        ).count()
        == 2
    )
    visits = stream_visits(
        spark, write_tables(tmp_path, commands=commands[2:]), tmp_path / "out"
    )
    assert_same_rows(visits, [(1, at(), at(minutes=60), 3, 1)])


def test_visits_keep_commands_with_epoch_timestamps(spark, tmp_path):
    epoch = datetime.fromtimestamp(0, UTC)
    commands = [
        command | {"entered_at": epoch, "received_at": epoch}
        for command in session(1, (None,))
    ]
    assert_same_rows(
        stream_visits(spark, write_tables(tmp_path, commands=commands * 2)),
        [(1, epoch, epoch, 1, 1)],
    )
