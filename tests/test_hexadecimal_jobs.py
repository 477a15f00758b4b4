"""Test that jobs run with ``hexadecimal=True`` return the same results for hex input as for its decimal equivalent."""

from collections.abc import Callable
from pathlib import Path
from random import Random

import pytest

from tests.building import make_opening_state, make_script_lines, session, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.running import get_selected_params, started
from tillbook.catalog import jobs, statements
from tillbook.domain import OPS
from tillbook.plans.console.scripts import console_commands
from tillbook.sources.outputs import OutputFolder
from tillbook.streaming.console import read_script_accounts, stream_script_files
from tillbook.streaming.runner import TriggerConfig

JOBS = """stream_console_scripts stream_session_replies stream_balances stream_ledger stream_command_intake
    console_transcripts console_script_run close_books ledger_increment statement_lines error_lines
    validate_commands""".split()


def generate_raw_commands(
    count: int, format_number: Callable[[float], str]
) -> list[tuple]:
    rng, raw_commands = Random(count), []
    for op in rng.choices(OPS, [1, 6, 4, 3, 6, 1], k=count):
        currency = format_number(
            rng.choice([2.0, 3.5] if op == "record_rate" else [1.0, 2.0, 3.5])
        )
        amount = format_number(rng.choice([0.1, 26.0, 57.125, 1e3, -1.0]))
        fields_by_op = {
            "register": ["Ann"],
            "show_interest": ["3"],
            "exchange": [currency, amount, format_number(2.0)],
        }
        raw_commands.append((op, *fields_by_op.get(op, [currency, amount])))
    return raw_commands


def write_sessions(folder: Path, format_number: Callable[[float], str]) -> str:
    """Write sessions and their scripts in two batches. Longer ones exceed a lane size of 20 in the second batch."""
    commands, lines = [], []
    for count in (2, 3, 4, 12, 19, 45):
        raw_commands = generate_raw_commands(count, format_number)
        commands += session(count, *raw_commands)
        lines += make_script_lines(
            count,
            *(
                line
                for op, *fields in raw_commands
                for line in (str(OPS.index(op) + 1), *fields, "Y")
            )
        )
    for in_batch in (lambda position: position <= 10, lambda position: position > 10):
        batch = [row for row in commands if in_batch(row["seq"])]
        write_tables(
            folder,
            commands=batch,
            console_lines=[row for row in lines if in_batch(row["line_no"])],
        )
    return write_tables(
        folder,
        opening_state=[
            make_opening_state(12, 40.0, USD=50.0),
            make_opening_state(45, 7.0, last_seq=3),
        ],
    )


@pytest.fixture(scope="module")
def decimal_dir(tmp_path_factory) -> str:
    return write_sessions(tmp_path_factory.mktemp("decimal"), repr)


@pytest.fixture(scope="module")
def results(request, splitting, tmp_path_factory):
    data_dir = write_sessions(tmp_path_factory.mktemp("hexadecimal"), float.hex)

    def run_job(name: str):
        trigger_kwargs = (
            {"pace": TriggerConfig(1)} if name.startswith("stream_") else {}
        )
        return jobs()[name](
            splitting, data_dir, hexadecimal=True, **trigger_kwargs
        ).toArrow()

    with started(
        run_job, [name for (name,) in get_selected_params(request, "name")]
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_hex_and_decimal_inputs_produce_same_results(spark, results, decimal_dir, name):
    if name in statements():
        assert_matches_sql(results[name].result(), name, decimal_dir)
    else:
        assert_same_rows(jobs()[name](spark, decimal_dir), results[name].result())


def test_accepting_hex_number_shifts_later_command_boundaries(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, console_lines=make_script_lines(1, "4", "1", "0x10", "Y", "1", "Ann")
    )
    without_hex, with_hex = (
        console_commands(spark, data_dir, hexadecimal=enabled)
        for enabled in (False, True)
    )
    assert_same_rows(
        without_hex.select("seq", "op", "currency2_raw"),
        [(1, "exchange", None), (5, "register", None)],
    )
    assert_same_rows(
        with_hex.select("seq", "op", "currency2_raw"), [(1, "exchange", "Y")]
    )


def test_stream_resumes_mid_number_and_rejects_changed_hex_option(spark, tmp_path):
    script_path = tmp_path / "scripts" / "7.txt"
    out_dir = str(tmp_path / "out")
    script_path.parent.mkdir()
    script_path.write_text("2\n0x1\n0x1")
    stream_script_files(spark, str(tmp_path), out_dir, hexadecimal=True)
    with script_path.open("a") as script_file:
        script_file.write("A\nY\n")
    with pytest.raises(ValueError, match="started with hexadecimal=True"):
        stream_script_files(spark, str(tmp_path), out_dir)
    stream_script_files(spark, str(tmp_path), out_dir, hexadecimal=True)
    assert_same_rows(
        read_script_accounts(OutputFolder(spark, out_dir)),
        [(7, "(not registered)", 26.0, 1, True)],
    )
