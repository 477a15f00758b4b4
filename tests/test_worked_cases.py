"""Small hand-calculated cases and cross-job invariants. All account holders are fictional."""

from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import pytest

from tests.building import (
    at,
    make_opening_state,
    make_script_lines,
    session,
    write_tables,
)
from tests.comparing import assert_same_rows, to_records
from tests.teller import ReferenceTeller, replay_commands
from tillbook.catalog import jobs
from tillbook.operators import ordering
from tillbook.plans.exports.board import dealers_rate_board
from tillbook.sources.outputs import OutputFolder

# At 3 percent a year, a balance of 365,000 earns 30 on the first day.
RESUMED_SESSION_TABLES = {
    "opening_state": [
        make_opening_state(1, 364_500.0, last_seq=1, annual_rate=0.03, USD=50.0),
        make_opening_state(2, -1.0),
    ],
    "commands": [
        *session(
            1,
            ("exchange", "USD", "1", "PHP"),
            ("deposit", "USD", "10"),
            ("show_interest", "2"),
            ("exchange", "PHP", "100", "USD"),
            ("exchange", "EUR", "1", "USD"),
        ),
        *session(2, ("show_interest", "1")),
        *session(3, ("deposit", "PHP", "7300"), ("show_interest", "1")),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a job on the given rows and returns its result and output folder."""

    def run_job(name: str, out_subdir: str = "out", **tables: list[dict]):
        data_dir = write_tables(
            tmp_path / f"data-{len(list(tmp_path.iterdir()))}", **tables
        )
        return jobs()[name](spark, data_dir, tmp_path / out_subdir), OutputFolder(
            spark, tmp_path / out_subdir
        )

    return run_job


def read_output_lines(output: OutputFolder, name: str) -> list[str]:
    files = sorted(Path(output.runs[-1].folder, name).glob("part-*"))
    return "".join(file.read_text(encoding="utf-8") for file in files).split("\n")[:-1]


def test_resumed_sessions_use_rates_from_opening_state(run):
    answers, output = run("resumed_session_answers", **RESUMED_SESSION_TABLES)
    day_2_interest = 365_030 * 0.03 / 365
    expected = [
        (1, 3, 1, "show_interest", None, None, None, None, 0.03, 30.0, 365_030.0),
        (
            1,
            3,
            2,
            "show_interest",
            None,
            None,
            None,
            None,
            0.03,
            day_2_interest,
            365_030 + day_2_interest,
        ),
        (1, 4, 0, "exchange", None, "PHP", "USD", 2.0, None, None, None),
        (1, 5, 0, "exchange", "RATE_UNSET:EUR", *[None] * 6),
        (3, 2, 1, "show_interest", None, None, None, None, 0.05, 1.0, 7301.0),
    ]
    assert_same_rows(answers, expected)
    assert_same_rows(
        output.latest("quarantined_states").select("session_id", "violations"),
        [(2, ["BALANCE"])],
    )
    assert_same_rows(
        output.latest("quarantined_commands").select("session_id", "seq"), [(2, 1)]
    )


def test_stream_session_replies_outputs_replies_states_and_quarantine(run):
    late, on_time = session(4, ("deposit", "PHP", "1"), ("register", " Ana "))
    commands = [
        *RESUMED_SESSION_TABLES["commands"] * 2,
        on_time,
        late | {"received_at": at(days=1)},
    ]
    replies, output = run(
        "stream_session_replies",
        commands=commands,
        opening_state=RESUMED_SESSION_TABLES["opening_state"],
    )
    expected = [
        (1, 2, 1, None, "Updated Balance: 365000.00 PHP"),
        (1, 3, 1, None, "Total Number of Days: 2 days"),
        (1, 3, 2, None, "Day | Interest | Balance |"),
        (1, 3, 3, None, "1 | 30.00 | 365030.00 |"),
        (1, 3, 4, None, "2 | 30.00 | 365060.00 |"),
        (1, 4, 1, None, "Exchange Amount: 2.00"),
        (1, 5, 1, "RATE_UNSET:EUR", "Error: Please record the rate for EUR first."),
        (3, 1, 1, None, "Updated Balance: 7300.00 PHP"),
        (3, 2, 1, None, "Total Number of Days: 1 days"),
        (3, 2, 2, None, "Day | Interest | Balance |"),
        (3, 2, 3, None, "1 | 1.00 | 7301.00 |"),
        (4, 1, 1, "LATE_COMMAND", None),
        (4, 2, 1, None, "Registered: Ana"),
    ]
    assert_same_rows(replies, expected)
    states = output.merged("states", ["session_id"]).select(
        "session_id", "holder_name", "balance_php", "annual_rate"
    )
    assert_same_rows(
        states,
        [(1, None, 365_000.0, 0.03), (3, None, 7300.0, 0.05), (4, "Ana", 0.0, 0.05)],
    )
    assert_same_rows(
        output.merged("quarantined_states", ["session_id"]).select("session_id"), [(2,)]
    )
    assert_same_rows(
        output.appended("quarantined_commands").select("session_id", "seq"), [(2, 1)]
    )


def test_corrected_opening_state_resumes_and_applies_commands_once(run):
    commands = session(1, ("deposit", "PHP", "5"))
    for balance, *expected in [
        (-1.0, "quarantined", None),
        (100.0, "updated", 105.0),
        (100.0, "unchanged", 105.0),
    ]:
        result, output = run(
            "ledger_increment",
            commands=commands,
            opening_state=[make_opening_state(1, balance)],
        )
        assert_same_rows(result.select("action", "balance_php"), [tuple(expected)])
        assert output.latest("quarantined_states").count() == (balance < 0)
    assert_same_rows(
        output.appended("ledger").select("seq", "balance_after"), [(1, 105.0)]
    )


def test_deposit_totals_are_independent_of_session_splitting(
    spark, splitting, tmp_path, monkeypatch
):
    rng = Random(1)
    amounts = {
        key: [rng.random() for _ in range(count)]
        for key, count in enumerate([300, 200, 9])
    }
    commands = [
        row
        for key in amounts
        for row in session(key, *(("deposit", "1", repr(a)) for a in amounts[key]))
    ]
    data_dir = write_tables(
        tmp_path, commands=[row | {"seq": row["seq"] * 700} for row in commands]
    )
    sums = {key: list(accumulate(values)) for key, values in amounts.items()}
    expected = [
        (key, 700 * n, running_total, sums[key][-1])
        for key in sums
        for n, running_total in enumerate(sums[key], 1)
    ]
    for spark_session, max_named_keys in [(spark, 2), (splitting, 2), (splitting, 1)]:
        monkeypatch.setattr(ordering, "MAX_NAMED_KEYS", max_named_keys)
        actual = jobs()["deposits"](spark_session, data_dir).select(
            "session_id", "seq", "running_php", "total_php"
        )
        assert_same_rows(actual, expected, tolerance=0)


def test_withdrawals_consume_deposits_in_fifo_order(splitting, tmp_path):
    movements = [100, 50, -30, -500, -90, 5, None, 8, -8, 7, *[None] * 12]
    inputs = [
        (
            ("deposit" if m > 0 else "withdraw", "PHP", str(abs(m)))
            if m
            else ("register", "Ana")
        )
        for m in movements
    ]
    commands = session(1, *inputs, ("deposit", "PHP", "2"), stride=2000) + session(
        2, *[("deposit", "PHP", "1e308")] * 2
    )
    allocations = jobs()["withdrawal_funding"](
        splitting, write_tables(tmp_path, commands=commands * 2)
    )
    expected = [
        (1, 3, "withdrawn", 30.0),
        (1, 5, "withdrawn", 70.0),
        (2, 5, "withdrawn", 20.0),
        (2, 7, "wiped", 30.0),
        (6, 7, "wiped", 5.0),
        (8, 9, "withdrawn", 8.0),
        (10, 11, "wiped", 7.0),
        (23, None, "held", 2.0),
    ]
    assert_same_rows(
        allocations.selectExpr(
            "deposit_seq DIV 2000", "out_seq DIV 2000", "fate", "part_php"
        ),
        expected,
    )


def test_compaction_retains_required_commands_and_archives_the_rest(run):
    rate = ("record_rate", "USD", "50")
    deposit = ("deposit", "USD", "1")
    inputs = [
        rate,
        deposit,
        rate,
        ("register", "Ana"),
        deposit,
        rate,
        ("withdraw", "USD", "9"),
        rate,
        deposit,
        (None,),
    ]
    compacted, output = run("command_log_compaction", commands=session(1, *inputs) * 2)
    expected = [
        (3, "used_rate"),
        (4, "holder"),
        (5, "movement"),
        (8, "current_rate"),
        (9, "movement"),
    ]
    assert_same_rows(compacted.select("seq", "kept_as"), expected)
    assert_same_rows(
        output.latest("archive").select("seq"), [(1,), (2,), (6,), (7,), (10,)]
    )


def test_compaction_preserves_final_state(
    splitting, tmp_path, awkward_dir, awkward_rows
):
    def compute_final_states(commands):
        tellers = defaultdict(ReferenceTeller)
        for (session_id, _), command in sorted(
            {(row["session_id"], row["seq"]): row for row in commands}.items()
        ):
            tellers[session_id].run(command["op"], command.get)
        all_tellers = (
            tellers[key]
            for key in sorted({row["session_id"] for row in awkward_rows["commands"]})
        )
        return [
            (teller.holder, repr(teller.balance), teller.rates)
            for teller in all_tellers
        ]

    jobs()["command_log_compaction"](splitting, awkward_dir, tmp_path)
    compacted = to_records(OutputFolder(splitting, tmp_path).latest("commands"))
    assert compute_final_states(compacted) == compute_final_states(
        awkward_rows["commands"]
    )
    assert not any(reason for _, _, reason, *_ in replay_commands(compacted))


def test_exported_scripts_reproduce_their_sessions(
    spark, splitting, tmp_path, awkward_dir, awkward_rows
):
    lines = jobs()["session_script_export"](splitting, awkward_dir, tmp_path).collect()
    n_lines = Counter(row.session_id for row in lines)
    assert sorted(row[:2] for row in lines) == [
        (key, n + 1) for key in sorted(n_lines) for n in range(n_lines[key])
    ]
    expected_lines = [
        f"{row.session_id}\t{row.line_no}\t{row.line_text}" for row in sorted(lines)
    ]
    assert read_output_lines(OutputFolder(spark, tmp_path), "scripts") == expected_lines

    scripts = [{"script_id": row.session_id} | row.asDict() for row in lines]
    parsed = to_records(
        jobs()["console_commands"](
            spark, write_tables(tmp_path / "in", console_lines=scripts)
        )
    )
    seqs = {row[:2]: row.seq for row in lines}
    commands = [
        row
        | {"session_id": row["script_id"], "seq": seqs[row["script_id"], row["seq"]]}
        for row in parsed
    ]
    assert_same_rows(
        replay_commands(commands),
        replay_commands(awkward_rows["commands"]),
        tolerance=0,
    )


def test_rate_board_forward_fills_days_without_quotes(spark, tmp_path, run):
    quotes = [
        {
            "quote_id": n,
            "code": code,
            "rate": rate,
            "quoted_at": at(days=day),
            "received_at": at(),
        }
        for n, (code, rate, day) in enumerate(
            [("USD", 40.0, 0), ("usd", 50.0, 0), ("EUR", 62.5, 2), ("EUR", -1.0, 5)]
        )
    ]
    board, output = run(
        "daily_rate_board",
        rate_quotes=quotes,
        rate_card=[{"code": "EUR", "rate": 60.0}],
    )
    lines = [row.line_text for row in sorted(board.collect())]
    assert lines == read_output_lines(output, "boards") and len(lines) == 21
    assert lines[9] == "USD       " + "".join(
        f"{cell:>11}" for cell in ("50.00", "1.00", "NA", "NA", "0.83", "NA")
    )
    lines = [
        row.line_text
        for row in sorted(dealers_rate_board(spark, str(tmp_path / "data-0")).collect())
    ]
    assert lines[7] == "2024-01-02  " + "".join(
        f"{code:>13}" for code in ("PHP", "USD", "JPY", "GBP", "EUR", "CNY")
    )
    assert lines[9].split() == ["USD", "50.0000", "1.0000", "-", "-", "0.8333", "-"]
    assert lines[16].split() == ["USD", "50.0000", "1.0000", "-", "-", "0.8000", "-"]
    assert lines[20].split() == ["CNY", *"-" * 6]


def test_rejected_records_map_to_error_messages(run):
    requests = [
        {"conversion_id": 3, "src": "usd", "dst": " [x] y\t"},
        {"conversion_id": 4, "src": "PHP", "dst": "CNY"},
    ]
    messages, output = run(
        "feed_refusal_messages",
        accounts=[{"account_key": 1, "balance_php": -1.0}],
        rate_quotes=[{"quote_id": 2, "code": " php", "rate": 1.0}, {"quote_id": 5}] * 2,
        conversions=[request | {"amount": 1.0} for request in requests],
        rate_card=[],
    )
    allowed = "Allowed: PHP, USD, JPY, GBP, EUR, CNY."
    expected = [
        (
            "validate_accounts",
            1,
            "BAD_BALANCE",
            "Error: Starting balance must be a non-negative number.",
        ),
        (
            "daily_interest",
            1,
            "BAD_BALANCE",
            "Error: Balance must be a non-negative number.",
        ),
        ("validate_rates", 2, "PHP_FIXED", "Error: PHP rate is fixed to 1.00."),
        ("validate_rates", 5, "MISSING_CURRENCY", "Error: Currency code is missing."),
        (
            "convert_amounts",
            3,
            "INVALID_CURRENCY",
            f"Error: Invalid currency code: [X] Y. {allowed}",
        ),
        (
            "convert_amounts",
            4,
            "RATE_UNSET:CNY",
            "Error: Please record the rate for CNY first.",
        ),
    ]
    assert_same_rows(messages, expected)
    assert_same_rows(
        output.latest("validate_rates").select("quote_id", "code_raw"),
        [(2, " php"), (5, None)],
    )


def test_batch_jobs_write_rejected_records(run):
    commands = session(
        1,
        ("register", " "),
        ("register", "Ana"),
        ("record_rate", "2", "0"),
        ("record_rate", "2", "5"),
    )
    _, output = run("register_accounts", "names", commands=commands)
    assert_same_rows(
        output.latest("quarantine").select("seq", "name_raw", "reason"),
        [(1, " ", "BLANK_NAME")],
    )
    _, output = run("record_rates", "rates", commands=commands)
    assert_same_rows(
        output.latest("quarantine").select("seq", "reason"), [(3, "BAD_RATE")]
    )
    _, output = run(
        "interest_schedule",
        "terms",
        accounts=[{"account_key": 1, "balance_php": 1.0, "term_days": 0}],
    )
    assert_same_rows(
        output.latest("quarantine").select("account_key", "reason"), [(1, "BAD_DAYS")]
    )
    _, output = run(
        "console_script_run",
        console_lines=make_script_lines(1, "5", "USD", "50", "y", "3", "PHP", "1", "n"),
    )
    assert_same_rows(
        output.latest("rejects").select("seq", "amount_raw", "reason"),
        [(5, "1", "INSUFFICIENT_FUNDS")],
    )
    assert_same_rows(
        output.latest("states").select("usd_rate", "eur_rate"), [(50.0, None)]
    )
    _, output = run(
        "rate_card_upsert",
        "card",
        rate_quotes=[make_usd_quote(1, 0.0)] * 2,
        rate_card=[],
    )
    assert_same_rows(
        output.latest("quarantine").select("quote_id", "reason"), [(1, "BAD_RATE")]
    )


def make_usd_quote(quote_id: int, rate: float, **offset: float) -> dict:
    return {
        "quote_id": quote_id,
        "code": "USD",
        "rate": rate,
        "quoted_at": at(**offset),
        "received_at": at(),
    }


def make_timed_session(*specs: tuple) -> list[dict]:
    """Build commands for session 1 from ``(hour, op, *fields)`` tuples, each entered and received at that hour."""
    commands = session(1, *(spec[1:] for spec in specs))
    return [
        row | dict.fromkeys(["entered_at", "received_at"], at(hours=spec[0]))
        for row, spec in zip(commands, specs)
    ]


def make_conversion(conversion_id: int, src: str, dst: str, minutes: int) -> dict:
    timestamps = dict.fromkeys(["requested_at", "received_at"], at(minutes=minutes))
    return {
        "conversion_id": conversion_id,
        "account_key": 7,
        "amount": 1.0,
        "src": src,
        "dst": dst,
    } | timestamps


# Input tables and expected rows for each job.
TIMED_CASES = {
    # One day of interest on 7,300 is 1, which covers the withdrawal that was rejected the day before.
    "ledger_with_interest": (
        {
            "commands": make_timed_session(
                (0, "deposit", "1", "7300"),
                *((h, "withdraw", "1", "7300.5") for h in (23, 24)),
            )
        },
        [(1, 0.5, 1.0, 1)],
    ),
    # The session's USD rate is 60; at the bank's rate of 50, the deposit does not cover the withdrawal.
    "ledger_at_bank_rates": (
        {
            "commands": make_timed_session(
                (1, "record_rate", "USD", "60"),
                (2, "deposit", "USD", "1"),
                (3, "withdraw", "PHP", "55"),
            ),
            "rate_quotes": [make_usd_quote(1, 50.0), make_usd_quote(2, 70.0, hours=3)],
        },
        [(1, 5.0, 50.0, 1, 0)],
    ),
    # The rolling window excludes a deposit exactly 24 hours old and includes deposits with the same timestamp.
    "deposit_velocity": (
        {
            "commands": make_timed_session(
                *(
                    (h, "deposit", "1", a)
                    for h, a in [(0, "9"), (23, "2"), (24, "3"), (24, "4")]
                )
            )
        },
        [
            (1, 1, 1, 9.0, 9.0),
            (1, 2, 2, 11.0, 9.0),
            (1, 3, 3, 9.0, 4.0),
            (1, 4, 3, 9.0, 4.0),
        ],
    ),
    # A reverse conversion matches after exactly an hour, but not a minute later.
    "round_trip_conversions": (
        {
            "conversions": [
                make_conversion(1, "PHP", "USD", 0),
                make_conversion(2, "USD", "PHP", 60),
                make_conversion(3, "PHP", "USD", 121),
            ],
            "rate_quotes": [
                make_usd_quote(1, 50.0),
                make_usd_quote(2, 55.0, minutes=30),
            ],
        },
        [(1, 7, "PHP", "USD", 2, 3600.0, 1.1)],
    ),
    # The second day has no commands, so its balance is forward-filled from the first.
    "end_of_day_balances": (
        {
            "commands": make_timed_session(
                (1, "deposit", "1", "9"),
                (23, "withdraw", "1", "99"),
                (48, "withdraw", "1", "4"),
            )
        },
        [
            (1, at().date(), 2, 9.0, 2),
            (1, at(days=1).date(), 2, 9.0, 0),
            (1, at(days=2).date(), 3, 5.0, 1),
        ],
    ),
}


@pytest.mark.parametrize("name", TIMED_CASES)
def test_time_dependent_job_returns_expected_rows(spark, tmp_path, name):
    tables, expected = TIMED_CASES[name]
    assert_same_rows(jobs()[name](spark, write_tables(tmp_path, **tables)), expected)


def test_no_withdrawal_is_funded_by_a_later_deposit(spark, sample_dir):
    assert (
        jobs()["withdrawal_funding"](spark, sample_dir)
        .filter("out_seq < deposit_seq")
        .isEmpty()
    )
