"""Test that ledger replay produces bit-exact balances."""

from math import inf, nan
from random import Random

import pytest

from tests.building import session, write_tables
from tests.comparing import assert_same_rows
from tests.teller import ReferenceTeller, replay_commands
from tillbook.operators.balances import BLOCKS_PER_ROUND, with_carried_balance
from tillbook.operators.ledger import replay
from tillbook.operators.ordering import BLOCK_BITS, order_by_sequence
from tillbook.sources.tables import COMMANDS
from tillbook.sources.workspace import checkpoint

OUTCOME_COLUMNS = ["session_id", "seq", "reason", "balance_before", "balance_after"]

# Each command with its expected status, reason and resulting balance. The account holder is fictional.
EXAMPLE_SESSION = [
    (("deposit", "USD", "10"), "rejected", "RATE_UNSET:USD", 0.0),
    (("record_rate", "USD", "52"), "applied", None, 0.0),
    (("deposit", "USD", "100"), "applied", None, 5200.0),
    (("withdraw", "PHP", "5200.01"), "rejected", "INSUFFICIENT_FUNDS", 5200.0),
    (("record_rate", "PHP", "2"), "noop", None, 5200.0),
    (("record_rate", "USD", "60"), "applied", None, 5200.0),
    (("withdraw", "USD", "10"), "applied", None, 4600.0),
    (("register", "   "), "rejected", "BLANK_NAME", 4600.0),
    (("withdraw", "PHP", "4600"), "applied", None, 0.0),
    (("deposit", "PHP", "50"), "applied", None, 50.0),
    (("register", " Ana "), "applied", None, 0.0),
    (("deposit", "USD", "1"), "applied", None, 60.0),
    (("exchange", "EUR", "-1", "XAU"), "rejected", "INVALID_CURRENCY", 60.0),
    (("exchange", "EUR", "1", "JPY"), "rejected", "RATE_UNSET:EUR", 60.0),
    (("show_interest", "0"), "rejected", "BAD_DAYS", 60.0),
    (("show_interest", "3"), "read", None, 60.0),
    (("deposit", "USD", "1e308"), "applied", None, inf),
    (("show_interest", "0"), "rejected", "BAD_BALANCE", inf),
    (("show_interest", "x"), "rejected", "NOT_AN_INTEGER", inf),
    (("withdraw", "USD", "1e308"), "applied", None, nan),
    (("withdraw", "PHP", "1"), "rejected", "INSUFFICIENT_FUNDS", nan),
    (("register", "Ana"), "applied", None, 0.0),
    ((None,), "rejected", "INVALID_OP", 0.0),
]


@pytest.mark.parametrize("stride", [1, 2**BLOCK_BITS // 3, 2**BLOCK_BITS])
def test_replay_matches_hand_computed_example(splitting, tmp_path, stride):
    commands = session(1, *(command for command, *_ in EXAMPLE_SESSION), stride=stride)
    ledger = replay(
        COMMANDS.read(splitting, write_tables(tmp_path, commands=commands[::-1]))
    )
    expected = [
        (position * stride, *outcome)
        for position, (_, *outcome) in enumerate(EXAMPLE_SESSION, 1)
    ]
    assert_same_rows(
        ledger.select("seq", "status", "reason", "balance_after"), expected, tolerance=0
    )


def test_replay_matches_reference_teller_on_edge_cases(
    splitting, awkward_dir, awkward_rows
):
    ledger = replay(COMMANDS.read(splitting, awkward_dir))
    assert_same_rows(
        ledger.select(OUTCOME_COLUMNS),
        replay_commands(awkward_rows["commands"]),
        tolerance=0,
    )


def generate_precision_sensitive_commands(count: int) -> list[tuple]:
    """Generate deposits and withdrawals, without registrations, where a one-ULP balance error can change outcomes."""
    rng = Random(count)
    teller = ReferenceTeller()
    raw_commands = []
    for _ in range(count):
        op = rng.choice(["deposit", "deposit", "withdraw"])
        amount = rng.random()
        if op == "withdraw" and rng.random() < 0.01:
            amount = teller.balance * rng.choice([1, 1 + 2**-52])
        raw_commands.append((op, "PHP", repr(amount)))
        teller.run(op, {"currency_raw": "PHP", "amount_raw": repr(amount)}.get)
    return raw_commands


def test_balance_carries_forward_exactly_across_rounds(splitting, tmp_path):
    stride = 2**BLOCK_BITS // 2
    commands = session(
        1, *generate_precision_sensitive_commands(5 * BLOCKS_PER_ROUND), stride=stride
    )
    commands += session(
        2,
        *generate_precision_sensitive_commands(2 * BLOCKS_PER_ROUND - 1),
        stride=stride,
    )
    commands += session(3, *generate_precision_sensitive_commands(30))
    ledger = replay(COMMANDS.read(splitting, write_tables(tmp_path, commands=commands)))
    assert_same_rows(
        ledger.select(OUTCOME_COLUMNS), replay_commands(commands), tolerance=0
    )


def test_adaptive_execution_never_splits_a_block_between_tasks(splitting):
    steps = splitting.range(100_000, numPartitions=7).selectExpr(
        "0L AS key",
        "id",
        "0L AS period",
        "0D AS opening",
        "1D AS growth",
        "1D AS movement",
    )
    steps = checkpoint(steps)
    assert (
        with_carried_balance(steps, order_by_sequence(steps, "key", "id"))
        .filter("carried != id")
        .count()
        == 0
    )
