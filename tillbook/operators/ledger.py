"""Replaying sessions: the rates in force at each command, its outcome, and the balance around it.

A replay has three steps that share one shuffle: ``gather_commands`` checks the typed text,
``price`` applies the session's recorded rates, and ``settle`` runs the balance. Only the last
leaves the JVM, and jobs that need no balance stop before it.
"""

from pyspark.sql import DataFrame

from tillbook.domain import BALANCE_OPS, MOVEMENT_OPS, PRICED_OPS
from tillbook.functions.commands import is_op, is_successful_op, is_rate_update
from tillbook.functions.currency import (
    RATE_COLUMNS,
    convert_currency,
    lookup_rate,
    rate_unset_error,
)
from tillbook.functions.numbers import is_finite
from tillbook.functions.sql import columns, when
from tillbook.operators.balances import with_carried_balance
from tillbook.operators.ordering import BEFORE, Measure, Ordering, order_by_sequence
from tillbook.operators.validation import TYPED_FIELDS, check_commands

COMMAND_KEY = ["session_id", "seq"]
LEDGER_COLUMNS = [
    *COMMAND_KEY,
    "op",
    "status",
    "reason",
    "amount_php",
    "balance_before",
    "balance_after",
]

_MOVEMENT = f"""CASE
    WHEN {is_successful_op("deposit")} THEN amount_php
    WHEN {is_successful_op("withdraw")} THEN -amount_php
    ELSE 0D
END"""

# The refusals that depend on the balance. A bad balance outranks bad days but no other fault.
_FINAL_REASON = f"""CASE
    WHEN {is_successful_op("withdraw")} AND (amount_php > balance_before OR isnan(balance_before))
        THEN 'INSUFFICIENT_FUNDS'
    WHEN op = 'show_interest' AND NOT {is_finite("balance_before")} AND (reason IS NULL OR reason = 'BAD_DAYS')
        THEN 'BAD_BALANCE'
    ELSE reason
END"""

_STATUS = """CASE
    WHEN reason IS NOT NULL THEN 'rejected'
    WHEN op IN ('exchange', 'show_interest') THEN 'read'
    WHEN op = 'record_rate' AND is_php THEN 'noop'
    ELSE 'applied'
END"""

_BALANCE_AFTER = f"IF({is_successful_op('register')}, 0D, balance_before + {_MOVEMENT})"


def filter_balance_commands(commands: DataFrame) -> DataFrame:
    """The commands that can bear on a balance; leaving out the others changes no outcome of these."""
    return commands.filter(is_op(*BALANCE_OPS))


def session_order(commands: DataFrame) -> Ordering:
    """The order in which commands run: by ``seq`` within each session."""
    return order_by_sequence(commands, "session_id", "seq")


def parse_commands(
    commands: DataFrame, *keep: str, hexadecimal: bool = False
) -> DataFrame:
    """Raw commands checked, with the columns named in ``keep``. If none repeats, they are ready for ``price``."""
    return check_commands(commands, hexadecimal).selectExpr(
        *COMMAND_KEY, "op", "reason", *TYPED_FIELDS, *keep
    )


def deduplicate_and_parse_commands(
    commands: DataFrame, order: Ordering, *keep: str, hexadecimal: bool = False
) -> DataFrame:
    """Each raw command once, checked and laid out in blocks, with the raw columns named in ``keep``."""
    return order.gather(parse_commands(commands, *keep, hexadecimal=hexadecimal))


def with_effective_rates(
    gathered: DataFrame, order: Ordering, **measures: Measure
) -> DataFrame:
    """Add the ``RATE_COLUMNS``, holding what the session last recorded before each command."""
    writes = {
        name: BEFORE.nearest(when(is_rate_update(code), "amount"))
        for code, name in RATE_COLUMNS.items()
    }
    return order.running(gathered, **writes, **measures)


def price_commands(
    gathered: DataFrame, order: Ordering, **measures: Measure
) -> DataFrame:
    """Work out all that does not depend on the balance; further ``measures`` share the same pass.

    ``reason`` gains the refusals for unset rates. New are the ``RATE_COLUMNS``, ``src_rate``,
    ``dst_rate``, ``amount_php`` (deposits and withdrawals), ``converted`` (exchanges), ``generation``
    (registrations so far, this command included) and what ``settle`` needs. Where ``gathered`` has
    a ``saved`` state column, the session starts from that state.
    """
    rated = with_effective_rates(
        gathered, order, period=BEFORE.count(is_successful_op("register")), **measures
    )
    opening = "0D"
    if "saved" in gathered.columns:
        or_saved = {
            name: f"coalesce({name}, saved.{name})" for name in RATE_COLUMNS.values()
        }
        rated = rated.withColumns(columns(**or_saved))
        opening = "IF(period = 0, coalesce(saved.balance_php, 0D), 0D)"
    unset = when(
        is_op(*PRICED_OPS),
        f"coalesce({rate_unset_error('code', 'src_rate')}, {rate_unset_error('code2', 'dst_rate')})",
    )
    return rated.withColumns(
        columns(src_rate=lookup_rate("code"), dst_rate=lookup_rate("code2"))
    ).withColumns(
        columns(
            reason=f"coalesce(reason, {unset})",
            amount_php=when(is_op(*MOVEMENT_OPS), "amount * src_rate"),
            converted=convert_currency("amount", "src_rate", "dst_rate"),
            generation=f"period + int({is_successful_op('register')})",
            opening=opening,
        )
    )


def settle_commands(
    priced: DataFrame, order: Ordering, *keep: str, growth: str | None = None
) -> DataFrame:
    """Run priced commands against the balance; returns the ``LEDGER_COLUMNS`` and those in ``keep``.

    With ``growth``, each command first multiplies the balance by that factor, and a further column
    ``credited_php`` tells what this added.
    """
    # Columns are not pruned through the fold, so only those that are needed enter it.
    passing = [
        *order.block,
        "seq",
        "op",
        "reason",
        "amount_php",
        "code = 'PHP' AS is_php",
    ]
    passing += [name for name in keep if name not in order.block]
    steps = [
        "period",
        "opening",
        f"{_MOVEMENT} AS movement",
        f"{growth or '1D'} AS growth",
    ]
    before = "carried"
    results = [*LEDGER_COLUMNS, *keep]
    if growth:
        passing.append(f"{growth} AS factor")
        before = "carried * factor"
        results.append(
            f"IF({is_finite('carried')}, balance_before - carried, 0) AS credited_php"
        )
    return (
        with_carried_balance(order.cut(priced).selectExpr(*passing, *steps), order)
        .withColumns(columns(balance_before=before))
        .withColumns(columns(reason=_FINAL_REASON))
        .withColumns(columns(status=_STATUS, balance_after=_BALANCE_AFTER))
        .selectExpr(*results)
    )


def replay(
    commands: DataFrame,
    *keep: str,
    order: Ordering | None = None,
    hexadecimal: bool = False,
    **measures: Measure,
) -> DataFrame:
    """The ledger of raw ``commands``, with every session starting fresh.

    Besides the ``LEDGER_COLUMNS`` it has the ``measures`` and the columns in ``keep``, which may be
    raw columns, typed fields or columns added by ``price``. ``hexadecimal`` numbers are refused unless asked for.

    Small sessions take one shuffle, and the text of large ones is parsed once.
    """
    raw = [name for name in keep if name in commands.columns]

    def run(part: DataFrame, order: Ordering) -> DataFrame:
        gathered = order.gather(parse_commands(part, *raw, hexadecimal=hexadecimal))
        return settle_commands(
            price_commands(gathered, order, **measures), order, *keep, *measures
        )

    return (order or session_order(commands)).apart(commands, run)
