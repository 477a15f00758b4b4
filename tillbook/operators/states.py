"""Session state: validate saved states, resume from them, and derive new ones from a ledger.

A saved state stores its rates as an array of (code, rate) structs. For processing, it is flattened
to ``STATE_COLUMNS``, with one column per foreign currency rate.
"""

from pyspark.sql import DataFrame

from tillbook.domain import CODES
from tillbook.functions.aggregates import last_set
from tillbook.functions.commands import holder_display_name, is_rate_update
from tillbook.functions.currency import RATE_COLUMNS
from tillbook.functions.interest import DEFAULT_ANNUAL_RATE
from tillbook.functions.numbers import is_positive, is_proportion
from tillbook.functions.sql import (
    columns,
    literal,
    literal_list,
    to_aliased_columns,
    when,
)
from tillbook.operators.ledger import (
    COMMAND_KEY,
    price_commands,
    parse_commands,
    settle_commands,
)
from tillbook.operators.ordering import THROUGH, Ordering
from tillbook.operators.validation import RAW_FIELDS

STATE_COLUMNS = [
    "session_id",
    "holder_name",
    "balance_php",
    *RATE_COLUMNS.values(),
    "annual_rate",
    "last_seq",
]
SAVED_COLUMNS = [
    "session_id",
    "holder_name",
    "balance_php",
    "rates",
    "annual_rate",
    "last_seq",
]


def saved_rate(code: str) -> str:
    """Build an expression for the rate of the first saved ``rates`` entry that exactly matches ``code``."""
    return f"get(rates.rate, int(array_position(rates.code, {code})) - 1)"


# Conditions that every saved state must satisfy.
INVARIANTS = {
    "BALANCE": "balance_php >= 0 AND NOT isnan(balance_php)",
    "BASE_RATE": f"{saved_rate(literal('PHP'))} = 1",
    "CODES": f"rates.code = array({literal_list(CODES)})",
    "ANNUAL_RATE": is_proportion("annual_rate"),
}


def with_violations(saved_df: DataFrame) -> DataFrame:
    """Add ``violations``: the names of the invariants that a saved state violates."""
    violation_exprs = ", ".join(
        when(f"({condition}) IS NOT TRUE", literal(name))
        for name, condition in INVARIANTS.items()
    )
    return saved_df.selectExpr(
        "*", f"array_compact(array({violation_exprs})) AS violations"
    )


def list_violations(saved_df: DataFrame) -> DataFrame:
    """Return one row per saved state and violated ``invariant``."""
    return with_violations(saved_df).selectExpr(
        "session_id", "explode(violations) AS invariant"
    )


def with_flat_rates(saved_df: DataFrame) -> DataFrame:
    """Add the ``RATE_COLUMNS`` to saved states; rates that are not finite and positive become null."""
    flat_df = saved_df.withColumns(
        columns(
            **{name: saved_rate(literal(code)) for code, name in RATE_COLUMNS.items()}
        )
    )
    return flat_df.withColumns(
        columns(
            **{name: when(is_positive(name), name) for name in RATE_COLUMNS.values()}
        )
    )


def audit_states(saved_df: DataFrame) -> DataFrame:
    """Flatten saved states, adding ``violations`` and an ``is_sound`` flag for those that are safe to resume from."""
    validated_df = with_violations(with_flat_rates(saved_df))
    return validated_df.selectExpr(
        "*", "size(violations) = 0 AND last_seq IS NOT NULL AS is_sound"
    )


def resume_from_states(
    commands_df: DataFrame,
    order: Ordering,
    audited_df: DataFrame,
    *keep_cols: str,
    hexadecimal: bool = False,
) -> DataFrame:
    """Run ``replay_with_states`` on the raw commands still pending after the states in ``audited_df``.

    ``audited_df`` is the output of ``audit_states``. Commands that were already processed, or whose
    saved state is invalid, are filtered out before parsing.
    """
    states_df = audited_df.selectExpr(*STATE_COLUMNS, "is_sound")

    def replay_pending(subset_df: DataFrame, order: Ordering) -> DataFrame:
        joined_df = with_saved_state(order.gather(subset_df), order, states_df)
        pending_df = joined_df.filter(
            "saved IS NULL OR saved.is_sound AND seq > saved.last_seq"
        )
        parsed_df = parse_commands(
            pending_df, *order.levels, "saved", hexadecimal=hexadecimal
        )
        return replay_with_states(order.staged(parsed_df), order, *keep_cols)

    return order.apart(
        commands_df.select(*COMMAND_KEY, "op", *RAW_FIELDS), replay_pending
    )


def unsound_states(audited_df: DataFrame) -> DataFrame:
    """Return the states that ``audit_states`` flagged as invalid, in their saved schema plus ``violations``."""
    return audited_df.filter("NOT is_sound").selectExpr(*SAVED_COLUMNS, "violations")


def quarantine(
    audited_df: DataFrame, commands_df: DataFrame, order: Ordering
) -> dict[str, DataFrame]:
    """Build the quarantine tables of invalid states and their commands from materialized ``audit_states`` output."""
    invalid_df = unsound_states(audited_df)
    return {
        "quarantined_states": invalid_df,
        "quarantined_commands": order.only_keys(
            commands_df, invalid_df.select("session_id")
        ).distinct(),
    }


def with_rate_list(states_df: DataFrame) -> DataFrame:
    """Add the ``rates`` array to flattened states so that they can be saved."""
    rate_structs = ", ".join(
        f"struct({literal(code)} AS code, {RATE_COLUMNS.get(code, '1D')} AS rate)"
        for code in CODES
    )
    return states_df.selectExpr("*", f"array({rate_structs}) AS rates")


def with_saved_state(
    commands_df: DataFrame, order: Ordering, states_df: DataFrame | None
) -> DataFrame:
    """Left-join each command to its session's flattened state as ``saved``, which is null for new sessions."""
    if states_df is None:
        return commands_df
    return order.join_keys(
        commands_df, states_df.selectExpr("session_id", "struct(*) AS saved")
    )


def replay_with_states(
    commands_df: DataFrame, order: Ordering, *keep_cols: str
) -> DataFrame:
    """Replay commands into a ledger, with the holder and rates after each command in the ``state`` struct.

    ``commands_df`` must be parsed, deduplicated and co-located by block; see ``Ordering.gather``.
    """
    state_exprs = {"holder_name": "holder"}
    state_exprs |= {
        name: f"IF({is_rate_update(code)}, amount, {name})"
        for code, name in RATE_COLUMNS.items()
    }
    state_exprs |= {"annual_rate": DEFAULT_ANNUAL_RATE}
    if "saved" in commands_df.columns:
        state_exprs["holder_name"] = "coalesce(holder, saved.holder_name)"
        state_exprs["annual_rate"] = (
            f"coalesce(saved.annual_rate, {DEFAULT_ANNUAL_RATE})"
        )
    state_fields = ", ".join(f"{expr} AS {name}" for name, expr in state_exprs.items())
    priced_df = price_commands(
        commands_df, order, holder=THROUGH.nearest("holder_name")
    )
    return settle_commands(
        priced_df.selectExpr("*", f"struct({state_fields}) AS state"),
        order,
        "state",
        *keep_cols,
    )


def closing_states(ledger: DataFrame, *group_cols: str, **aggs: str) -> DataFrame:
    """Return each session's final flattened state from a ``replay_with_states`` ledger, plus any ``aggs``.

    ``group_cols`` split a session into consecutive segments, each of which gets its own state.
    """
    agg_cols = to_aliased_columns(
        state="max_by(state, seq)",
        balance_php="max_by(balance_after, seq)",
        last_seq="max(seq)",
        **aggs,
    )
    flat_df = (
        ledger.groupBy("session_id", *group_cols)
        .agg(*agg_cols)
        .selectExpr("*", "state.*")
    )
    return flat_df.selectExpr(*STATE_COLUMNS, *group_cols, *aggs)


def final_accounts(ledger: DataFrame) -> DataFrame:
    """Return each session's latest holder (null if none), balance and counts; ``ledger`` must have ``holder_name``."""
    return ledger.groupBy("session_id").agg(
        *to_aliased_columns(
            holder_name=last_set("holder_name", "seq"),
            balance_php="max_by(balance_after, seq)",
            last_seq="max(seq)",
            n_applied="count_if(status = 'applied')",
            n_rejected="count_if(status = 'rejected')",
        )
    )


def with_holder_label(accounts_df: DataFrame) -> DataFrame:
    """Fill ``holder_name`` with a placeholder for unregistered accounts."""
    return accounts_df.withColumns(
        columns(holder_name=holder_display_name("holder_name"))
    )
