"""Fraud detection jobs: deposit velocity, rate manipulation and linked sessions."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.domain import MOVEMENT_OPS
from tillbook.functions.aggregates import sum_if
from tillbook.functions.commands import EVENT_TIME, is_op, is_successful_op
from tillbook.functions.currency import lookup_rate
from tillbook.functions.numbers import is_finite, exceeds_tolerance
from tillbook.functions.sql import to_aliased_columns, when
from tillbook.functions.text import clean_name
from tillbook.functions.utc import MICROS_PER_DAY, interval_index
from tillbook.operators.bank_rates import good_quotes, with_bank_rates
from tillbook.operators.components import connected_components
from tillbook.operators.ledger import (
    COMMAND_KEY,
    filter_balance_commands,
    deduplicate_and_parse_commands,
    price_commands,
    replay,
    session_order,
)
from tillbook.operators.ordering import AFTER, BEFORE, THROUGH, order_by_range
from tillbook.operators.spreading import with_group_totals
from tillbook.sources.tables import COMMANDS, RATE_QUOTES, Source
from tillbook.sources.workspace import checkpoint

VELOCITY_WINDOW = MICROS_PER_DAY
MARKET_TOLERANCE = 0.05

_APPLIED_IN_FOREIGN_CURRENCY = "status = 'applied' AND code != 'PHP'"


def deposit_velocity(spark: SparkSession, source: Source) -> DataFrame:
    """For each deposit, compute the count, total and maximum of its session's deposits over the trailing 24 hours.

    A sliding window would re-aggregate the whole frame for every row. Instead, the frame is split into
    two running aggregates: the deposit's day so far and the remainder of the previous day. Each deposit
    is therefore emitted three times at its time of day: as 'before' in the next day, as 'current' in its
    own day, and as the 'query' row that reads the aggregates. These labels also define the sort order.
    """
    commands_df = COMMANDS.read(spark, source).filter(is_op("deposit", "record_rate"))
    order = session_order(commands_df)
    events_df = (
        price_commands(
            deduplicate_and_parse_commands(commands_df, order, "entered_at"), order
        )
        .filter(
            f"{is_successful_op('deposit')} AND entered_at IS NOT NULL AND {is_finite('amount_php')}"
        )
        .selectExpr(
            "*",
            f"{interval_index('unix_micros(entered_at)', VELOCITY_WINDOW)} AS own_day",
        )
        .selectExpr(
            *COMMAND_KEY,
            "amount_php",
            f"pmod(unix_micros(entered_at), {VELOCITY_WINDOW}) AS time_of_day",
            "stack(3, own_day + 1, 'before', own_day, 'current', own_day, 'query') AS (day, part)",
        )
    )
    events_df, time_order = order_by_range(
        events_df,
        ["session_id", "day"],
        ["time_of_day", "part", "seq"],
        3 * order.n_rows,
    )
    measures = {}
    for part, frame in (("before", AFTER), ("current", BEFORE)):
        amount_expr = when(f"part = '{part}'", "amount_php")
        measures |= {
            f"n_{part}": frame.count(f"part = '{part}'"),
            f"total_{part}": frame.sum(amount_expr),
            f"largest_{part}": frame.max(amount_expr),
        }
    return (
        time_order.running(events_df, **measures)
        .filter("part = 'query'")
        .selectExpr(
            *COMMAND_KEY,
            "n_before + n_current AS n_deposits",
            "total_before + total_current AS total_php",
            "greatest(largest_before, largest_current) AS largest_php",
        )
    )


def rate_edit_gains(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign currency withdrawals made at a lower recorded rate than the last deposit, and compute the gain.

    Each withdrawal is matched to the latest prior deposit in its currency under the same registration.
    The gain is the rate decrease multiplied by the smaller of the two amounts.
    """
    commands_df = filter_balance_commands(COMMANDS.read(spark, source))
    order = session_order(commands_df)
    keep_cols = ["generation", "code", "amount", "src_rate"]
    movements_df = replay(commands_df, *keep_cols, order=order).filter(
        f"{_APPLIED_IN_FOREIGN_CURRENCY} AND {is_op(*MOVEMENT_OPS)}"
    )
    matched_df = order.within("generation", "code").running(
        order.hold(movements_df.selectExpr(*COMMAND_KEY, "op", *keep_cols)),
        deposit=BEFORE.nearest(when("op = 'deposit'", "struct(seq, amount, src_rate)")),
    )
    return matched_df.filter(
        "op = 'withdraw' AND src_rate < deposit.src_rate"
    ).selectExpr(
        *COMMAND_KEY,
        "code",
        "deposit.seq AS deposit_seq",
        "deposit.src_rate AS deposit_rate",
        "src_rate AS withdrawal_rate",
        "least(amount, deposit.amount) AS units",
        "least(amount, deposit.amount) * (deposit.src_rate - src_rate) AS gain_php",
    )


def off_market_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Flag session rates that deviate from the bank rate by more than 5%, with the volume transacted at each.

    Each rate is compared with the bank rate as of the time it was entered. Its uses are the deposits and
    withdrawals applied until it is replaced.
    """
    commands_df = filter_balance_commands(COMMANDS.read(spark, source)).selectExpr(
        "*", f"{EVENT_TIME} AS acted_at"
    )
    order = session_order(commands_df)
    keep_cols = ["code", "amount", "acted_at"]
    applied_df = replay(commands_df, *keep_cols, order=order).filter(
        _APPLIED_IN_FOREIGN_CURRENCY
    )
    is_record_rate = "op = 'record_rate'"
    applied_df = order.hold(
        applied_df.selectExpr(*COMMAND_KEY, "op", "amount_php", *keep_cols)
    )
    with_rate_seq_df = order.within("code").running(
        applied_df, rate_seq=THROUGH.max(when(is_record_rate, "seq"))
    )
    rate_usage_df = with_rate_seq_df.groupBy(
        "session_id", *to_aliased_columns(seq="rate_seq"), "code"
    ).agg(
        *to_aliased_columns(
            rate=f"max({when(is_record_rate, 'amount')})",
            acted_at=f"max({when(is_record_rate, 'acted_at')})",
            n_uses=f"count_if(NOT {is_record_rate})",
            moved_php=sum_if(is_finite("amount_php"), "amount_php"),
        )
    )
    return (
        with_bank_rates(
            rate_usage_df,
            "acted_at",
            COMMAND_KEY,
            good_quotes(RATE_QUOTES.read(spark, source)),
        )
        .selectExpr("*", f"{lookup_rate('code')} AS bank_rate")
        .selectExpr(
            *COMMAND_KEY,
            "code",
            "rate",
            "bank_rate",
            "rate / bank_rate AS ratio",
            "n_uses",
            "moved_php",
        )
        .filter(exceeds_tolerance("ratio", MARKET_TOLERANCE))
    )


def linked_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Group sessions that are linked, directly or transitively, by any name they have registered.

    Each session is linked only to the minimum session ID with the same name, so a common name adds
    one edge per session rather than one per pair.
    """
    registrations_df = COMMANDS.read(spark, source).filter(is_op("register"))
    names_df = (
        registrations_df.select(
            "session_id", *to_aliased_columns(name=clean_name("name_raw"))
        )
        .dropna()
        .distinct()
    )
    edges_df = checkpoint(
        with_group_totals(names_df, ["name"], "session_id", root=("min", "session_id"))
    )
    components_df = connected_components(
        edges_df.filter("root < session_id").selectExpr("session_id AS node", "root")
    )
    # Count each name only at its minimum session ID, so group totals need no distinct count.
    members_df = (
        edges_df.groupBy("session_id")
        .agg(*to_aliased_columns(n_own_names="count_if(root = session_id)"))
        .join(components_df.toDF("session_id", "root"), "session_id", "left")
        .selectExpr(
            "session_id", "n_own_names", "coalesce(root, session_id) AS group_id"
        )
    )
    size_aggs = {"n_sessions": ("sum", "1"), "n_names": ("sum", "n_own_names")}
    return with_group_totals(
        members_df, ["group_id"], "session_id", **size_aggs
    ).select("session_id", "group_id", *size_aggs)
