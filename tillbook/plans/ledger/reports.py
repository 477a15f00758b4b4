"""Balance and cash flow reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.domain import MOVEMENT_OPS
from tillbook.functions.aggregates import sum_if
from tillbook.functions.commands import is_successful_op
from tillbook.functions.numbers import is_finite
from tillbook.functions.sql import columns, literal, to_aliased_columns, when
from tillbook.functions.utc import utc_date
from tillbook.operators.calendar import balance_spans
from tillbook.operators.ledger import COMMAND_KEY, filter_balance_commands, replay
from tillbook.operators.spreading import explode_range
from tillbook.operators.states import final_accounts
from tillbook.sources.tables import COMMANDS, Source

TOP_N = 10
QUANTILE_ACCURACY = 10_000
RECONCILIATION_TOLERANCE = 1e-6


def end_of_day_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each session's closing balance per UTC day, forward-filled through the last day in the data.

    Dates come from the terminal's clock. Undated commands affect the balance but are not assigned to a day.
    """
    daily_balances = explode_range(
        balance_spans(COMMANDS.read(spark, source)),
        "idle_days",
        "0",
        "datediff(last_date, first_date)",
    )
    return daily_balances.selectExpr(
        "session_id",
        "date_add(first_date, int(idle_days)) AS balance_date",
        "seq",
        "balance_php",
        "IF(idle_days = 0, n_commands, 0) AS n_commands",
    )


def daily_cash_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate deposits and withdrawals by day and currency, with subtotals for each and a grand total.

    ``grain`` identifies the aggregation level, since undated commands also have a null ``entry_date``.
    Overflowed amounts are excluded.
    """
    flow_aggs = {
        "n_deposits": "count_if(op = 'deposit')",
        "deposited_php": sum_if("op = 'deposit'", "amount_php"),
        "n_withdrawals": "count_if(op = 'withdraw')",
        "withdrawn_php": sum_if("op = 'withdraw'", "amount_php"),
    }
    movements = _replay_dated_movements(spark, source, "code").filter(
        is_finite("amount_php")
    )
    session_totals = movements.groupBy("session_id", "entry_date", "code").agg(
        *to_aliased_columns(**flow_aggs)
    )
    totals = session_totals.cube("entry_date", "code").agg(
        *to_aliased_columns(
            grain="elt(int(grouping_id()) + 1, 'day_code', 'day', 'code', 'all')",
            n_sessions="count(DISTINCT session_id)",
            **{name: f"sum({name})" for name in flow_aggs},
        )
    )
    return totals.selectExpr("grain", "entry_date", "code", *flow_aggs, "n_sessions")


def top_daily_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's ten largest deposits and ten largest withdrawals in PHP.

    Spark also applies the ``row_number`` limit before the shuffle, so even on a skewed day each task shuffles
    at most ten rows per group.
    """
    rank_expr = "row_number() OVER (PARTITION BY entry_date, op ORDER BY amount_php DESC, session_id, seq)"
    movements = _replay_dated_movements(spark, source, "code", "amount").filter(
        "entry_date IS NOT NULL"
    )
    ranked = movements.selectExpr(
        "entry_date",
        "op",
        f"{rank_expr} AS place",
        *COMMAND_KEY,
        "code",
        "amount",
        "amount_php",
    )
    return ranked.filter(col("place") <= TOP_N)


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of deposit and withdrawal amounts per currency."""
    ledger = replay(filter_balance_commands(COMMANDS.read(spark, source)), "code")
    quantiles_expr = (
        f"approx_percentile(amount_php, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        ledger.filter(
            f"{is_successful_op(*MOVEMENT_OPS)} AND {is_finite('amount_php')}"
        )
        .groupBy("op", "code")
        .agg(*to_aliased_columns(n_amounts="count(*)", cuts=quantiles_expr))
        .selectExpr(
            "op",
            "code",
            "n_amounts",
            "cuts[0] AS p50_php",
            "cuts[1] AS p90_php",
            "cuts[2] AS p99_php",
        )
    )


def ledger_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Check that deposits minus withdrawals match the closing balance of each period between registrations.

    Generation 0 is the period before the first registration. A period fails to reconcile only on overflow.
    """
    period_aggs = {
        "deposited_php": sum_if(is_successful_op("deposit"), "amount_php"),
        "withdrawn_php": sum_if(is_successful_op("withdraw"), "amount_php"),
        "closing_php": "max_by(balance_after, seq)",
    }
    within_tolerance = f"abs(deposited_php - withdrawn_php - closing_php) <= {literal(RECONCILIATION_TOLERANCE)} * deposited_php"
    is_balanced = " AND ".join([*map(is_finite, period_aggs), within_tolerance])
    ledger = replay(COMMANDS.read(spark, source), "generation")
    return (
        ledger.groupBy("session_id", "generation")
        .agg(*to_aliased_columns(**period_aggs))
        .selectExpr("*", f"{is_balanced} AS balanced")
    )


def holder_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum session closing balances by current account holder name.

    Names must match exactly. Overflowed balances are counted but not summed, and the main session is the one
    with the largest finite balance.
    """
    accounts = final_accounts(
        replay(filter_balance_commands(COMMANDS.read(spark, source)), "holder_name")
    )
    has_finite_balance = is_finite("balance_php")
    holder_aggs = to_aliased_columns(
        n_sessions="count(*)",
        n_overflowed=f"count_if(NOT {has_finite_balance})",
        total_php=sum_if(has_finite_balance, "balance_php"),
        main_session_id=f"min_by(session_id, {when(has_finite_balance, 'struct(-balance_php, session_id)')})",
    )
    return (
        accounts.filter("holder_name IS NOT NULL")
        .groupBy("holder_name")
        .agg(*holder_aggs)
    )


def _replay_dated_movements(
    spark: SparkSession, source: Source, *extra_columns: str
) -> DataFrame:
    commands = filter_balance_commands(COMMANDS.read(spark, source)).withColumns(
        columns(entry_date=utc_date("entered_at"))
    )
    return replay(commands, "entry_date", *extra_columns).filter(
        is_successful_op(*MOVEMENT_OPS)
    )
