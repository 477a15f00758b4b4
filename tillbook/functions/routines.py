"""Expose the bank's business rules as SQL UDFs.

The UDFs are built from the same expressions that the jobs use. Spark inlines them into the
calling query, so they are optimised and compiled with it and need no Python worker.

    register_functions(spark)
    spark.sql("SELECT day, money_text(balance) FROM interest_schedule(1000, 0.05, 30)")
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillbook.functions import checks, currency
from tillbook.functions.interest import compound_balance, one_day_interest
from tillbook.functions.money import format_money
from tillbook.functions.numbers import (
    is_non_negative,
    is_positive,
    is_proportion,
    parse_integer,
    parse_number,
)
from tillbook.functions.sql import literal, when
from tillbook.functions.width import display_width

CHUNK_DAYS = 4096


@dataclass(frozen=True)
class SqlFunction:
    """A SQL UDF definition. ``body`` is an expression for a scalar function, or a query for a table-valued one."""

    name: str
    parameters: str
    returns: str
    purpose: str
    body: str


def register_functions(
    spark: SparkSession,
    schema: str | None = None,
    digits: int = 2,
    placeholder: str = "NA",
) -> None:
    """Register the SQL UDFs as session-scoped functions, or as persistent catalog functions in ``schema`` if given."""
    object_type, prefix = (
        ("FUNCTION", f"{schema}.") if schema else ("TEMPORARY FUNCTION", "")
    )
    for function in build_sql_functions(digits, placeholder):
        spark.sql(
            f"CREATE OR REPLACE {object_type} {prefix}{function.name}({function.parameters}) RETURNS {function.returns} "
            f"COMMENT {literal(function.purpose)} RETURN {function.body}"
        )


def build_sql_functions(digits: int = 2, placeholder: str = "NA") -> list[SqlFunction]:
    """Build all SQL UDF definitions. ``digits`` and ``placeholder`` configure the ``money_text`` format."""
    return [
        *_build_validation_functions(),
        *_build_parsing_functions(),
        *_build_calculation_functions(),
        *_texts(digits, placeholder),
        *_build_table_functions(),
    ]


def _build_validation_functions() -> list[SqlFunction]:
    return [
        SqlFunction(
            "account_failure",
            "balance double, annual_rate double, days int",
            "string",
            "Why no interest can be projected for an account, or null if it can.",
            checks.account_failure("balance", "annual_rate", "days"),
        ),
        SqlFunction(
            "amount_failure",
            "amount double",
            "string",
            "BAD_AMOUNT unless the amount is finite and positive.",
            checks.amount_failure("amount"),
        ),
        SqlFunction(
            "currency_failure",
            "text string",
            "string",
            "Why a text is no currency code, or null if it is one.",
            currency.currency_code_error("text", currency.canonical_code("text")),
        ),
    ]


def _build_parsing_functions() -> list[SqlFunction]:
    parsers = [
        (
            "currency_code",
            "string",
            "The supported code that a text spells",
            currency.canonical_code,
        ),
        (
            "selected_currency",
            "string",
            "The code that a typed menu choice picks",
            currency.selected_code,
        ),
        ("typed_number", "double", "The number that was typed", parse_number),
        (
            "typed_integer",
            "int",
            "The integer that was typed in plain form",
            parse_integer,
        ),
    ]
    return [
        SqlFunction(
            name, "text string", return_type, f"{description}, or null.", parse("text")
        )
        for name, return_type, description, parse in parsers
    ]


def _build_calculation_functions() -> list[SqlFunction]:
    is_convertible = " AND ".join(map(is_positive, ["amount", "src_rate", "dst_rate"]))
    can_accrue_interest = (
        f"{is_non_negative('balance')} AND {is_proportion('annual_rate')}"
    )
    return [
        SqlFunction(
            "convert_amount",
            "amount double, src_rate double, dst_rate double",
            "double",
            "An amount in another currency, by the PHP rates of both; null unless all three are finite and positive.",
            when(
                is_convertible,
                currency.convert_currency("amount", "src_rate", "dst_rate"),
            ),
        ),
        SqlFunction(
            "daily_interest",
            "balance double, annual_rate double",
            "double",
            "What a balance earns in one day; null for a bad balance or annual rate.",
            when(can_accrue_interest, one_day_interest("balance", "annual_rate")),
        ),
    ]


def _texts(digits: int, placeholder: str) -> list[SqlFunction]:
    return [
        SqlFunction(
            "money_text",
            "value double",
            "string",
            "A figure as printed.",
            format_money("value", digits, placeholder),
        ),
        SqlFunction(
            "display_width",
            "text string",
            "int",
            "The screen columns that a text takes.",
            display_width("text"),
        ),
    ]


def _build_table_functions() -> list[SqlFunction]:
    """Build the table-valued functions.

    Each is a single generator, so Spark evaluates a lateral join to it in place, without a physical join or shuffle.
    """
    failure_reason = checks.account_failure("principal", "annual_rate", "days")
    is_valid = f"{failure_reason} IS NULL AND first_day >= 1 AND first_day <= days"
    balance, previous_balance = (
        compound_balance("principal", "annual_rate", day) for day in ("day", "day - 1")
    )
    chunk_starts = when("days >= 1", f"sequence(1, days, {CHUNK_DAYS})")
    return [
        SqlFunction(
            "interest_schedule",
            "principal double, annual_rate double, days int, first_day int DEFAULT 1",
            "TABLE (day int, interest double, balance double)",
            "The daily compounding of a principal up to the last of its days; no rows for an account that fails.",
            f"""SELECT day, {balance} - {previous_balance}, {balance}
            FROM explode({when(is_valid, "sequence(first_day, days)")}) AS calendar(day)""",
        ),
        SqlFunction(
            "day_stretches",
            "days int",
            "TABLE (first_day int, last_day int)",
            "A term cut into stretches, which can be dealt out among tasks before their schedules are unrolled.",
            f"SELECT day, day + least(days - day, {CHUNK_DAYS - 1}) FROM explode({chunk_starts}) AS calendar(day)",
        ),
    ]
