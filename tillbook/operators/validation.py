"""Row-level input validation. Each check adds ``reason``: the first error, or null for a valid row."""

from pyspark.sql import DataFrame

from tillbook.domain import AMOUNT_OPS
from tillbook.functions import checks
from tillbook.functions.commands import is_op
from tillbook.functions.currency import (
    canonical_code,
    currency_code_error,
    selected_code,
    selection_error,
)
from tillbook.functions.numbers import parse_integer, parse_number, parse_error
from tillbook.functions.sql import columns, when
from tillbook.functions.text import clean_name

RAW_FIELDS = ("currency_raw", "currency2_raw", "amount_raw", "name_raw", "days_raw")
TYPED_FIELDS = ("code", "code2", "amount", "holder_name", "n_days")


def passing(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping ``reason``."""
    return validated_df.filter("reason IS NULL").drop("reason")


def filter_invalid(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.filter("reason IS NOT NULL")


def check_commands(commands_df: DataFrame, allow_hex: bool = False) -> DataFrame:
    """Parse and validate each command's raw fields, in the order the console prompts for them.

    Adds ``reason`` and the ``TYPED_FIELDS``, which are null if the command is invalid or does not
    use them. Balances and recorded rates are not checked. With ``allow_hex``, amounts, rates and
    menu numbers may also be hexadecimal, such as '0x1A'; days may not.
    """
    parsed_cols = columns(
        code=when(is_op(*AMOUNT_OPS), selected_code("currency_raw", allow_hex)),
        code2=when("op = 'exchange'", selected_code("currency2_raw", allow_hex)),
        amount=when(is_op(*AMOUNT_OPS), parse_number("amount_raw", allow_hex)),
        holder_name=when("op = 'register'", clean_name("name_raw")),
        n_days=when("op = 'show_interest'", parse_integer("days_raw")),
    )
    skips_amount = "(op = 'record_rate' AND code = 'PHP')"
    reason_expr = f"""CASE
        WHEN op = 'register' THEN {checks.name_error("holder_name")}
        WHEN op = 'show_interest' THEN coalesce(
            {parse_error("days_raw", "n_days", "NOT_AN_INTEGER")},
            {checks.days_error("n_days")})
        WHEN NOT {is_op(*AMOUNT_OPS)} THEN 'INVALID_OP'
        WHEN {skips_amount} THEN NULL
        ELSE coalesce(
            {selection_error("currency_raw", "code")},
            {parse_error("amount_raw", "amount", "NOT_A_NUMBER")},
            {when("op = 'exchange'", selection_error("currency2_raw", "code2"))},
            {checks.command_amount_error("op", "amount")})
    END"""
    output_exprs = {name: when("reason IS NULL", name) for name in TYPED_FIELDS}
    output_exprs["amount"] = when(f"reason IS NULL AND NOT {skips_amount}", "amount")
    return _with_reason(commands_df.withColumns(parsed_cols), reason_expr).withColumns(
        columns(**output_exprs)
    )


def check_conversions(conversions_df: DataFrame) -> DataFrame:
    """Validate conversions, normalize ``src`` and ``dst``, and add ``bad_field``.

    The original codes are preserved as ``src_raw`` and ``dst_raw``.
    """
    code_cols = columns(
        src_raw="src",
        dst_raw="dst",
        src=canonical_code("src"),
        dst=canonical_code("dst"),
    )
    reason_expr = f"""coalesce(
        {checks.amount_failure("amount")},
        {currency_code_error("src_raw", "src")},
        {currency_code_error("dst_raw", "dst")})"""
    bad_field_expr = """CASE
        WHEN reason = 'BAD_AMOUNT' THEN 'amount'
        WHEN src IS NULL THEN 'src'
        WHEN dst IS NULL THEN 'dst'
    END"""
    return _with_reason(conversions_df.withColumns(code_cols), reason_expr).selectExpr(
        "*", f"{bad_field_expr} AS bad_field"
    )


def check_quotes(quotes_df: DataFrame) -> DataFrame:
    """Validate quotes and normalize ``code``, preserving the original as ``code_raw``; PHP quotes are rejected."""
    reason_expr = f"""coalesce(
        {currency_code_error("code_raw", "code")},
        {when("code = 'PHP'", "'PHP_FIXED'")},
        {checks.rate_error("rate")})"""
    return _with_reason(
        quotes_df.withColumns(columns(code_raw="code", code=canonical_code("code"))),
        reason_expr,
    )


def check_accounts(accounts_df: DataFrame) -> DataFrame:
    """Validate balance, term and annual rate, and trim the name, preserving the original as ``name_raw``.

    A blank name sets ``name_reason`` but does not invalidate the account.
    """
    reason_expr = checks.account_failure("balance_php", "annual_rate", "term_days")
    cleaned_df = accounts_df.withColumns(
        columns(name_raw="holder_name", holder_name=clean_name("holder_name"))
    )
    return cleaned_df.withColumns(
        columns(reason=reason_expr, name_reason=checks.name_error("holder_name"))
    )


def check_interest_terms(accounts_df: DataFrame) -> DataFrame:
    """Validate the balance and annual rate, the only inputs needed for one day's interest."""
    reason_expr = f"coalesce({checks.balance_error('balance_php')}, {checks.annual_rate_error('annual_rate')})"
    return accounts_df.selectExpr("*", f"{reason_expr} AS reason")


def _with_reason(df: DataFrame, reason_expr: str) -> DataFrame:
    """Add ``reason`` through a single-row generator to block predicate pushdown.

    With a plain projection, all parsing expressions would be inlined into every filter on ``reason``,
    and the generated method would grow too large for the JVM to compile.
    """
    return df.selectExpr("*", f"explode_outer(array({reason_expr})) AS reason")
