"""Field-level validation, record-level validation and delivery audits for raw commands."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.domain import AMOUNT_OPS
from tillbook.functions import checks
from tillbook.functions.commands import is_op
from tillbook.functions.currency import selected_code, selection_error
from tillbook.functions.numbers import parse_integer, parse_number, parse_error
from tillbook.functions.sql import to_aliased_columns
from tillbook.functions.text import clean_name
from tillbook.operators.lateness import OVERTAKEN_AT
from tillbook.operators.ledger import COMMAND_KEY, session_order
from tillbook.operators.ordering import AFTER
from tillbook.operators.validation import TYPED_FIELDS, check_commands
from tillbook.plans.publishing import (
    INVALID_COMMAND_COLUMNS,
    VALID_COMMAND_COLUMNS,
    publish_with_quarantine,
)
from tillbook.sources.tables import COMMANDS, Source


def resolve_currency_selection(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each raw currency selection (menu number or code) to a currency code or a rejection reason.

    Returns one row per currency field required by the command's op, so two for an exchange. Each field is
    validated independently.
    """
    fields = (
        _read_raw_fields(spark, source, AMOUNT_OPS, "currency_raw", "currency2_raw")
        .unpivot(
            [*COMMAND_KEY, "op"],
            ["currency_raw", "currency2_raw"],
            "field_name",
            "text",
        )
        .filter("field_name = 'currency_raw' OR op = 'exchange'")
    )
    resolved = fields.selectExpr("*", f"{selected_code('text')} AS code")
    return resolved.selectExpr(
        *COMMAND_KEY,
        "field_name",
        "code",
        f"{selection_error('text', 'code')} AS reason",
    )


def parse_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each raw amount or rate as a number and check that it is finite and positive.

    Returns one row per command with an amount field. Out-of-range values are retained alongside their
    rejection reason.
    """
    raw_amounts = _read_raw_fields(spark, source, AMOUNT_OPS, "amount_raw")
    reason_expr = f"""coalesce(
        {parse_error("amount_raw", "amount", "NOT_A_NUMBER")},
        {checks.command_amount_error("op", "amount")})"""
    parsed = raw_amounts.selectExpr("*", f"{parse_number('amount_raw')} AS amount")
    return parsed.selectExpr(*COMMAND_KEY, "amount", f"{reason_expr} AS reason")


def parse_days(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each raw day count as a plain integer and check that it is at least 1.

    Returns one row per interest request. Values below 1 are retained alongside their rejection reason.
    """
    raw_days = _read_raw_fields(spark, source, ["show_interest"], "days_raw")
    reason_expr = f"coalesce({parse_error('days_raw', 'n_days', 'NOT_AN_INTEGER')}, {checks.days_error('n_days')})"
    parsed = raw_days.selectExpr("*", f"{parse_integer('days_raw')} AS n_days")
    return parsed.selectExpr(*COMMAND_KEY, "n_days", f"{reason_expr} AS reason")


def validate_names(spark: SparkSession, source: Source) -> DataFrame:
    """Trim each registration's holder name and flag blank names as invalid."""
    raw_names = _read_raw_fields(spark, source, ["register"], "name_raw")
    cleaned = raw_names.selectExpr(
        *COMMAND_KEY, f"{clean_name('name_raw')} AS holder_name"
    )
    return cleaned.selectExpr("*", f"{checks.name_error('holder_name')} AS reason")


def validate_commands(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    hexadecimal: bool = False,
) -> DataFrame:
    """Return each command with its parsed values or its first validation error.

    Publishes valid commands to 'commands' and invalid ones, with their raw text, to 'quarantine'.
    """
    validated = check_commands(COMMANDS.read(spark, source), hexadecimal)
    published = publish_with_quarantine(
        validated,
        out_dir,
        "commands",
        VALID_COMMAND_COLUMNS,
        INVALID_COMMAND_COLUMNS,
        drop_repeats=True,
    )
    return published.selectExpr(*COMMAND_KEY, "op", "reason", *TYPED_FIELDS)


def delivery_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate, missing, late and undated commands per session to identify unreliable terminals.

    Missing commands are the unused sequence numbers between a session's first and last ``seq``. A command is
    late if one with a higher ``seq`` was received strictly before it.
    """
    commands = COMMANDS.read(spark, source)
    deliveries = commands.groupBy(
        *COMMAND_KEY,
        "received_at",
        *to_aliased_columns(is_undated="entered_at IS NULL"),
    ).count()
    windowed = session_order(commands).running(
        deliveries, next_seq=AFTER.min("seq"), overtaken_at=OVERTAKEN_AT
    )
    return windowed.groupBy("session_id").agg(
        *to_aliased_columns(
            n_commands="count(*)",
            n_repeats="sum(count - 1)",
            first_seq="min(seq)",
            last_seq="max(seq)",
            n_gaps="count_if(next_seq - 1 > seq)",
            n_missing="max(seq) - min(seq) - (count(*) - 1)",
            n_late="count_if(overtaken_at < received_at)",
            n_undated="count_if(is_undated)",
        )
    )


def _read_raw_fields(
    spark: SparkSession, source: Source, ops: Sequence[str], *fields: str
) -> DataFrame:
    """Read the raw ``fields`` of commands whose op is in ``ops``, dropping duplicates."""
    return (
        COMMANDS.read(spark, source)
        .filter(is_op(*ops))
        .selectExpr(*COMMAND_KEY, "op", *fields)
        .distinct()
    )
