"""Render ledger rows as console output lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions import screens
from tillbook.functions.interest import DEFAULT_ANNUAL_RATE
from tillbook.functions.money import format_money
from tillbook.functions.sql import columns, literal, to_aliased_columns, when
from tillbook.functions.text import escape_line_breaks
from tillbook.operators.lateness import ON_TIME
from tillbook.operators.ledger import COMMAND_KEY
from tillbook.operators.schedules import with_daily_interest
from tillbook.operators.spreading import explode_range

# Ledger columns required to render confirmations.
PRINTED_COLUMNS = ("code", "amount", "holder_name", "n_days", "converted")

# Number of lines a successful command prints: its confirmation, plus any interest table and its header.
N_STATEMENT_LINES = "coalesce(n_days + 2L, 1)"


def statements(
    ledger_df: DataFrame, *keep_cols: str, in_order: bool = False
) -> DataFrame:
    """Render the confirmations and interest tables of successful commands, retaining ``keep_cols``.

    If ``in_order`` is set, the lines are sorted for printing.
    """
    messages_df = _with_figure_text(ledger_df.filter("reason IS NULL")).selectExpr(
        *COMMAND_KEY,
        *keep_cols,
        f"array({screens.confirmation_message('figure_text')}) AS lines",
        "balance_before",
        "n_days",
    )
    return _render_passages(messages_df, [*COMMAND_KEY, *keep_cols], in_order)


def replies(ledger_df: DataFrame) -> DataFrame:
    """Render each command's response lines with its ``reason``; a late command gets one line with null text.

    ``ledger_df`` must have the raw currency fields and ``state``, which supplies the annual rate for interest tables.
    It is read twice: only interest tables can be long enough to need repartitioning, so other replies skip that shuffle.
    """
    reply_expr = f"IF(reason IS NULL, {screens.confirmation_message('figure_text')}, {when(ON_TIME, screens.error_message())})"
    has_table = "reason IS NULL AND n_days IS NOT NULL"
    single_lines_df = _with_figure_text(ledger_df.filter(f"NOT ({has_table})")).select(
        *COMMAND_KEY,
        *to_aliased_columns(line_no="1L"),
        "reason",
        *to_aliased_columns(line_text=reply_expr),
    )
    messages_df = _with_figure_text(ledger_df.filter(has_table)).select(
        *COMMAND_KEY,
        "reason",
        "balance_before",
        "n_days",
        *to_aliased_columns(
            lines=f"array({screens.confirmation_message('figure_text')})",
            annual_rate="state.annual_rate",
        ),
    )
    table_lines_df = _render_passages(
        messages_df, [*COMMAND_KEY, "reason"], in_order=False, annual_rate="annual_rate"
    )
    return single_lines_df.unionByName(table_lines_df)


def transcripts(ledger_df: DataFrame, endings_df: DataFrame) -> DataFrame:
    """Render the full output of each script, sorted by ``script_id``, ``step`` and ``line_no``.

    ``ledger_df`` must have the raw fields, the ``holder`` before each command, and the command's
    position in its script as ``step``. The exit message is appended as one extra step.
    """
    text_expr = f"""concat(
        IF(step > 1, {literal(screens.BACK_TO_MENU)}, ''),
        {literal(screens.MAIN_MENU)},
        {screens.render_screen("holder", "balance_text")},
        IF(reason IS NULL, {screens.confirmation_message("figure_text")}, {screens.error_message()}))"""
    commands_df = (
        _with_figure_text(ledger_df)
        .withColumns(columns(balance_text=format_money("balance_before")))
        .withColumns(
            columns(
                lines=_split_lines(text_expr), n_days=when("reason IS NULL", "n_days")
            )
        )
        .selectExpr(
            "session_id AS script_id", "step", "lines", "balance_before", "n_days"
        )
    )
    exits_df = endings_df.select(
        "script_id",
        *to_aliased_columns(
            step="n_commands + 1", lines=_split_lines(screens.exit_message())
        ),
    )
    return _render_passages(
        commands_df.unionByName(exits_df, allowMissingColumns=True),
        ["script_id", "step"],
        in_order=True,
    )


def format_labelled_lines(df: DataFrame, labels: Sequence[str], text: str) -> DataFrame:
    """Format each row as one tab-separated line of its ``labels`` followed by its ``text``."""
    return df.selectExpr(
        rf"concat_ws('\t', {', '.join(labels)}, {escape_line_breaks(text)}) AS value"
    )


def _render_passages(
    messages_df: DataFrame,
    key: Sequence[str],
    in_order: bool,
    annual_rate: str = DEFAULT_ANNUAL_RATE,
) -> DataFrame:
    """Explode ``lines`` into ``line_no`` and ``line_text`` rows, appending an interest table if ``n_days`` is set."""
    n_lines = "size(lines) + coalesce(n_days + 1L, 0)"
    numbered_df = explode_range(
        messages_df, "line_no", "1", n_lines, sort_by=key if in_order else ()
    )
    fixed_text_expr = f"""CASE
        WHEN line_no <= size(lines) THEN element_at(lines, int(line_no))
        WHEN line_no = size(lines) + 1 THEN {literal(screens.INTEREST_HEADER)}
    END"""
    day_expr = when("line_no > size(lines) + 1", "line_no - size(lines) - 1")
    lines_df = numbered_df.withColumns(
        columns(fixed_text=fixed_text_expr, day=day_expr)
    )
    day_text_expr = screens.format_interest_line(
        "day", format_money("interest"), format_money("balance")
    )
    return with_daily_interest(lines_df, "balance_before", annual_rate).selectExpr(
        *key, "line_no", f"coalesce(fixed_text, {day_text_expr}) AS line_text"
    )


def _with_figure_text(ledger_df: DataFrame) -> DataFrame:
    return ledger_df.withColumns(
        columns(figure=screens.CONFIRMATION_VALUE)
    ).withColumns(columns(figure_text=format_money("figure")))


def _split_lines(text: str) -> str:
    return rf"split({text}, '\n')"
