"""Export session output: statements for successful commands and an error log for rejected ones.

In the text files, each line contains tab-separated labels and text. Line breaks and backslashes
in the text are escaped.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.screens import error_message
from tillbook.operators.ledger import COMMAND_KEY, replay
from tillbook.operators.printing import (
    PRINTED_COLUMNS,
    format_labelled_lines,
    statements,
)
from tillbook.operators.validation import filter_invalid
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import COMMANDS, Source
from tillbook.sources.workspace import checkpoint


def statement_lines(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    hexadecimal: bool = False,
) -> DataFrame:
    """Render each session's statement: the confirmations and interest tables of its successful commands.

    Publishes the text as 'statements', globally sorted across files by session, ``seq`` and ``line_no``.
    """
    lines = statements(
        replay(COMMANDS.read(spark, source), *PRINTED_COLUMNS, hexadecimal=hexadecimal),
        in_order=True,
    )
    with OutputFolder(spark, out_dir).new_run() as run:
        run.write_text(
            "statements",
            format_labelled_lines(lines, [*COMMAND_KEY, "line_no"], "line_text"),
        )
    return lines


def error_lines(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    hexadecimal: bool = False,
) -> DataFrame:
    """Return the exact user-facing error message for each rejected command. Publishes the text as 'errors'."""
    rejected = filter_invalid(
        replay(
            COMMANDS.read(spark, source),
            "currency_raw",
            "currency2_raw",
            hexadecimal=hexadecimal,
        )
    )
    messages = checkpoint(
        rejected.selectExpr(*COMMAND_KEY, "reason", f"{error_message()} AS message")
    )
    with OutputFolder(spark, out_dir).new_run() as run:
        run.write_text(
            "errors", format_labelled_lines(messages, COMMAND_KEY, "message")
        )
    return messages
