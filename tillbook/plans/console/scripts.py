"""Replay recorded console scripts. With ``hexadecimal``, jobs accept amounts, rates and currencies like '0x2'."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.commands import holder_display_name
from tillbook.functions.currency import RATE_COLUMNS
from tillbook.operators.console import (
    as_session_order,
    split_into_turns,
    summarize_scripts,
    script_order,
    turns_to_commands,
)
from tillbook.operators.ledger import parse_commands, replay
from tillbook.operators.ordering import BEFORE, THROUGH
from tillbook.operators.printing import (
    PRINTED_COLUMNS,
    format_labelled_lines,
    transcripts,
)
from tillbook.operators.states import closing_states, replay_with_states
from tillbook.operators.validation import RAW_FIELDS, filter_invalid
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.scripts import read_console_lines
from tillbook.sources.tables import Source
from tillbook.sources.workspace import stage


def console_commands(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    hexadecimal: bool = False,
) -> DataFrame:
    """Parse each script's input lines into commands, following the console's prompt order. Publishes 'commands'."""
    lines = read_console_lines(spark, source)
    commands = turns_to_commands(
        split_into_turns(lines, script_order(lines), hexadecimal)
    )
    with OutputFolder(spark, out_dir).new_run() as run:
        return run.write(
            "commands", commands.withColumnRenamed("session_id", "script_id")
        )


def console_script_run(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    hexadecimal: bool = False,
) -> DataFrame:
    """Replay each script from its raw lines and return its final account state and termination reason.

    ``end_reason`` is 'exit' for menu choice 0, 'declined' for any answer other than Y, or 'end_of_input'.
    A failed command does not terminate a script.

    Publishes 'ledger', 'rejects' and 'states' (the final states, including their rates).
    """
    lines = read_console_lines(spark, source)
    line_order = script_order(lines)
    turns = stage(split_into_turns(lines, line_order, hexadecimal).drop("lines"))
    commands = parse_commands(
        turns_to_commands(turns), *RAW_FIELDS, hexadecimal=hexadecimal
    )
    ledger = replay_with_states(commands, as_session_order(line_order), *RAW_FIELDS)
    with OutputFolder(spark, out_dir).new_run() as run:
        ledger = run.write(
            "ledger", ledger.withColumnRenamed("session_id", "script_id")
        )
        final_states = closing_states(
            ledger.withColumnRenamed("script_id", "session_id"),
            n_rejected="count(reason)",
        )
        scripts = summarize_scripts(turns).join(
            final_states.withColumnRenamed("session_id", "script_id"),
            "script_id",
            "left",
        )
        states = scripts.selectExpr(
            "script_id",
            "n_commands",
            "coalesce(n_rejected, 0) AS n_rejected",
            f"{holder_display_name('holder_name')} AS holder_name",
            "coalesce(balance_php, 0) AS balance_php",
            "end_reason",
            "lines_unread",
            *RATE_COLUMNS.values(),
        )
        rejects = filter_invalid(ledger).selectExpr(
            "script_id", "seq", "op", *RAW_FIELDS, "reason"
        )
        return run.write_all(states=states, rejects=rejects)["states"].drop(
            *RATE_COLUMNS.values()
        )


def console_transcripts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    hexadecimal: bool = False,
) -> DataFrame:
    """Render the full console output of each script: menus, prompts, results, errors and the exit message.

    A script's output is its ``line_text`` ordered by ``step`` and ``line_no``. Piped input is not echoed,
    so output after a prompt continues on the same line. Publishes the text as 'transcripts'.
    """
    lines = read_console_lines(spark, source)
    line_order = script_order(lines)
    turns = stage(split_into_turns(lines, line_order, hexadecimal).drop("lines"))
    ledger = replay(
        turns_to_commands(turns),
        *PRINTED_COLUMNS,
        *RAW_FIELDS,
        order=as_session_order(line_order),
        hexadecimal=hexadecimal,
        holder=BEFORE.nearest("holder_name"),
        step=THROUGH.count(),
    )
    transcript_lines = transcripts(ledger, summarize_scripts(turns))
    with OutputFolder(spark, out_dir).new_run() as run:
        run.write_text(
            "transcripts",
            format_labelled_lines(transcript_lines, ["script_id"], "line_text"),
        )
    return transcript_lines
