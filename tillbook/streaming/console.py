"""Stream console scripts line by line, from the console lines table or by tailing script files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.commands import holder_display_name
from tillbook.functions.sql import to_aliased_columns
from tillbook.operators import console, states
from tillbook.operators.console import FIELD_INPUT_STATES, TERMINAL_STATES, Prompt
from tillbook.operators.ledger import deduplicate_and_parse_commands
from tillbook.operators.ordering import THROUGH, Ordering
from tillbook.sources.growing import follow_script_files
from tillbook.sources.outputs import ChangeSet, OutputFolder, Run
from tillbook.sources.tables import CONSOLE_LINES, Source
from tillbook.sources.workspace import checkpoint
from tillbook.streaming.keyed import KeyedBatch, run_keyed_stream, shards_for_tasks
from tillbook.streaming.machines import ACCOUNT_FIELDS, ScriptReaderMachine
from tillbook.streaming.runner import AVAILABLE_NOW, TriggerConfig

_FILE_LINE_COLUMNS = ("script_id", "file_line", "line_no AS byte_offset", "line_text")


def stream_console_scripts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    hexadecimal: bool = False,
) -> DataFrame:
    """Update each script's account as its lines arrive in order. Upserts 'scripts'.

    A command may span micro-batches. It is applied exactly once, as soon as its last field arrives.
    """
    lines = console.prepare_lines(
        CONSOLE_LINES.read_stream(spark, source, trigger.files_per_batch), hexadecimal
    )
    write_batch = partial(_write_scripts, hexadecimal)
    return read_script_accounts(
        run_keyed_stream(
            lines,
            ScriptReaderMachine(),
            write_batch,
            out_dir,
            trigger,
            hexadecimal=hexadecimal,
        )
    )


def stream_script_files(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    hexadecimal: bool = False,
) -> DataFrame:
    """Tail the ``scripts/<script_id>.txt`` files in a data directory, processing each complete line exactly once.

    A line is complete once its LF or CRLF arrives, so an append may end anywhere, even mid-character.
    Returns all lines processed so far, each with its 1-based ``file_line`` and starting ``byte_offset``.
    Each micro-batch reads all appended data, regardless of ``files_per_batch``.

    Appends to 'lines' and upserts 'scripts', from which ``read_script_accounts`` reads the current accounts.
    """
    raw_lines = follow_script_files(spark, f"{source}/scripts").withColumnRenamed(
        "byte_offset", "line_no"
    )
    lines = console.prepare_lines(raw_lines, hexadecimal)
    write_batch = partial(_write_lines_and_scripts, hexadecimal)
    state_machine = ScriptReaderMachine(returns_lines=True)
    n_shards = shards_for_tasks(spark)
    output = run_keyed_stream(
        lines,
        state_machine,
        write_batch,
        out_dir,
        trigger,
        default_shards=n_shards,
        hexadecimal=hexadecimal,
    )
    return output.appended("lines")


def read_script_accounts(output: OutputFolder) -> DataFrame:
    """Read each streamed script's account holder, balance, applied command count and open status."""
    return output.merged("scripts", ["script_id"]).selectExpr(
        "script_id",
        f"{holder_display_name('account.holder_name')} AS holder_name",
        "account.balance_php",
        "n_applied",
        "is_open",
    )


def _write_scripts(hexadecimal: bool, batch: KeyedBatch, run: Run) -> None:
    run.write_all(scripts=_build_script_changes(batch, hexadecimal))


def _write_lines_and_scripts(hexadecimal: bool, batch: KeyedBatch, run: Run) -> None:
    lines = batch.rows.selectExpr(*_FILE_LINE_COLUMNS)
    if batch.long_rows is not None:
        order = console.script_order(batch.long_rows)
        numbered_df = order.running(batch.long_rows, n_new=THROUGH.count())
        joined_df = order.join_keys(
            numbered_df, batch.saved_states.select("script_id", "n_lines")
        )
        lines = lines.union(
            joined_df.selectExpr("*", "n_lines + n_new AS file_line").selectExpr(
                *_FILE_LINE_COLUMNS
            )
        )
    run.write_all(lines=lines, scripts=_build_script_changes(batch, hexadecimal))


def _build_script_changes(batch: KeyedBatch, hexadecimal: bool) -> ChangeSet:
    script_states = batch.states
    if batch.long_rows is not None:
        new_lines = batch.long_rows.select("script_id", "line_no", "line_text")
        script_states = script_states.unionByName(
            batch.save_states(
                _advance_script_states(new_lines, batch.saved_states, hexadecimal)
            )
        )
    return ChangeSet(script_states, ["script_id"], compacts=False)


def _advance_script_states(
    new_lines: DataFrame, script_states: DataFrame, hexadecimal: bool
) -> DataFrame:
    """Apply ``new_lines`` to the saved states of long scripts, reparsing any incomplete turn."""
    lines = checkpoint(_get_pending_lines(new_lines, script_states))
    order = console.script_order(lines)
    turns = checkpoint(console.split_into_turns(lines, order, hexadecimal))
    return (
        script_states.join(new_lines.groupBy("script_id").count(), "script_id")
        .join(_get_read_positions(turns), "script_id", "left")
        .join(
            _update_accounts(
                turns, script_states, console.as_session_order(order), hexadecimal
            ),
            "script_id",
            "left",
        )
        .selectExpr(
            "script_id",
            *(
                f"coalesce(reading.{name}, {name}) AS {name}"
                for name in ("is_open", "last_line_no", "open_lines")
            ),
            "coalesce(new_account, account) AS account",
            "n_applied + coalesce(n_newly_applied, 0) AS n_applied",
            "n_lines + count AS n_lines",
        )
    )


def _get_pending_lines(new_lines: DataFrame, script_states: DataFrame) -> DataFrame:
    """Return the unprocessed lines of open scripts, plus the buffered lines of incomplete turns."""
    joined_df = console.script_order(new_lines).join_keys(
        new_lines, script_states.select("script_id", "is_open", "last_line_no")
    )
    unprocessed_df = joined_df.filter(
        "is_open AND (line_no <= last_line_no) IS NOT TRUE"
    ).select(new_lines.columns)
    return unprocessed_df.unionByName(
        script_states.selectExpr("script_id", "inline(open_lines)")
    )


def _get_read_positions(turns: DataFrame) -> DataFrame:
    """Derive each script's read position from its last turn, as a ``reading`` struct."""
    last_turns = turns.groupBy("script_id").agg(
        *to_aliased_columns(
            awaiting="max_by(awaiting, seq)", lines="max_by(lines, seq)"
        )
    )
    lines_expr = "transform(lines, line -> struct(line.line_no AS line_no, line.line_text AS line_text))"
    position_expr = f"""struct(
        awaiting NOT IN ({TERMINAL_STATES}) AS is_open,
        element_at(lines, -1).line_no AS last_line_no,
        IF(awaiting IN ({Prompt.MENU}, {TERMINAL_STATES}), array(), {lines_expr}) AS open_lines)"""
    return last_turns.selectExpr("script_id", f"{position_expr} AS reading")


def _update_accounts(
    turns: DataFrame, script_states: DataFrame, order: Ordering, hexadecimal: bool
) -> DataFrame:
    """Update accounts with the commands that have all their fields and were not processed in an earlier batch."""
    complete_commands = console.turns_to_commands(
        turns.filter(f"awaiting NOT IN ({FIELD_INPUT_STATES})")
    )
    saved_accounts = script_states.selectExpr("script_id AS session_id", "account.*")
    commands_with_state = states.with_saved_state(
        deduplicate_and_parse_commands(
            complete_commands, order, hexadecimal=hexadecimal
        ),
        order,
        saved_accounts,
    )
    ledger = states.replay_with_states(
        commands_with_state.filter("(seq <= saved.last_seq) IS NOT TRUE"), order
    )
    return states.closing_states(
        ledger, n_newly_applied="count_if(status = 'applied')"
    ).selectExpr(
        "session_id AS script_id",
        f"struct({', '.join(ACCOUNT_FIELDS)}) AS new_account",
        "n_newly_applied",
    )
