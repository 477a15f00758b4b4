"""Export sessions as input scripts that the console can run non-interactively."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.domain import AMOUNT_OPS, OPS
from tillbook.functions.commands import is_op
from tillbook.functions.currency import selected_code
from tillbook.functions.numbers import parse_number
from tillbook.functions.sql import columns, literal, look_up, when
from tillbook.operators.ledger import COMMAND_KEY, session_order
from tillbook.operators.ordering import AFTER, BEFORE
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import COMMANDS, Source
from tillbook.sources.workspace import checkpoint

# Maps each field, in prompt order, to the condition under which the console prompts for it.
_FIELD_PROMPT_CONDITIONS = {
    "name_raw": "op = 'register'",
    "days_raw": "op = 'show_interest'",
    "currency_raw": is_op(*AMOUNT_OPS),
    "amount_raw": "code IS NOT NULL AND NOT (op = 'record_rate' AND code = 'PHP')",
    "currency2_raw": f"op = 'exchange' AND code IS NOT NULL AND {parse_number('amount_raw')} IS NOT NULL",
}


def session_script_export(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Export each session as replayable input: per command, a menu choice, its fields, then Y (N after the last).

    A null field becomes an empty line, and line breaks within a field become tabs. Publishes the text as
    'scripts', globally sorted across files; each line is prefixed with its tab-separated session ID and line number.
    """
    commands = COMMANDS.read(spark, source)
    order = session_order(commands)
    menu_choice = look_up(
        "op", {op: literal(str(number)) for number, op in enumerate(OPS, 1)}, "''"
    )
    fields = (
        when(condition, rf"translate(coalesce({name}, ''), '\r\n', '\t\t')")
        for name, condition in _FIELD_PROMPT_CONDITIONS.items()
    )
    with_currency = commands.withColumns(
        columns(code=when(is_op(*AMOUNT_OPS), selected_code("currency_raw")))
    )
    input_lines_expr = (
        f"array_compact(array({menu_choice}, {', '.join(fields)})) AS typed"
    )
    turns = order.gather(with_currency.selectExpr(*COMMAND_KEY, input_lines_expr))
    with_offsets = checkpoint(
        order.running(
            turns, n_before=BEFORE.sum("size(typed) + 1"), n_later=AFTER.count()
        )
    )
    sorted_lines = _turns_to_lines(with_offsets.sort(*COMMAND_KEY))
    with OutputFolder(spark, out_dir).new_run() as run:
        run.write_text(
            "scripts",
            sorted_lines.selectExpr(r"concat_ws('\t', session_id, line_no, line_text)"),
        )
    return _turns_to_lines(with_offsets)


def _turns_to_lines(turns: DataFrame) -> DataFrame:
    lines = turns.selectExpr(
        "*",
        "posexplode(array_append(typed, IF(n_later = 0, 'N', 'Y'))) AS (place, line_text)",
    )
    return lines.selectExpr(
        "session_id", "n_before + place + 1 AS line_no", "seq", "line_text"
    )
