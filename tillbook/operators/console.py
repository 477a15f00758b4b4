"""Parse recorded console input into turns: a menu choice, its input values, and the yes/no answer that follows."""

from dataclasses import replace
from enum import IntEnum

from pyspark.sql import DataFrame

from tillbook.domain import OPS
from tillbook.functions.currency import selected_code
from tillbook.functions.numbers import is_positive, parse_number
from tillbook.functions.sql import (
    columns,
    literal,
    literal_list,
    look_up,
    to_aliased_columns,
    when,
)
from tillbook.functions.text import clean_name, trim
from tillbook.operators.automaton import run_state_machine
from tillbook.operators.ordering import THROUGH, Ordering, order_by_sequence
from tillbook.operators.validation import RAW_FIELDS


class Prompt(IntEnum):
    """Parser state: the input that the console expects next."""

    MENU = 0
    NAME = 1
    CURRENCY = 2
    RATE_CURRENCY = 3
    AMOUNT = 4
    SOURCE = 5
    SOURCE_AMOUNT = 6
    TARGET = 7
    DAYS = 8
    ANSWER = 9
    EXITED = 10
    DECLINED = 11


FIRST_PROMPTS = {
    "register": Prompt.NAME,
    "deposit": Prompt.CURRENCY,
    "withdraw": Prompt.CURRENCY,
    "exchange": Prompt.SOURCE,
    "record_rate": Prompt.RATE_CURRENCY,
    "show_interest": Prompt.DAYS,
    "invalid": Prompt.ANSWER,
}
FIELD_PROMPTS = {
    "currency_raw": [Prompt.CURRENCY, Prompt.RATE_CURRENCY, Prompt.SOURCE],
    "currency2_raw": [Prompt.TARGET],
    "amount_raw": [Prompt.AMOUNT, Prompt.SOURCE_AMOUNT],
    "name_raw": [Prompt.NAME],
    "days_raw": [Prompt.DAYS],
}

# Maps main menu input to its op; '0' has no op and exits.
MENU_CHOICES = {"0": "NULL"} | {
    str(number): literal(op) for number, op in enumerate(OPS, 1)
}

TERMINAL_STATES = literal_list([Prompt.EXITED, Prompt.DECLINED])
FIELD_INPUT_STATES = literal_list(
    prompt for prompts in FIELD_PROMPTS.values() for prompt in prompts
)

NEXT_PROMPT = f"""CASE state
    WHEN {Prompt.MENU} THEN item.first_prompt
    WHEN {Prompt.ANSWER} THEN IF(item.is_yes, {Prompt.MENU}, {Prompt.DECLINED})
    WHEN {Prompt.CURRENCY} THEN IF(item.code IS NOT NULL, {Prompt.AMOUNT}, {Prompt.ANSWER})
    WHEN {Prompt.RATE_CURRENCY} THEN IF(item.code != 'PHP', {Prompt.AMOUNT}, {Prompt.ANSWER})
    WHEN {Prompt.SOURCE} THEN IF(item.code IS NOT NULL, {Prompt.SOURCE_AMOUNT}, {Prompt.ANSWER})
    WHEN {Prompt.SOURCE_AMOUNT} THEN IF(item.is_number, {Prompt.TARGET}, {Prompt.ANSWER})
    ELSE IF(state IN ({TERMINAL_STATES}), state, {Prompt.ANSWER})
END"""


def script_order(lines: DataFrame) -> Ordering:
    """Return the ordering of lines by ``line_no`` within each script."""
    return order_by_sequence(lines, "script_id", "line_no")


def as_session_order(order: Ordering) -> Ordering:
    """Convert a script ordering to a session ordering, where each command's ``seq`` is its line number."""
    return replace(order, key=("session_id",), position="seq")


def split_into_turns(
    lines: DataFrame, order: Ordering, hexadecimal: bool = False
) -> DataFrame:
    """Return one row per menu choice, keyed by ``script_id`` and ``seq``, the line number of the choice.

    Each turn has its ``op`` (null for an exit), the ``RAW_FIELDS``, up to five consumed ``lines``
    and the prompt ``awaiting`` input after them. ``lines_unread`` counts the lines after a turn
    that ended the script. A field prompted for at the end of input is an empty string.

    A rejected value ends its command early, so accepting ``hexadecimal`` numbers can shift all later turn boundaries.
    """
    lines_with_state = run_state_machine(
        _parse_line_candidates(lines, hexadecimal), order, NEXT_PROMPT, len(Prompt)
    )
    lines_with_seq = order.running(
        lines_with_state, seq=THROUGH.max(when(f"state = {Prompt.MENU}", "line_no"))
    )
    consumed_line_expr = when(
        f"state NOT IN ({TERMINAL_STATES})", "struct(line_no, line_text, state, op)"
    )
    turns = lines_with_seq.groupBy("script_id", "seq").agg(
        *to_aliased_columns(
            lines=f"sort_array(collect_list({consumed_line_expr}))",
            awaiting="max_by(next_state, line_no)",
            lines_unread=f"count_if(state IN ({TERMINAL_STATES}))",
        )
    )
    return turns.withColumns(
        columns(
            op="lines[0].op",
            **{name: _line_at_prompt(FIELD_PROMPTS[name]) for name in RAW_FIELDS},
        )
    )


def turns_to_commands(turns: DataFrame) -> DataFrame:
    """Convert non-exit turns to the ledger's command schema, treating each script as a session."""
    return turns.filter("op IS NOT NULL").selectExpr(
        "script_id AS session_id", "seq", "op", *RAW_FIELDS
    )


def summarize_scripts(turns: DataFrame) -> DataFrame:
    """Return one row per script with ``n_commands``, ``end_reason``, ``lines_unread`` and whether it ended ``at_menu``."""
    end_reason = f"""CASE max_by(awaiting, seq)
        WHEN {Prompt.EXITED} THEN 'exit'
        WHEN {Prompt.DECLINED} THEN 'declined'
        ELSE 'end_of_input'
    END"""
    return turns.groupBy("script_id").agg(
        *to_aliased_columns(
            n_commands="count(op)",
            end_reason=end_reason,
            lines_unread="sum(lines_unread)",
            at_menu=f"max_by(awaiting, seq) IN ({Prompt.MENU}, {Prompt.EXITED})",
        )
    )


def prepare_lines(lines: DataFrame, hexadecimal: bool = False) -> DataFrame:
    """Precompute every candidate parse of each line, for consumers that process one line at a time.

    Adds ``op`` for the menu, and a validated ``code``, ``amount`` and ``holder_name`` for the matching prompts.
    ``is_yes`` and ``is_number`` use null instead of false to save space.
    """
    number_expr = parse_number("line_text", hexadecimal)
    parsed_df = _parse_line_candidates(lines, hexadecimal).selectExpr(
        "*", f"{number_expr} AS number"
    )
    derived_columns = to_aliased_columns(
        amount=when(is_positive("number"), "number"),
        holder_name=clean_name("line_text"),
        is_yes=when("is_yes", "true"),
        is_number=when("number IS NOT NULL", "true"),
    )
    return parsed_df.select(*lines.columns, "op", "code", *derived_columns)


def _parse_line_candidates(lines: DataFrame, hexadecimal: bool) -> DataFrame:
    """Parse each line as a menu choice, an answer, a currency and a number, since its role depends on earlier lines."""
    parsed_df = lines.withColumns(columns(word=trim("line_text"))).withColumns(
        columns(
            line_text="coalesce(line_text, '')",
            op=look_up("word", MENU_CHOICES, literal("invalid")),
            is_yes="word IN ('Y', 'y')",
            code=selected_code("line_text", hexadecimal),
            is_number=f"{parse_number('line_text', hexadecimal)} IS NOT NULL",
        )
    )
    return parsed_df.withColumns(
        columns(first_prompt=look_up("op", FIRST_PROMPTS, Prompt.EXITED))
    ).drop("word")


def _line_at_prompt(prompts: list[Prompt]) -> str:
    """Build SQL for the line a turn read at one of ``prompts``. At most three values follow the menu choice."""
    in_prompts = f"IN ({literal_list(prompts)})"
    when_clauses = " ".join(
        f"WHEN get(lines, {index}).state {in_prompts} THEN lines[{index}].line_text"
        for index in (1, 2, 3)
    )
    return f"CASE {when_clauses} WHEN awaiting {in_prompts} THEN '' END"
