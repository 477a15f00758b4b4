"""State machines that advance a regular session or script from one micro-batch to the next.

Raw input is parsed and validated upstream in the JVM, and output is formatted there downstream. Only the
state-dependent steps run here, and they produce the same rows as the block operators.
"""

import math
import sys
from bisect import bisect_right
from collections.abc import Collection
from operator import itemgetter

from pyspark import cloudpickle

from tillbook.domain import ANNUAL_RATE, MOVEMENT_OPS, PRICED_OPS
from tillbook.functions.currency import RATE_COLUMNS
from tillbook.operators.console import FIELD_PROMPTS, FIRST_PROMPTS, Prompt
from tillbook.streaming.keyed import StateMachine

_TERM_FIELD_TYPES = {"holder_name": "string"} | dict.fromkeys(
    [*RATE_COLUMNS.values(), "annual_rate"], "double"
)
_TERMS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _TERM_FIELD_TYPES.items()
)
ACCOUNT_FIELDS = [*_TERM_FIELD_TYPES, "balance_php", "last_seq"]
_ACCOUNT_SCHEMA = f"{_TERMS_SCHEMA}, balance_php double, last_seq bigint"
_INITIAL_ACCOUNT_STATE = dict.fromkeys(ACCOUNT_FIELDS) | {
    "balance_php": 0.0,
    "annual_rate": ANNUAL_RATE,
}
_TERM_OPS = ("register", "record_rate")
_LATE_REJECTION = {"status": "rejected", "reason": "LATE_COMMAND"}

# Convert prompts to plain integers so that executors need nothing else from this package.
_MENU, _ANSWER, _EXITED, _DECLINED = map(
    int, (Prompt.MENU, Prompt.ANSWER, Prompt.EXITED, Prompt.DECLINED)
)
_CURRENCY, _RATE_CURRENCY, _AMOUNT = map(
    int, (Prompt.CURRENCY, Prompt.RATE_CURRENCY, Prompt.AMOUNT)
)
_SOURCE, _SOURCE_AMOUNT, _TARGET = map(
    int, (Prompt.SOURCE, Prompt.SOURCE_AMOUNT, Prompt.TARGET)
)
_TERMINAL_STATES = (_EXITED, _DECLINED)
_FIRST_PROMPTS = {op: int(prompt) for op, prompt in FIRST_PROMPTS.items()}
_CURRENCY_PROMPTS = tuple(map(int, FIELD_PROMPTS["currency_raw"]))
_ACTION_FIELD_BY_PROMPT = {
    int(Prompt.NAME): "holder_name",
    int(Prompt.AMOUNT): "amount",
}

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LiveLedgerMachine(StateMachine):
    """Applies validated commands as they arrive, rejecting those ``received`` after a command with a higher ``seq``.

    Commands up to ``resumed_after`` are dropped. If the state is invalid, commands pass through without a ``status``.
    Each row's ``state`` holds the post-command values of ``terms``: any of the holder, exchange rates and annual rate.
    """

    key, position = "session_id", "seq"
    state_schema = f"{_ACCOUNT_SCHEMA}, resumed_after bigint, is_sound boolean"

    def __init__(self, terms: Collection[str] = tuple(_TERM_FIELD_TYPES)):
        self.terms = terms
        self.result_schema = (
            "status string, amount_php double, converted double, balance_before double, balance_after double, "
            f"state struct<{', '.join(f'{name} {_TERM_FIELD_TYPES[name]}' for name in terms)}>"
        )

    def fresh_state(self) -> dict:
        return _INITIAL_ACCOUNT_STATE | {"resumed_after": None, "is_sound": True}

    def advance(self, state: dict, rows: list[dict]) -> list[dict]:
        if not state["is_sound"]:
            return rows
        commands = rows[_count_commands_up_to(rows, state["resumed_after"]) :]
        n_stale = _count_commands_up_to(commands, state["last_seq"])
        earliest_received = math.inf
        for command in reversed(commands[n_stale:]):
            if command["received"] <= earliest_received:
                earliest_received = command["received"]
            else:
                command.update(_LATE_REJECTION)
        for command in commands[:n_stale]:
            command.update(_LATE_REJECTION)
        terms = {name: state[name] for name in self.terms}
        for command in commands:
            if "status" not in command and _run(state, command).get("op") in _TERM_OPS:
                terms = {name: state[name] for name in self.terms}
            command["state"] = terms
        return commands


class CorrectedBalanceMachine(StateMachine):
    """Applies validated commands in ``seq`` order regardless of arrival order, and counts rejected overdrafts."""

    key, position = "session_id", "seq"
    state_schema = (
        "holder_name string, balance_php double, last_seq bigint, n_refused bigint"
    )
    reorders = True

    def fresh_state(self) -> dict:
        return _INITIAL_ACCOUNT_STATE | {"n_refused": 0}

    def advance(self, state: dict, rows: list[dict]) -> list[dict]:
        for command in rows:
            state["n_refused"] += _run(state, command)["reason"] == "INSUFFICIENT_FUNDS"
        return []


class ScriptReaderMachine(StateMachine):
    """Interprets script lines from ``prepare_lines``. If ``returns_lines`` is set, emits each with its ``file_line``.

    ``open_lines`` buffers the lines of the current, incomplete menu interaction.
    """

    key, position = "script_id", "line_no"
    state_schema = (
        "is_open boolean, last_line_no bigint, open_lines array<struct<line_no: bigint, line_text: string>>, "
        f"account struct<{_ACCOUNT_SCHEMA}>, n_applied bigint, n_lines bigint"
    )
    kept_columns = ("line_no", "line_text")
    result_schema = "file_line bigint"

    def __init__(self, returns_lines: bool = False):
        self.returns_lines = returns_lines

    def fresh_state(self) -> dict:
        parser_state = {
            "is_open": True,
            "last_line_no": None,
            "open_lines": [],
            "prompt": _MENU,
            "command": None,
        }
        return parser_state | {
            "account": dict(_INITIAL_ACCOUNT_STATE),
            "n_applied": 0,
            "n_lines": 0,
        }

    def advance(self, state: dict, rows: list[dict]) -> list[dict]:
        for line in rows:
            line["file_line"] = state["n_lines"] = state["n_lines"] + 1
            if state["is_open"] and _is_after(line["line_no"], state["last_line_no"]):
                self._read(state, line)
        return rows if self.returns_lines else []

    def _read(self, state: dict, line: dict) -> None:
        """Process one line. Only a valid name or amount can complete a command that changes the account."""
        prompt = state["prompt"]
        if prompt == _MENU:
            state["command"] = {"seq": line["line_no"], "op": line.get("op")}
        elif prompt in _CURRENCY_PROMPTS:
            state["command"]["code"] = line.get("code")
        elif (field := _ACTION_FIELD_BY_PROMPT.get(prompt)) and line.get(field):
            outcome = _run(state["account"], state["command"] | {field: line[field]})
            state["n_applied"] += outcome["status"] == "applied"
        prompt = _next_prompt(prompt, line)
        pending_lines = (
            [] if prompt in (_MENU, *_TERMINAL_STATES) else [*state["open_lines"], line]
        )
        state.update(
            prompt=prompt,
            is_open=prompt not in _TERMINAL_STATES,
            last_line_no=line["line_no"],
            open_lines=pending_lines,
        )


class VisitMachine(StateMachine):
    """Sessionizes commands by merging time spans at most ``idle_gap`` microseconds apart. Each command starts as its own span."""

    key, position = "session_id", "seq"
    state_schema = "visits array<struct<started: bigint, ended: bigint, n_commands: bigint, n_failed: bigint>>"

    def __init__(self, idle_gap: int):
        self.idle_gap = idle_gap

    def fresh_state(self) -> dict:
        return {"visits": []}

    def advance(self, state: dict, rows: list[dict]) -> list[dict]:
        visits = []
        for span in sorted(state["visits"] + rows, key=itemgetter("started")):
            if visits and span["started"] - visits[-1]["ended"] <= self.idle_gap:
                counts = {
                    name: visits[-1][name] + span[name]
                    for name in ("n_commands", "n_failed")
                }
                visits[-1].update(counts, ended=max(visits[-1]["ended"], span["ended"]))
            else:
                visits.append(span)
        state["visits"] = visits
        return []


def _is_after(position: int, last_position: int | None) -> bool:
    return last_position is None or position > last_position


def _next_prompt(prompt: int, line: dict) -> int:
    """Return an open script's next prompt after reading ``line`` at ``prompt``. Mirrors ``NEXT_PROMPT`` in the JVM."""
    if prompt == _MENU:
        return _FIRST_PROMPTS.get(line.get("op"), _EXITED)
    if prompt == _ANSWER:
        return _MENU if "is_yes" in line else _DECLINED
    if "code" in line and (
        prompt == _CURRENCY or prompt == _RATE_CURRENCY and line["code"] != "PHP"
    ):
        return _AMOUNT
    if prompt == _SOURCE and "code" in line:
        return _SOURCE_AMOUNT
    if prompt == _SOURCE_AMOUNT and "is_number" in line:
        return _TARGET
    return _ANSWER


def _count_commands_up_to(commands: list[dict], last_seq: int | None) -> int:
    """Count the commands with ``seq <= last_seq``. ``commands`` must be sorted by ``seq``."""
    return (
        0
        if last_seq is None
        else bisect_right(commands, last_seq, key=itemgetter("seq"))
    )


def _run(account: dict, command: dict) -> dict:
    """Apply a validated command to ``account``, and return the command with its outcome fields set."""
    op = command.get("op")
    reason = command.get("reason")
    balance_before = account["balance_php"]
    if (
        op == "show_interest"
        and reason in (None, "BAD_DAYS")
        and not math.isfinite(balance_before)
    ):
        reason = "BAD_BALANCE"
    elif reason is None and op in PRICED_OPS:
        reason = _price_command(account, command)

    status = "applied"
    balance_after = balance_before + 0.0
    if reason:
        status = "rejected"
    elif op in MOVEMENT_OPS:
        balance_after = (
            balance_before + command["amount_php"]
            if op == "deposit"
            else balance_before - command["amount_php"]
        )
    elif op == "register":
        account["holder_name"], balance_after = command["holder_name"], 0.0
    elif op != "record_rate":
        status = "read"
    elif command["code"] in RATE_COLUMNS:
        account[RATE_COLUMNS[command["code"]]] = command["amount"]
    else:
        status = "noop"
    account["balance_php"], account["last_seq"] = balance_after, command["seq"]
    command["status"], command["reason"] = status, reason
    command["balance_before"], command["balance_after"] = balance_before, balance_after
    return command


def _price_command(account: dict, command: dict) -> str | None:
    """Set ``amount_php`` on a deposit or withdrawal, or ``converted`` on an exchange. Return the rejection reason, if any."""
    code = command["code"]
    if (rate := account[RATE_COLUMNS[code]] if code in RATE_COLUMNS else 1.0) is None:
        return f"RATE_UNSET:{code}"
    if command["op"] == "exchange":
        code = command["code2"]
        if (
            target_rate := account[RATE_COLUMNS[code]] if code in RATE_COLUMNS else 1.0
        ) is None:
            return f"RATE_UNSET:{code}"
        command["converted"] = command["amount"] * (rate / target_rate)
        return None
    command["amount_php"] = command["amount"] * rate
    has_sufficient_funds = (
        command["op"] == "deposit" or command["amount_php"] <= account["balance_php"]
    )
    return None if has_sufficient_funds else "INSUFFICIENT_FUNDS"
