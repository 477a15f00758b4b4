"""A brute-force teller that takes one command at a time, for the jobs to be compared with."""

import math
import re
from collections import deque
from dataclasses import dataclass, field

from tillbook.domain import CODES, OPS
from tillbook.functions import screens

WHITE_SPACE = " \t\r\n"

# For each op: its heading, whether it shows the account, and the field and prompt of each question.
DIALOGUES = {
    "register": ("Register Account Name", False, [("name_raw", "Account Name: ")]),
    "deposit": (
        "Deposit Amount",
        True,
        [("currency_raw", "Currency: "), ("amount_raw", "Deposit Amount: ")],
    ),
    "withdraw": (
        "Withdraw Amount",
        True,
        [("currency_raw", "Currency: "), ("amount_raw", "Withdraw Amount: ")],
    ),
    "exchange": (
        "Foreign Currency Exchange",
        False,
        [
            (
                "currency_raw",
                f"Source Currency Option:\n{screens.CURRENCY_MENU}Source Currency: ",
            ),
            ("amount_raw", "Source Amount: "),
            (
                "currency2_raw",
                f"Exchanged Currency Options:\n{screens.CURRENCY_MENU}Exchange Currency: ",
            ),
        ],
    ),
    "record_rate": (
        "Record Exchange Rate",
        False,
        [
            ("currency_raw", f"{screens.CURRENCY_MENU}Select Foreign Currency: "),
            ("amount_raw", "Exchange Rate: "),
        ],
    ),
    "show_interest": (
        "Show Interest Computation",
        True,
        [("days_raw", "Currency: PHP\nInterest Rate: 5%\nTotal Number of Days: ")],
    ),
}


class CommandRejectedError(Exception):
    """Carries the reason and the currency text that its message names."""


def require(condition, reason: str, currency: str = "") -> None:
    if not condition:
        raise CommandRejectedError(reason, currency)


def format_money(value: float) -> str:
    return f"{value:.2f}" if math.isfinite(value) else "NA"


def parse_number(text: str) -> float | None:
    bare = text.strip(WHITE_SPACE)
    try:
        return (
            float(bare)
            if bare.isascii() and re.fullmatch("[-+.0-9einfty]+", bare.lower())
            else None
        )
    except ValueError:
        return None


def parse_field(name: str, text: str):
    """The value of one typed field."""
    if name == "name_raw":
        require(text.strip(WHITE_SPACE), "BLANK_NAME")
        return text.strip(WHITE_SPACE)
    if name.startswith("currency"):
        cleaned = "".join(
            character
            for character in text.strip(WHITE_SPACE)
            if character not in "\t\r\n[]"
        )
        require(cleaned, "BLANK_SELECTION")
        number = parse_number(cleaned) or 0
        code = (
            CODES[int(number) - 1]
            if 1 <= number < 7
            else cleaned.strip(WHITE_SPACE).upper()
        )
        require(code in CODES, "INVALID_CURRENCY", code)
        return code
    require(text, "EOF")
    number = parse_number(text)
    if name == "amount_raw":
        require(number is not None, "NOT_A_NUMBER")
        return number
    require(
        number is not None
        and abs(number) < 2**31
        and str(int(number)) == text.strip(WHITE_SPACE),
        "NOT_AN_INTEGER",
    )
    return int(number)


@dataclass
class ReferenceTeller:
    """One session, with what its last command printed."""

    holder: str = "(not registered)"
    balance: float = 0.0
    rates: dict = field(default_factory=lambda: {"PHP": 1.0})
    printed: str = ""

    def run(self, op: str | None, answer) -> str | None:
        """Run a command whose fields come from ``answer(field name)``; returns the reason if it is refused."""
        if op not in DIALOGUES:
            self.printed = "Invalid choice.\n"
            return "INVALID_OP"
        heading, shows_account, questions = DIALOGUES[op]
        self.printed = f"\n{heading}\n"
        self.printed += (
            f"Account Name: {self.holder}\nCurrent Balance: {format_money(self.balance)}\n"
            * shows_account
        )
        try:
            values = []
            for name, prompt in questions:
                if (op, values) != ("record_rate", ["PHP"]):
                    self.printed += prompt
                    values.append(parse_field(name, answer(name) or ""))
            result = getattr(self, op)(*values)
            self.printed += f"{result}\n"
            return None
        except CommandRejectedError as refusal:
            reason, currency = refusal.args
            self.printed += (
                f"Error: {screens.ERROR_MESSAGES[reason].format(currency)}\n"
            )
            return f"{reason}:{currency}" if reason == "RATE_UNSET" else reason

    def register(self, name):
        self.holder, self.balance = name, 0.0
        return f"Registered: {name}"

    def deposit(self, code, amount):
        self.balance += self.worth(amount, code, "PHP")
        return f"Updated Balance: {format_money(self.balance)} PHP"

    def withdraw(self, code, amount):
        require(self.worth(amount, code, "PHP") <= self.balance, "INSUFFICIENT_FUNDS")
        self.balance -= self.worth(amount, code, "PHP")
        return f"Updated Balance: {format_money(self.balance)} PHP"

    def exchange(self, source, amount, target):
        return f"Exchange Amount: {format_money(self.worth(amount, source, target))}"

    def record_rate(self, code, rate=None):
        if rate is None:
            return "PHP is fixed at 1.00."
        require(0 < rate < math.inf, "BAD_RATE")
        self.rates[code] = rate
        return f"Saved: 1 {code} = {format_money(rate)} PHP"

    def show_interest(self, days):
        self.printed += f"Total Number of Days: {days} days\n"
        require(math.isfinite(self.balance), "BAD_BALANCE")
        require(days > 0, "BAD_DAYS")
        grown = [self.balance * (1 + 0.05 / 365) ** day for day in range(days + 1)]
        rows = (
            f"{day} | {format_money(grown[day] - grown[day - 1])} | {format_money(grown[day])} |"
            for day in range(1, days + 1)
        )
        return "\n".join(["Day | Interest | Balance |", *rows])

    def worth(self, amount, source, target):
        require(0 < amount < math.inf, "BAD_AMOUNT")
        for code in (source, target):
            require(code in self.rates, "RATE_UNSET", code)
        return amount * (self.rates[source] / self.rates[target])


def replay_commands(commands: list[dict]) -> list[tuple]:
    """Session, seq, reason, and the balance before and after, for each distinct command."""
    tellers, rows = {}, []
    for (session_id, seq), command in sorted(
        {(row["session_id"], row["seq"]): row for row in commands}.items()
    ):
        teller = tellers.setdefault(session_id, ReferenceTeller())
        before = teller.balance
        rows.append(
            (
                session_id,
                seq,
                teller.run(command["op"], command.get),
                before,
                teller.balance,
            )
        )
    return rows


def render_transcript(lines: list[str | None]) -> str:
    """All that the console prints for one script."""
    teller = ReferenceTeller()
    unread = deque(line or "" for line in lines)
    menu = {str(number): op for number, op in enumerate(OPS, 1)}
    printed, at_menu = "", True
    while True:
        printed += screens.MAIN_MENU if at_menu else screens.BACK_TO_MENU
        if not unread:
            return printed + "\nNo interactive input detected; exiting.\n"
        word = unread.popleft().strip(WHITE_SPACE)
        if word == "0" if at_menu else word not in ("Y", "y"):
            return printed + "Goodbye!\n"
        if at_menu:
            teller.run(menu.get(word), lambda _: unread.popleft() if unread else "")
            printed += teller.printed
        at_menu = not at_menu
