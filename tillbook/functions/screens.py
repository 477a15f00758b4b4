"""Console output: confirmations, error messages, menus and prompts.

The functions read the columns of a ledger row and return string expressions.
"""

from tillbook.domain import ANNUAL_RATE, CODES, CURRENCY_LABELS
from tillbook.functions.commands import holder_display_name
from tillbook.functions.currency import (
    clean_selection,
    normalise_code,
    reason_category,
    selected_code,
    extract_unset_currency,
)
from tillbook.functions.numbers import parse_integer
from tillbook.functions.sql import literal, look_up

# Message templates by rejection reason. Braces are a placeholder for the currency code.
ERROR_MESSAGES = {
    "BLANK_SELECTION": "Currency selection cannot be blank.",
    "INVALID_CURRENCY": "Invalid currency code: {}. Allowed: " + ", ".join(CODES) + ".",
    "EOF": "No input received (EOF).",
    "NOT_A_NUMBER": "Please enter a valid number.",
    "NOT_AN_INTEGER": "Please enter a valid integer.",
    "BAD_AMOUNT": "Amount must be a positive number (numeric, finite, > 0).",
    "BAD_RATE": "Rate must be a positive number (numeric, finite, > 0).",
    "RATE_UNSET": "Please record the rate for {} first.",
    "INSUFFICIENT_FUNDS": "Insufficient funds.",
    "BLANK_NAME": "Account name cannot be blank.",
    "BAD_DAYS": "Days must be an integer >= 1.",
    "BAD_BALANCE": "Starting balance must be a non-negative number.",
}

# Additional messages for rejected accounts, quotes and requests. Daily interest also overrides BAD_BALANCE.
FEED_ERROR_MESSAGES = {
    "MISSING_CURRENCY": "Currency code is missing.",
    "PHP_FIXED": "PHP rate is fixed to 1.00.",
    "BAD_ANNUAL_RATE": "Annual rate must be a proportion in (0,1), e.g., 0.05 for 5%.",
}
DAILY_INTEREST_ERROR_MESSAGES = FEED_ERROR_MESSAGES | {
    "BAD_BALANCE": "Balance must be a non-negative number."
}

# Static console text, exactly as printed. Prompts have no trailing newline.
MAIN_MENU = """
Main Menu
Select Transaction:
[1] Register Account Name
[2] Deposit Amount
[3] Withdraw Amount
[4] Currency Exchange
[5] Record Exchange Rates
[6] Show Interest Computation
[0] Exit
Select option: """
CURRENCY_MENU = "".join(
    f"[{number}] {label}\n" for number, label in enumerate(CURRENCY_LABELS.values(), 1)
)
BACK_TO_MENU = "\nBack to the Main Menu (Y/N): "
INVALID_CHOICE = "Invalid choice."
GOODBYE = "Goodbye!"
NO_INPUT = "\nNo interactive input detected; exiting."
INTEREST_HEADER = "Day | Interest | Balance |"

# The value shown in a successful command's confirmation message.
CONFIRMATION_VALUE = "CASE op WHEN 'exchange' THEN converted WHEN 'record_rate' THEN amount ELSE balance_after END"


def confirmation_message(value_text: str) -> str:
    """Build the message for a successful command. ``value_text`` is ``CONFIRMATION_VALUE`` formatted as money."""
    balance_message = _format_template("Updated Balance: {} PHP", value_text)
    rate_message = _format_template("Saved: 1 {} = {} PHP", "code", value_text)
    messages = {
        "register": _format_template("Registered: {}", "holder_name"),
        "deposit": balance_message,
        "withdraw": balance_message,
        "exchange": _format_template("Exchange Amount: {}", value_text),
        "record_rate": f"IF(code = 'PHP', 'PHP is fixed at 1.00.', {rate_message})",
        "show_interest": _format_days_line("n_days"),
    }
    return look_up("op", messages)


def format_interest_line(day: str, interest_text: str, balance_text: str) -> str:
    """Format one row of an interest table."""
    return _format_template("{} | {} | {} |", day, interest_text, balance_text)


def error_message() -> str:
    """Build the error message for a rejected command. Requires the raw currency columns."""
    rejected_selection = (
        f"IF({selected_code('currency_raw')} IS NULL, currency_raw, currency2_raw)"
    )
    return rejection_message(clean_selection(rejected_selection), {})


def rejection_message(invalid_code: str, extra_messages: dict[str, str]) -> str:
    """Look up the message for ``reason`` in ``ERROR_MESSAGES`` and ``extra_messages``.

    ``invalid_code`` is the code to report for an unknown currency.
    """
    template_args = {
        "INVALID_CURRENCY": [normalise_code(invalid_code)],
        "RATE_UNSET": [extract_unset_currency("reason")],
    }
    templates = ERROR_MESSAGES | extra_messages
    messages = {
        reason: _format_template(f"Error: {template}", *template_args.get(reason, []))
        for reason, template in templates.items()
    }
    return look_up(reason_category("reason"), messages, literal(INVALID_CHOICE))


def render_screen(holder: str, balance_text: str) -> str:
    """Render the output that precedes a command's result. A prompt appears only if its raw field was read."""
    account_summary = _format_template(
        "Account Name: {}\nCurrent Balance: {}\n",
        holder_display_name(holder),
        balance_text,
    )
    rejected_days_line = f"IF(reason IN ('BAD_DAYS', 'BAD_BALANCE'), {_format_days_line(parse_integer('days_raw'))} || '\\n', '')"
    screens = {
        "register": literal("\nRegister Account Name\nAccount Name: "),
        "deposit": _format_template(
            "\nDeposit Amount\n{}Currency: {}",
            account_summary,
            _render_prompt("amount_raw", "Deposit Amount: "),
        ),
        "withdraw": _format_template(
            "\nWithdraw Amount\n{}Currency: {}",
            account_summary,
            _render_prompt("amount_raw", "Withdraw Amount: "),
        ),
        "exchange": _format_template(
            "\nForeign Currency Exchange\nSource Currency Option:\n"
            + CURRENCY_MENU
            + "Source Currency: {}{}",
            _render_prompt("amount_raw", "Source Amount: "),
            _render_prompt(
                "currency2_raw",
                "Exchanged Currency Options:\n" + CURRENCY_MENU + "Exchange Currency: ",
            ),
        ),
        "record_rate": _format_template(
            "\nRecord Exchange Rate\n" + CURRENCY_MENU + "Select Foreign Currency: {}",
            _render_prompt("amount_raw", "Exchange Rate: "),
        ),
        "show_interest": _format_template(
            "\nShow Interest Computation\n{}Currency: PHP\nInterest Rate: {}\nTotal Number of Days: {}",
            account_summary,
            literal(f"{ANNUAL_RATE:.0%}"),
            rejected_days_line,
        ),
    }
    return look_up("op", screens, "''")


def exit_message() -> str:
    """Build the output that follows a script's last command, from ``n_commands``, ``end_reason`` and ``at_menu``."""
    return f"""concat(
        IF(n_commands > 0, {literal(BACK_TO_MENU)}, ''),
        IF(at_menu, {literal(MAIN_MENU)}, ''),
        IF(end_reason = 'end_of_input', {literal(NO_INPUT)}, {literal(GOODBYE)}))"""


def _format_days_line(days: str) -> str:
    return _format_template("Total Number of Days: {} days", days)


def _render_prompt(raw_field: str, prompt: str) -> str:
    return f"IF({raw_field} IS NULL, '', {literal(prompt)})"


def _format_template(template: str, *values: str) -> str:
    """Build an expression that fills the ``{}`` placeholders in ``template`` with ``values``, in order."""
    first, *rest = template.split("{}")
    concat_args = (
        f", {value}, {literal(text)}" for value, text in zip(values, rest, strict=True)
    )
    return f"concat({literal(first)}{''.join(concat_args)})"
