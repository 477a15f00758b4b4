"""Expressions over validated commands or ledger rows. The predicates never evaluate to null."""

from tillbook.domain import NOT_REGISTERED
from tillbook.functions.sql import literal, literal_list

HAS_INSUFFICIENT_FUNDS = "(reason <=> 'INSUFFICIENT_FUNDS')"

# A withdrawal that passed the earlier validations and reached the balance check.
FUNDS_CHECKED = f"(op <=> 'withdraw' AND reason IS NULL OR {HAS_INSUFFICIENT_FUNDS})"

# Best-effort event time: the terminal's timestamp, falling back to the arrival time.
EVENT_TIME = "coalesce(entered_at, received_at)"


def is_op(*ops: str) -> str:
    """Match commands whose operation is in ``ops``."""
    return f"(op IS NOT NULL AND op IN ({literal_list(ops)}))"


def is_successful_op(*ops: str) -> str:
    """Match commands whose operation is in ``ops`` and that have passed all checks so far."""
    return f"(reason IS NULL AND op IN ({literal_list(ops)}))"


def is_rate_update(code: str | None = None) -> str:
    """Match commands that record a rate for ``code``, or for any foreign currency if it is omitted."""
    currency_filter = f"code = {literal(code)}" if code else "code != 'PHP'"
    return f"({is_successful_op('record_rate')} AND {currency_filter})"


def holder_display_name(holder_name: str) -> str:
    """Return the account holder's name, or a placeholder for an unregistered account."""
    return f"coalesce({holder_name}, {literal(NOT_REGISTERED)})"
