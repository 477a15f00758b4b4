"""Currency codes, menu selections and the conversion formula."""

from tillbook.domain import CODES, FOREIGN_CODES
from tillbook.functions.numbers import parse_number
from tillbook.functions.sql import literal_list, look_up, when
from tillbook.functions.text import trim

# The rate column for each foreign currency in wide format.
RATE_COLUMNS = {code: f"{code.lower()}_rate" for code in FOREIGN_CODES}

# Fast path: these aliases cover nearly all input, so they are looked up before any normalisation.
_CODE_LOOKUP = {alias: code for code in CODES for alias in (code, code.lower())}
_MENU_NUMBER_LOOKUP = {
    alias: code
    for number, code in enumerate(CODES, 1)
    for alias in (f"{number}", f"[{number}]")
}
_SELECTION_LOOKUP = _MENU_NUMBER_LOOKUP | _CODE_LOOKUP


def normalise_code(text: str) -> str:
    """Trim and upper-case a currency code."""
    return f"upper({trim(text)})"


def canonical_code(text: str) -> str:
    """Return the supported currency code matching ``text``, or null."""
    return f"coalesce({_lookup_code(text, _CODE_LOOKUP)}, {_lookup_code(normalise_code(text), _CODE_LOOKUP)})"


def currency_code_error(text: str, code: str) -> str:
    """Return the rejection reason if a feed's ``text`` did not resolve to a ``code``, otherwise null."""
    return f"CASE WHEN {text} IS NULL THEN 'MISSING_CURRENCY' WHEN {code} IS NULL THEN 'INVALID_CURRENCY' END"


def clean_selection(text: str) -> str:
    """Trim a currency selection and remove tabs, line breaks and square brackets."""
    return _strip_brackets(trim(text))


def selected_code(text: str, hexadecimal: bool = False) -> str:
    """Resolve a selection to a currency code by menu number (truncated to an integer) or name; null if invalid."""
    stripped = _strip_brackets(text)
    by_number = f"get(array(NULL, {literal_list(CODES)}), try_cast({parse_number(stripped, hexadecimal)} AS int))"
    by_name = _lookup_code(normalise_code(stripped), _CODE_LOOKUP)
    return f"coalesce({_lookup_code(text, _SELECTION_LOOKUP)}, {by_number}, {by_name})"


def selection_error(text: str, code: str) -> str:
    """Return the rejection reason if a selection did not resolve to a ``code``, otherwise null."""
    return when(
        f"{code} IS NULL",
        f"IF({clean_selection(text)} != '', 'INVALID_CURRENCY', 'BLANK_SELECTION')",
    )


def lookup_rate(code: str) -> str:
    """Look up the rate for ``code`` in the row's ``RATE_COLUMNS``; PHP is always 1."""
    return look_up(code, {"PHP": "1D"} | RATE_COLUMNS)


def rate_unset_error(code: str, rate: str) -> str:
    """Return ``RATE_UNSET:<code>`` for a missing rate; null if the rate is set or ``code`` is null."""
    return when(f"{rate} IS NULL", f"concat('RATE_UNSET:', {code})")


def extract_unset_currency(reason: str) -> str:
    """Extract the currency code from a RATE_UNSET reason; null for any other reason."""
    return when(
        f"startswith({reason}, 'RATE_UNSET:')", f"substring_index({reason}, ':', -1)"
    )


def reason_category(reason: str) -> str:
    """Return the rejection reason without the currency suffix used by RATE_UNSET."""
    return f"substring_index({reason}, ':', 1)"


def convert_currency(amount: str, src_rate: str, dst_rate: str) -> str:
    """Convert ``amount`` to the target currency. Computing the cross rate first affects floating-point rounding."""
    return f"({amount} * ({src_rate} / {dst_rate}))"


def _strip_brackets(text: str) -> str:
    return rf"translate({text}, '\t\r\n[]', '')"


def _lookup_code(text: str, aliases: dict[str, str]) -> str:
    entries = literal_list(value for entry in aliases.items() for value in entry)
    return f"try_element_at(map({entries}), {text})"
