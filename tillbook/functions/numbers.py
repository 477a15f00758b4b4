"""Parse numbers from user input and validate their ranges."""

from tillbook.functions.sql import literal, when
from tillbook.functions.text import WHITE_SPACE, trim

# Spark's casts also accept '1d', '2.5f' and 'NaN', so input must match one of these patterns before it is cast.
NUMBER_PATTERN = (
    r"(?i)[+-]?(?:(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf(?:inity)?)"
)
HEXADECIMAL_PATTERN = (
    r"(?i)[+-]?0x(?:[0-9a-f]++(?:\.[0-9a-f]*+)?|\.[0-9a-f]++)(?:p[+-]?[0-9]++)?"
)
INTEGER_PATTERN = r"(?!-2147483648)(?:0|-?[1-9][0-9]*+)"

INFINITY = "double('inf')"


def parse_number(text: str, hexadecimal: bool = False) -> str:
    """Parse a decimal, infinity or (if ``hexadecimal`` is set) hex string to the nearest double; null if invalid."""
    decimal = _cast_if_matches(text, NUMBER_PATTERN, "double")
    return f"coalesce({decimal}, {parse_hexadecimal(text)})" if hexadecimal else decimal


def parse_hexadecimal(text: str) -> str:
    """Parse a hex string such as '0x1A' or '-0x1.8p-3' to the nearest double, ties to even; null if invalid.

    Input of any length is rounded only once, and overflows to infinity. The JVM parser handles this,
    but requires an exponent.
    """
    with_exponent = f"{trim(text)} || IF({text} RLIKE '[pP]', '', 'p0')"
    return when(
        _is_full_match(text, HEXADECIMAL_PATTERN),
        f"try_cast({with_exponent} AS double)",
    )


def parse_integer(text: str) -> str:
    """Parse a canonical integer within +/-2147483647; null for other input such as '05', '+5' or '2.5'."""
    return _cast_if_matches(text, INTEGER_PATTERN, "int")


def parse_error(text: str, parsed: str, reason: str) -> str:
    """Return the error code when ``parsed`` is null: EOF if ``text`` is empty, else ``reason``. Null on success."""
    return when(f"{parsed} IS NULL", f"IF({text} != '', {literal(reason)}, 'EOF')")


# Spark sorts NaN above infinity, so the upper bounds below also exclude NaN. These predicates never return null.


def is_finite(value: str) -> str:
    """Check that ``value`` is not null, NaN or infinite."""
    return f"({value} IS NOT NULL AND abs({value}) < {INFINITY})"


def is_positive(value: str) -> str:
    """Check that ``value`` is finite and greater than 0, as required for an amount or rate."""
    return f"({value} IS NOT NULL AND {value} > 0 AND {value} < {INFINITY})"


def is_non_negative(value: str) -> str:
    """Check that ``value`` is finite and at least 0, as required for a balance."""
    return f"({value} IS NOT NULL AND {value} >= 0 AND {value} < {INFINITY})"


def is_proportion(value: str) -> str:
    """Check that ``value`` is strictly between 0 and 1, as required for an annual rate."""
    return f"({value} IS NOT NULL AND {value} > 0 AND {value} < 1)"


def exceeds_tolerance(ratio: str, tolerance: float) -> str:
    """Check whether ``ratio`` deviates from 1 by more than ``tolerance``."""
    return f"({ratio} > {literal(1 + tolerance)} OR {ratio} < {literal(1 - tolerance)})"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return when(_is_full_match(text, pattern), f"try_cast({text} AS {data_type})")


def _is_full_match(text: str, pattern: str) -> str:
    anchored_pattern = rf"\A[{WHITE_SPACE}]*+{pattern}[{WHITE_SPACE}]*+\z"
    return f"{text} RLIKE {literal(anchored_pattern)}"
