"""Format doubles as fixed-point strings.

The exact binary value is rounded half to even: 0.125 is formatted as 0.12, and 2.675, which is
stored just below the midpoint, as 2.67. Spark's built-in formatters start from the shortest decimal
representation of a double instead, so they misformat some half cents and most values above 1e15.
"""

import math

from tillbook.functions.numbers import is_finite
from tillbook.functions.sql import literal

MAX_DIGITS = 8

_LONG_LIMIT = literal(2.0**63)
_LIMB_DIGITS = 9
_LIMB_BASE = 10**_LIMB_DIGITS
_LIMB_BITS = 29


def format_money(value: str, digits: int = 2, missing: str = "NA") -> str:
    """Format ``value`` to ``digits`` decimal places, without thousands separators or an exponent.

    Null and non-finite values are formatted as ``missing``. The generated expression references
    ``value`` many times, so pass a column rather than a long expression.
    """
    if not 0 <= digits <= MAX_DIGITS:
        raise ValueError(f"digits must lie between 0 and {MAX_DIGITS}, not {digits}")
    magnitude = f"abs({value})"
    regular_text = f"string(bigint(rint({magnitude})))"
    large_text = _format_large_double(magnitude)
    if digits:
        integer_part = f"floor({magnitude}) + int({magnitude} % 1 >= {literal(_min_value_rounding_to_one(digits))})"
        regular_text = f"concat({integer_part}, '.', lpad({_round_scaled_fraction(magnitude, 10**digits)} % {10**digits}, {digits}, '0'))"
        large_text = f"concat({large_text}, '.', repeat('0', {digits}))"
    sign = f"IF({value} < 0 OR {value} = 0 AND string({value}) = '-0.0', '-', '')"
    formatted = (
        f"concat({sign}, IF({magnitude} < {_LONG_LIMIT}, {regular_text}, {large_text}))"
    )
    return f"IF({is_finite(value)}, {formatted}, {literal(missing)})"


def percent(proportion: str, missing: str = "NA") -> str:
    """Format a proportion as a whole-number percentage, such as '5%'."""
    return f"concat({format_money(f'({proportion} * 100)', 0, missing)}, '%')"


def to_display_cents(value: str) -> str:
    """Convert a value between 0 and 1e16 to cents, with the same rounding as ``format_money``."""
    return f"(floor({value}) * 100 + {_round_scaled_fraction(value, 100)})"


def _round_scaled_fraction(magnitude: str, scale: int) -> str:
    """Multiply the fractional part of ``magnitude`` by ``scale`` and round the exact product to an integer.

    The floating-point product can only round incorrectly on a tie. In that case, the sign of its rounding
    error shows which side of the midpoint the true product is on. The error is exact because the fraction
    is split into high and low parts with few enough bits to be multiplied without rounding.
    """
    fraction = f"({magnitude} % 1)"
    product = f"({fraction} * {scale})"
    high = f"double(float({fraction}))"
    error = f"({high} * {scale} - {product}) + ({fraction} - {high}) * {scale}"
    return f"bigint(rint({product} + IF({product} % 1 = 0.5D, signum({error}) / 4, 0)))"


def _min_value_rounding_to_one(digits: int) -> float:
    midpoint = float(f"0.{'9' * digits}5")
    return midpoint if round(midpoint, digits) == 1 else math.nextafter(midpoint, 1)


def _format_large_double(magnitude: str) -> str:
    """Format the exact digits of a double that overflows a long by left-shifting its mantissa in base-1e9 limbs."""
    exponent = f"(int(log2({magnitude})) - 56)"
    mantissa = f"bigint({magnitude} / pow(2, {exponent}))"
    shifts = f"array_append(array_repeat({_LIMB_BITS}, int({exponent} DIV {_LIMB_BITS})), {exponent} % {_LIMB_BITS})"
    total = "(shiftleft(limb, bits) + done[0])"
    limbs = f"""aggregate({shifts}, array({mantissa} DIV {_LIMB_BASE}, {mantissa} % {_LIMB_BASE}), (limbs, bits) ->
        aggregate(reverse(limbs), array(0L), (done, limb) ->
            concat(array({total} DIV {_LIMB_BASE}, {total} % {_LIMB_BASE}), slice(done, 2, size(done)))))"""
    return f"trim(LEADING '0' FROM array_join(transform({limbs}, limb -> lpad(limb, {_LIMB_DIGITS}, '0')), ''))"
