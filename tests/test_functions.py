"""Test row-level SQL expressions against hand-computed values and Python's exact formatting."""

import math
import struct
import sys
from datetime import date
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import at
from tests.teller import CommandRejectedError, parse_field
from tillbook.functions import currency, numbers, text
from tillbook.functions.interest import compound_balance, one_day_interest
from tillbook.functions.money import format_money, percent, to_display_cents
from tillbook.functions.sql import literal
from tillbook.functions.utc import utc_date


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a function that evaluates a SQL expression over values loaded into column ``x``."""

    def run(expression: str, values, data_type=None) -> list:
        df = spark.createDataFrame(pa.table({"x": pa.array(list(values), data_type)}))
        return df.selectExpr(expression).toArrow().column(0).to_pylist()

    return run


def parsed_value_or_reason(field: str) -> str:
    """Build a SQL expression that returns a raw field's parsed value as a string, or its rejection reason."""
    if field == "currency_raw":
        return f"coalesce({currency.selected_code('x')}, {currency.selection_error('x', 'NULL')})"
    if field == "amount_raw":
        return f"coalesce(string({numbers.parse_number('x')}), {numbers.parse_error('x', 'NULL', 'NOT_A_NUMBER')})"
    return f"coalesce(string({numbers.parse_integer('x')}), {numbers.parse_error('x', 'NULL', 'NOT_AN_INTEGER')})"


# The malformed inputs in these cases are synthetic.
RAW_FIELD_CASES = {
    "currency_raw": {
        "PHP": ["1", "php", "[ 1 ]", "1e0"],
        "USD": ["[2]", "2", " usd ", "U[S]D", "2.9", "\tusd", "U\tSD", "02"],
        "CNY": ["6.999"],
        "BLANK_SELECTION": [None, "", "   ", "[]", "[\t]"],
        "INVALID_CURRENCY": [
            "[ ]",
            "0",
            "0.9",
            "7",
            "-2",
            "XAU",
            "inf",
            "2d",
            "２",
            "\xa0usd",
            "2\u2028",
        ],
    },
    "amount_raw": {
        "12.0": [" 12 ", "+12.", "1.2E1"],
        "0.5": [".5"],
        "Infinity": ["inf", " INFINITY\r", "1e999", "9" * 400],
        "0.0": ["1e-999"],
        "EOF": [None, ""],
        "NOT_A_NUMBER": [
            *"abc NaN 1d 2.5f 1_0 0x1A 1,000 . 1e".split(),
            "   ",
            "5\x85",
            "\x0b5",
            "9" * 9999 + "x",
        ],
    },
    "days_raw": {
        "5": ["5", " 5 "],
        "0": ["0"],
        "-2147483647": ["-2147483647"],
        "EOF": [None, ""],
        "NOT_AN_INTEGER": [
            "05",
            "+5",
            "-0",
            "2.5",
            "1e2",
            "3000000000",
            "-2147483648",
            "x",
            " ",
        ],
    },
}


@pytest.mark.parametrize("field", RAW_FIELD_CASES)
def test_raw_field_parsing_matches_expected_values(evaluate, field):
    expected = {
        raw: result for result, texts in RAW_FIELD_CASES[field].items() for raw in texts
    }
    assert (
        dict(zip(expected, evaluate(parsed_value_or_reason(field), expected)))
        == expected
    )


@pytest.mark.parametrize("field", RAW_FIELD_CASES)
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("0127.eE+-[] \tusdinf", max_size=4), min_size=100, max_size=100)
)
def test_raw_field_parsing_matches_reference_parser(evaluate, field, texts):
    for raw, result in zip(texts, evaluate(parsed_value_or_reason(field), texts)):
        try:
            expected = parse_field(field, raw)
        except CommandRejectedError as error:
            expected = error.args[0]
        assert type(expected)(result) == expected, raw


def test_canonical_code_rejects_numbers_and_brackets(evaluate):
    codes = evaluate(
        currency.canonical_code("x"), ["USD", "\teUr\r\n", "2", "[USD]", "", None]
    )
    assert codes == ["USD", "EUR", None, None, None, None]


def test_conversion_computes_cross_rate_first(evaluate):
    assert evaluate(currency.convert_currency("x", "60D", "52D"), [100.0]) == [
        115.38461538461537
    ]


def test_interest_formulas(evaluate):
    assert evaluate(one_day_interest("x", "0.05D"), [5200.0]) == [0.7123287671232877]
    balances = evaluate(compound_balance("1000D", "0.05D", "x"), [0, 1, 2, 3])
    assert balances == [
        1000,
        1000.1369863013698,
        1000.2739913679864,
        1000.4110152024203,
    ]
    compounded_zero, compounded_one = evaluate(
        compound_balance("x", "0.9D", "2000000000"), [0.0, 1.0]
    )
    assert math.isnan(compounded_zero) and compounded_one == math.inf


def rounding_edge_cases() -> list[float]:
    rng = Random(7)
    ties = [
        (cents + 0.5) / 100
        for scale in (10**2, 10**6, 10**14)
        for cents in rng.sample(range(scale), 100)
    ]
    powers = [
        2.0**exponent for exponent in (-1074, -3, -1, 52, 53, 62, 63, 64, 85, 86, 1023)
    ]
    ties += [0.995, 0.999999995]
    bit_patterns = struct.unpack("300d", rng.randbytes(2400))
    adjacent = [
        math.nextafter(value, direction)
        for value in ties + powers
        for direction in (0, math.inf)
    ]
    known_cases = [
        0.0,
        -0.0,
        -0.001,
        0.005,
        0.375,
        1.005,
        2.5,
        2.675,
        99.995,
        1e15 + 0.125,
        1e20,
        1e23,
        sys.float_info.max,
    ]
    return [
        value
        for value in (*ties, *powers, *bit_patterns, *adjacent, *known_cases)
        if math.isfinite(value)
    ]


@pytest.mark.parametrize("digits", [0, 2, 8])
def test_format_money_rounds_exact_binary_value(evaluate, digits):
    values = rounding_edge_cases()
    assert evaluate(format_money("x", digits), values) == [
        f"{value:.{digits}f}" for value in values
    ]


def test_display_cents_match_formatted_amount(evaluate):
    values = [abs(value) for value in rounding_edge_cases() if abs(value) < 1e16]
    assert evaluate(to_display_cents("x"), values) == [
        int(f"{value:.2f}".replace(".", "")) for value in values
    ]


def test_formatting_uses_placeholder_for_null_and_non_finite_values(evaluate):
    assert (
        evaluate(
            format_money("x", missing="n/a"), [None, math.nan, math.inf, -math.inf]
        )
        == ["n/a"] * 4
    )
    assert evaluate(percent("x"), [0.05, 0.025, None, 1e307]) == [
        "5%",
        "2%",
        "NA%",
        "NA%",
    ]
    with pytest.raises(ValueError, match="digits"):
        format_money("x", digits=9)


def test_alignment_counts_code_points_and_never_truncates(evaluate):
    values = ["ab", "𝒵", "", "abcdefg"]
    assert evaluate(text.align_left("x", 5), values) == [
        "ab   ",
        "𝒵    ",
        "     ",
        "abcdefg",
    ]
    assert evaluate(text.align_right("x", 5), values) == [
        "   ab",
        "    𝒵",
        "     ",
        "abcdefg",
    ]
    assert evaluate(text.align_centre("x", 5), values) == [
        " ab  ",
        "  𝒵  ",
        "     ",
        "abcdefg",
    ]


def test_dates_are_utc_in_any_session_time_zone(evaluate):
    timestamps = [at(), at(microseconds=-1), at(days=-19723, microseconds=-1), None]
    assert evaluate(utc_date("x"), timestamps) == [
        date(2024, 1, 1),
        date(2023, 12, 31),
        date(1969, 12, 31),
        None,
    ]


def test_literals_round_trip_through_sql_parser(evaluate):
    for value in ["it's \\n, not\ta\r\nbreak", 0.1, 1e-300, -3]:
        assert evaluate(literal(value), [0]) == [value]
