"""Test that hexadecimal parsing is correctly rounded and opt-in."""

import math
from random import Random

import pyarrow as pa

from tests.building import session, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tillbook.functions.numbers import parse_number
from tillbook.plans.ledger.books import closing_balances
from tillbook.plans.ledger.versions import hex_number_impact

INVALID_HEX_STRINGS = [
    "0x",
    "0x.",
    "0x1p",
    "0xp1",
    "0x1.2.3",
    "0xg",
    "0x1p1.5",
    "0x1p1f",
    "0x 1",
    "00x1",
    "--0x1",
    "0x1\xa0",
]


def random_hexadecimal(rng: Random) -> str:
    """Generate a random hexadecimal float string, often at or near the midpoint between two adjacent doubles."""
    digits = "".join(
        rng.choices(
            rng.choice(["0123456789abcdefABCDEF", "08", "0f"]), k=rng.randint(1, 14)
        )
    )
    digits += rng.choice(
        ["", "8", "4", "c", "8" + "0" * 30, "8" + "0" * 30 + "1", "7" + "f" * 30]
    )
    point = rng.randint(0, len(digits))
    mantissa = rng.choice([digits, f"{digits[:point]}.{digits[point:]}"])
    exponent = rng.choice(
        [0, 1024 - 4 * point, -1022 - 4 * point, -1074 - 4 * point]
    ) + rng.randint(-6, 6)
    return (
        rng.choice(["0x", "+0X", " -0x"])
        + mantissa
        + rng.choice(["", f"p{exponent}", f"P{exponent:+06d}\r\n"])
    )


def nearest_double(text: str) -> float:
    try:
        return float.fromhex(text)
    except OverflowError:
        return -math.inf if "-0x" in text else math.inf


def test_hex_strings_parse_to_nearest_double(spark):
    rng = Random(16)
    texts = [random_hexadecimal(rng) for _ in range(20_000)]
    texts += [
        "0x1p-1075",
        "0x3p-1075",
        "-0x0",
        "0x0p99999999999",
        "0x1p99999999999",
        "0x1p-99999999999",
        "0x1e5",
    ]
    texts += [f"0x.{'0' * 5000}1p20004", f"0x{'f' * 5000}p-20000"]
    expected = (
        {text: nearest_double(text) for text in texts}
        | dict.fromkeys(INVALID_HEX_STRINGS)
        | {"1e1": 10.0}
    )
    df = spark.createDataFrame(pa.table({"text": list(expected)}))
    actual = df.selectExpr("text", parse_number("text", hexadecimal=True)).collect()
    assert [
        (text, value) for text, value in actual if repr(value) != repr(expected[text])
    ] == []
    assert df.filter(f"{parse_number('text')} IS NOT NULL").collect() == [("1e1",)]


def test_hex_number_impact_matches_hand_computed_example(spark, tmp_path):
    raw_commands = [
        ("deposit", "1", "5"),
        ("deposit", "1", "0x1A"),
        ("deposit", "1", "1"),
        ("withdraw", "1", "30"),
        ("record_rate", "[0]x2", "0x1.8p1"),
        ("deposit", "USD", "2"),
        ("show_interest", "0x2"),
        ("deposit", "1", "-0x1"),
    ]
    data_dir = write_tables(
        tmp_path, commands=session(1, *raw_commands) + session(2, raw_commands[0])
    )
    expected_changes = [
        (
            1,
            2,
            "deposit",
            "rejected",
            "NOT_A_NUMBER",
            None,
            "applied",
            None,
            26.0,
            31.0,
        ),
        (
            1,
            4,
            "withdraw",
            "rejected",
            "INSUFFICIENT_FUNDS",
            30.0,
            "applied",
            None,
            30.0,
            2.0,
        ),
        (
            1,
            5,
            "record_rate",
            "rejected",
            "INVALID_CURRENCY",
            None,
            "applied",
            None,
            None,
            2.0,
        ),
        (
            1,
            6,
            "deposit",
            "rejected",
            "RATE_UNSET:USD",
            None,
            "applied",
            None,
            6.0,
            8.0,
        ),
        (
            1,
            8,
            "deposit",
            "rejected",
            "NOT_A_NUMBER",
            None,
            "rejected",
            "BAD_AMOUNT",
            None,
            8.0,
        ),
    ]
    assert_same_rows(hex_number_impact(spark, data_dir), expected_changes)
    balances = closing_balances(spark, data_dir, hexadecimal=True)
    assert_same_rows(balances.select("session_id", "balance_php"), [(1, 8.0), (2, 5.0)])


def test_hex_number_impact_matches_reference_sql_on_edge_cases(
    splitting, tmp_path, awkward_rows
):
    rng = Random(1)
    texts = [
        "0x2",
        "0X.4p4",
        "0\t[x]3",
        "0x1A",
        "0x1p1024",
        "0x1p-1074",
        "0x1.00000000000008000001",
        *INVALID_HEX_STRINGS[:3],
    ]
    distinct = {
        (row["session_id"], row["seq"]): row for row in awkward_rows["commands"]
    }.values()
    fields = ["amount_raw", "currency_raw", "currency2_raw", "days_raw"]
    commands = [
        row if rng.randrange(9) else row | {rng.choice(fields): rng.choice(texts)}
        for row in distinct
    ]
    data_dir = write_tables(tmp_path, commands=commands * 2)
    assert_matches_sql(
        hex_number_impact(splitting, data_dir), "hex_number_impact", data_dir
    )
