"""Random tables that are dense in edge cases. All names and all broken text are made up for the tests.

Positions are negative, huge and far apart, so that short sequences span many blocks. Times
fall on a coarse grid, so that ties and exact boundaries are common.
"""

from datetime import datetime
from math import inf, nan
from random import Random

from tests.building import at
from tillbook.domain import CODES

CURRENCY_SELECTIONS = [
    *CODES,
    "1",
    "1",
    "1",
    "php",
    "2",
    "[2]",
    " usd ",
    "U\t[S]D",
    "2.9",
    "[ 3 ]",
    "+4",
    "5e0",
    "06",
    "uſd",
]
BAD_CURRENCY_SELECTIONS = [
    None,
    "",
    " ",
    "[]",
    "[ ]",
    "0",
    "0.9",
    "7",
    "-2147483648",
    "inf",
    "1e99",
    "xau",
    "\xa0usd",
    "ＵＳＤ",
    "é",
]
AMOUNTS = [
    "0.1",
    "0.2",
    "0.3",
    "0.30000000000000004",
    "1",
    "5.",
    ".5",
    "10",
    "+25",
    " 40\r\n",
    "1E2",
    "0.005",
    "2.675",
]
EXTREME_AMOUNTS = ["1e308", "1.7e308", "1e-320", "1e23", "9007199254740993"]
BAD_AMOUNTS = [None, "", " ", "0", "-0", "-1", "1e-999", "1e999", "-Inf", "\tINFINITY "]
BAD_AMOUNTS += ["NaN", "1d", "1_0", "5 ", "."]
DAYS = [
    "1",
    "2",
    " 3\t",
    "30",
    None,
    "",
    " ",
    "0",
    "-0",
    "-5",
    "05",
    "+5",
    "2.5",
    "2147483648",
    "-2147483648",
    "３",
]
NAMES = [
    "Ana",
    " Ana\r",
    "ana",
    "Ana\xa0",
    "Bo\nLee",
    "C\\D",
    "(not registered)",
    "𝒵oë",
    None,
    "",
    " \t\r\n",
]
FEED_CODES = [*CODES * 4, "usd", " Eur\t", None, "", "2", "[USD]", "\xa0USD"]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -0.0, -1.0]
STRIDES = [1, 1, 1, 1, 1, 1, 1, 2, 7, 20_000, 40_000]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Event tables are shuffled and include duplicate deliveries."""
    rng = Random(seed)
    event_tables = {
        "commands": _generate_commands(rng),
        "console_lines": _generate_console_lines(rng),
        "conversions": _generate_conversions(rng),
        "rate_quotes": _generate_quotes(rng),
    }
    for rows in event_tables.values():
        rows += rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * 50
        rng.shuffle(rows)
    rate_card = {
        "PHP": 2.0,
        "USD": 52.0,
        "JPY": 0.35,
        "GBP": nan,
        "EUR": -1.0,
        "cny": 7.0,
        "XAU": 9.0,
    }
    return event_tables | {
        "opening_state": _generate_opening_states(rng),
        "accounts": _generate_accounts(rng),
        "rate_card": [{"code": code, "rate": rate} for code, rate in rate_card.items()],
    }


def _sample_with_outliers(rng: Random, values, outliers, outlier_prob: float = 0.12):
    return rng.choice(outliers if rng.random() < outlier_prob else values)


def _near(rng: Random, minutes: int) -> datetime:
    return at(minutes=minutes, microseconds=_sample_with_outliers(rng, [0], [1, -1]))


def _generate_positions(rng: Random, count: int) -> list[int]:
    position = rng.choice([0, 0, 0, -70_000, 2**32 - 50_000])
    positions = []
    for _ in range(count):
        position += _sample_with_outliers(rng, STRIDES, [2**33, 2**50], 0.01)
        positions.append(position)
    return positions


def _generate_raw_fields(rng: Random, extreme: float) -> dict:
    return {
        "currency_raw": _sample_with_outliers(
            rng, CURRENCY_SELECTIONS, BAD_CURRENCY_SELECTIONS
        ),
        "amount_raw": _sample_with_outliers(
            rng,
            [_sample_with_outliers(rng, AMOUNTS, EXTREME_AMOUNTS, extreme)],
            BAD_AMOUNTS,
        ),
        "currency2_raw": _sample_with_outliers(
            rng, CURRENCY_SELECTIONS, BAD_CURRENCY_SELECTIONS
        ),
        "name_raw": _sample_with_outliers(
            rng, [f"Holder {rng.randrange(60)}"], NAMES, 0.3
        ),
        "days_raw": rng.choice(DAYS),
    }


def _generate_commands(rng: Random) -> list[dict]:
    ops = (
        ["deposit"] * 6
        + ["withdraw"] * 6
        + ["record_rate"] * 4
        + ["exchange", "show_interest"] * 2
        + ["register"]
    )
    rows = []
    for session_id in range(-5, 55):
        count = 700 if session_id == 0 else rng.choice([1, 2, 10, 30, 60])
        minutes = rng.randrange(40, 70) * 1440
        for seq in _generate_positions(rng, count):
            minutes += rng.choice([0, 0, 15, 15, 30, 30, 45, 60, 720])
            entered_at = _near(
                rng, minutes + _sample_with_outliers(rng, [0], [480, -1440])
            )
            rows.append(
                _generate_raw_fields(rng, extreme=0.3 if session_id % 7 == 3 else 0)
                | {
                    "session_id": session_id,
                    "seq": seq,
                    "op": _sample_with_outliers(
                        rng, ops, [None, "", "Deposit", " withdraw", "invalid"], 0.03
                    ),
                    "entered_at": (
                        None
                        if session_id == 1
                        else _sample_with_outliers(rng, [entered_at], [None])
                    ),
                    "received_at": at(
                        minutes=minutes
                        + _sample_with_outliers(rng, [0], [60, 75, 20_000])
                    ),
                }
            )
    return rows


def _generate_console_lines(rng: Random) -> list[dict]:
    rows = []
    for script_id in range(150):
        lines = []
        for _ in range(200 if script_id == 0 else rng.randrange(1, 12)):
            currency, amount, target, name, days = _generate_raw_fields(
                rng, extreme=0.4 * (script_id % 7 == 3)
            ).values()
            if script_id == 0:
                currency = rng.choice(CODES[1:])
                amount = rng.choice(AMOUNTS)
            money_inputs = (
                [currency, amount] if currency in CURRENCY_SELECTIONS else [currency]
            )
            inputs_by_choice = {
                " 1": [name],
                "2": money_inputs,
                "2\r": money_inputs,
                "3": money_inputs,
                "4": [*money_inputs, target],
                "5": money_inputs,
            }
            inputs_by_choice |= {"6": [days], "9": []}
            choice = rng.choice(list(inputs_by_choice))
            answer = _sample_with_outliers(
                rng, ["Y", " y\r"], ["N", None, "yes"], 0.04 * bool(script_id)
            )
            lines += [choice, *inputs_by_choice[choice], answer]
        lines += ["0", "2"]
        lines = lines[: max(1, len(lines) - rng.randrange(7))]
        rows += [
            {"script_id": script_id, "line_no": line_no, "line_text": line}
            for line_no, line in zip(_generate_positions(rng, len(lines)), lines)
        ]
    return rows


def _generate_opening_states(rng: Random) -> list[dict]:
    rows = []
    for session_id in range(0, 90):
        rates = [
            {
                "code": code,
                "rate": _sample_with_outliers(rng, [50.0, 0.4], EDGE_CASE_NUMBERS, 0.3),
            }
            for code in CODES
        ]
        rates[0]["rate"] = _sample_with_outliers(rng, [1.0], [None, 2.0, nan], 0.05)
        malformed_rates = [
            None,
            [],
            rates[::-1],
            rates[:-1],
            [None, *rates],
            [{"code": "PHP", "rate": None}, *rates],
            rates * 2,
        ]
        rows.append(
            {
                "session_id": session_id,
                "holder_name": rng.choice(NAMES),
                "balance_php": (
                    _sample_with_outliers(rng, [0.0, 0.3, 75.5], EDGE_CASE_NUMBERS)
                    if session_id
                    else 10.0
                ),
                "rates": (
                    _sample_with_outliers(rng, [rates], malformed_rates)
                    if session_id
                    else rates
                ),
                "annual_rate": _sample_with_outliers(
                    rng, [0.05, 0.1], [*EDGE_CASE_NUMBERS, 1.0], 0.05
                ),
                "last_seq": _sample_with_outliers(
                    rng, [0, 3, 50_000, -80_000], [None, 2**60], 0.05
                ),
            }
        )
    return [row for row in rows if row["session_id"] % 5 != 4]


def _generate_accounts(rng: Random) -> list[dict]:
    balances = [1000.0] * 6 + [
        0.125,
        0.375,
        0.005,
        1.005,
        2.675,
        0.995,
        -0.001,
        1e13,
        1e15 + 0.125,
        1e23,
        1e150,
    ]
    rates = [0.05, 0.05, 0.025, 0.005, 0.01, 0.995]
    return [
        {
            "account_key": key,
            "holder_name": rng.choice(
                [*NAMES, "A name that is much wider than its field of the export"]
            ),
            "balance_php": _sample_with_outliers(
                rng, [*balances, rng.randrange(10**8) / 100], EDGE_CASE_NUMBERS
            ),
            "annual_rate": _sample_with_outliers(
                rng, rates, [*EDGE_CASE_NUMBERS, 1.0, 5.0, 1e307, 1e9]
            ),
            "term_days": (
                _sample_with_outliers(
                    rng, [1, 2, 30, 31, 90, 91, 365, 366], [None, 0, -3]
                )
                if key
                else 9000
            ),
        }
        for key in range(-3, 150)
    ]


def _generate_conversions(rng: Random) -> list[dict]:
    rows = []
    for conversion_id in rng.sample(range(-100, 5000), 900):
        minutes = rng.choice([-1, 0, 30, 59, 60]) * 1440 + rng.randrange(-4, 6) * 30
        rows.append(
            {
                "conversion_id": conversion_id,
                "account_key": _sample_with_outliers(
                    rng, [1, 1, 2], [None, rng.randrange(400)], 0.3
                ),
                "amount": _sample_with_outliers(
                    rng, [1.0, 0.1, 250.75, 1e6], EDGE_CASE_NUMBERS
                ),
                "src": rng.choice(FEED_CODES),
                "dst": rng.choice(FEED_CODES),
                "requested_at": _near(rng, minutes),
                "received_at": at(
                    minutes=minutes
                    + _sample_with_outliers(rng, [0], [30, 20_160, 200_000])
                ),
            }
        )
    return rows


def _generate_quotes(rng: Random) -> list[dict]:
    rows = []
    for quote_id in rng.sample(range(-100, 5000), 900):
        minutes = rng.choice(
            [day for day in range(70) if day % 7 < 5]
        ) * 1440 + rng.choice([0, 0, 30, 60, 1410])
        code = rng.choice(FEED_CODES)
        rates = (
            [7.0] if code == "CNY" else [100.0, 100.0, 105.0, 95.0, 90 + quote_id / 250]
        )
        rows.append(
            {
                "quote_id": quote_id,
                "desk": rng.choice(["north", "North", "south", None]),
                "code": code,
                "rate": _sample_with_outliers(rng, rates, EDGE_CASE_NUMBERS),
                "quoted_at": _near(rng, minutes),
                "received_at": at(
                    minutes=minutes + _sample_with_outliers(rng, [0], [30, 20_160])
                ),
            }
        )
    return rows
