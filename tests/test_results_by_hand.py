"""Check each job's full output on small inputs against hand-computed rows. All holders and sessions are fictional."""

from datetime import date
from math import inf, log, sqrt

import pytest

from tests.building import at, make_opening_state, session, write_tables
from tests.comparing import assert_same_rows
from tests.running import get_selected_params, started
from tillbook.catalog import jobs
from tillbook.domain import CODES

JAN_1, JAN_2, JAN_3, JAN_29, JAN_30 = (date(2024, 1, day) for day in (1, 2, 3, 29, 30))
FEB_1 = date(2024, 2, 1)


def with_timestamps(day: int, commands: list[dict], hours_late: int = 0) -> list[dict]:
    return [
        row
        | {"entered_at": at(days=day), "received_at": at(days=day, hours=hours_late)}
        for row in commands
    ]


def quotes(*specs: tuple) -> list[dict]:
    """Build quote rows from (code, rate, days since the start of the year) tuples, with IDs starting at 1."""
    return [
        {
            "quote_id": quote_id,
            "code": code,
            "rate": rate,
            "quoted_at": at(days=day),
            "received_at": at(days=day),
        }
        for quote_id, (code, rate, day) in enumerate(specs, 1)
    ]


def make_conversion_requests(*specs: tuple) -> list[dict]:
    """Build conversion rows from (account_key, amount, src, dst, hour) tuples, with IDs starting at 1."""
    return [
        dict(zip(["account_key", "amount", "src", "dst"], fields))
        | {
            "conversion_id": conversion_id,
            "requested_at": at(hours=hour),
            "received_at": at(hours=hour),
        }
        for conversion_id, (*fields, hour) in enumerate(specs, 1)
    ]


# Session 1 deposits USD at a rate of 50, lowers the rate to 40, attempts two overdrafts and closes with 300 PHP.
TRADER_COMMANDS = session(
    1,
    ("deposit", "USD", "10"),
    ("register", "Ana"),
    ("record_rate", "USD", "50"),
    ("deposit", "USD", "10"),
    ("record_rate", "USD", "40"),
    ("withdraw", "USD", "20"),
    ("withdraw", "PHP", "600"),
    ("withdraw", "USD", "5"),
    ("exchange", "USD", "1", "EUR"),
)
# Session 2 is delivered twice, and its first command arrives an hour after the others.
SAVER_COMMANDS = session(
    2,
    ("deposit", "1", "70"),
    ("register", " Ana "),
    ("deposit", "1", "100"),
    ("Deposit",),
    stride=10,
)
SAVER_DELIVERED_COMMANDS = [
    *with_timestamps(31, SAVER_COMMANDS[:1], hours_late=1),
    *with_timestamps(31, SAVER_COMMANDS[1:]),
] * 2

BANK_TABLES = {
    "commands": [
        *with_timestamps(29, TRADER_COMMANDS[:7]),
        *with_timestamps(31, TRADER_COMMANDS[7:]),
        *SAVER_DELIVERED_COMMANDS,
    ],
    "opening_state": [make_opening_state(1, 0.0, USD=55.0)],
    "rate_card": [{"code": "USD", "rate": 56.0}],
    "rate_quotes": 2
    * quotes(
        ("USD", 50, 0.5),
        ("USD", 60, 0.75),
        (" eur ", 64, 1),
        ("USD", 52, 2.25),
        ("PHP", 1, 9),
        ("USD", -1, 9),
    ),
    "conversions": 2
    * make_conversion_requests(
        (1, 10, "USD", "PHP", 13),
        (1, 10, " usd ", "PHP", 25),
        (9, 15, "EUR", "USD", 26),
        (1, 1, "EUR", "PHP", 13),
        (None, -1, "2", None, 13),
    ),
    # An annual rate of 36.5% is a daily rate of 0.1%.
    "accounts": [
        {
            "account_key": 1,
            "holder_name": " Ana ",
            "balance_php": 1000.0,
            "annual_rate": 0.365,
            "term_days": 2,
        },
        {
            "account_key": 2,
            "holder_name": "\t",
            "balance_php": 4.0,
            "annual_rate": 0.365,
            "term_days": 3,
        },
        {
            "account_key": 3,
            "holder_name": "Ben",
            "balance_php": -0.125,
            "annual_rate": None,
            "term_days": 0,
        },
    ],
}

TRADER_LEDGER = [
    (1, 1, "deposit", "rejected", "RATE_UNSET:USD", None, 0.0, 0.0),
    (1, 2, "register", "applied", None, None, 0.0, 0.0),
    (1, 3, "record_rate", "applied", None, None, 0.0, 0.0),
    (1, 4, "deposit", "applied", None, 500.0, 0.0, 500.0),
    (1, 5, "record_rate", "applied", None, None, 500.0, 500.0),
    (1, 6, "withdraw", "rejected", "INSUFFICIENT_FUNDS", 800.0, 500.0, 500.0),
    (1, 7, "withdraw", "rejected", "INSUFFICIENT_FUNDS", 600.0, 500.0, 500.0),
    (1, 8, "withdraw", "applied", None, 200.0, 500.0, 300.0),
    (1, 9, "exchange", "rejected", "RATE_UNSET:EUR", None, 300.0, 300.0),
]
SAVER_LEDGER_TAIL = [
    (2, 30, "deposit", "applied", None, 100.0, 0.0, 100.0),
    (2, 40, "Deposit", "rejected", "INVALID_OP", None, 100.0, 100.0),
]

EXPECTED_LEDGER_RESULTS = {
    "ledger_replay": [
        *TRADER_LEDGER,
        (2, 10, "deposit", "applied", None, 70.0, 0.0, 70.0),
        (2, 20, "register", "applied", None, None, 70.0, 0.0),
        *SAVER_LEDGER_TAIL,
    ],
    "stream_ledger": [
        *TRADER_LEDGER,
        (2, 10, "deposit", "rejected", "LATE_COMMAND", None, None, None),
        (2, 20, "register", "applied", None, None, 0.0, 0.0),
        *SAVER_LEDGER_TAIL,
    ],
    "amount_in_php": [
        (1, 1, "deposit", "USD", 10.0, None, None, "RATE_UNSET:USD"),
        (1, 4, "deposit", "USD", 10.0, 50.0, 500.0, None),
        (1, 6, "withdraw", "USD", 20.0, 40.0, 800.0, None),
        (1, 7, "withdraw", "PHP", 600.0, 1.0, 600.0, None),
        (1, 8, "withdraw", "USD", 5.0, 40.0, 200.0, None),
        (2, 10, "deposit", "PHP", 70.0, 1.0, 70.0, None),
        (2, 30, "deposit", "PHP", 100.0, 1.0, 100.0, None),
    ],
    "daily_cash_flow": [
        ("day_code", JAN_30, "USD", 1, 500.0, 0, 0.0, 1),
        ("day_code", FEB_1, "USD", 0, 0.0, 1, 200.0, 1),
        ("day_code", FEB_1, "PHP", 2, 170.0, 0, 0.0, 1),
        ("day", JAN_30, None, 1, 500.0, 0, 0.0, 1),
        ("day", FEB_1, None, 2, 170.0, 1, 200.0, 2),
        ("code", None, "USD", 1, 500.0, 1, 200.0, 1),
        ("code", None, "PHP", 2, 170.0, 0, 0.0, 1),
        ("all", None, None, 3, 670.0, 1, 200.0, 2),
    ],
    "holder_totals": [("Ana", 2, 0, 400.0, 1)],
    "ledger_reconciliation": [
        (1, 0, 0.0, 0.0, 0.0, True),
        (1, 1, 500.0, 200.0, 300.0, True),
        (2, 0, 70.0, 0.0, 70.0, True),
        (2, 1, 100.0, 0.0, 100.0, True),
    ],
    "top_daily_movements": [
        (JAN_30, "deposit", 1, 1, 4, "USD", 10.0, 500.0),
        (FEB_1, "deposit", 1, 2, 30, "PHP", 100.0, 100.0),
        (FEB_1, "deposit", 2, 2, 10, "PHP", 70.0, 70.0),
        (FEB_1, "withdraw", 1, 1, 8, "USD", 5.0, 200.0),
    ],
    "monthly_interest_accrual": [
        (1, JAN_1, 2, 500.0, 500.0, 50 / 365),
        (1, FEB_1, 1, 300.0, 300.0, 15 / 365),
        (2, FEB_1, 1, 100.0, 100.0, 5 / 365),
    ],
}

EXPECTED_BEHAVIOUR_RESULTS = {
    "rate_edit_gains": [(1, 8, "USD", 4, 50.0, 40.0, 5.0, 50.0)],
    "off_market_rates": [(1, 5, "USD", 40.0, 52.0, 40 / 52, 1, 200.0)],
    "session_funnel": [(JAN_29, 2, 2, 1, 1, 1)],
    "overdraft_streaks": [(1, 6, 7, 2, 800.0, 8)],
    "rejection_summary": [
        ("deposit", "RATE_UNSET:USD", 1, 1, 1 / 4),
        ("withdraw", "INSUFFICIENT_FUNDS", 2, 1, 2 / 3),
        ("exchange", "RATE_UNSET:EUR", 1, 1, 1.0),
        ("invalid", "INVALID_OP", 1, 1, 1.0),
    ],
    "retry_outcomes": [
        ("deposit", "RATE_UNSET", 1, 0, 0, 1, 0),
        ("withdraw", "INSUFFICIENT_FUNDS", 2, 1, 1, 0, 0),
        ("exchange", "RATE_UNSET", 1, 0, 0, 0, 1),
    ],
    # No transition occurs twice, so each of the n transitions from the same command type has probability 2 / (n + 13).
    "unusual_sessions": [
        (1, 8, log(7**2 * 7.5**5 * 8) / 8, 5),
        (2, 3, log(8 * 7.5 * 8) / 3, 20),
    ],
    "delivery_audit": [(1, 9, 0, 1, 9, 0, 0, 0, 0), (2, 4, 4, 10, 40, 3, 27, 1, 0)],
}

KNOWN_CROSS_RATES = {
    1: {
        ("PHP", "PHP"): 1.0,
        ("PHP", "USD"): 0.025,
        ("USD", "PHP"): 40.0,
        ("USD", "USD"): 1.0,
    },
    2: {("PHP", "PHP"): 1.0},
}

EXPECTED_SESSION_RATE_RESULTS = {
    "cross_rate_matrix": [
        (session_id, src, dst, rates.get((src, dst)))
        for session_id, rates in KNOWN_CROSS_RATES.items()
        for src in CODES
        for dst in CODES
    ],
    "rate_as_of": [
        *(
            (1, seq, usd_rate, *[None] * 4)
            for seq, usd_rate in enumerate([None] * 3 + [50.0] * 2 + [40.0] * 4, 1)
        ),
        *((2, seq, *[None] * 5) for seq in (10, 20, 30, 40)),
    ],
    "rate_lookup": [
        (1, "USD", 5, True, 55.0),
        (1, "PHP", 1, True, 1.0),
        (1, "EUR", 1, True, None),
        (2, "PHP", 2, False, None),
    ],
    "currency_usage": [
        ("PHP", 1, "Philippine Peso (PHP)", True, 2, 1, 0, 0, 0, 2),
        ("USD", 2, "United States Dollar (USD)", False, 2, 2, 2, 1, 0, 1),
        ("JPY", 3, "Japanese Yen (JPY)", False, 0, 0, 0, 0, 0, 0),
        ("GBP", 4, "British Pound Sterling (GBP)", False, 0, 0, 0, 0, 0, 0),
        ("EUR", 5, "Euro (EUR)", False, 0, 0, 0, 0, 1, 1),
        ("CNY", 6, "Chinese Yuan Renminni (CNY)", False, 0, 0, 0, 0, 0, 0),
    ],
    "unset_rate_recovery": [
        (1, 1, "deposit", "USD", 3, 50.0, 1),
        (1, 9, "exchange", "EUR", None, None, None),
    ],
}

EXPECTED_FEED_RESULTS = {
    "validate_rates": [
        (1, "USD", 50.0, None),
        (2, "USD", 60.0, None),
        (3, "EUR", 64.0, None),
        (4, "USD", 52.0, None),
        (5, "PHP", None, "PHP_FIXED"),
        (6, "USD", None, "BAD_RATE"),
    ],
    "validate_conversions": [
        (1, "USD", "PHP", None, None),
        (2, "USD", "PHP", None, None),
        (3, "EUR", "USD", None, None),
        (4, "EUR", "PHP", None, None),
        (5, None, None, "BAD_AMOUNT", "amount"),
    ],
    "validate_amounts": [
        (1, 10.0, None),
        (2, 10.0, None),
        (3, 15.0, None),
        (4, 1.0, None),
        (5, -1.0, "BAD_AMOUNT"),
    ],
    "normalize_currency": [
        ("USD", "USD", None, 6),
        (" usd ", "USD", None, 1),
        ("PHP", "PHP", None, 4),
        ("EUR", "EUR", None, 2),
        (" eur ", "EUR", None, 1),
        ("2", None, "INVALID_CURRENCY", 1),
        (None, None, "MISSING_CURRENCY", 1),
    ],
    "convert_amounts": [
        (1, "USD", "PHP", 560.0, None),
        (2, "USD", "PHP", 560.0, None),
        (3, "EUR", "USD", None, "RATE_UNSET:EUR"),
        (4, "EUR", "PHP", None, "RATE_UNSET:EUR"),
        (5, None, None, None, "BAD_AMOUNT"),
    ],
    "daily_rate_bars": [
        ("USD", JAN_1, 2, 50.0, 60.0, 50.0, 60.0, 50.0),
        ("USD", JAN_3, 1, *[52.0] * 5),
        ("EUR", JAN_2, 1, *[64.0] * 5),
    ],
    "time_weighted_rates": [
        ("USD", JAN_1, 43_200.0, 55.0, 60.0),
        ("USD", JAN_2, 86_400.0, 60.0, 60.0),
        ("USD", JAN_3, 86_400.0, 54.0, 52.0),
        ("EUR", JAN_2, 86_400.0, 64.0, 64.0),
        ("EUR", JAN_3, 86_400.0, 64.0, 64.0),
    ],
    "currency_pair_volumes": [
        (JAN_1, "USD", "PHP", 2, 1, 1100.0, 55.0, 1100 / 2060),
        (JAN_1, "EUR", "USD", 1, 1, 960.0, 16 / 15, 960 / 2060),
    ],
    "net_currency_positions": [
        ("USD", JAN_1, 10.0, 0.0, 10.0, 600.0),
        ("USD", JAN_2, 10.0, 16.0, 4.0, 240.0),
        ("PHP", JAN_1, 0.0, 500.0, -500.0, -500.0),
        ("PHP", JAN_2, 0.0, 600.0, -1100.0, -1100.0),
        ("EUR", JAN_2, 15.0, 0.0, 15.0, 960.0),
    ],
    "account_fx_profile": [
        (1, True, 3, 2, 1100.0, "USD/PHP", at(hours=25)),
        (2, True, 0, 0, 0.0, None, None),
        (3, True, 0, 0, 0.0, None, None),
        (9, False, 1, 1, 960.0, "EUR/USD", at(hours=26)),
    ],
    "approx_heavy_accounts": [(1, 3, 4), (9, 1, 4)],
}

EXPECTED_ACCOUNT_RESULTS = {
    "validate_accounts": [
        (1, None, "Ana", None),
        (2, None, None, "BLANK_NAME"),
        (3, "BAD_BALANCE", "Ben", None),
    ],
    "validate_balances": [
        (1, None, None),
        (2, None, None),
        (3, "BAD_BALANCE", "BAD_ANNUAL_RATE"),
    ],
    "validate_days": [(1, 2, None), (2, 3, None), (3, 0, "BAD_DAYS")],
    "money_columns": [(1, "1000.00", "36%"), (2, "4.00", "36%"), (3, "-0.12", "NA%")],
    "interest_schedule": [
        (1, 1, 1.0, 1001.0),
        (1, 2, 1.001, 1002.001),
        (2, 1, 0.004, 4.004),
        (2, 2, 0.004004, 4.008004),
        (2, 3, 0.004008004, 4.012012004),
    ],
    "interest_rounding_gap": [(1, 200, 200, 0), (2, 0, 1, -1)],
    "portfolio_interest_forecast": [
        (1, 2, 1.004, 1005.004, 0.0, 1.004),
        (2, 2, 1.005004, 1006.009004, 1002.001, 2.009004),
        (3, 1, 0.004008004, 4.012012004, 4.012012004, 2.013012004),
    ],
    "interest_rate_sensitivity": [
        (
            "1-30",
            shift_bps,
            2,
            0,
            1004.0,
            1000 * (1 + rate / 365) ** 2 + 4 * (1 + rate / 365) ** 3 - 1004,
        )
        for shift_bps, rate in {
            -100: 0.355,
            -50: 0.36,
            0: 0.365,
            50: 0.37,
            100: 0.375,
        }.items()
    ],
}

RAW_INPUT_TABLES = {
    "commands": 2
    * session(
        1,
        ("deposit", "[2]", " .5\r"),
        ("withdraw", "2.9", "1,000"),
        ("exchange", "u[s]d", "1e999", "7"),
        ("record_rate", "[]", "-0"),
        ("deposit", "[ ]", ""),
        *(("show_interest", days) for days in (" 30 ", "05", "0", "3000000000", None)),
        ("register", " Ana  Cruz\n"),
        ("register", " \t"),
    ),
    "conversions": make_conversion_requests((1, 1, "jpy\n", "", 0)),
    "rate_quotes": quotes((None, 1, 0)),
}

EXPECTED_RAW_INPUT_RESULTS = {
    "resolve_currency_selection": [
        *((1, seq, "currency_raw", "USD", None) for seq in (1, 2, 3)),
        (1, 3, "currency2_raw", None, "INVALID_CURRENCY"),
        (1, 4, "currency_raw", None, "BLANK_SELECTION"),
        (1, 5, "currency_raw", None, "INVALID_CURRENCY"),
    ],
    "parse_amounts": [
        (1, 1, 0.5, None),
        (1, 2, None, "NOT_A_NUMBER"),
        (1, 3, inf, "BAD_AMOUNT"),
        (1, 4, -0.0, "BAD_RATE"),
        (1, 5, None, "EOF"),
    ],
    "parse_days": [
        (1, 6, 30, None),
        (1, 7, None, "NOT_AN_INTEGER"),
        (1, 8, 0, "BAD_DAYS"),
        (1, 9, None, "NOT_AN_INTEGER"),
        (1, 10, None, "EOF"),
    ],
    "validate_names": [(1, 11, "Ana  Cruz", None), (1, 12, None, "BLANK_NAME")],
    "validate_currency": [
        ("conversions", 1, "src", "jpy\n", "JPY", None),
        ("conversions", 1, "dst", "", None, "INVALID_CURRENCY"),
        ("rate_quotes", 1, "code", None, None, "MISSING_CURRENCY"),
    ],
}

# Through the end of February, each USD rate is 2 * previous + 1. EUR has no training data.
RISING_RATE_TABLES = {
    "rate_quotes": quotes(
        *zip(["USD"] * 4, [10, 21, 43, 90], range(57, 61)),
        ("EUR", 60, 59),
        ("EUR", 61, 61),
    )
}
EXPECTED_FORECASTS = [
    ("USD", date(2024, 3, 1), 43.0, 90.0, 87.0, 2.0, 2),
    ("EUR", date(2024, 3, 2), 60.0, 61.0, 60.0, 1.0, 0),
]

# The USD rate alternately doubles and halves, and the EUR rate moves inversely.
SIGNS = {"USD": 1.0, "EUR": -1.0}
OSCILLATING_RATE_TABLES = {
    "rate_quotes": quotes(
        *(
            (code, 2 ** (sign * (day % 2)), day)
            for code, sign in SIGNS.items()
            for day in range(21)
        )
    )
}
EXPECTED_VOLATILITY = [
    (
        code,
        at(days=day).date(),
        -sign * (-1) ** day * log(2) if day else None,
        log(2) * sqrt(20 / 19) if day == 20 else None,
        sign if day >= 10 else None,
    )
    for code, sign in SIGNS.items()
    for day in range(21)
]

EXPECTED_BANK_RESULTS = (
    EXPECTED_LEDGER_RESULTS
    | EXPECTED_BEHAVIOUR_RESULTS
    | EXPECTED_SESSION_RATE_RESULTS
    | EXPECTED_FEED_RESULTS
    | EXPECTED_ACCOUNT_RESULTS
)
CASES = {
    **{name: (BANK_TABLES, rows) for name, rows in EXPECTED_BANK_RESULTS.items()},
    **{
        name: (RAW_INPUT_TABLES, rows)
        for name, rows in EXPECTED_RAW_INPUT_RESULTS.items()
    },
    "rate_forecast": (RISING_RATE_TABLES, EXPECTED_FORECASTS),
    "rate_volatility": (OSCILLATING_RATE_TABLES, EXPECTED_VOLATILITY),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request):
    job_names = [name for (name,) in get_selected_params(request, "name")]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **CASES[name][0])
        for name in job_names
    }
    with started(
        lambda name: jobs()[name](spark, data_dirs[name]).toArrow(), job_names
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
