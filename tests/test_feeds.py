"""Feeds lose no value, and every damaged record is accounted for. The broken records are made up for the tests."""

import math
import struct
from collections import Counter
from random import Random

import pytest

from tests.building import at, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, to_records
from tillbook.plans.intake import imports
from tillbook.plans.intake.imports import conversion_feed_import
from tillbook.sources.feeds import FORMATS, write_feed
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import CONVERSIONS

MALFORMED = "MALFORMED_RECORD"
UNREADABLE = "UNREADABLE_FIELD"
CSV_TIMESTAMPS = "2024-01-01T08:00:00+08:00,2024-01-01 00:00:00"
COMMON_JSON_FIELDS = '"src":"USD","dst":"php","requested_at":"2024-01-01T00:00:00Z","received_at":"2024-01-01T00:00:00"'

# Maps each raw record to its expected conversion ID and rejection reason.
RECORDS_BY_FORMAT = {
    "csv": {
        f'1,,2.5,"usd",PHP,{CSV_TIMESTAMPS}': (1, None),
        f"2,7,-1,USD,PHP,{CSV_TIMESTAMPS}": (2, "BAD_AMOUNT"),
        f"3,7,1,,PHP,{CSV_TIMESTAMPS}": (3, "MISSING_CURRENCY"),
        f'4,7,1,"",PHP,{CSV_TIMESTAMPS}': (4, "INVALID_CURRENCY"),
        "-5,7,": (-5, MALFORMED),
        "6": (None, MALFORMED),
        '7,7,1,"USD': (7, MALFORMED),
        f'8,7,1,"US"D,PHP,{CSV_TIMESTAMPS}': (8, MALFORMED),
        f"9,7,1,USD,PHP,{CSV_TIMESTAMPS},more": (9, MALFORMED),
        "": (None, MALFORMED),
        f"10,7,12f,USD,PHP,{CSV_TIMESTAMPS}": (10, UNREADABLE),
        f"11,7.5,1,USD,PHP,{CSV_TIMESTAMPS}": (11, UNREADABLE),
        f"99999999999999999999,7,1,USD,PHP,{CSV_TIMESTAMPS}": (None, UNREADABLE),
        "12,7,1,USD,PHP,2024-02-30T00:00:00Z,2024-01-01T00:00:00Z": (12, UNREADABLE),
        "13,7,1,USD,PHP,2024-01-01T00:00:00Z,2024": (13, UNREADABLE),
        "14,7,1,USD,PHP,2024-01-01T00:00:00Z,": (14, UNREADABLE),
    },
    "json": {
        f'{{"note":[1],"amount":"2.5",{COMMON_JSON_FIELDS},"conversion_id":1}}': (
            1,
            None,
        ),
        f'{{"conversion_id":2,"amount":NaN,{COMMON_JSON_FIELDS}}}': (2, "BAD_AMOUNT"),
        '{"conversion_id":3,"account_key":7,': (3, MALFORMED),
        '{"conversion_id":4': (None, MALFORMED),
        f'{{"conversion_id":5,"amount":1,{COMMON_JSON_FIELDS}}}{{"conversion_id":6}}': (
            5,
            MALFORMED,
        ),
        f'{{"conversion_id":7,"amount":1,{COMMON_JSON_FIELDS}}},{{"conversion_id":8}}': (
            7,
            MALFORMED,
        ),
        f'{{"conversion_id":9,"amount":1,{COMMON_JSON_FIELDS}}}] x': (9, MALFORMED),
        "null": (None, MALFORMED),
        " ": (None, MALFORMED),
        f'{{"conversion_id":10,"amount":"abc",{COMMON_JSON_FIELDS}}}': (10, UNREADABLE),
        f'{{"amount":true,{COMMON_JSON_FIELDS},"conversion_id":11}}': (11, UNREADABLE),
        "{}": (None, UNREADABLE),
    },
}


@pytest.fixture
def damaged_dir(tmp_path) -> str:
    header = ["conversion_id,account_key,amount,src,dst,requested_at,received_at"]
    for feed_format, lines in RECORDS_BY_FORMAT.items():
        text = "\r\n".join([*header * (feed_format == "csv"), *lines, *reversed(lines)])
        (tmp_path / f"conversions.{feed_format}").write_text(
            f"\N{BOM}{text}", encoding="utf-8"
        )
    return str(tmp_path)


@pytest.mark.parametrize("feed_format", FORMATS)
def test_round_trip_preserves_all_values(spark, tmp_path, awkward_rows, feed_format):
    rng = Random(6)
    tokens = [*'",\\\n\r\t #\x00\x85 \ufeff\uffff😀nrN', "\\N", "\\uFFFF", "null"]
    amounts = [
        5e-324,
        -0.0,
        math.nan,
        -math.inf,
        2e23,
        *struct.unpack("600d", rng.randbytes(4800)),
    ]
    requests = awkward_rows["conversions"] + [
        {"conversion_id": -(2**63) + n, "account_key": 2**63 - 1, "amount": amount}
        | {
            column: "".join(rng.choices(tokens, k=rng.randrange(5)))
            for column in ("src", "dst")
        }
        | {
            "requested_at": at(days=rng.uniform(-40_000, 10**6)),
            "received_at": at(microseconds=-1),
        }
        for n, amount in enumerate(amounts)
    ]
    data_dir = write_tables(tmp_path, conversions=requests, rate_quotes=[])
    write_feed(
        CONVERSIONS.read(spark, data_dir),
        f"{data_dir}/conversions.{feed_format}",
        feed_format,
    )
    loaded = conversion_feed_import(spark, data_dir, tmp_path / "out").drop(
        "feed_format", "reason"
    )
    assert Counter(map(repr, to_records(loaded))) == Counter(
        map(repr, to_records(CONVERSIONS.read(spark, data_dir)))
    )
    output = OutputFolder(spark, tmp_path / "out")
    stored = output.latest("quarantine").unionByName(
        output.latest("conversions"), allowMissingColumns=True
    )
    validation_results = stored.select(
        "conversion_id", "src", "dst", "reason", "bad_field"
    ).distinct()
    assert_matches_sql(validation_results, "validate_conversions", data_dir)


def test_corrupt_records_are_quarantined_without_affecting_other_records(
    spark, tmp_path, damaged_dir
):
    loaded = conversion_feed_import(spark, damaged_dir, tmp_path / "out")
    expected = [
        (fmt, text, *outcome)
        for fmt, lines in RECORDS_BY_FORMAT.items()
        for text, outcome in lines.items()
    ] * 2
    assert_same_rows(
        loaded.select("feed_format", "conversion_id", "reason"),
        [(row[0], *row[2:]) for row in expected],
    )
    output = OutputFolder(spark, tmp_path / "out")
    corrupt = output.latest("corrupt").select(
        "feed_format", "record", "conversion_id", "reason"
    )
    assert_same_rows(
        corrupt, [row for row in expected if row[3] in (MALFORMED, UNREADABLE)]
    )
    valid = output.latest("conversions").select(
        "account_key", "amount", "src", "dst", "requested_at", "received_at"
    )
    assert_same_rows(valid, [(None, 2.5, "USD", "PHP", at(), at())] * 4)
    assert_same_rows(
        output.latest("tally").drop("file"),
        [("csv", 32, 2, 6, 24), ("json", 24, 2, 2, 20)],
    )


def test_import_fails_on_record_count_mismatch(
    spark, tmp_path, damaged_dir, monkeypatch
):
    monkeypatch.setattr(imports, "passing", lambda df: df.limit(0))
    with pytest.raises(RuntimeError, match="lost or doubled"):
        conversion_feed_import(spark, damaged_dir, tmp_path / "out")
    assert OutputFolder(spark, tmp_path / "out").runs == []


def test_import_fails_when_feed_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        conversion_feed_import(spark, str(tmp_path))
