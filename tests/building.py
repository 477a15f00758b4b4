"""Helpers for writing small input tables from Python rows."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.domain import CODES

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_RATE_LIST_TYPE = pa.list_(pa.struct({"code": _TEXT, "rate": _NUMBER}))
_RAW_COMMAND_FIELDS = dict.fromkeys(
    ["op", "currency_raw", "currency2_raw", "amount_raw", "name_raw", "days_raw"], _TEXT
)
_ACCOUNT_FIELDS = {"holder_name": _TEXT, "balance_php": _NUMBER, "annual_rate": _NUMBER}
_CONVERSION_FIELDS = {"amount": _NUMBER, "src": _TEXT, "dst": _TEXT}
_RATE_FIELDS = {"code": _TEXT, "rate": _NUMBER}

SCHEMAS = {
    "commands": {
        "session_id": _ID,
        "seq": _ID,
        **_RAW_COMMAND_FIELDS,
        "entered_at": _TIME,
        "received_at": _TIME,
    },
    "console_lines": {"script_id": _ID, "line_no": _ID, "line_text": _TEXT},
    "opening_state": {
        "session_id": _ID,
        **_ACCOUNT_FIELDS,
        "rates": _RATE_LIST_TYPE,
        "last_seq": _ID,
    },
    "accounts": {"account_key": _ID, **_ACCOUNT_FIELDS, "term_days": pa.int32()},
    "conversions": {
        "conversion_id": _ID,
        "account_key": _ID,
        **_CONVERSION_FIELDS,
        "requested_at": _TIME,
        "received_at": _TIME,
    },
    "rate_quotes": {
        "quote_id": _ID,
        "desk": _TEXT,
        **_RATE_FIELDS,
        "quoted_at": _TIME,
        "received_at": _TIME,
    },
    "rate_card": _RATE_FIELDS,
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(**offset)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each table, with a later mtime than its existing files. Omitted columns are null."""
    for name, rows in tables.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        part_path = table_dir / f"part-{part_index:04d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), part_path)
        os.utime(part_path, (at(minutes=part_index).timestamp(),) * 2)
    return str(folder)


def session(session_id: int, *commands: tuple, stride: int = 1) -> list[dict]:
    """Build a session's command rows from ``(op, *fields)`` tuples, with the fields in console prompt order."""
    columns_by_op = {"register": ["name_raw"], "show_interest": ["days_raw"]}
    return [
        {
            "session_id": session_id,
            "seq": position * stride,
            "op": op,
            "received_at": at(seconds=position),
        }
        | dict(
            zip(
                columns_by_op.get(op, ["currency_raw", "amount_raw", "currency2_raw"]),
                fields,
            )
        )
        for position, (op, *fields) in enumerate(commands, 1)
    ]


def make_opening_state(
    session_id: int,
    balance: float,
    last_seq: int = 0,
    annual_rate: float = 0.05,
    **rates: float,
) -> dict:
    """Build an opening state row with no holder name. ``rates`` maps foreign currency codes to exchange rates."""
    rate_entries = [
        {"code": code, "rate": ({"PHP": 1.0} | rates).get(code)} for code in CODES
    ]
    account = {
        "balance_php": balance,
        "rates": rate_entries,
        "annual_rate": annual_rate,
    }
    return {"session_id": session_id, "last_seq": last_seq} | account


def make_script_lines(script_id: int, *lines: str | None) -> list[dict]:
    """Build the ``console_lines`` rows for one script."""
    return [
        {"script_id": script_id, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]
