"""Streaming replies access the state store by page, keep only printed fields, and shuffle only interest tables."""

from random import Random
from unittest.mock import Mock

from pyspark.sql import Row

from tillbook.operators.printing import replies
from tillbook.streaming import keyed
from tillbook.streaming.machines import LiveLedgerMachine


def deposit(seq: int, received: int) -> dict:
    return {
        "seq": seq,
        "op": "deposit",
        "code": "PHP",
        "amount": 1.0,
        "received": received,
    }


def test_only_interest_tables_are_shuffled(spark):
    null_exprs = (
        f"string(NULL) AS {name}"
        for name in ("reason", "code", "holder_name", "currency_raw", "currency2_raw")
    )
    amount_exprs = (
        f"5D AS {name}"
        for name in ("amount", "converted", "balance_before", "balance_after")
    )
    ledger_df = spark.range(1, 101, numPartitions=1).selectExpr(
        "1L AS session_id",
        "id AS seq",
        "IF(id = 100, 'show_interest', 'deposit') AS op",
        "IF(id = 100, 10000, NULL) AS n_days",
        "named_struct('annual_rate', 0.05D) AS state",
        *null_exprs,
        *amount_exprs,
    )
    lines = replies(ledger_df).selectExpr("*", "spark_partition_id() AS task").collect()
    deposit_lines = [line for line in lines if line.seq < 100]
    interest_lines = [line for line in lines if line.seq == 100]
    assert sorted(line[:5] for line in deposit_lines) == [
        (1, n, 1, None, "Updated Balance: 5.00 PHP") for n in range(1, 100)
    ]
    assert sorted(line.line_no for line in interest_lines) == list(range(1, 10_003))
    assert (
        len({line.task for line in deposit_lines})
        == 1
        < len({line.task for line in interest_lines})
    )


def test_rows_snapshot_only_selected_state_fields_after_each_command():
    machine = LiveLedgerMachine(terms=["usd_rate"])
    rows = [
        deposit(1, 1),
        deposit(2, 2) | {"op": "record_rate", "code": "USD", "amount": 50.0},
        deposit(3, 3),
    ]
    snapshots = [row["state"] for row in machine.advance(machine.fresh_state(), rows)]
    assert snapshots == [{"usd_rate": None}, {"usd_rate": 50.0}, {"usd_rate": 50.0}]


def test_command_is_late_if_higher_seq_arrived_first():
    rng, machine = Random(3), LiveLedgerMachine()
    for _ in range(200):
        arrivals = {seq: rng.randrange(5) for seq in sorted(rng.sample(range(12), 6))}
        resumed_after, last_seq = sorted(rng.choices(range(8), k=2))
        state = machine.fresh_state() | {
            "resumed_after": resumed_after,
            "last_seq": last_seq,
        }
        is_late_by_seq = {
            seq: seq <= last_seq
            or any(
                other_seq > seq and arrivals[other_seq] < received
                for other_seq in arrivals
            )
            for seq, received in arrivals.items()
            if seq > resumed_after
        }
        rows = machine.advance(
            state, [deposit(*arrival) for arrival in arrivals.items()]
        )
        assert {
            row["seq"]: row["reason"] == "LATE_COMMAND" for row in rows
        } == is_late_by_seq
        assert state["balance_php"] == list(is_late_by_seq.values()).count(False)


def test_shard_state_is_paged_and_preserves_sessions_on_resize():
    state_store = {}
    processor = keyed._KeyedProcessor(LiveLedgerMachine(), 1000)
    processor.size = Mock(
        get=lambda: state_store.get("size"),
        update=lambda size: state_store.update(size=size),
    )
    processor.pages = Mock(
        getValue=Mock(side_effect=state_store.get),
        updateValue=Mock(side_effect=state_store.__setitem__),
    )

    def apply_deposits(keys: range, seq: int) -> list[float]:
        processor.pages.reset_mock()
        payload = f'{{"seq": {seq}, "op": "deposit", "code": "PHP", "amount": 1.0, "received": {seq}}}'
        packed_rows = (
            Row(key=key, lane=keyed.PRIMARY_LANE, rows=payload) for key in keys
        )
        return [
            row.state["balance_php"]
            for row in processor.handleInputRows((0,), packed_rows, None)
        ]

    assert apply_deposits(range(100), 1) == [1.0] * 100
    assert apply_deposits(range(1000), 2) == [2.0] * 100 + [1.0] * 900
    assert (
        processor.pages.getValue.call_count,
        processor.pages.updateValue.call_count,
    ) == (4, 32)
    assert apply_deposits(range(1000), 2) == []
    assert apply_deposits(range(1), 3) == [3.0]
    assert (
        processor.pages.getValue.call_count,
        processor.pages.updateValue.call_count,
    ) == (1, 1)
