"""A restatement rereads only the changed rows, and writes and returns the same rows as a full comparison."""

import re

from tests.building import at, session, write_tables
from tests.comparing import assert_same_rows
from tillbook.operators.ledger import COMMAND_KEY, replay
from tillbook.plans.ledger.increments import late_command_restatement
from tillbook.sources.outputs import OutputFolder, Run
from tillbook.sources.tables import COMMANDS

DEPOSIT = ("deposit", "1", "5")
WITHDRAWAL = ("withdraw", "1", "3")


def delay_first_command(commands: list[dict]) -> list[dict]:
    return [commands[0] | {"received_at": at(days=1)}, *commands[1:]]


def test_corrections_and_result_prune_unchanged_partitions(
    spark, tmp_path, monkeypatch, capsys
):
    upserts_by_label, original_upsert = {}, Run.upsert

    def spy_upsert(run, table, changes, key):
        upserts_by_label[run.label] = changes
        original_upsert(run, table, changes, key)

    monkeypatch.setattr(Run, "upsert", spy_upsert)
    commands = delay_first_command(session(1, DEPOSIT, WITHDRAWAL, DEPOSIT)) + session(
        2, *[DEPOSIT] * 50
    )
    result_df = late_command_restatement(
        spark, write_tables(tmp_path, commands=commands)
    )
    for df, changed_seqs in [
        (result_df, [1, 2]),
        (upserts_by_label["restatement"], [1, 2, 3]),
    ]:
        assert_same_rows(df.select(COMMAND_KEY), [(1, seq) for seq in changed_seqs])
        df.explain()
        assert re.search(
            r"DataFilters: \[\].*PartitionFilters: \[[^\]]*change",
            capsys.readouterr().out,
        )


def test_restatement_is_idempotent_with_nulls_duplicates_and_large_session(
    splitting, tmp_path
):
    commands = [
        *delay_first_command(
            session(1, DEPOSIT, WITHDRAWAL, (None,), ("deposit", None, None))
        )
        * 2,
        *delay_first_command(session(2, *[DEPOSIT] * 25, stride=3000)),
        *(row | {"received_at": None} for row in session(3, DEPOSIT, WITHDRAWAL)),
        *session(None, DEPOSIT),
        session(4, DEPOSIT)[0] | {"seq": None},
    ]
    data_dir = write_tables(tmp_path, commands=commands)
    expected = [
        (1, 1, True, "rejected", "LATE_COMMAND", "applied", None, 5.0),
        (1, 2, False, "rejected", "INSUFFICIENT_FUNDS", "applied", None, 2.0),
        (2, 3000, True, "rejected", "LATE_COMMAND", "applied", None, 5.0),
    ]
    for _ in range(2):
        assert_same_rows(
            late_command_restatement(splitting, data_dir, tmp_path / "out"), expected
        )
    output = OutputFolder(splitting, tmp_path / "out")
    assert [run.label for run in output.runs] == ["live", "restatement"]
    replayed_df = replay(COMMANDS.read(splitting.newSession(), data_dir)).filter(
        "seq IS NOT NULL"
    )
    assert_same_rows(output.merged("ledger", COMMAND_KEY), replayed_df, tolerance=0)


def test_empty_input_writes_empty_live_ledger(spark, tmp_path, empty_dir):
    assert late_command_restatement(spark, empty_dir, tmp_path).isEmpty()
    output = OutputFolder(spark, tmp_path)
    assert [run.label for run in output.runs] == ["live"] and output.merged(
        "ledger", COMMAND_KEY
    ).isEmpty()
