"""Runs commit atomically, and stored tables accept incremental input without creating duplicates."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.building import at, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_records,
    run_reference_sql,
)
from tillbook.operators.ledger import COMMAND_KEY, LEDGER_COLUMNS
from tillbook.plans.intake.commands import validate_commands
from tillbook.plans.ledger.books import close_books, ledger_replay
from tillbook.plans.ledger.increments import late_command_restatement, ledger_increment
from tillbook.plans.quotes.history import rate_card_upsert, rate_history
from tillbook.plans.session_rates.rates import record_rates
from tillbook.sources.outputs import MAX_CHANGE_SETS, OutputFolder, bucket_expr
from tillbook.sources.tables import COMMANDS
from tillbook.sources.workspace import get_workspace_dir


def test_uncommitted_run_is_not_visible(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    assert output.latest("numbers") is None
    for n_rows in (1, 2):
        with output.new_run() as run:
            run.write("numbers", spark.range(n_rows))
    with pytest.raises(InterruptedError), output.new_run() as run:
        run.write("numbers", spark.range(50))
        raise InterruptedError
    output = OutputFolder(spark, tmp_path)
    assert (output.latest("numbers").count(), output.appended("numbers").count()) == (
        2,
        3,
    )


def test_upsert_replaces_all_rows_for_key_across_compaction(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    expected = {}
    for version in range(MAX_CHANGE_SETS + 2):
        key = [None, 1, 2, version][version % 4]
        expected[key] = [(key, version, row) for row in range(1 + version % 3)]
        changes_df = spark.createDataFrame(
            expected[key], "key int, version int, row int"
        )
        with output.new_run() as run:
            run.upsert("rows", changes_df, ["key"])
    output = OutputFolder(spark, tmp_path)
    assert len(output.folders("rows")) == 2
    assert_same_rows(
        output.merged("rows", ["key"]),
        [row for rows in expected.values() for row in rows],
    )


def test_lookup_file_count_stays_bounded(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    partition_expr = bucket_expr("id")
    file_counts = []
    for version in range(40):
        with output.new_run() as run:
            changes_df = spark.range(1 if version else 500, numPartitions=1).selectExpr(
                "id", f"{version} AS version"
            )
            run.upsert("rows", changes_df, ["id"], partition_expr)
        assert version == 0 or len(run.parts("rows") | run.parts("rows.whole")) == 1
        file_counts.append(len(output.appended("rows", run.parts("rows")).inputFiles()))
    assert max(file_counts[1:]) == MAX_CHANGE_SETS
    result_df = OutputFolder(spark, tmp_path).look_up(
        "rows", ["id"], spark.range(500), partition_expr
    )
    assert_same_rows(result_df, [(key, 0 if key else 39) for key in range(500)])


def test_late_quote_rewrites_only_affected_partitions(spark, tmp_path):
    def make_quote(day, rate):
        return {
            "quote_id": int(day * 2),
            "code": "USD",
            "rate": rate,
            "quoted_at": at(days=day),
            "received_at": at(),
        }

    quotes = [make_quote(day, 50.0 + day) for day in range(20)]
    late_quote = make_quote(9.5, 60.0)
    rate_history(
        spark, write_tables(tmp_path / "first", rate_quotes=quotes), tmp_path / "out"
    )
    history_df = rate_history(
        spark,
        write_tables(tmp_path / "late", rate_quotes=[late_quote]),
        tmp_path / "out",
    )
    assert_matches_sql(
        history_df,
        "rate_history",
        write_tables(tmp_path / "all", rate_quotes=[*quotes, late_quote]),
    )
    first, second = OutputFolder(spark, tmp_path / "out").runs
    assert [
        len(run.parts(table))
        for run in (first, second)
        for table in ("points", "history")
    ] == [20, 20, 1, 2]


def test_lookup_returns_matching_keys_and_pushes_down_range_filters(
    spark, tmp_path, capsys
):
    output = OutputFolder(spark, tmp_path)
    with output.new_run() as run:
        run.upsert("rows", spark.range(-5000, 5000), ["id"])
    for lookup_keys in ([], [-(2**63), 7, 2**63 - 1], [-4999, 4000, 4001, 4005]):
        keys_df = spark.createDataFrame([(key,) for key in lookup_keys], "id bigint")
        result_df = output.merged("rows", ["id"], only=keys_df)
        assert_same_rows(result_df, [(key,) for key in lookup_keys if abs(key) < 5000])
    result_df.explain("formatted")
    assert (
        "And(GreaterThanOrEqual(id,4000),LessThanOrEqual(id,4005))"
        in capsys.readouterr().out
    )


def test_workspace_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in OutputFolder(spark).path
    yarn_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_dir(yarn_spark)


def test_quarantine_preserves_raw_text(spark, tmp_path, awkward_dir):
    invalid_df = (
        validate_commands(spark, awkward_dir, tmp_path)
        .filter("reason IS NOT NULL")
        .select(*COMMAND_KEY, "reason")
    )
    expected_df = (
        COMMANDS.read(spark, awkward_dir).distinct().join(invalid_df, COMMAND_KEY)
    )
    assert_same_rows(OutputFolder(spark, tmp_path).latest("quarantine"), expected_df)


def test_rerun_replaces_ledger_without_deleting_files(spark, tmp_path, sample_dir):
    ledger_replay(spark, sample_dir, tmp_path)
    first_run_files = set(Path(tmp_path).rglob("*"))
    ledger_replay(spark, sample_dir, tmp_path)
    output = OutputFolder(spark, tmp_path)
    assert first_run_files < set(Path(tmp_path).rglob("*"))
    assert_matches_sql(
        output.latest("ledger").select(LEDGER_COLUMNS), "ledger_replay", sample_dir
    )
    assert (
        output.latest("rejects").count()
        == output.latest("ledger").filter("status = 'rejected'").count()
    )


def test_close_books_matches_individual_jobs(spark, tmp_path, awkward_dir):
    close_books(spark, awkward_dir, tmp_path)
    output = OutputFolder(spark, tmp_path)
    job_by_table = {
        "ledger": "ledger_replay",
        "balances": "closing_balances",
        "rates": "record_rates",
        "exchanges": "convert_as_of",
        "interest": "interest_on_balance",
        "statements": "statement_lines",
    }
    for table, job in job_by_table.items():
        assert_matches_sql(output.latest(table), job, awkward_dir)
    overflowed_df = (
        output.latest("balances")
        .filter("isnan(balance_php)")
        .selectExpr("session_id", "'BALANCE'")
    )
    assert_same_rows(output.latest("violations"), overflowed_df)


def test_incremental_runs_apply_each_command_exactly_once(
    spark, tmp_path, awkward_dir, awkward_rows
):
    first_batch = [
        command for command in awkward_rows["commands"] if command["seq"] < 100_000
    ]
    first_dir = write_tables(
        tmp_path / "first",
        commands=first_batch,
        opening_state=awkward_rows["opening_state"],
    )
    first_df = ledger_increment(spark, first_dir, tmp_path / "out")
    second_df = ledger_increment(spark, awkward_dir, tmp_path / "out")

    # A balance that has become NaN fails the next run's audit.
    def drop_nan_sessions(df):
        return df.join(first_df.filter("isnan(balance_php)"), "session_id", "left_anti")

    expected_df = spark.createDataFrame(
        run_reference_sql("ledger_increment", awkward_dir)
    )
    assert_same_rows(
        drop_nan_sessions(second_df).drop("action"),
        drop_nan_sessions(expected_df).drop("action"),
    )

    quarantined = {
        row["session_id"]
        for row in to_records(second_df)
        if row["action"] == "quarantined"
    }
    last_seqs = {
        state["session_id"]: state["last_seq"]
        for state in awkward_rows["opening_state"]
    }
    keys = {
        (command["session_id"], command["seq"]) for command in awkward_rows["commands"]
    }
    expected_keys = [
        (key, seq)
        for key, seq in keys
        if key not in quarantined and (key not in last_seqs or seq > last_seqs[key])
    ]
    output = OutputFolder(spark, tmp_path / "out")
    assert_same_rows(
        drop_nan_sessions(output.appended("ledger")).select(COMMAND_KEY), expected_keys
    )
    assert_same_rows(
        output.latest("quarantined_commands").select(COMMAND_KEY),
        [key for key in keys if key[0] in quarantined],
    )


def test_restatement_corrects_stored_ledger_idempotently(spark, tmp_path, sample_dir):
    for _ in range(2):
        late_command_restatement(spark, sample_dir, tmp_path)
    output = OutputFolder(spark, tmp_path)
    assert [run.label for run in output.runs] == ["live", "restatement"]
    assert_matches_sql(
        output.merged("ledger", COMMAND_KEY), "ledger_replay", sample_dir
    )


def test_stale_write_does_not_overwrite_stored_rate(
    spark, tmp_path, awkward_dir, awkward_rows
):
    for batch_id in range(2):
        data_dir = write_tables(
            tmp_path / str(batch_id), commands=awkward_rows["commands"][batch_id::2]
        )
        record_rates(spark, data_dir, tmp_path / "out")
    stored_df = OutputFolder(spark, tmp_path / "out").merged(
        "rates", ["session_id", "code"]
    )
    assert_same_rows(
        stored_df,
        run_reference_sql("record_rates", awkward_dir).drop_columns("n_writes"),
    )


def test_out_of_order_quote_batches_merge_correctly(
    spark, tmp_path, awkward_dir, awkward_rows
):
    for batch_id, quotes in enumerate(
        [awkward_rows["rate_quotes"][::2], awkward_rows["rate_quotes"][1::2], []]
    ):
        data_dir = write_tables(
            tmp_path / str(batch_id),
            rate_quotes=quotes,
            rate_card=awkward_rows["rate_card"],
        )
        rate_card_upsert(spark, data_dir, tmp_path / "card")
        history_df = rate_history(spark, data_dir, tmp_path / "history")
    assert_matches_sql(history_df, "rate_history", awkward_dir)
    rate_card_df = OutputFolder(spark, tmp_path / "card").latest("card")
    assert_same_rows(
        rate_card_df,
        run_reference_sql("rate_card_upsert", awkward_dir).select(rate_card_df.columns),
    )
