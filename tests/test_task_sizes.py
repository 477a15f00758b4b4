"""The number of sort partitions scales with the row count and does not affect results."""

import pytest

from tests.building import at, session, write_tables
from tests.comparing import assert_matches_sql
from tillbook.operators import ordering
from tillbook.operators.ledger import replay
from tillbook.plans.behaviour.abuse import deposit_velocity
from tillbook.plans.ledger.postings import register_accounts
from tillbook.sources.tables import COMMANDS


@pytest.fixture
def busy_dir(tmp_path, monkeypatch) -> str:
    """Write 40 short sessions and one spanning three blocks, and set the task size to 50 rows."""
    monkeypatch.setattr(ordering, "TASK_ROWS", 50, raising=False)
    cycle = [
        ("register", "Ana"),
        ("deposit", "1", "8"),
        ("withdraw", "1", "5"),
        ("withdraw", "1", "4"),
    ]
    commands = [
        row
        for session_id in range(1, 41)
        for row in session(session_id, *cycle, *cycle)
    ]
    commands += [row | {"seq": row["seq"] * 250} for row in session(0, *cycle * 10)]
    return write_tables(
        tmp_path,
        commands=[row | {"entered_at": at(minutes=row["seq"])} for row in commands],
    )


def test_replay_partitions_scale_with_row_count(spark, splitting, busy_dir):
    assert replay(COMMANDS.read(spark, busy_dir)).rdd.getNumPartitions() == 8
    assert_matches_sql(
        register_accounts(splitting, busy_dir), "register_accounts", busy_dir
    )


def test_deposit_velocity_partitions_scale_with_row_count(spark, busy_dir):
    velocity = deposit_velocity(spark, busy_dir)
    assert velocity.rdd.getNumPartitions() == 6
    assert_matches_sql(velocity, "deposit_velocity", busy_dir)
