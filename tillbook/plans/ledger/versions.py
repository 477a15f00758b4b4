"""Ledger diffs between two daily snapshots or two number parsing modes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillbook.functions.currency import clean_selection
from tillbook.functions.sql import literal, to_aliased_columns
from tillbook.functions.utc import utc_epoch_day
from tillbook.operators.differences import TableVersion, difference, build_merkle_tree
from tillbook.operators.ledger import COMMAND_KEY, LEDGER_COLUMNS, replay, session_order
from tillbook.operators.ordering import BLOCK_BITS, MAX_BROADCAST_KEYS
from tillbook.sources.outputs import OutputFolder, Run
from tillbook.sources.tables import COMMANDS, Source
from tillbook.sources.workspace import stage

# A late-arriving command affects the rest of its session, and a replay stores each such range contiguously.
LEDGER_RANGE_KEYS = f"session_id, shiftright(seq, {BLOCK_BITS})"

_OUTCOME_COLUMNS = ["status", "reason", "amount_php"]

# Session version tags: old ledger, new ledger, or identical in both.
_OLD, _NEW, _BOTH = range(3)


def ledger_difference(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Return the ledger rows added or changed by commands received on the last UTC day.

    Publishes 'old_ledger' and 'new_ledger', each with its digests, and their 'difference'.
    """
    commands = COMMANDS.read(spark, source)
    received_day = utc_epoch_day("received_at")
    replayed = _replay_versions(commands, received_day)
    with OutputFolder(spark, out_dir).new_run() as run:
        versions = write_ledger_versions(
            run,
            replayed,
            old_ledger=f"version != {_NEW}",
            new_ledger=f"version != {_OLD}",
        )
        return run.write("difference", compare_ledgers(*versions))


def write_ledger_versions(
    run: Run, replayed: DataFrame, **conditions: str
) -> list[TableVersion]:
    """Write one ledger per named filter condition, along with its Merkle tree as '<name>_digests'."""
    ledgers = run.write_subsets(replayed, LEDGER_COLUMNS, **conditions)
    trees = run.write_all(
        **{f"{name}_digests": _build_version(df).tree for name, df in ledgers.items()}
    )
    return [
        TableVersion(df.select(LEDGER_COLUMNS), tree)
        for df, tree in zip(ledgers.values(), trees.values())
    ]


def compare_ledgers(
    old: DataFrame | TableVersion, new: DataFrame | TableVersion
) -> DataFrame:
    """Return the symmetric difference of two stored ledgers, with ``side`` and ``change`` columns.

    A command whose row differs is 'changed' and appears once per side; the rest are 'added' or 'removed'.
    A ledger passed without its digests needs an extra scan to compute them.
    """
    diff = difference(
        _build_version(old), _build_version(new), COMMAND_KEY, LEDGER_RANGE_KEYS
    )
    return diff.select(
        "side", *COMMAND_KEY, "change", *LEDGER_COLUMNS[len(COMMAND_KEY) :]
    )


def hex_number_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the commands whose status, reason or PHP amount changes when hexadecimal numbers are accepted.

    Only sessions with '0x' in their input can differ, so only those are replayed.
    """
    commands = COMMANDS.read(spark, source)
    order = session_order(commands)
    numeric_inputs = [
        "amount_raw",
        clean_selection("currency_raw"),
        clean_selection("currency2_raw"),
    ]
    affected_sessions = (
        commands.filter(" OR ".join(f"{expr} RLIKE '0[xX]'" for expr in numeric_inputs))
        .select("session_id")
        .distinct()
    )
    commands = stage(order.only_keys(commands, stage(affected_sessions)))

    def replay_outcomes(prefix: str, hexadecimal: bool, *fields: str) -> DataFrame:
        ledger = replay(commands, order=order, hexadecimal=hexadecimal)
        return ledger.selectExpr(
            *COMMAND_KEY, "op", *(f"{field} AS {prefix}_{field}" for field in fields)
        )

    old = replay_outcomes("old", False, *_OUTCOME_COLUMNS)
    new = replay_outcomes("new", True, *_OUTCOME_COLUMNS, "balance_after")
    has_changed = " OR ".join(
        f"old_{field} IS DISTINCT FROM new_{field}" for field in _OUTCOME_COLUMNS
    )
    return old.join(new.drop("op"), COMMAND_KEY).filter(has_changed)


def _replay_versions(commands: DataFrame, day_expr: str) -> DataFrame:
    """Replay the ledger with and without the last day's commands, as one table with a ``version`` column.

    Only sessions with last-day or undated commands get two versions. If there are too many such sessions to
    broadcast, every session gets two.
    """
    session_aggs = to_aliased_columns(
        last_day=f"max({day_expr})",
        has_undated=f"any({day_expr} IS NULL)",
        n_rows="count(*)",
    )
    sessions = stage(commands.groupBy("session_id").agg(*session_aggs))
    last_day = literal(sessions.selectExpr("max(last_day)").first()[0])
    active_sessions = sessions.filter(f"last_day = {last_day} OR has_undated")
    n_active, n_extra_rows = active_sessions.selectExpr(
        "count(*)", "coalesce(sum(n_rows), 0)"
    ).first()

    order = session_order(commands).within("version")
    versions_expr = f"IF({day_expr} < {last_day}, array({_OLD}, {_NEW}), array({_NEW}))"
    if n_active <= MAX_BROADCAST_KEYS:
        commands = commands.join(
            broadcast(active_sessions.selectExpr("session_id", "true AS active")),
            "session_id",
            "left",
        )
        versions_expr = f"IF(active, {versions_expr}, array({_BOTH}))"
    else:
        n_extra_rows = order.n_rows
    versioned = commands.selectExpr("*", f"explode_outer({versions_expr}) AS version")
    return replay(
        versioned, "version", order=replace(order, n_rows=order.n_rows + n_extra_rows)
    )


def _build_version(ledger: DataFrame | TableVersion) -> TableVersion:
    if isinstance(ledger, TableVersion):
        return ledger
    df = ledger.select(LEDGER_COLUMNS)
    return TableVersion(df, build_merkle_tree(df, LEDGER_RANGE_KEYS))
