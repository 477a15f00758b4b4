"""A statement archive that supports point lookups by session ID."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.ledger import replay, session_order
from tillbook.operators.ordering import BEFORE
from tillbook.operators.printing import N_STATEMENT_LINES, PRINTED_COLUMNS, statements
from tillbook.sources.archive import Archive
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import COMMANDS, OPENING_STATE, Source
from tillbook.sources.workspace import stage

STATEMENT_ARCHIVE = Archive(
    "statement_archive",
    "session_id bigint, position bigint, seq bigint, line_text string",
    key="session_id",
    position="position",
)


def statement_lookup(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Archive all statements, then look up the statement of every session with a saved state.

    Publishes 'statement_archive', which ``fetch_statements`` can read in any later run.
    """
    archive = archive_statements(COMMANDS.read(spark, source), out_dir)
    return fetch_statements(archive, OPENING_STATE.read(spark, source))


def archive_statements(commands: DataFrame, out_dir: str | None = None) -> OutputFolder:
    """Archive the statement of every session in raw ``commands``. A rerun replaces the entire archive.

    Line offsets are computed per command before rendering, which keeps interest table rows out of the window.
    """
    order = session_order(commands)
    accepted = order.hold(
        replay(commands, *PRINTED_COLUMNS, order=order).filter("reason IS NULL")
    )
    with_offsets = stage(
        order.running(accepted, n_before=BEFORE.sum(N_STATEMENT_LINES))
    )
    rendered = statements(with_offsets, "n_before")
    lines = rendered.selectExpr(
        "session_id", "n_before + line_no AS position", "seq", "line_text"
    )
    output = OutputFolder(commands.sparkSession, out_dir)
    with output.new_run() as run:
        STATEMENT_ARCHIVE.store(
            run,
            lines,
            with_offsets.selectExpr(f"coalesce(sum({N_STATEMENT_LINES}), 0)").first()[
                0
            ],
        )
    return output


def fetch_statements(archive: OutputFolder, requests: DataFrame) -> DataFrame:
    """Return the full statement for each distinct ``session_id`` in ``requests``, one row per line.

    ``position`` starts at 1. A session with no lines gets a single row at position 0 with ``found`` set to false.
    """
    session_ids = stage(
        requests.selectExpr("bigint(session_id) AS session_id").distinct()
    )
    lines = STATEMENT_ARCHIVE.fetch(archive, session_ids)
    unmatched = session_ids.join(
        lines.filter("position = 1"), "session_id", "left_anti"
    )
    matched = lines.selectExpr(
        "session_id", "position", "true AS found", "seq", "line_text"
    )
    return matched.unionByName(
        unmatched.selectExpr("*", "0L AS position", "false AS found"),
        allowMissingColumns=True,
    )
