"""Per-session rates: as of each command, at the end of the session, and in its saved state."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.domain import PRICED_OPS
from tillbook.functions.commands import is_op
from tillbook.functions.currency import RATE_COLUMNS
from tillbook.functions.sql import to_aliased_columns
from tillbook.operators.ledger import (
    COMMAND_KEY,
    deduplicate_and_parse_commands,
    with_effective_rates,
    session_order,
)
from tillbook.operators.session_rates import final_rates, rate_table
from tillbook.operators.states import saved_rate
from tillbook.operators.validation import check_commands, filter_invalid, passing
from tillbook.sources.outputs import ChangeSet, OutputFolder
from tillbook.sources.tables import COMMANDS, OPENING_STATE, Source
from tillbook.sources.workspace import checkpoint

_RATE_KEY = ["session_id", "code"]


def rate_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return the session's five foreign exchange rates in effect just before each command.

    Failed commands are included. A rate is null until it is recorded, and an update applies only to later commands.
    """
    commands = COMMANDS.read(spark, source)
    order = session_order(commands)
    return with_effective_rates(
        deduplicate_and_parse_commands(commands, order), order
    ).selectExpr(*COMMAND_KEY, *RATE_COLUMNS.values())


def record_rates(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Build each session's rate table from the latest valid update per currency, with PHP fixed at 1.

    Returns six rows per session, each with the rate (null if unset), the ``seq`` that set it and the number of
    updates.

    Upserts 'rates', never overwriting a row that has a higher ``seq``, and publishes
    invalid updates to 'quarantine'.
    """
    commands = COMMANDS.read(spark, source)
    rates = checkpoint(rate_table(_rate_entries_with_session_placeholders(commands)))
    output = OutputFolder(spark, out_dir)
    changes = rates.drop("n_writes")
    existing_rates = output.merged("rates", _RATE_KEY)
    if existing_rates is not None:
        joined = changes.join(
            existing_rates.selectExpr(*_RATE_KEY, "struct(seq) AS stored"),
            _RATE_KEY,
            "left",
        )
        changes = joined.filter("stored IS NULL OR struct(seq) > stored").drop("stored")
    invalid_entries = filter_invalid(_validate_rate_entries(commands)).selectExpr(
        *COMMAND_KEY, "currency_raw", "amount_raw", "reason"
    )
    with output.new_run() as run:
        run.write_all(
            rates=ChangeSet(changes, _RATE_KEY), quarantine=invalid_entries.distinct()
        )
    return rates


def cross_rate_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each session's 36 cross rates from its final rates, with null where either rate is unset."""
    return (
        final_rates(
            _rate_entries_with_session_placeholders(COMMANDS.read(spark, source))
        )
        .selectExpr("*", "explode(rates) AS source")
        .selectExpr("*", "explode(rates) AS target")
        .selectExpr(
            "session_id",
            "source.code AS src",
            "target.code AS dst",
            "source.rate / target.rate AS cross_rate",
        )
    )


def rate_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the saved rate for each currency required by a session's valid commands.

    One row per session and currency. The rate is not validated, and is null if the saved state or its entry is
    missing.
    """
    valid_commands = passing(
        check_commands(COMMANDS.read(spark, source).filter(is_op(*PRICED_OPS)))
    )
    required_rates = (
        valid_commands.selectExpr(*COMMAND_KEY, "explode(array(code, code2)) AS code")
        .filter("code IS NOT NULL")
        .groupBy(*_RATE_KEY)
        .agg(*to_aliased_columns(n_commands="count(DISTINCT seq)"))
    )
    saved_states = OPENING_STATE.read(spark, source).selectExpr(
        "session_id", "rates", "true AS has_state"
    )
    return required_rates.join(saved_states, "session_id", "left").selectExpr(
        *_RATE_KEY,
        "n_commands",
        "has_state IS NOT NULL AS has_state",
        f"{saved_rate('code')} AS rate",
    )


def _validate_rate_entries(commands: DataFrame) -> DataFrame:
    return check_commands(commands.filter(is_op("record_rate")))


def _rate_entries_with_session_placeholders(commands: DataFrame) -> DataFrame:
    """Return the distinct rate entries plus a placeholder row per session, so sessions with no entries are kept."""
    entries = (
        _validate_rate_entries(commands)
        .selectExpr(*COMMAND_KEY, "op", "reason", "code", "amount")
        .distinct()
    )
    return entries.unionByName(
        commands.select("session_id").distinct(), allowMissingColumns=True
    )
