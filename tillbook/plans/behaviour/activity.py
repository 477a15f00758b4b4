"""Active session counts and session funnel metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.commands import is_successful_op, is_rate_update
from tillbook.functions.sql import to_aliased_columns, when
from tillbook.functions.utc import utc_date
from tillbook.operators.ledger import replay
from tillbook.operators.ordering import THROUGH
from tillbook.sources.tables import COMMANDS, Source

TRAILING_DAYS = (1, 7, 30)

# 2**15 registers give a standard error of about 0.6 percent.
SKETCH_BITS = 15


def approx_active_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct sessions per day and over trailing 7-day and 30-day windows.

    Each day is aggregated into one HyperLogLog sketch, so the longer windows only need to merge sketches.
    """
    estimates = {
        f"sessions_{days}d": f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days}))"
        for days in TRAILING_DAYS
    }
    return (
        COMMANDS.read(spark, source)
        .groupBy(*to_aliased_columns(day=utc_date("received_at")))
        .agg(*to_aliased_columns(sketch=f"hll_sketch_agg(session_id, {SKETCH_BITS})"))
        .selectExpr("*", f"explode(sequence(0, {max(TRAILING_DAYS) - 1})) AS age")
        .groupBy(*to_aliased_columns(activity_date="date_add(day, age)"))
        .agg(*to_aliased_columns(**estimates, is_active="min(age) = 0"))
        .filter("is_active")
        .drop("is_active")
    )


def session_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the funnel per weekly cohort: registration, rate update, foreign currency deposit, withdrawal.

    A session's cohort is the week (starting Monday) of its earliest ``received_at``. A step counts only if
    it was applied after the previous step.
    """
    commands = COMMANDS.read(spark, source).selectExpr(
        "*", f"{utc_date('received_at')} AS received_date"
    )
    ledger = replay(
        commands,
        "code",
        "received_date",
        first_registration=THROUGH.min(when(is_successful_op("register"), "seq")),
        last_rate=THROUGH.max(when(is_rate_update(), "seq")),
    )
    is_rated = "last_rate > first_registration"
    is_funded = f"{is_rated} AND {is_successful_op('deposit')} AND code != 'PHP'"
    sessions = ledger.groupBy("session_id").agg(
        *to_aliased_columns(
            cohort_week="trunc(min(received_date), 'week')",
            registered_seq="min(first_registration)",
            rated_seq=f"min({when(is_rated, 'seq')})",
            funded_seq=f"min({when(is_funded, 'seq')})",
            last_withdrawal=f"max({when(is_successful_op('withdraw'), 'seq')})",
        )
    )
    return sessions.groupBy("cohort_week").agg(
        *to_aliased_columns(
            n_sessions="count(*)",
            n_registered="count(registered_seq)",
            n_rated="count(rated_seq)",
            n_funded="count(funded_seq)",
            n_withdrew="count_if(last_withdrawal > funded_seq)",
        )
    )
