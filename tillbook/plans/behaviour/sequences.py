"""A Markov model of transitions between command types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillbook.domain import OPS
from tillbook.functions.sql import literal_list, to_aliased_columns, when
from tillbook.operators.ledger import COMMAND_KEY, replay, session_order
from tillbook.operators.ordering import BEFORE
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import COMMANDS, Source
from tillbook.sources.workspace import checkpoint

# Markov states: an accepted and a rejected kind per operation, plus one kind for all unknown operations.
KINDS = (*OPS, *(f"{op} rejected" for op in OPS), "invalid")
KIND = "CASE WHEN reason IS NULL THEN op WHEN reason = 'INVALID_OP' THEN 'invalid' ELSE concat(op, ' rejected') END"


def unusual_sessions(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Estimate transition probabilities between command kinds and score each session by its mean surprisal.

    Surprisal is the negative log probability of a transition; ``rarest_seq`` identifies the session's least
    likely transition.

    Publishes the probability of each of the 169 transitions, with add-one smoothing, as 'transitions'.
    """
    commands = COMMANDS.read(spark, source)
    order = session_order(commands)
    kinds = order.hold(
        replay(commands, order=order).selectExpr(*COMMAND_KEY, f"{KIND} AS kind")
    )
    transition_key = ["previous_kind", "kind"]
    per_session = checkpoint(
        order.running(kinds, previous_kind=BEFORE.nearest("kind"))
        .groupBy("session_id", *transition_key)
        .agg(*to_aliased_columns(n="count(previous_kind)", first_seq="min(seq)"))
    )
    with OutputFolder(spark, out_dir).new_run() as run:
        probabilities = run.write(
            "transitions",
            _transition_probabilities(
                per_session.filter("n > 0").select(*transition_key, "n")
            ),
        )
    score_aggs = to_aliased_columns(
        n_transitions="sum(n)",
        surprise="try_divide(sum(-n * ln(probability)), sum(n))",
        rarest_seq=f"min_by(first_seq, {when('n > 0', 'struct(probability, first_seq)')})",
    )
    # Safe to broadcast: one row per pair of command kinds.
    return (
        per_session.join(broadcast(probabilities), transition_key, "left")
        .groupBy("session_id")
        .agg(*score_aggs)
    )


def _transition_probabilities(counts: DataFrame) -> DataFrame:
    explode_kinds = f"explode(array({literal_list(KINDS)}))"
    pseudocounts = counts.sparkSession.sql(f"SELECT {explode_kinds}").selectExpr(
        "*", explode_kinds, "1"
    )
    weights = (
        counts.union(pseudocounts)
        .groupBy("previous_kind", "kind")
        .agg(*to_aliased_columns(weight="sum(n)"))
    )
    probability = "weight / sum(weight) OVER (PARTITION BY previous_kind)"
    return weights.selectExpr(
        "previous_kind", "kind", "weight - 1 AS n_seen", f"{probability} AS probability"
    )
