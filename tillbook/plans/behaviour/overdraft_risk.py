"""Logistic regression that predicts whether a withdrawal will be rejected, before its amount is entered."""

import sys

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.commands import (
    FUNDS_CHECKED,
    HAS_INSUFFICIENT_FUNDS,
    is_successful_op,
)
from tillbook.functions.sql import columns, literal, literal_list
from tillbook.functions.utc import utc_date
from tillbook.operators.ledger import (
    COMMAND_KEY,
    filter_balance_commands,
    replay,
    session_order,
)
from tillbook.operators.ordering import BEFORE
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import COMMANDS, Source
from tillbook.sources.workspace import checkpoint

SCORE_FROM = "2024-03-01"
REGULARISATION = 1e-3
TOLERANCE = 1e-5

# Round the weights so that task completion order cannot affect the last digits of a risk score.
WEIGHT_DECIMALS = 5

# Monetary amounts are log-transformed, with overflowed values clipped to the largest finite double.
_LARGEST = literal(sys.float_info.max)

# Features are derived only from the commands preceding the withdrawal.
# Monotonic transforms compress wide ranges, so outliers stay distinguishable without dominating the fit.
FEATURES = {
    "is_empty": "double(balance_size = 0)",
    "balance_size": "asinh(balance_size)",
    "cover": "asinh(cover)",
    "near_cover": "tanh(cover)",
    "ample_cover": "tanh(cover - 2)",
    "refusal_odds": "ln(baseline / (1 - baseline))",
    "experience": "n_attempts / (n_attempts + 5)",
    "just_refused": "double(last_refused <=> true)",
}


def overdraft_risk_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    score_from: str = SCORE_FROM,
) -> DataFrame:
    """Train on withdrawals received before ``score_from`` and predict the rejection probability of the rest.

    ``baseline`` is the session's smoothed historical rejection rate, included for comparison. Publishes the
    weights as 'model'; use ``load_weights`` and ``with_risk`` to score other data.
    """
    examples = checkpoint(build_withdrawal_examples(COMMANDS.read(spark, source)))
    is_training = f"received_date < date({literal(score_from)})"
    weights = fit_weights(examples.filter(is_training))
    values_sql = ", ".join(f"({literal_list(entry)})" for entry in weights.items())
    with OutputFolder(spark, out_dir).new_run() as run:
        run.write(
            "model",
            spark.sql(f"VALUES {values_sql}").toDF("feature", "weight").coalesce(1),
        )
    scored = with_risk(examples.filter(f"NOT {is_training}"), weights)
    return scored.selectExpr(*COMMAND_KEY, "refused", "baseline", "risk")


def build_withdrawal_examples(commands: DataFrame) -> DataFrame:
    """Return the ``refused`` label and ``FEATURES`` for each withdrawal that reaches the funds check."""
    commands = filter_balance_commands(commands).selectExpr(
        "*", f"{utc_date('received_at')} AS received_date"
    )
    order = session_order(commands)
    transactions = (
        replay(commands, "received_date", order=order)
        .filter(f"{FUNDS_CHECKED} OR {is_successful_op('deposit')}")
        .selectExpr(
            *COMMAND_KEY,
            "received_date",
            "op = 'withdraw' AS is_attempt",
            f"{HAS_INSUFFICIENT_FUNDS} AS refused",
            f"log1p(least(amount_php, {_LARGEST})) AS amount_size",
            f"log1p(least(nanvl(balance_before, 0), {_LARGEST})) AS balance_size",
        )
    )
    history = order.running(
        order.hold(transactions),
        n_attempts=BEFORE.count("is_attempt"),
        n_refused=BEFORE.count("refused"),
        n_movements=BEFORE.count(),
        # Sum as decimals so the total does not depend on how the session is split into blocks.
        total_size=BEFORE.sum("CAST(amount_size AS decimal(9, 6))"),
        last_refused=BEFORE.nearest("refused"),
    )
    # Cover is the log ratio of the balance to the session's typical transaction amount.
    cover_expr = "balance_size - double(total_size) / greatest(n_movements, 1)"
    return (
        history.filter("is_attempt")
        .withColumns(
            columns(baseline="(n_refused + 1) / (n_attempts + 2)", cover=cover_expr)
        )
        .withColumns(columns(**FEATURES))
        .selectExpr(*COMMAND_KEY, "received_date", "refused", "baseline", *FEATURES)
    )


def fit_weights(examples: DataFrame) -> dict[str, float]:
    """Fit the intercept and feature weights. Fall back to the baseline unless both classes are present."""
    if not examples.selectExpr("min(refused) < max(refused)").first()[0]:
        return {"intercept": 0.0, "refusal_odds": 1.0}
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples
    )
    labelled = vectors.selectExpr("features", "double(refused) AS label")
    model = LogisticRegression(regParam=REGULARISATION, tol=TOLERANCE).fit(labelled)
    weights = {"intercept": model.intercept} | dict(
        zip(FEATURES, model.coefficients, strict=True)
    )
    return {
        name: round(float(weight), WEIGHT_DECIMALS) for name, weight in weights.items()
    }


def load_weights(spark: SparkSession, out_dir: str) -> dict[str, float]:
    """Load the weights published to ``out_dir`` by the latest run of ``overdraft_risk_model``."""
    return dict(OutputFolder(spark, out_dir).latest("model").take(len(FEATURES) + 1))


def with_risk(examples: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add a ``risk`` column with the rejection probability predicted from ``weights``."""
    terms = (
        literal(weight) + ("" if name == "intercept" else f" * {name}")
        for name, weight in weights.items()
    )
    return examples.selectExpr("*", f"1 / (1 + exp(-({' + '.join(terms)}))) AS risk")
