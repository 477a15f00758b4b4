"""Behavioural segmentation of sessions using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillbook.functions.sql import literal, to_aliased_columns
from tillbook.operators.ledger import replay
from tillbook.sources.tables import COMMANDS, Source
from tillbook.sources.workspace import checkpoint

N_SEGMENTS = 4
MAX_ITERATIONS = 100
MAX_STARTS = 10

# Accept a fit only if this share of sessions is closest to its own segment's mean. Retries allow more iterations.
CONVERGENCE_SHARE = 0.97

# Training stops once no centroid moves by more than this fraction of the sessions' total standard deviation.
CENTRE_TOLERANCE = 0.002
PROFILES_PER_PARTITION = 100_000

# Each feature is the share of a session's commands that match its predicate.
SHARES = {
    "deposit_share": "op = 'deposit'",
    "withdraw_share": "op = 'withdraw'",
    "exchange_share": "op = 'exchange'",
    "rate_share": "op = 'record_rate'",
    "rejected_share": "status = 'rejected'",
}


def session_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster sessions into four segments by command mix, and compute each session's distance to its segment mean.

    The result is deterministic, and sessions with identical features always get the same segment.
    Raises ``RuntimeError`` if the clustering does not converge.
    """
    share_aggs = to_aliased_columns(
        **{
            name: f"count_if({condition}) / count(*)"
            for name, condition in SHARES.items()
        }
    )
    sessions = checkpoint(
        replay(COMMANDS.read(spark, source)).groupBy("session_id").agg(*share_aggs)
    )
    assigned = sessions.selectExpr(
        "*", f"{_nearest_centroid(_fit_centroids(sessions))} AS segment"
    )
    means = assigned.groupBy("segment").agg(
        *to_aliased_columns(**{f"mean_{name}": f"avg({name})" for name in SHARES})
    )
    distance = f"sqrt({_squared_distance([f'mean_{name}' for name in SHARES])})"
    # Safe to broadcast: one row per segment.
    with_means = assigned.join(broadcast(means), "segment")
    return with_means.selectExpr(
        "session_id", *SHARES, "segment", f"{distance} AS distance"
    )


def _fit_centroids(sessions: DataFrame) -> list[list[float]]:
    """Fit k-means on the distinct feature vectors, weighted by session count, to avoid empty clusters.

    The vectors are repartitioned and sorted by value, which makes the seeded fit independent of the
    input's partitioning and row order.
    """
    profiles = sessions.groupBy(*SHARES).count()
    variance = " + ".join(f"var_pop({name})" for name in SHARES)
    n_profiles, total_stddev = sessions.selectExpr(
        f"count(DISTINCT {', '.join(SHARES)})", f"sqrt({variance})"
    ).first()
    if n_profiles <= N_SEGMENTS:
        return sorted(list(row) for row in profiles.drop("count").take(N_SEGMENTS))
    partitioned = profiles.repartition(
        1 + n_profiles // PROFILES_PER_PARTITION, *SHARES
    ).sortWithinPartitions(*SHARES)
    vectors = checkpoint(
        VectorAssembler(inputCols=list(SHARES), outputCol="features").transform(
            partitioned
        )
    )
    k_means = KMeans(
        k=N_SEGMENTS,
        weightCol="count",
        maxIter=MAX_ITERATIONS,
        tol=CENTRE_TOLERANCE * total_stddev,
    )
    for seed in range(MAX_STARTS):
        centroids = sorted(
            centroid.tolist()
            for centroid in k_means.setSeed(seed).fit(vectors).clusterCenters()
        )
        if _has_converged(sessions, centroids):
            return centroids
        k_means.setMaxIter(2 * k_means.getMaxIter()).setTol(k_means.getTol() / 2)
    raise RuntimeError(
        f"None of {MAX_STARTS} starts gave {N_SEGMENTS} settled segments."
    )


def _has_converged(sessions: DataFrame, centroids: list[list[float]]) -> bool:
    """Check that no segment is empty and that enough sessions are closest to their own segment's mean."""
    assigned = sessions.selectExpr("*", f"{_nearest_centroid(centroids)} AS segment")
    means = [
        list(row[1:])
        for row in sorted(assigned.groupBy("segment").avg(*SHARES).take(N_SEGMENTS))
    ]
    stable_share = assigned.selectExpr(
        f"avg(int(segment = {_nearest_centroid(means)}))"
    ).first()[0]
    return len(means) == N_SEGMENTS and stable_share >= CONVERGENCE_SHARE


def _nearest_centroid(centroids: list[list[float]]) -> str:
    distances = f"array({', '.join(_squared_distance(list(map(literal, centroid))) for centroid in centroids) or '0D'})"
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _squared_distance(point: list[str]) -> str:
    return " + ".join(
        f"pow({name} - {value}, 2)" for name, value in zip(SHARES, point, strict=True)
    )
