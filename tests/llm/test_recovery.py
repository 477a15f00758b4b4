"""Tests that operators return complete results after a simulated executor failure loses cached blocks and shuffle output."""

from concurrent.futures import wait

from tests.comparing import assert_same_rows
from tests.running import started
from tillbook.llm.hard_negatives import mine_hard_negatives
from tillbook.llm.prefix_trie import build_prefix_trie
from tillbook.llm.queries import word_pair_duplicates
from tillbook.llm.tables import CONVERSATIONS, EMBEDDINGS

# Must stay below Spark's maximum number of stage attempts.
N_INJECTED_FAILURES = 3


def test_results_are_unchanged_after_block_and_shuffle_loss(spark, sample_dir):
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    operators = [
        lambda: mine_hard_negatives(
            EMBEDDINGS.read(spark, sample_dir), "vec_id % 10 = 0", block_rows=16
        ),
        lambda: build_prefix_trie(CONVERSATIONS.read(spark, sample_dir)),
        lambda: word_pair_duplicates(spark, sample_dir),
    ]

    def simulate_executor_loss():
        for rdd_id in java_context.getPersistentRDDs().keySet().toArray():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with started(lambda operator: operator().toArrow(), operators) as baseline_futures:
        wait(baseline_futures.values())
    with started(lambda operator: operator().toArrow(), operators) as recovery_futures:
        for _ in range(N_INJECTED_FAILURES):
            wait(recovery_futures.values(), timeout=0.7)
            simulate_executor_loss()
        for operator in operators:
            assert len(baseline_futures[operator].result()) > 0
            assert_same_rows(
                recovery_futures[operator].result(), baseline_futures[operator].result()
            )
