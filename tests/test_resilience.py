"""Jobs return the same results when shuffle output is lost mid-run, as happens on executor failure."""

from concurrent.futures import wait

import pytest

from tests.comparing import assert_matches_sql
from tests.running import started
from tillbook.catalog import jobs

# Together these cover sampled range partitioning, round-robin chunks, balance propagation and an iterative algorithm.
JOBS = [
    "convert_at_quote_time",
    "balance_deciles",
    "interest_on_balance",
    "statement_lines",
    "linked_sessions",
]

# These write an intermediate table, hash tree or archive and read it back.
STORING_JOBS = ["hex_number_impact", "ledger_difference", "statement_lookup"]

# Must stay below the number of attempts after which Spark aborts a stage.
N_INJECTED_FAILURES = 3


@pytest.mark.parametrize("names", [JOBS, STORING_JOBS])
def test_jobs_recompute_lost_shuffle_output(splitting, awkward_dir, names):
    spark_env = splitting.sparkContext._jsc.sc().env()
    with started(
        lambda name: jobs()[name](splitting, awkward_dir).toArrow(), names
    ) as futures:
        for _ in range(N_INJECTED_FAILURES):
            wait(futures.values(), timeout=1.5)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for name, future in futures.items():
            assert_matches_sql(future.result(), name, awkward_dir)
