"""Compare each job with its reference SQL, where available, on sample data, edge cases and empty tables."""

import pytest

from tests.comparing import assert_matches_sql
from tests.running import get_selected_params, started
from tillbook.catalog import jobs, statements


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, splitting, folders):
    def run_job(case):
        name, dataset = case
        return jobs()[name](
            splitting if dataset == "awkward" else spark, folders[dataset]
        ).toArrow()

    with started(run_job, get_selected_params(request, "name", "data")) as futures:
        yield futures


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", sorted(jobs().keys() & statements().keys()))
def test_job_matches_reference_sql(results, folders, name, data):
    assert_matches_sql(results[name, data].result(), name, folders[data])


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", sorted(jobs().keys() - statements().keys()))
def test_job_without_reference_sql_handles_empty_tables(results, name, data):
    empty_portfolio = [
        {
            "n_accounts": 0,
            "principal_php": 0.0,
            "maturity_php": 0.0,
            "effective_rate": None,
        }
    ]
    assert results[name, data].result().to_pylist() == (
        empty_portfolio if name == "portfolio_effective_rate" else []
    )
