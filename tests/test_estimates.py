"""Validate sketches, search algorithms and ML models against brute-force results or held-out data."""

import math
from collections import defaultdict
from itertools import pairwise, permutations
from operator import itemgetter

import numpy as np
import pytest

from tests.building import at, session, write_tables
from tests.comparing import assert_same_rows, to_records, run_reference_sql
from tillbook.domain import CODES
from tillbook.plans.behaviour import overdraft_risk
from tillbook.plans.behaviour.activity import approx_active_sessions
from tillbook.plans.behaviour.segments import SHARES, session_segments
from tillbook.plans.interest.portfolio import portfolio_effective_rate
from tillbook.plans.ledger.reports import approx_amount_quantiles
from tillbook.plans.quotes.routes import best_conversion_routes
from tillbook.sources.tables import COMMANDS


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_sessions_are_within_five_percent(spark, data_dir):
    active = {
        (row["received_at"].date(), row["session_id"])
        for row in to_records(COMMANDS.read(spark, data_dir))
    }
    estimates = to_records(approx_active_sessions(spark, data_dir))
    assert sorted(row["activity_date"] for row in estimates) == sorted(
        {day for day, _ in active}
    )
    for row in estimates:
        for days in (1, 7, 30):
            exact = len(
                {
                    session_id
                    for day, session_id in active
                    if 0 <= (row["activity_date"] - day).days < days
                }
            )
            assert abs(row[f"sessions_{days}d"] - exact) <= max(2, 0.05 * exact)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    amounts = defaultdict(list)
    for row in to_records(
        run_reference_sql("full_ledger", data_dir).select(
            ["op", "code", "status", "amount_php"]
        )
    ):
        if (
            row["status"] == "applied"
            and row["amount_php"] is not None
            and math.isfinite(row["amount_php"])
        ):
            amounts[row["op"], row["code"]].append(row["amount_php"])
    for row in to_records(approx_amount_quantiles(spark, data_dir)):
        values = sorted(amounts.pop((row["op"], row["code"])))
        assert row["n_amounts"] == len(values)
        for percentile in (50, 90, 99):
            ranks = [
                rank
                for rank, value in enumerate(values, 1)
                if value == row[f"p{percentile}_php"]
            ]
            assert (
                min(abs(rank - percentile / 100 * len(values)) for rank in ranks)
                <= 0.001 * len(values) + 1
            )
    assert not amounts


def test_best_routes_match_brute_force_search(spark, data_dir):
    desk_rates = defaultdict(lambda: {"PHP": 1.0})
    edges = defaultdict(lambda: defaultdict(float))
    for quote in sorted(
        to_records(run_reference_sql("good_quotes", data_dir)),
        key=itemgetter("quoted_at", "quote_id"),
    ):
        if quote["desk"] is not None:
            desk_rates[quote["quote_date"], quote["desk"]][quote["code"]] = quote[
                "rate"
            ]
    for (day, _), rates in desk_rates.items():
        for src, dst in permutations(rates, 2):
            edges[day][src, dst] = max(edges[day][src, dst], rates[src] / rates[dst])
    best = defaultdict(float)
    for day, factors in edges.items():
        for route in (
            route for length in range(2, 7) for route in permutations(CODES, length)
        ):
            if factor := math.prod(factors[edge] for edge in pairwise(route)):
                best[day, route[0], route[-1]] = max(
                    best[day, route[0], route[-1]], factor
                )

    actual = best_conversion_routes(spark, data_dir).toArrow()
    expected = [
        (day, src, dst, factor, edges[day][src, dst] or None)
        for (day, src, dst), factor in best.items()
    ]
    assert_same_rows(actual.drop_columns("route"), expected)
    for row in to_records(actual):
        route = row["route"].split(">")
        assert (route[0], route[-1], len(route)) == (
            row["src"],
            row["dst"],
            len(set(route)),
        )
        assert (
            math.prod(edges[row["quote_date"]][edge] for edge in pairwise(route))
            == row["best_factor"]
        )


def assert_rate_reproduces_maturity(spark, data_dir):
    accounts = run_reference_sql("valid_accounts", data_dir).to_pandas()

    def compound_at(rate):
        return accounts.balance_php * (1 + rate / 365) ** accounts.term_days

    accounts = accounts[np.isfinite(compound_at(accounts.annual_rate))]
    (row,) = to_records(portfolio_effective_rate(spark, data_dir))
    assert row["n_accounts"] == len(accounts)
    assert row["principal_php"] == pytest.approx(accounts.balance_php.sum(), rel=1e-12)
    assert row["maturity_php"] == pytest.approx(
        compound_at(accounts.annual_rate).sum(), rel=1e-12
    )
    rate = row["effective_rate"]
    assert (
        math.fsum(compound_at(rate * (1 - 1e-7)))
        < row["maturity_php"]
        < math.fsum(compound_at(rate * (1 + 1e-7)))
    )


def test_effective_rate_reproduces_maturity_value(spark, data_dir):
    assert_rate_reproduces_maturity(spark, data_dir)


def test_effective_rate_handles_overflowing_candidate_rates(spark, tmp_path):
    terms = [(1.0, 1e-4, 2_000_000), (1e6, 0.99, 30), (1e308, 0.5, 3650), (0.0, 0.3, 5)]
    accounts = [
        {
            "account_key": key,
            "balance_php": balance,
            "annual_rate": rate,
            "term_days": days,
        }
        for key, (balance, rate, days) in enumerate(terms)
    ]
    assert_rate_reproduces_maturity(spark, write_tables(tmp_path, accounts=accounts))


def test_sessions_are_assigned_to_nearest_centroid(spark, data_dir):
    sessions = (
        session_segments(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("session_id")
        .sort_index()
    )
    ledger = run_reference_sql("ledger_replay", data_dir).to_pandas()
    flags = [
        ledger.op == op for op in ("deposit", "withdraw", "exchange", "record_rate")
    ]
    flags.append(ledger.status == "rejected")
    features = np.column_stack(
        [flag.groupby(ledger.session_id).mean() for flag in flags]
    )
    assert sessions[list(SHARES)].to_numpy() == pytest.approx(features)

    centroids = sessions.groupby("segment")[list(SHARES)].mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(features[:, None] - centroids.to_numpy(), axis=2)
    assert sessions.distance.to_numpy() == pytest.approx(
        distances[range(len(sessions)), sessions.segment]
    )
    assert np.mean(sessions.distance <= distances.min(axis=1) + 1e-12) >= 0.97


def test_segments_are_independent_of_input_order_and_partitioning(
    spark, splitting, tmp_path, awkward_dir, awkward_rows
):
    for part in range(3):
        write_tables(tmp_path, commands=awkward_rows["commands"][part::3][::-1])
    assert_same_rows(
        session_segments(splitting, str(tmp_path)), session_segments(spark, awkward_dir)
    )


@pytest.mark.parametrize("n_habits", [1, 3, 5])
def test_segment_count_matches_distinct_feature_vectors_up_to_k(
    spark, tmp_path, n_habits
):
    ops = ["deposit", "withdraw", "exchange", "record_rate", "register"][:n_habits] + [
        "deposit"
    ] * 200
    commands = [
        command
        for session_id, op in enumerate(ops)
        for command in session(session_id, (op,))
    ]
    segments = (
        session_segments(spark, write_tables(tmp_path, commands=commands))
        .select("segment")
        .distinct()
    )
    assert_same_rows(segments, [(segment,) for segment in range(min(n_habits, 4))])


def roc_auc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(scores, labels) -> float:
    return -np.log(np.where(labels, scores, 1 - scores)).mean()


def test_risk_model_beats_baseline_on_holdout_and_can_be_reloaded(
    spark, tmp_path, sample_dir
):
    result = overdraft_risk.overdraft_risk_model(spark, sample_dir, tmp_path).toArrow()
    scored = result.to_pandas()
    assert (
        roc_auc(scored.risk, scored.refused)
        > roc_auc(scored.baseline, scored.refused) + 0.05
    )
    assert (
        log_loss(scored.risk, scored.refused)
        < log_loss(scored.baseline, scored.refused) - 0.05
    )

    ledger = run_reference_sql("full_ledger", sample_dir).to_pandas().sort_values("seq")
    attempts = ledger[(ledger.op == "withdraw") & ledger.amount_php.notna()].copy()
    attempts["refused"] = attempts.reason.notna()
    session_labels = attempts.groupby("session_id").refused
    attempts["baseline"] = (session_labels.cumsum() - attempts.refused + 1) / (
        session_labels.cumcount() + 2
    )
    expected = attempts[attempts.received_at >= at(days=60)][
        ["session_id", "seq", "refused", "baseline"]
    ]
    assert_same_rows(
        result.drop_columns("risk"), list(expected.itertuples(index=False, name=None))
    )

    examples = overdraft_risk.build_withdrawal_examples(
        COMMANDS.read(spark, sample_dir)
    )
    holdout = examples.where("received_date >= '2024-03-01'")
    rescored = overdraft_risk.with_risk(
        holdout, overdraft_risk.load_weights(spark, tmp_path)
    )
    assert_same_rows(rescored.select(result.column_names), result, tolerance=0)


def test_risk_scores_are_deterministic_probabilities_on_edge_cases(
    spark, splitting, awkward_dir
):
    first, second = (
        overdraft_risk.overdraft_risk_model(spark_session, awkward_dir).toArrow()
        for spark_session in (spark, splitting)
    )
    assert first.num_rows and all(0 <= risk <= 1 for risk in first["risk"].to_pylist())
    assert_same_rows(first, second, tolerance=0)


def test_features_do_not_leak_current_withdrawal_or_future_commands(spark, tmp_path):
    history = [
        ("record_rate", "USD", "50"),
        ("deposit", "PHP", "100"),
        ("withdraw", "PHP", "500"),
    ]
    commands = session(1, *history, ("withdraw", "PHP", "1"))
    commands += session(2, *history, ("withdraw", "USD", "9"), ("deposit", "PHP", "7"))
    examples = overdraft_risk.build_withdrawal_examples(
        COMMANDS.read(spark, write_tables(tmp_path, commands=commands))
    )
    first, second = to_records(
        examples.where("seq = 4").select("baseline", *overdraft_risk.FEATURES)
    )
    assert first == second
