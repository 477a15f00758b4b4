"""Queries that call the registered SQL functions return the same rows as the corresponding jobs."""

import re

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, run_reference_sql
from tillbook.functions.routines import register_functions, build_sql_functions
from tillbook.plans.interest.projection import sql_currency_projection
from tillbook.sources.tables import TABLES


@pytest.fixture(scope="module")
def analyst(spark, awkward_dir):
    session = spark.newSession()
    register_functions(session)
    for table in TABLES:
        table.read(session, awkward_dir).createTempView(table.name)
    return session


def test_interest_schedule_table_function_needs_no_shuffle(
    analyst, awkward_dir, capsys
):
    schedule_df = analyst.sql(
        "SELECT account_key, s.* FROM accounts, LATERAL interest_schedule(balance_php, annual_rate, term_days) s"
    )
    schedule_df.explain()
    assert not re.search("Exchange|Join|Python|Arrow", capsys.readouterr().out)
    assert_matches_sql(schedule_df, "interest_schedule", awkward_dir)


@pytest.mark.parametrize(
    ("call", "job", "column"),
    [
        (
            "account_failure(balance_php, annual_rate, term_days)",
            "validate_accounts",
            "reason",
        ),
        ("daily_interest(balance_php, annual_rate)", "daily_interest", "interest"),
        ("money_text(balance_php)", "money_columns", "balance_text"),
    ],
)
def test_account_functions_match_jobs(analyst, awkward_dir, call, job, column):
    expected = run_reference_sql(job, awkward_dir).select(["account_key", column])
    assert_same_rows(analyst.sql(f"SELECT account_key, {call} FROM accounts"), expected)


def test_sql_functions_validate_and_convert_requests(analyst, awkward_dir):
    result_df = analyst.sql(
        """
        WITH coded AS (
            SELECT DISTINCT conversion_id, amount, currency_code(src) AS source, currency_code(dst) AS target,
                coalesce(amount_failure(amount), currency_failure(src), currency_failure(dst)) AS reason
            FROM conversions
        ), card AS (SELECT code, IF(code = 'PHP', 1, rate) AS rate FROM rate_card)
        SELECT conversion_id, source, target, convert_amount(amount, s.rate, t.rate) AS converted, reason
        FROM coded LEFT JOIN card s ON s.code = source LEFT JOIN card t ON t.code = target"""
    )
    assert_same_rows(
        result_df.drop("reason"),
        run_reference_sql("convert_amounts", awkward_dir).drop_columns("reason"),
    )
    assert_same_rows(
        result_df.drop("converted"),
        run_reference_sql("validate_conversions", awkward_dir).drop_columns(
            "bad_field"
        ),
    )


def test_sql_functions_handle_raw_text_and_max_term(analyst):
    calls = "selected_currency('[2]'), typed_number(' 1e2'), typed_integer('05'), display_width('円x')"
    assert analyst.sql(f"SELECT {calls}").collect() == [("USD", 100.0, None, 3)]
    assert (
        analyst.sql(
            "SELECT sum(last_day - first_day + 1) FROM day_stretches(2147483647)"
        ).first()[0]
        == 2**31 - 1
    )


def test_functions_registered_in_schema_are_visible_to_other_sessions(spark, tmp_path):
    spark.sql(f"CREATE SCHEMA bank LOCATION '{tmp_path}'")
    register_functions(spark, "bank", digits=1, placeholder="-")
    other_session = spark.newSession()
    assert other_session.sql(
        "SELECT bank.money_text(0.25), bank.money_text(NULL)"
    ).collect() == [("0.2", "-")]
    assert other_session.sql("SHOW USER FUNCTIONS IN bank").count() == len(
        build_sql_functions()
    )


def test_projection_repartitions_long_terms_and_runs_in_jvm(spark, awkward_dir, capsys):
    projection_df = sql_currency_projection(spark, awkward_dir)
    projection_df.explain()
    plan = capsys.readouterr().out
    assert "RoundRobinPartitioning" in plan and not re.search(
        "Join|Cartesian|Python|Arrow", plan
    )
