"""Jobs accept DataFrames as well as directories as input."""

import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_matches_sql
from tillbook.plans.console.scripts import console_commands
from tillbook.plans.ledger.postings import deposits
from tillbook.sources.tables import COMMANDS, CONSOLE_LINES, RATE_QUOTES
from tillbook.streaming.quotes import stream_rate_card


def test_dataframe_is_conformed_to_declared_schema(spark, awkward_dir):
    commands = COMMANDS.read(spark, awkward_dir)
    nonconforming = commands.withColumns(
        {"session_id": commands.session_id.cast("int"), "reason": commands.op}
    )
    assert_matches_sql(
        deposits(spark, {"commands": nonconforming}), "deposits", awkward_dir
    )
    with pytest.raises(AnalysisException, match="amount_raw"):
        deposits(spark, {"commands": commands.drop("amount_raw")})


def test_console_jobs_accept_dataframe_and_report_missing_input(
    spark, tmp_path, awkward_dir
):
    lines = CONSOLE_LINES.read(spark, awkward_dir)
    assert_matches_sql(
        console_commands(spark, {"console_lines": lines}),
        "console_commands",
        awkward_dir,
    )
    with pytest.raises(FileNotFoundError, match="console_lines.parquet nor .*scripts"):
        console_commands(spark, str(tmp_path))


def test_stream_accepts_streaming_dataframe(spark, awkward_dir):
    quotes = RATE_QUOTES.read_stream(spark, awkward_dir)
    assert_matches_sql(
        stream_rate_card(spark, {"rate_quotes": quotes}),
        "stream_rate_card",
        awkward_dir,
    )
