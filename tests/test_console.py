"""Tests for console transcripts and other text output."""

from collections import defaultdict
from itertools import groupby
from operator import itemgetter
from pathlib import Path

from tests.building import make_script_lines, session, write_tables
from tests.comparing import to_records
from tests.teller import render_transcript
from tillbook.plans.console.scripts import console_transcripts
from tillbook.plans.exports.accounts import fixed_width_export
from tillbook.plans.exports.statements import error_lines, statement_lines
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.scripts import read_console_lines

MENU = """Main Menu
Select Transaction:
[1] Register Account Name
[2] Deposit Amount
[3] Withdraw Amount
[4] Currency Exchange
[5] Record Exchange Rates
[6] Show Interest Computation
[0] Exit
Select option: """

EXAMPLE_TRANSCRIPT = f"""
{MENU}
Deposit Amount
Account Name: (not registered)
Current Balance: 0.00
Currency: Deposit Amount: Updated Balance: 1000.00 PHP

Back to the Main Menu (Y/N):\x20
{MENU}
Show Interest Computation
Account Name: (not registered)
Current Balance: 1000.00
Currency: PHP
Interest Rate: 5%
Total Number of Days: Total Number of Days: 2 days
Day | Interest | Balance |
1 | 0.14 | 1000.14 |
2 | 0.14 | 1000.27 |

Back to the Main Menu (Y/N): Goodbye!
"""


def get_transcripts_by_script(lines_df) -> dict[int, str]:
    rows = sorted(to_records(lines_df), key=itemgetter("script_id", "step", "line_no"))
    return {
        script_id: "".join(f"{row['line_text']}\n" for row in group)
        for script_id, group in groupby(rows, itemgetter("script_id"))
    }


def read_output_lines(spark, out_dir: Path, name: str) -> list[str]:
    files = sorted(Path(OutputFolder(spark, out_dir).folders(name)[-1]).glob("part-*"))
    return b"".join(file.read_bytes() for file in files).decode().split("\n")[:-1]


def test_transcripts_match_handwritten_examples(spark, tmp_path):
    lines = (
        make_script_lines(1, "2", "PHP", "1000", "y", "6", "2", "N", "unread")
        + make_script_lines(2, "0")
        + make_script_lines(3, "1")
    )
    data_dir = write_tables(tmp_path, console_lines=lines)
    transcripts = get_transcripts_by_script(
        console_transcripts(spark, data_dir, tmp_path / "out")
    )
    assert transcripts == {
        1: EXAMPLE_TRANSCRIPT,
        2: f"\n{MENU}Goodbye!\n",
        3: f"\n{MENU}\nRegister Account Name\nAccount Name: Error: Account name cannot be blank.\n"
        "\nBack to the Main Menu (Y/N): \nNo interactive input detected; exiting.\n",
    }
    expected_lines = [
        f"{script_id}\t{line}"
        for script_id, text in transcripts.items()
        for line in text.splitlines()
    ]
    assert read_output_lines(spark, tmp_path / "out", "transcripts") == expected_lines


def test_edge_case_transcripts_match_reference_teller(
    splitting, awkward_dir, awkward_rows
):
    scripts = defaultdict(dict)
    for row in sorted(awkward_rows["console_lines"], key=itemgetter("line_no")):
        scripts[row["script_id"]][row["line_no"]] = row["line_text"]
    expected = {
        script_id: render_transcript(list(lines.values()))
        for script_id, lines in scripts.items()
    }
    assert (
        get_transcripts_by_script(console_transcripts(splitting, awkward_dir))
        == expected
    )


def test_statement_and_error_files_have_one_key_prefixed_line_per_row(spark, tmp_path):
    # Use a synthetic account holder name with an embedded newline.
    commands = session(2, ("register", "Zoë\nLee"), ("deposit", "é", "1"))
    commands += session(1, ("deposit", "1", "1000"), ("show_interest", "1"))
    data_dir = write_tables(tmp_path, commands=commands)
    statement_lines(spark, data_dir, tmp_path / "out")
    error_lines(spark, data_dir, tmp_path / "out")
    assert read_output_lines(spark, tmp_path / "out", "statements") == [
        "1\t1\t1\tUpdated Balance: 1000.00 PHP",
        "1\t2\t1\tTotal Number of Days: 1 days",
        "1\t2\t2\tDay | Interest | Balance |",
        "1\t2\t3\t1 | 0.14 | 1000.14 |",
        "2\t1\t1\tRegistered: Zoë\\nLee",
    ]
    assert read_output_lines(spark, tmp_path / "out", "errors") == [
        "2\t2\tError: Invalid currency code: É. Allowed: PHP, USD, JPY, GBP, EUR, CNY."
    ]


def test_export_file_has_one_line_per_account(spark, tmp_path, awkward_dir):
    lines = to_records(fixed_width_export(spark, awkward_dir, tmp_path))
    assert sorted(read_output_lines(spark, tmp_path, "accounts")) == sorted(
        row["line_text"] for row in lines
    )


def test_text_files_are_read_in_order_across_splits(spark, tmp_path):
    scripts = {7: [""] * 300 + [str(number) for number in range(500)], 8: ["2", " usd"]}
    (tmp_path / "scripts").mkdir()
    for script_id, lines in scripts.items():
        (tmp_path / "scripts" / f"{script_id}.txt").write_text("\n".join(lines))
    small_split_spark = spark.newSession()
    small_split_spark.conf.set("spark.sql.files.maxPartitionBytes", 100)
    rows = to_records(
        read_console_lines(small_split_spark, str(tmp_path)).sort(
            "script_id", "line_no"
        )
    )
    assert len({(row["script_id"], row["line_no"]) for row in rows}) == len(rows)
    assert [row["line_text"] for row in rows] == scripts[7] + scripts[8]
