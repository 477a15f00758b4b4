"""Tests for listing and running jobs from the CLI."""

from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql
from tillbook.__main__ import main
from tillbook.catalog import jobs
from tillbook.sources.outputs import OutputFolder


def test_lists_all_jobs_with_descriptions(capsys):
    main([])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in jobs() if f"`{name}`" not in readme] == []


def test_job_requires_data_option():
    with pytest.raises(SystemExit):
        main(["audit_state"])


def test_rejects_options_unsupported_by_job(capsys):
    with pytest.raises(SystemExit):
        main(
            ["audit_state", "--data", "anywhere", "--name-width", "0", "--hexadecimal"]
        )
    assert (
        "audit_state does not take --name-width or --hexadecimal"
        in capsys.readouterr().err
    )


@pytest.mark.parametrize(
    ("job", "table"), [("audit_state", "result"), ("interest_schedule", "schedule")]
)
def test_job_publishes_to_output_folder(spark, tmp_path, awkward_dir, job, table):
    main(
        [
            job,
            "--data",
            awkward_dir,
            "--out",
            str(tmp_path),
            "--conf",
            "spark.tillbook.note=a=b",
        ]
    )
    assert spark.conf.get("spark.tillbook.note") == "a=b"
    assert_matches_sql(OutputFolder(spark, tmp_path).latest(table), job, awkward_dir)
