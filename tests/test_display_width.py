"""Tests for Unicode display widths and column alignment in padded exports."""

import sys
import unicodedata

import pyarrow as pa
import pytest

from tests.building import write_tables
from tests.comparing import assert_matches_sql, to_records, run_reference_sql
from tillbook.functions.width import display_width, width_intervals
from tillbook.plans.exports.accounts import display_width_export
from tillbook.sources.outputs import OutputFolder

# All names are synthetic test data.
EXPECTED_WIDTHS = {
    "Ana": 3,
    "山田 太郎": 9,
    "Zoe\N{COMBINING DIAERESIS}": 3,
    "\N{HANGUL CHOSEONG HIEUH}\N{HANGUL JUNGSEONG A}\N{HANGUL JONGSEONG NIEUN}": 2,
    "\N{WOMAN}\N{ZERO WIDTH JOINER}\N{PERSONAL COMPUTER}": 4,
    "a\tb\N{SOFT HYPHEN}\N{NO-BREAK SPACE}Ω": 4,
    "ｶＡ\N{COMBINING KATAKANA-HIRAGANA VOICED SOUND MARK}": 3,
    "\N{SHAKING FACE}": 2,
    "長" * 20: 40,
}


def reference_display_width(text: str) -> int:
    spacing_chars = (
        c
        for c in text
        if unicodedata.category(c) not in "Mn Me Cf Cc"
        and not "\u1160" <= c <= "\u11ff"
    )
    return sum(
        1 + (unicodedata.east_asian_width(c) in ("W", "F")) for c in spacing_chars
    )


def test_display_width_matches_reference_at_interval_boundaries(spark):
    code_points = {
        *(bound for *bounds, _ in width_intervals() for bound in bounds),
        *range(0, sys.maxunicode, 97),
    }
    texts = [
        f"{chr(code_point)}x{chr(code_point)}"
        for code_point in code_points
        if not 0xD800 <= code_point <= 0xDFFF
    ] + [""]
    result_df = spark.createDataFrame(pa.table({"text": [*texts, None]})).selectExpr(
        "text", display_width("text")
    )
    assert dict(result_df.collect()) == {
        text: reference_display_width(text) for text in texts
    } | {None: None}


def test_sql_widths_match_reference_for_all_assigned_characters(tmp_path):
    sql_widths = dict(
        zip(*run_reference_sql("character_widths", tmp_path).to_pydict().values())
    )
    assigned = (
        code_point
        for code_point in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs")
    )
    assert [
        hex(code_point)
        for code_point in assigned
        if sql_widths[code_point] != reference_display_width(chr(code_point))
    ] == []


def test_export_matches_reference_sql_for_unicode_names(spark, tmp_path):
    names = [
        *EXPECTED_WIDTHS,
        "".join(EXPECTED_WIDTHS),
        "\N{ZERO WIDTH SPACE}",
        "a\0b",
        "",
        None,
    ]
    accounts = [
        {"account_key": key, "holder_name": name} for key, name in enumerate(names)
    ]
    data_dir = write_tables(tmp_path, accounts=accounts)
    assert_matches_sql(
        display_width_export(spark, data_dir), "display_width_export", data_dir
    )


@pytest.mark.parametrize(
    ("alignment", "left_share"), [("left", 0), ("right", 1), ("centred", 0.5)]
)
def test_aligns_unicode_names_without_truncation(
    spark, tmp_path, alignment, left_share
):
    accounts = [
        {"account_key": key, "holder_name": f" {name}\n"}
        for key, name in enumerate(EXPECTED_WIDTHS)
    ]
    data_dir = write_tables(tmp_path, accounts=accounts)
    rows = sorted(
        display_width_export(
            spark, data_dir, tmp_path / "out", 12, alignment, placeholder="無"
        ).collect()
    )
    for row, (name, width) in zip(rows, EXPECTED_WIDTHS.items(), strict=True):
        assert row.name_width == width and reference_display_width(
            row.line_text
        ) == 54 + max(12, width)
        assert row.line_text.index(name) == 21 + int(max(0, 12 - width) * left_share)
    written_df = spark.read.text(
        OutputFolder(spark, tmp_path / "out").folders("accounts")
    )
    assert sorted(line for (line,) in written_df.collect()) == sorted(
        row.line_text for row in rows
    )


def test_printable_ascii_output_matches_fixed_width_export(spark, sample_dir):
    lines = dict(
        display_width_export(spark, sample_dir)
        .select("account_key", "line_text")
        .collect()
    )
    for key, line in map(
        dict.values, to_records(run_reference_sql("fixed_width_export", sample_dir))
    ):
        if line.isascii() and line.isprintable():
            assert lines[key] == line
        else:
            assert (
                lines[key].split() == line.split()
                and reference_display_width(lines[key]) >= 86
            )


def test_rejects_unknown_alignment(spark, empty_dir):
    with pytest.raises(ValueError, match="left, right, centred"):
        display_width_export(spark, empty_dir, alignment="justified")
