"""Formatted text exports of accounts."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.commands import holder_display_name
from tillbook.functions.money import format_money, percent
from tillbook.functions.sql import columns, literal
from tillbook.functions.text import (
    ALIGNMENTS,
    align_centre,
    align_left,
    align_right,
    clean_name,
)
from tillbook.functions.width import display_width
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import ACCOUNTS, Source

# (column, alignment, width) for each exported field. A width of None uses the job's width option.
LINE_LAYOUT = (
    ("key_text", align_right, 20),
    ("name_text", align_left, 32),
    ("balance_text", align_right, None),
    ("rate_text", align_centre, None),
    ("term_text", align_right, None),
)


def money_columns(
    spark: SparkSession, source: Source, digits: int = 2, placeholder: str = "NA"
) -> DataFrame:
    """Format each account's balance to ``digits`` decimal places and its annual rate as a whole percentage.

    Invalid accounts are included; null or non-finite values are rendered as ``placeholder``.
    """
    accounts = _with_formatted_fields(ACCOUNTS.read(spark, source), digits, placeholder)
    return accounts.select("account_key", "balance_text", "rate_text")


def fixed_width_export(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    digits: int = 2,
    placeholder: str = "NA",
    width: int = 10,
) -> DataFrame:
    """Export all accounts as fixed-width lines without truncating long values. Publishes the text as 'accounts'."""
    fields = ", ".join(
        align(name, fixed_width or width) for name, align, fixed_width in LINE_LAYOUT
    )
    accounts = _with_formatted_fields(ACCOUNTS.read(spark, source), digits, placeholder)
    return _publish_lines(
        accounts.selectExpr("account_key", f"concat_ws(' ', {fields}) AS line_text"),
        out_dir,
    )


def display_width_export(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    name_width: int = 32,
    alignment: str = "left",
    digits: int = 2,
    placeholder: str = "NA",
    width: int = 10,
) -> DataFrame:
    """Export all accounts as lines whose columns align on screen for names in any writing system.

    Uses the same fields as ``fixed_width_export``, padded by display width: wide characters count as 2 and
    combining characters as 0. The name is aligned 'left', 'right' or 'centred' within ``name_width`` columns.
    The ``name_width`` output column is the width of the unpadded name. Publishes the text as 'accounts'.
    """
    if alignment not in ALIGNMENTS:
        raise ValueError(
            f"alignment must be one of {', '.join(ALIGNMENTS)}, not {alignment!r}"
        )
    layout = {
        name: (align, fixed_width or width) for name, align, fixed_width in LINE_LAYOUT
    }
    layout["name_text"] = (ALIGNMENTS[alignment], name_width)
    fields = ", ".join(
        align(name, field_width, f"{name}_width")
        for name, (align, field_width) in layout.items()
    )
    accounts = _with_formatted_fields(ACCOUNTS.read(spark, source), digits, placeholder)
    with_widths = accounts.withColumns(
        columns(**{f"{name}_width": display_width(name) for name in layout})
    )
    line = f"concat_ws(' ', {fields}) AS line_text"
    return _publish_lines(
        with_widths.selectExpr("account_key", "name_text_width AS name_width", line),
        out_dir,
    )


def _publish_lines(lines: DataFrame, out_dir: str | None) -> DataFrame:
    with OutputFolder(lines.sparkSession, out_dir).new_run() as run:
        run.write_text("accounts", lines.select("line_text"))
    return lines


def _with_formatted_fields(
    accounts: DataFrame, digits: int, placeholder: str
) -> DataFrame:
    return accounts.withColumns(
        columns(
            key_text="string(account_key)",
            name_text=rf"translate({holder_display_name(clean_name('holder_name'))}, '\r\n', '  ')",
            balance_text=format_money("balance_php", digits, placeholder),
            rate_text=percent("annual_rate", placeholder),
            term_text=f"coalesce(string(term_days), {literal(placeholder)})",
        )
    )
