"""Read console scripts from the plain text files that would be piped into the console."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import glob_paths
from tillbook.sources.tables import CONSOLE_LINES, Source
from tillbook.sources.workspace import stage

_SPLIT_KEY = ["script_id", "split_start"]


def read_console_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the console lines table, falling back to the text files in the source's 'scripts' directory."""
    if isinstance(source, Mapping) or glob_paths(spark, CONSOLE_LINES.path(source)):
        return CONSOLE_LINES.read(spark, source)
    if not glob_paths(spark, f"{source}/scripts"):
        raise FileNotFoundError(
            f"Neither {CONSOLE_LINES.path(source)} nor {source}/scripts exists."
        )
    return read_script_files(spark, f"{source}/scripts")


def read_script_files(spark: SparkSession, scripts_dir: str) -> DataFrame:
    """Read the ``<script_id>.txt`` files in ``scripts_dir`` into the console lines schema.

    Large files are read in splits by several tasks. A line number is the split's starting byte offset plus
    the line's position in the split. This preserves order, with gaps, without counting lines in earlier
    splits. The generated row IDs are materialized first so that every consumer sees the same values.
    """
    script_id_expr = r"try_cast(regexp_extract(_metadata.file_name, r'^(0|[1-9][0-9]*)\.txt', 1) AS bigint)"
    lines = stage(
        spark.read.text(scripts_dir).selectExpr(
            f"coalesce({script_id_expr}, raise_error('Not named <script_id>.txt: ' || _metadata.file_name)) AS script_id",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )
    splits = lines.groupBy(*_SPLIT_KEY).min("place").toDF(*_SPLIT_KEY, "first_place")
    joined_df = lines.join(splits, _SPLIT_KEY)
    # A line that starts exactly on a boundary belongs to the earlier split, so later splits are offset by one.
    line_no_expr = "split_start + place - first_place + IF(split_start = 0, 1, 2)"
    return joined_df.selectExpr("script_id", f"{line_no_expr} AS line_no", "line_text")
