"""Ingestion of conversion requests from upstream feed files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.sql import columns, literal, to_aliased_columns
from tillbook.operators.validation import check_conversions, filter_invalid, passing
from tillbook.plans.publishing import INVALID_REQUEST_COLUMNS, VALID_REQUEST_COLUMNS
from tillbook.sources.feeds import FORMATS, parse_records, read_records
from tillbook.sources.files import glob_paths
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import CONVERSIONS
from tillbook.sources.workspace import stage

_ORIGIN_COLUMNS = ["feed_format", "file"]
_REQUIRED_COLUMNS = ("requested_at", "received_at")
_union_all = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


def conversion_feed_import(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Load the requests in a data folder's 'conversions.csv' and 'conversions.json', and account for every record.

    Either may be a file or a folder. Returns each record's values as delivered, with its ``reason``: its
    damage if it is corrupt, else the first failure of its checks. A repeated record is loaded each time.

    Publishes 'conversions' with canonical codes, 'quarantine' for invalid requests, 'corrupt' with the raw
    text of damaged records, and a 'tally' per file. If a tally does not add up, nothing is published.
    """
    paths = {fmt: f"{source}/{CONVERSIONS.name}.{fmt}" for fmt in FORMATS}
    feeds = {
        fmt: read_records(spark, path, CONVERSIONS).withColumns(
            columns(feed_format=literal(fmt))
        )
        for fmt, path in paths.items()
        if glob_paths(spark, path)
    }
    if not feeds:
        raise FileNotFoundError(f"Neither {' nor '.join(paths.values())} exists.")
    parsed = stage(
        _union_all(
            parse_records(records, fmt, CONVERSIONS, _REQUIRED_COLUMNS)
            for fmt, records in feeds.items()
        )
    )
    validated = check_conversions(parsed.filter("damage IS NULL"))
    with OutputFolder(spark, out_dir).new_run() as run:
        written = run.write_all(
            conversions=passing(validated).select(
                *_ORIGIN_COLUMNS, *VALID_REQUEST_COLUMNS, "src_raw", "dst_raw"
            ),
            quarantine=filter_invalid(validated).select(
                *_ORIGIN_COLUMNS, *INVALID_REQUEST_COLUMNS
            ),
            corrupt=filter_invalid(
                parsed.selectExpr(
                    *_ORIGIN_COLUMNS, "conversion_id", "record", "damage AS reason"
                )
            ),
        )
        row_counts = run.write(
            "tally", _count_rows_per_file(read=_union_all(feeds.values()), **written)
        )
        if mismatch := row_counts.filter(
            "n_read != n_conversions + n_quarantine + n_corrupt"
        ).first():
            raise RuntimeError(
                f"Records were lost or doubled, or a file changed while it was read: {mismatch}"
            )
    with_raw_codes = _union_all(written.values()).withColumns(
        columns(src="src_raw", dst="dst_raw")
    )
    return with_raw_codes.select("feed_format", *VALID_REQUEST_COLUMNS, "reason")


def _count_rows_per_file(**tables: DataFrame) -> DataFrame:
    """Count the rows per source file in each of ``tables``."""
    tagged = _union_all(
        df.select(*_ORIGIN_COLUMNS, *to_aliased_columns(place=literal(name)))
        for name, df in tables.items()
    )
    return tagged.groupBy(_ORIGIN_COLUMNS).agg(
        *to_aliased_columns(
            **{f"n_{name}": f"count_if(place = {literal(name)})" for name in tables}
        )
    )
