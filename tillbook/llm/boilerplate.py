"""Remove boilerplate lines that appear across many sites, using Spark SQL.

Distinct sites per line are estimated with a HyperLogLog sketch. Sketches are merged before the shuffle,
so a line on a billion pages shuffles only one small value per task. An exact distinct count is computed
only for lines whose estimate is too close to the threshold to be reliable.
"""

import math

from pyspark.sql import DataFrame

from tillbook.functions.sql import columns, literal, to_aliased_columns, when
from tillbook.llm.expressions import WHITE_SPACE, let, record
from tillbook.llm.frames import pack_columns, skew_safe_join, unpack_columns
from tillbook.sources.workspace import stage, stage_coalesced

# An estimate is trusted only if it is at least this many standard errors, plus one site, from the threshold.
STD_ERROR_MARGIN = 6

# If shared lines make up at least this percentage of both documents, the later one is a near-duplicate.
DUPLICATE_THRESHOLD_PERCENT = 60

_LINE_HASH = let(
    when("trimmed != ''", "xxhash64(trimmed)"),
    trimmed=f"btrim(line, {literal(WHITE_SPACE)})",
)

# Composite join key. Rows with the same key have the same lines removed, even if IDs are null or duplicated.
_DOCUMENT_KEY = "struct(doc_id, xxhash64(text) AS digest, octet_length(text) AS size)"


def remove_boilerplate(
    docs_df: DataFrame,
    site: str = "source",
    min_sites: int = 5,
    spare_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove from ``text`` every line that occurs on at least ``min_sites`` distinct values of ``site``.

    Adds ``n_lines`` (the original line count) and ``n_removed``. Lines are split on LF, trimmed and
    compared by 64-bit hash; blank lines are always kept. Each site counts once per line, regardless of
    repeats. With ``spare_first``, a line is kept in the document with the lowest ``doc_id`` that contains
    it, so that a widely syndicated article is not removed entirely. A document is flagged ``is_remnant``
    if its removed lines that are kept in one such document make up at least ``DUPLICATE_THRESHOLD_PERCENT``
    of the bytes of both. Only the edits of a near-duplicate remain, which downstream deduplication could
    not detect.

    All rows are returned, including duplicates, and text is never truncated. Null text stays null and has
    zero lines; text with every line removed becomes empty. Null sites are not counted, and a null
    ``doc_id`` sorts first. Empty input produces empty output. The text is shuffled at most once.
    """
    lines = f"transform({_split_lines('text')}, line -> {record(line=_LINE_HASH, size='octet_length(line) + 1')})"
    site_hash = when(f"({site}) IS NOT NULL", f"xxhash64({site})")
    hashed_df = stage(
        docs_df.select(
            *to_aliased_columns(document=_DOCUMENT_KEY, site=site_hash, lines=lines)
        )
    )
    exploded_df = hashed_df.selectExpr(
        "document", "site", "posexplode(lines) AS (place, seen)"
    )
    occurrences_df = exploded_df.select("document", "site", "place", "seen.*").filter(
        "line IS NOT NULL"
    )

    frequent_lines_df = stage_coalesced(
        _find_frequent_lines(occurrences_df, min_sites, sketch_bits)
    )
    matches_df = skew_safe_join(occurrences_df, frequent_lines_df, "line", "document")
    if spare_first:
        matches_df = matches_df.filter("document != first_document")
    is_near_duplicate = f"100 * sum(size) >= {DUPLICATE_THRESHOLD_PERCENT}L * greatest(document.size, first_document.size)"
    removed_lines_df = matches_df.select(
        "document", "first_document", "place", "size"
    ).distinct()
    overlaps_df = removed_lines_df.groupBy("document", "first_document").agg(
        *to_aliased_columns(places="collect_list(place)", is_copy=is_near_duplicate)
    )
    removal_aggs = to_aliased_columns(
        unwanted="sort_array(flatten(collect_list(places)))", is_copy="any(is_copy)"
    )
    removals_df = overlaps_df.groupBy("document").agg(*removal_aggs)

    joined_df = pack_columns(docs_df, *to_aliased_columns(document=_DOCUMENT_KEY)).join(
        removals_df, "document", "left"
    )
    output_columns = columns(
        text=f"IF(unwanted IS NULL, row.text, {_remove_lines_at('row.text', 'unwanted')})",
        n_lines=f"bigint(coalesce(array_size({_split_lines('row.text')}), 0))",
        n_removed="bigint(coalesce(array_size(unwanted), 0))",
        is_remnant=f"{spare_first} AND is_copy IS TRUE",
    )
    return unpack_columns(joined_df.withColumns(output_columns), *output_columns)


def _find_frequent_lines(
    occurrences_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` that occurs on at least ``min_sites`` sites, with the ``first_document`` containing it."""
    error_margin = math.ceil(
        STD_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    line_aggs = to_aliased_columns(
        estimate=f"hll_sketch_estimate(hll_sketch_agg(site, {sketch_bits}))",
        first_document="min(document)",
    )
    candidates_df = stage_coalesced(
        occurrences_df.groupBy("line")
        .agg(*line_aggs)
        .filter(f"estimate >= {min_sites - error_margin}")
    )
    is_above_margin = f"estimate > {min_sites + error_margin}"
    borderline_df = skew_safe_join(
        occurrences_df,
        candidates_df.filter(f"NOT {is_above_margin}"),
        "line",
        "document",
    )
    exact_counts_df = borderline_df.groupBy("line", "first_document").agg(
        *to_aliased_columns(n_sites="count(DISTINCT site)")
    )
    confirmed_df = exact_counts_df.filter(f"n_sites >= {min_sites}").drop("n_sites")
    return (
        candidates_df.filter(is_above_margin).drop("estimate").unionByName(confirmed_df)
    )


def _split_lines(text: str) -> str:
    return rf"split({text}, '\n')"


def _remove_lines_at(text: str, positions: str) -> str:
    """Remove the lines at the sorted ``positions`` from ``text`` by concatenating the slices between them."""
    bounds = f"array_prepend({positions}, -1), array_append({positions}, size(lines))"
    retained_slices = f"zip_with({bounds}, (above, below) -> slice(lines, above + 2, below - above - 1))"
    return let(
        rf"array_join(flatten({retained_slices}), '\n')", lines=_split_lines(text)
    )
