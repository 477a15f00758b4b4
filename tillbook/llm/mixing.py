"""Mix sources to target weights using Pareto order sampling in Spark SQL.

A source whose target is 2.4 times its size contributes two guaranteed copies of every document, and the
remainder is sampled. Each document has an inclusion probability p and a uniform draw u, and is ranked by
the odds of u divided by the odds of p (Rosén, "On Sampling with Probability Proportional to
Size", 1997). The lowest ranks form a fixed-size sample, measured here in words.

To avoid a global sort, a histogram of the ranks locates the narrow band that contains each source's
cutoff, and only that band is sorted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.functions.sql import columns, literal, literal_list, to_aliased_columns
from tillbook.llm.expressions import words
from tillbook.llm.frames import pack_columns, skew_safe_join, unpack_columns
from tillbook.operators.ordering import BEFORE, order_by_range
from tillbook.sources.workspace import stage

# Histogram bands per unit of log rank. No band is expected to hold more than 1/4,096 of a source.
N_BANDS = 1024

# Log rank: a very low sentinel if the inclusion probability is at least 1, and null if it is 0.
_LOG_RANK = (
    "CASE WHEN scale * preference >= 1 THEN -1e4 WHEN scale * preference > 0 "
    "THEN ln(draw / (1 - draw)) - ln(scale * preference / (1 - scale * preference)) END"
)
_NUM_COPIES = f"IF(size = 0, 0, whole_copies + IF({_LOG_RANK} < cut_off, 1, 0))"


@dataclass(frozen=True)
class SampledMixture:
    """A sampled mixture: each document's size and random draw, and each source's target and cutoff."""

    measured: DataFrame
    sources: DataFrame
    preference: str | None
    seed: int

    def allocation(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``copies`` and ``source``."""
        with_copies = self._with_copies(self.measured)
        size_columns = ["size", "source_size", "target", "size * copies AS taken"]
        return with_copies.selectExpr(
            "doc_id", *size_columns, "copies", "origin.source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each document by its sampled copy count. ``docs`` must be the rows the mixture was sampled from."""
        with_copies = self._with_copies(
            _with_sampling_columns(docs, self.preference, self.seed)
        )
        return unpack_columns(
            with_copies.selectExpr("row", "explode(array_repeat(0, int(copies)))")
        )

    def _with_copies(self, doc_stats: DataFrame) -> DataFrame:
        return skew_safe_join(doc_stats, self.sources, "origin", "draw").withColumns(
            columns(copies=_NUM_COPIES)
        )


def sample_mixture(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    preference: str | None = None,
    seed: int = 0,
) -> SampledMixture:
    """Sample ``share`` of all words from rows of ``doc_id``, ``text`` and ``source``, by each source's ``weight``.

    Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed to the
    other sources by weight. Sampled word counts are within half a document of their targets. Within a source,
    inclusion probabilities are proportional to ``preference``, an expression such as a quality score. The
    default is the logarithm of the size, which slightly favours full documents over fragments. The result
    is deterministic for the same rows and ``seed``.

    A null source is treated as a separate source. Sources without a positive weight and null or blank texts
    contribute nothing. A document without a positive preference gets only its guaranteed copies. Duplicate
    rows all count and share a rank, so they are sampled together as one document. Ids may be null. Long
    texts are never truncated, and empty input produces an empty mixture.
    """
    doc_stats = stage(
        _with_sampling_columns(docs, preference, seed).select(
            "row.doc_id", "origin", "draw", "size", "preference"
        )
    )
    source_aggs = to_aliased_columns(
        source_size="sum(size)", mass=_exact_sum("size * preference")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(*to_aliased_columns(origin="struct(source)"))
        .agg(*to_aliased_columns(weight="sum(weight)"))
    )
    sources = stage(
        doc_stats.groupBy("origin")
        .agg(*source_aggs)
        .join(source_weights, "origin", "left")
    )

    words_per_weight = literal(_words_per_weight(sources, share, max_copies))
    source_targets = (
        sources.withColumns(
            columns(
                target=f"least({max_copies}D * source_size, {words_per_weight} * coalesce(weight, 0))"
            )
        )
        .withColumns(
            columns(whole_copies="IF(source_size = 0, 0, floor(target / source_size))")
        )
        .withColumns(columns(rest="target - whole_copies * source_size"))
        .withColumns(columns(scale="try_divide(rest, mass)"))
    )
    with_cutoffs = source_targets.join(
        _rank_cutoffs(doc_stats, source_targets), "origin", "left"
    ).fillna({"cut_off": float("inf")})
    return SampledMixture(doc_stats, stage(with_cutoffs), preference, seed)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = stage(docs.selectExpr("source IS NULL AS unnamed", "source").distinct())
    partitioned, ordering = order_by_range(sources, [], sources.columns)
    numbered = ordering.running(partitioned, n_before=BEFORE.count())
    return numbered.selectExpr(
        "source", f"array({literal_list(cycle)})[n_before % {len(cycle)}] AS weight"
    )


def _with_sampling_columns(
    docs: DataFrame, preference: str | None, seed: int
) -> DataFrame:
    """Pack each row into a struct and add its ``origin``, uniform ``draw``, ``size`` and ``preference``."""
    draw_expr = (
        f"(shiftrightunsigned(xxhash64({seed}L, doc_id, text), 12) + 0.5D) / {2**52}"
    )
    size_expr = f"bigint(coalesce(array_size({words('text')}), 0))"
    packed = pack_columns(
        docs,
        *to_aliased_columns(
            origin="struct(source)",
            draw=draw_expr,
            size=size_expr,
            preference=preference or "NULL",
        ),
    )
    clamped_preference = "double(greatest(0, try_cast(preference AS decimal(24, 12))))"
    return packed.withColumns(
        columns(preference=clamped_preference if preference else "ln(1 + size)")
    )


def _exact_sum(expr: str) -> str:
    """Build a SQL sum that uses decimal arithmetic, so the result does not depend on row order."""
    return f"double(sum(CAST({expr} AS decimal(38, 12))))"


def _words_per_weight(sources: DataFrame, share: float, max_copies: int) -> float:
    """Compute the target words per unit of weight, iterating until uncapped sources absorb the excess of capped ones."""
    rate = 0.0
    while True:
        is_uncapped = f"{max_copies} * source_size > {literal(rate)} * weight"
        capped_words = (
            f"sum(IF({is_uncapped} OR weight IS NULL, 0, {max_copies} * source_size))"
        )
        uncapped_weight = _exact_sum(f"IF({is_uncapped}, weight, 0)")
        remaining_words = f"{literal(float(share))} * sum(source_size) - {capped_words}"
        next_rate = sources.selectExpr(
            f"try_divide({remaining_words}, {uncapped_weight})"
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _rank_cutoffs(doc_stats: DataFrame, source_targets: DataFrame) -> DataFrame:
    """Find each source's ``cut_off``, the log rank below which the total word count is closest to its ``rest``."""
    band_expr = f"floor({_LOG_RANK} * {N_BANDS})"
    target_columns = ["origin", "rest", "scale"]
    by_band = skew_safe_join(
        doc_stats, source_targets.select(target_columns), "origin", "draw"
    ).groupBy(*target_columns, *to_aliased_columns(band=band_expr))
    histogram = by_band.agg(*to_aliased_columns(words="sum(size)")).filter(
        "band IS NOT NULL"
    )
    histogram = histogram.selectExpr(
        "*", "sum(words) OVER (PARTITION BY origin ORDER BY band) - words AS below"
    )
    cutoff_bands = stage(
        histogram.filter("below <= rest AND rest < below + words").drop("words")
    )

    cutoff_docs = skew_safe_join(doc_stats, cutoff_bands, "origin", "draw").filter(
        f"{band_expr} = band"
    )
    ranks = cutoff_docs.groupBy(
        *cutoff_bands.columns, *to_aliased_columns(log_rank=_LOG_RANK)
    ).agg(*to_aliased_columns(words="sum(size)"))
    midpoint = (
        "below + sum(words) OVER (PARTITION BY origin ORDER BY log_rank) - words / 2"
    )
    bounds = ranks.selectExpr(
        "origin", f"IF({midpoint} < rest, (band + 1) / {N_BANDS}D, log_rank) AS bound"
    )
    return bounds.groupBy("origin").agg(*to_aliased_columns(cut_off="min(bound)"))
