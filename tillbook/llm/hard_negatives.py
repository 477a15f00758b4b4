"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Vectors are quantised to integers, so scores are exact and reproducible across machines. A first search of
the block index finds each anchor's positives. Each positive defines a score window, and a second search
finds the negatives within those windows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.functions.numbers import is_finite
from tillbook.functions.sql import literal, to_aliased_columns
from tillbook.llm.frames import deduplicate_by_key
from tillbook.llm.vector_blocks import INT64_MAX, build_block_index
from tillbook.sources.workspace import stage_coalesced


@dataclass(frozen=True)
class MiningConfig:
    """Positive and negative counts, and the negative score window as percentages of the positive's score.

    Each vector component x is quantised to ``floor(scale * x)``.
    """

    n_positives: int = 5
    n_negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: float = 256.0

    def __post_init__(self):
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.low_percent <= self.high_percent <= 100
        ):
            raise ValueError(
                "The counts must be positive, and the percentages in order between 0 and 100."
            )


def mine_hard_negatives(
    embeddings: DataFrame,
    anchor_condition: str = "true",
    config: MiningConfig = MiningConfig(),
    block_rows: int = 1024,
) -> DataFrame:
    """Mine training triplets from rows with ``vec_id``, ``embedding`` and an integer ``label``.

    Rows matching ``anchor_condition`` are scored against all other rows by inner product. Results are ranked
    by descending score, with ties broken by the lower id. An anchor's positives are its top-ranked rows with
    the same label. A positive's negatives are the top-ranked rows with other labels in its score window, which
    is empty if the positive's score is below 0. Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. The rest are
    deduplicated by id, keeping the greatest vector. Short or empty vectors are zero-padded. Other columns are
    used only by ``anchor_condition``, and empty input produces empty output. Raises ``ValueError`` if
    components are large enough that a score could overflow 64 bits.
    """
    index = build_block_index(
        deduplicate_by_key(
            _quantise_embeddings(embeddings, anchor_condition, config.scale),
            "vec_id",
            "vector",
        ),
        block_rows,
    )
    anchors = index.anchors(config.n_positives)
    positive_queries = anchors.selectExpr(
        "*", "array(floor) AS lows", f"array({INT64_MAX}) AS highs"
    )
    positives = stage_coalesced(
        index.search(
            positive_queries, same_label=True, n_best=config.n_positives
        ).selectExpr(
            "anchor_id",
            "rank - 1L AS window",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )
    negative_queries = stage_coalesced(
        anchors.join(_compute_score_windows(positives, config), "anchor_id")
    )
    negatives = index.search(
        negative_queries, same_label=False, n_best=config.n_negatives
    )
    return negatives.join(positives, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, anchor_condition: str, scale: float
) -> DataFrame:
    rows = embeddings.select(
        *to_aliased_columns(
            vec_id="bigint(vec_id)",
            label="bigint(label)",
            is_anchor=f"({anchor_condition}) IS TRUE",
        ),
        "embedding",
    )
    valid_rows = rows.filter(
        f"label IS NOT NULL AND forall(embedding, x -> {is_finite('x')})"
    )
    vector_expr = f"transform(embedding, x -> floor({literal(float(scale))} * double(x))) AS vector"
    return valid_rows.selectExpr("* EXCEPT (embedding)", vector_expr)


def _compute_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Compute each anchor's score window bounds, ``lows`` and ``highs``. A missing positive gets an empty window."""
    scores = positives.groupBy("anchor_id").agg(
        *to_aliased_columns(found="sort_array(collect_list(positive_score), false)")
    )

    def build_bounds(round_func: str, percent: int, default: int) -> str:
        bound = (
            f"{round_func}(CAST(get(found, at) AS decimal(19)) * {percent / 100:.2f})"
        )
        return f"transform(sequence(0, {config.n_positives - 1}), at -> coalesce(bigint({bound}), {default}))"

    bounds = to_aliased_columns(
        lows=build_bounds("ceil", config.low_percent, 1),
        highs=build_bounds("floor", config.high_percent, 0),
    )
    return scores.select("anchor_id", *bounds)
