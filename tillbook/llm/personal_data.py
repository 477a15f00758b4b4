"""Detect and mask personal data (PII) using weak supervision in Spark SQL.

Patterns generate candidate spans, and labelling functions vote on each using its format, gazetteers and
context. Spark aggregates the votes over the whole corpus. The classifier trained on those counts has a few
dozen weights, which are inlined into the query as literals.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.sql import literal_list
from tillbook.llm.expressions import let, record, running, total
from tillbook.llm.frames import with_struct_fields
from tillbook.llm.labelers import (
    LABELERS,
    PII_PATTERNS,
    CONTEXT_FEATURES,
    find_candidate_spans,
)
from tillbook.llm.weak_supervision import Evidence, SpanModel, fit_span_model


def train_span_model(docs: DataFrame) -> SpanModel:
    """Train the classifier on the candidate spans in each row's ``text``, falling back to the prior if there are none.

    The driver collects one row per combination of ``shape``, ``votes`` and ``traits``: 23,328 at most.
    """
    candidate_counts = (
        docs.selectExpr(f"inline({find_candidate_spans('text')})")
        .groupBy("shape", "votes", "traits")
        .count()
    )
    rows = sorted(candidate_counts.collect())
    pattern_ids, votes, context_features, counts = (
        np.array([row[name] for row in rows], np.int64)
        for name in candidate_counts.columns
    )
    evidence = Evidence(
        pattern_ids,
        votes.reshape(-1, len(LABELERS)),
        context_features.reshape(-1, len(CONTEXT_FEATURES)),
        counts,
    )
    return fit_span_model(evidence, len(PII_PATTERNS))


def with_pii_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``, the PII found in each row's full ``text``, sorted by start and then kind. Requires no shuffle.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the classifier's ``score``
    from 0 to 1, and a ``certain`` flag. Well-formed e-mail addresses, IP addresses, card numbers and
    international phone numbers are certain; any other span is included if it scores above 0.5.
    Spans of different kinds may overlap. Null or empty texts have no spans, and duplicate rows get
    identical spans. Empty input returns no rows.
    """
    weights = ", ".join(f"array({literal_list(row)})" for row in model.weights.tolist())
    positive_votes, negative_votes = (
        f"transform(found.votes, vote -> vote {op} 0)" for op in "><"
    )
    features = f"concat(array(true), {positive_votes}, {negative_votes}, found.traits)"
    logit = total(
        f"zip_with(array({weights})[found.shape], {features}, (w, has) -> IF(has, w, 0))",
        "0D",
    )
    span = record(
        kind=f"array({literal_list(pattern.kind for pattern in PII_PATTERNS)})[found.shape]",
        start="found.start",
        end="found.end",
        score=f"1 / (1 + exp(-{logit}))",
        certain=f"array({literal_list(pattern.certain for pattern in PII_PATTERNS)})[found.shape] AND found.votes[0] > 0",
    )
    scored_spans = (
        f"transform(sort_array({find_candidate_spans('text')}), found -> {span})"
    )
    return with_struct_fields(
        docs,
        expr(
            record(
                spans=f"filter({scored_spans}, span -> span.certain OR span.score > 0.5)"
            )
        ),
    )


def mask_spans(text: str, spans: str) -> str:
    """Build SQL that replaces each of the ``spans`` in ``text`` with ``<kind>``. Overlapping spans share one mask."""
    previous_end = "coalesce(get(reached, at - 1), 0)"
    gap_text = f"array_join(slice(characters, {previous_end} + 1, span.start - {previous_end}), '')"
    masked_segments = f"transform({spans}, (span, at) -> IF(span.start < {previous_end}, '', concat({gap_text}, '<', span.kind, '>')))"
    masked_text = let(
        f"concat(array_join({masked_segments}, ''), substr({text}, element_at(reached, -1) + 1))",
        characters=f"split({text}, '')",
        reached=running(f"{spans}.end", "greatest({}, {})"),
    )
    return f"IF(size({spans}) > 0, {masked_text}, {text})"
