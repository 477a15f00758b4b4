"""Language identification using the cross-entropy of per-language character models.

Each text is assigned the language with the lowest cross-entropy, in bits per character. The text is
rejected if that value exceeds the language's threshold, which is calibrated on held-out texts.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillbook.functions.sql import to_aliased_columns
from tillbook.llm.batches import map_batches, map_texts, iter_text_slices, sanitise_text
from tillbook.llm.frames import skew_safe_join, with_struct_fields
from tillbook.llm.kneser_ney import (
    CharacterModel,
    extract_char_ngrams,
    estimate,
    compute_surprisals,
)

UNDETERMINED = "und"

# Hold out 10% of labelled texts to calibrate the thresholds. Hashing the text keeps duplicates in the same split.
_IS_CALIBRATION_ROW = "pmod(xxhash64(text), 10) = 0"

_SAMPLE_BUCKET = "floor(8 * log2(1D + shiftrightunsigned(xxhash64(text), 1)))"

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, entropy: double, margin: double, rejected: boolean>"


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and their rejection thresholds, in bits per character."""

    order: int
    models: dict[str, CharacterModel]
    limits: dict[str, float] = field(default_factory=dict)


def fit_language_models(
    docs: DataFrame,
    order: int = 4,
    max_sample_bytes: int = 32 << 20,
    false_rejection_rate: float = 0.005,
) -> LanguageModels:
    """Fit models on rows with a non-null ``lang`` and at least one letter in ``text``. Duplicates are not removed.

    Training uses a sample of whole texts with a total budget of ``max_sample_bytes``, without n-gram pruning.
    Small languages contribute all their texts, and larger ones split the remaining budget equally. Each language
    contributes at least one text, even if it exceeds the language's quota, so every label gets a model.

    About 10% of each language's texts are used for calibration. Its rejection threshold is halfway between their
    median entropy and their entropy under the next best language, and is raised if it would reject more than
    ``false_rejection_rate`` of them. A language too rare to have calibration texts gets no threshold.
    """
    labelled = docs.where("lang IS NOT NULL").select(
        "lang", sanitise_text("text").alias("text")
    )
    labelled = labelled.where(col("text").rlike(r"\p{L}")).withColumn(
        "calibrates", expr(_IS_CALIBRATION_ROW)
    )
    sample = _sample_per_language(labelled, max_sample_bytes)
    partial_counts = map_batches(
        sample,
        partial(_count_ngrams, order),
        "lang string, gram binary, n_all long, n_fit long",
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(*to_aliased_columns(n_all="sum(n_all)", n_fit="sum(n_fit)"))
        .toArrow()
    )
    calibration_models = LanguageModels(order, _fit_model_per_language(counts, "n_fit"))
    thresholds = _calibrate_thresholds(
        labelled.where("calibrates"), calibration_models, false_rejection_rate
    )
    return LanguageModels(order, _fit_model_per_language(counts, "n_all"), thresholds)


def with_language(docs: DataFrame, language_models: LanguageModels) -> DataFrame:
    """Predict each row's language from its full ``text`` alone, without a shuffle. Adds these columns:

    * ``lang_pred``: the language with the lowest cross-entropy, with ties broken alphabetically.
    * ``entropy``: that cross-entropy in bits per character, and ``margin``: the gap to the next best language.
    * ``score``: the confidence (0 to 1) in the prediction, relative to the other languages and an unknown class.
    * ``rejected``: whether the entropy exceeds the language's threshold.

    Null texts and texts with no letters are labelled 'und', score 0 and are rejected. If no models were fitted,
    all other texts are also labelled 'und' but are not rejected. Duplicate rows get the same prediction, and
    empty input produces empty output.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        (language_models.order, language_models.models, language_models.limits)
    )
    return with_struct_fields(
        docs,
        map_texts(
            lambda texts: _predict_language(*broadcast_models.value, texts),
            "text",
            _PREDICTION_SCHEMA,
        ),
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for is_calibration in (False, True):
                mask = pc.and_(
                    pc.equal(batch["lang"], lang),
                    pc.equal(batch["calibrates"], is_calibration),
                )
                texts = batch["text"].filter(mask)
                for text_slice in iter_text_slices(texts):
                    ngrams, ngram_indices, _ = extract_char_ngrams(
                        texts[text_slice], order
                    )
                    counts = np.bincount(ngram_indices)
                    packed = pa.Array.from_buffers(
                        pa.binary(4 * order), len(ngrams), [None, pa.py_buffer(ngrams)]
                    )
                    columns = [
                        pa.repeat(lang, len(ngrams)),
                        packed.cast(pa.binary()),
                        counts,
                        counts * (not is_calibration),
                    ]
                    yield pa.record_batch(
                        columns, names=["lang", "gram", "n_all", "n_fit"]
                    )


def _sample_per_language(labelled: DataFrame, max_bytes: int) -> DataFrame:
    """Sample texts by hash to fill each language's quota of ``max_bytes``.

    Hashes are grouped into at most 512 buckets of geometrically increasing size. Only the byte totals per
    language and bucket are collected to the driver, which greedily selects the buckets that fit.
    """
    bucketed = labelled.selectExpr(
        "*", f"struct(lang, {_SAMPLE_BUCKET} AS number) AS lot"
    )
    bucket_sizes = defaultdict(dict)
    for (lang, bucket_id), size in sorted(
        bucketed.groupBy("lot").agg(expr("sum(octet_length(text))")).collect()
    ):
        bucket_sizes[lang][bucket_id] = size
    selected_buckets, remaining_bytes = [], max_bytes
    for n_allocated, (lang, sizes) in enumerate(
        sorted(bucket_sizes.items(), key=lambda entry: sum(entry[1].values()))
    ):
        quota, selected_ids = remaining_bytes // (len(bucket_sizes) - n_allocated), []
        for bucket_id, size in sizes.items():
            if size <= quota:
                selected_ids.append(bucket_id)
                quota = quota - size
                remaining_bytes = remaining_bytes - size
        selected_buckets += [
            {"lang": lang, "number": bucket_id}
            for bucket_id in selected_ids or [min(sizes, key=sizes.get)]
        ]
    bucket_table = pa.table(
        {
            "lot": pa.array(
                selected_buckets, pa.struct({"lang": pa.string(), "number": pa.int64()})
            )
        }
    )
    return skew_safe_join(
        bucketed, labelled.sparkSession.createDataFrame(bucket_table), "lot", "text"
    ).select(labelled.columns)


def _fit_model_per_language(
    counts: pa.Table, count_col: str
) -> dict[str, CharacterModel]:
    counts = counts.filter(pc.field(count_col) > 0)
    models = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        ngrams = np.frombuffer(
            b"".join(lang_counts["gram"].to_numpy()), np.uint32
        ).reshape(len(lang_counts), -1)
        models[lang] = estimate(ngrams, lang_counts[count_col].to_numpy())
    return models


def _calibrate_thresholds(
    held_out: DataFrame, language_models: LanguageModels, false_rejection_rate: float
) -> dict[str, float]:
    # Rounding reduces cardinality, which keeps the exact percentile buffers cheap to merge.
    midpoint_threshold = "percentile(round(entropy, 2), 0.5) + percentile(round(coalesce(margin, entropy), 2), 0.5) / 2"
    quantile_threshold = (
        f"percentile(ceil(entropy * 100) / 100, {1 - false_rejection_rate})"
    )
    correct_predictions = with_language(held_out, language_models).where(
        "lang_pred = lang"
    )
    return dict(
        correct_predictions.groupBy("lang")
        .agg(expr(f"greatest({midpoint_threshold}, {quantile_threshold})"))
        .collect()
    )


def _predict_language(
    order: int,
    models: dict[str, CharacterModel],
    thresholds: dict[str, float],
    texts: pa.Array,
) -> pa.Array:
    ngrams, ngram_indices, lengths = extract_char_ngrams(texts, order)
    is_scorable = (lengths > 0) & bool(models)
    predictions = {
        "lang_pred": np.full(len(texts), UNDETERMINED, object),
        "score": np.zeros(len(texts)),
        "entropy": np.full(len(texts), np.nan),
        "margin": np.full(len(texts), np.nan),
        "rejected": lengths == 0,
    }
    if is_scorable.any():
        offsets = (np.cumsum(lengths) - lengths)[is_scorable]
        total_bits = np.array(
            [
                np.add.reduceat(surprisals.take(ngram_indices), offsets)
                for surprisals in compute_surprisals(models.values(), ngrams)
            ]
        )
        entropies = total_bits / lengths[is_scorable]
        best_indices = entropies.argmin(axis=0)
        sorted_entropies = np.sort(entropies, axis=0)
        threshold = np.array([thresholds.get(lang, math.inf) for lang in models])[
            best_indices
        ]
        predictions["lang_pred"][is_scorable] = np.array(list(models), object)[
            best_indices
        ]
        # Characters are far from independent, so use sqrt(n) as the effective sample size for n characters.
        scaled_margins = (
            np.vstack([sorted_entropies, threshold]) - sorted_entropies[0]
        ) * np.sqrt(lengths[is_scorable])
        predictions["score"][is_scorable] = np.exp2(
            -np.logaddexp2.reduce(-scaled_margins)
        )
        predictions["entropy"][is_scorable] = sorted_entropies[0]
        predictions["margin"][is_scorable] = (
            sorted_entropies[1] - sorted_entropies[0] if len(models) > 1 else np.nan
        )
        predictions["rejected"][is_scorable] = sorted_entropies[0] > threshold
    return pa.StructArray.from_arrays(
        [pa.array(values, from_pandas=True) for values in predictions.values()],
        list(predictions),
    )
