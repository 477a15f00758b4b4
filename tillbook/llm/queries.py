"""Text processing jobs. Each applies one operator to a full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.boilerplate import remove_boilerplate
from tillbook.llm.jaccard import find_similarity_groups
from tillbook.llm.labelers import PII_PATTERNS
from tillbook.llm.language import fit_language_models, with_language
from tillbook.llm.mixing import cyclic_weights, sample_mixture
from tillbook.llm.near_dedup import minhash_clusters
from tillbook.llm.packing import pack_pieces
from tillbook.llm.personal_data import train_span_model, with_pii_spans
from tillbook.llm.pieces import tokenize_and_split
from tillbook.llm.quality import check_quality
from tillbook.llm.tables import DOCUMENTS, resolve_tokenizer_path
from tillbook.llm.token_counts import with_token_counts
from tillbook.sources.tables import Source

SEQUENCE_LENGTH = 4096
SOURCE_WEIGHTS = (5, 2, 1)
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"


def packed_pieces(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    docs = DOCUMENTS.read(spark, source)
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.selectExpr("* EXCEPT (token_ids)", "crc32(token_ids) AS ids_crc32"),
        SEQUENCE_LENGTH,
    )


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mixture, cycling source weights through 5, 2 and 1."""
    docs = DOCUMENTS.read(spark, source)
    return sample_mixture(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).allocation()


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language. A fifth of the documents are ``held_out`` of training to measure accuracy."""
    docs = DOCUMENTS.read(spark, source).selectExpr(
        "*", "crc32(string(doc_id)) % 5 <=> 0 AS held_out"
    )
    predictions = with_language(docs, fit_language_models(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "entropy", "rejected"
    )


def boilerplate_free_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Remove lines that appear in five or more sources, except from the first document that contains them."""
    stripped = remove_boilerplate(DOCUMENTS.read(spark, source), spare_first=True)
    return stripped.select("doc_id", "text", "n_lines", "n_removed")


def token_counts(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    with_counts = with_token_counts(
        DOCUMENTS.read(spark, source),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    n_bytes = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    return with_counts.selectExpr(
        "doc_id", n_bytes, "n_tokens", f"n_tokens > {SEQUENCE_LENGTH} AS over_limit"
    )


def personal_data_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report PII per document: counts by kind and a digest of the ``certain`` spans, plus a list of all spans."""
    docs = DOCUMENTS.read(spark, source)
    span_list_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    kinds = [pattern.kind for pattern in PII_PATTERNS if pattern.certain]
    with_spans = with_pii_spans(docs, train_span_model(docs)).selectExpr(
        "*", "filter(spans, s -> s.certain) AS sure"
    )
    return with_spans.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(sure, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({span_list_template.format('sure')}, 256) AS base_sha256",
        f"{span_list_template.format('spans')} AS spans",
    )


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return find_similarity_groups(DOCUMENTS.read(spark, source), count_links=False)


def word_pair_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster near duplicates at 80% word-bigram similarity and flag the document kept from each cluster."""
    return minhash_clusters(DOCUMENTS.read(spark, source), width=2, percent=80)


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return check_quality(
        DOCUMENTS.read(spark, source).select("doc_id", "text", "lang")
    ).drop("lang")
