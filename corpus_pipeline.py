"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last return
the columns of ``documents`` and drop any others. Every stage processes texts of any length without
truncation, and returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.sql import columns
from tillbook.llm.boilerplate import remove_boilerplate
from tillbook.llm.expressions import is_non_blank
from tillbook.llm.jaccard import drop_near_duplicates
from tillbook.llm.language import fit_language_models, with_language
from tillbook.llm.mixing import cyclic_weights, sample_mixture
from tillbook.llm.packing import pack_pieces
from tillbook.llm.pieces import tokenize_and_split_copies
from tillbook.llm.queries import PACKING_TOKENIZER, SEQUENCE_LENGTH, SOURCE_WEIGHTS
from tillbook.llm.tables import DOCUMENTS, resolve_tokenizer_path
from tillbook.sources.workspace import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the language models fitted on the labelled documents.

    Texts that are null, empty or have no letters are also dropped. A null ``lang`` is filled with the prediction.
    Rows are classified independently, so duplicate rows are either all kept or all dropped.
    """
    accepted_df = with_language(docs, fit_language_models(docs)).filter("NOT rejected")
    return _conform_to_documents_schema(
        accepted_df.withColumns(columns(lang="coalesce(lang, lang_pred)"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources, and drop documents that contained nothing else.

    Each such line is kept in the first document that contains it, so one copy of a widely duplicated article
    remains. Remnants of its edited copies are dropped here, as the next stage could no longer detect them as
    near-duplicates. ``n_chars`` is recomputed. Null texts, empty texts and duplicate rows are kept.
    """
    stripped_df = remove_boilerplate(docs, spare_first=True)
    filtered_df = stripped_df.filter(
        f"n_removed = 0 OR {is_non_blank('text')} AND NOT is_remnant"
    )
    return _conform_to_documents_schema(
        filtered_df.withColumns(columns(n_chars="length(text)"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near-duplicates.

    Rows with the same id count as one, and rows with a null id are dropped. Texts without words are all kept.
    """
    return drop_near_duplicates(_conform_to_documents_schema(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 5, 2 and 1, preserving the total word count.

    A document appears up to three times with its original id. Texts without words are dropped; a null source sorts last.
    """
    docs = _conform_to_documents_schema(docs)
    return sample_mixture(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates. Return one row per piece with its ``token_ids`` and position.

    ``copy`` numbers a document's duplicates from 0, and the up to three copies produced by mixing never share
    a sequence. A null text is treated as empty, and a text that exceeds the sequence length is split into pieces.
    """
    pieces_df = tokenize_and_split_copies(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_LENGTH
    )
    return pack_pieces(pieces_df, SEQUENCE_LENGTH, apart="copy")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def _conform_to_documents_schema(df: DataFrame) -> DataFrame:
    return DOCUMENTS.read(df.sparkSession, {DOCUMENTS.name: df})
