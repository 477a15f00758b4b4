"""Small test tables for the text operators. All prose is synthetic, generated from syllables."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.llm.tables import DOCUMENTS

SYLLABLES = {
    "aa": "ka ki ko ta to na ni mo ra su".split(),
    "bb": "str ö pf ung ber lich ach ein zu ge".split(),
    "cc": "eau oi qué ll an é ment ou vi ç".split(),
    "dd": "да ны ро ст ви же ко ль пу ми".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "12 34",
    "😀 é́ İ ß ǅ 中文\x00",
    "a\r\nb\n\nb\n",
    "▁ <s> </s>",
]

# Names that the operators use for internal columns and variables.
INTERNAL_COLUMN_NAMES = (
    "row _salt count size length lines line words terms body at span spans draw origin document site place "
    "serial number score kept weight bundles fingerprint n_tokens node bucket depth path band vector is_anchor x"
).split()


def generate_text(lang: str, n_words: int, seed: int) -> str:
    """Generate sentences in which a few short words are frequent and the rest are rare."""
    rng = random.Random(f"{lang} {seed}")
    syllables = SYLLABLES[lang]
    words = [
        "".join(
            rng.choices(syllables, k=1 if rng.random() < 0.4 else rng.randint(2, 5))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        f"{' '.join(words[start : start + 9]).capitalize()}."
        for start in range(0, n_words, 9)
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema).filter("false")
    return spark.createDataFrame(pa.table(dict(zip(column_names, zip(*rows)))), schema)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(id, text, language, source)`` rows, coalesced to three partitions."""
    return table(
        spark, DOCUMENTS.schema, [(*row, len(row[1] or "")) for row in rows]
    ).coalesce(3)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build one document per text, with ids starting at 0 and a null language and source."""
    return documents(
        spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``INTERNAL_COLUMN_NAMES`` columns and one whose name requires quoting, all set to 'mine'."""
    return df.withColumns(dict.fromkeys([*INTERNAL_COLUMN_NAMES, "a.b c"], lit("mine")))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
