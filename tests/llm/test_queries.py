"""Tests for behaviour shared by all text jobs and for the corpus pipeline."""

import inspect
import re
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillbook.catalog import load_duckdb_sql, statements
from tillbook.llm import queries
from tillbook.llm.chat import format_conversations
from tillbook.llm.tables import CONVERSATIONS, DOCUMENTS
from tillbook.sources.workspace import stage

JOBS = [
    job
    for _, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
]
SQL_ONLY_JOBS = [
    queries.source_mix,
    queries.boilerplate_free_texts,
    queries.personal_data_report,
    queries.quality_verdicts,
]


def runs_python(rows) -> bool:
    return bool(
        re.search(
            "Python|Arrow|Pandas", rows._jdf.queryExecution().sparkPlan().toString()
        )
    )


@pytest.mark.parametrize("job", [job for job in JOBS if job.__name__ in statements()])
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        connection.read_parquet(DOCUMENTS.path(sample_dir)).create_view("documents")
        assert sorted(job(spark, sample_dir).collect()) == sorted(
            connection.sql(load_duckdb_sql(job.__name__)).fetchall()
        )


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, job):
    assert job(spark, {"documents": stage(documents(spark, []))}).collect() == []


def test_sql_only_operators_use_no_python_udfs(spark):
    source = {
        "documents": stage(
            documents(spark, [(1, generate_text("aa", 60, 0), "aa", "a")])
        )
    }
    turns_df = table(
        spark, CONVERSATIONS.schema, [(1, 1, "user", "made up for the test")]
    )
    assert not any(
        map(
            runs_python,
            [
                format_conversations(turns_df),
                *(job(spark, source) for job in SQL_ONLY_JOBS),
            ],
        )
    )
    assert runs_python(queries.token_counts(spark, source))


def test_each_pipeline_stage_produces_expected_output(spark):
    banner = generate_text("aa", 9, -1)
    story = generate_text("aa", 90, -2)
    report = generate_text("bb", 90, -3)
    rows = [
        (n, f"{banner}\n{generate_text(lang, 80, n)}", lang, f"s{n % 7}")
        for n, lang in enumerate(["aa", "bb"] * 70)
    ]
    rows += [(200 + n, story, "aa", f"s{n}") for n in range(7)]
    rows += [
        (300, report, "bb", "s0"),
        (301, f"{report} ge", "bb", "s1"),
        (302, generate_text("dd", 80, 0), None, "s2"),
    ]
    rows += [
        (303, generate_text("bb", 5000, 0), None, None),
        rows[5],
        (None, generate_text("aa", 70, -4), "aa", "s3"),
    ]
    rows += [(400 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS[:3])]
    docs_df = with_conflicting_columns(documents(spark, rows))
    stage_outputs = []
    for _, apply_stage in corpus_pipeline.STAGES:
        docs_df = stage(apply_stage(spark, with_conflicting_columns(docs_df), "unused"))
        stage_outputs.append(docs_df.collect())
    language_filtered, stripped, deduplicated, mixed, packed = stage_outputs

    def get_doc_ids(rows: list) -> set:
        return {row[0] for row in rows}

    assert {tuple(rows[0].asDict()) for rows in stage_outputs[:-1]} == {
        ("doc_id", "text", "lang", "source", "n_chars")
    }
    assert get_doc_ids(rows) - get_doc_ids(language_filtered) == {302, 400, 401, 402}
    assert {row.lang for row in language_filtered} == {"aa", "bb"}
    assert get_doc_ids(language_filtered) - get_doc_ids(stripped) == set(
        range(201, 207)
    )
    assert [row.doc_id for row in stripped if banner in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in stripped)
    assert get_doc_ids(stripped) - get_doc_ids(deduplicated) == {301, None} and len(
        deduplicated
    ) == len(get_doc_ids(deduplicated))
    assert set(mixed) < set(deduplicated) and max(Counter(mixed).values()) in (2, 3)
    n_words_before, n_words_after = (
        sum(len(plain.words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert abs(n_words_after - n_words_before) <= (5000 + 7 * 90) / 2
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_strip_boilerplate_keeps_one_of_many_near_duplicate_articles(spark):
    lines = [generate_text("aa", 12, n) for n in range(10)]
    footer = generate_text("aa", 40, -1)
    near_duplicates = [
        "\n".join(
            f"{line} ko" if index == n else line for index, line in enumerate(lines)
        )
        for n in range(12)
    ]
    footer_texts = [
        f"{generate_text('aa', 80 if n == 0 else 15, 100 + n)}\n{footer}"
        for n in range(6)
    ]
    docs_df = documents(
        spark,
        [
            (n, text, "aa", f"s{n}")
            for n, text in enumerate(near_duplicates + footer_texts)
        ],
    )
    assert sorted(
        collect_by_doc_id(corpus_pipeline.strip_boilerplate(spark, docs_df, "unused"))
    ) == [0, *range(12, 18)]


def test_copies_are_numbered_and_packed_into_separate_sequences(spark):
    rows = [
        (n, generate_text("aa", 20 + 37 * n, n), "aa", "s")
        for n in range(60)
        for _ in range(1 + n % 3)
    ]
    packed = corpus_pipeline.pack_sequences(
        spark, documents(spark, rows), "unused"
    ).collect()
    copy_keys = sorted((row.doc_id, row.copy) for row in packed if row.piece == 0)
    assert copy_keys == [(n, copy) for n in range(60) for copy in range(1 + n % 3)]
    assert len({(row.sequence_id, row.doc_id, row.piece) for row in packed}) == len(
        packed
    )
    assert (
        len({row.sequence_id for row in packed})
        <= sum(row.length for row in packed) / 4096 * 1.02 + 3
    )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [3, 3, 4, None]),
        ("line_dedup", [0, 1, 2, 3, 3, 4, None]),
        ("jaccard_join", [0, 1, 2, 3, 4]),
        ("source_mixing", [3, 3, 4, None]),
        ("packing", [0, 1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, kept_ids):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS[:3])] + [
        (3, generate_text("aa", 50, 0), "aa", None)
    ] * 2
    rows += [
        (4, generate_text("aa", 50_000, 1), "aa", None),
        (None, generate_text("aa", 50, 2), None, None),
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(documents(spark, rows)), "unused"
    )
    docs_df = result_df.where("piece = 0") if name == "packing" else result_df
    assert Counter(
        doc_id for (doc_id,) in docs_df.select("doc_id").collect()
    ) == Counter(kept_ids)


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(DOCUMENTS.path(str(tmp_path)))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
