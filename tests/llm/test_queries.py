"""Integration tests for the jobs and the corpus pipeline. Injected documents are synthetic."""

import hashlib

import pandas as pd
import pytest

import corpus_pipeline
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up_documents import (
    CONFLICTING_COLUMNS,
    documents,
    add_conflicting_columns,
)
from versekin.llm import queries, queries_sql
from versekin.sources.workspace import stage


@pytest.fixture(scope="module")
def small_dir(sample_dir, tmp_path_factory) -> str:
    """Directory with the sample pages and shorter documents, plus injected nulls and duplicates."""
    data_dir = tmp_path_factory.mktemp("small")
    docs, pages = (
        brute_force.read(sample_dir, name) for name in ("documents", "pages")
    )
    docs = docs[docs.n_chars < 1200]
    pages = pd.concat([pages, pages[:40].assign(page_id=lambda df: -1 - df.page_id)])
    docs.assign(text=docs.text.mask(docs.doc_id % 50 == 0)).to_parquet(
        data_dir / "documents.parquet"
    )
    pages.assign(html=pages.html.mask(pages.page_id % 50 == 0)).to_parquet(
        data_dir / "pages.parquet"
    )
    brute_force.read(sample_dir, "benchmark").to_parquet(data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job, sql, decision",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP, "contaminated"),
        (queries.near_copies, queries_sql.NEAR_COPIES, "kept"),
        (queries.exact_copies, queries_sql.EXACT_COPIES, "kept"),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES, "record_type"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_reference_sql(spark, small_dir, job, sql, decision):
    expected = run_sql(sql, small_dir)
    assert len(expected[decision].unique()) == 2
    assert_same_rows(job(spark, small_dir), expected)


def test_digest_is_computed_for_document_with_null_id(spark, tmp_path):
    documents(spark, [(None, "a b"), (1, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.exact_copies(spark, str(tmp_path)).select("doc_id", "text_sha256")
    expected = {
        None: hashlib.sha256(b"ab").hexdigest(),
        1: hashlib.sha256().hexdigest(),
    }
    assert dict(actual.collect()) == expected


def test_each_stage_drops_only_expected_documents(spark, sample_dir):
    sample = brute_force.read(sample_dir, "documents")
    sample = sample.query("n_chars > 3000").drop_duplicates("lang")
    clean_rows = [
        (" ".join(row.text.split()[::-1]), row.lang) for row in sample.itertuples()
    ]
    (base_text, lang), question = (
        clean_rows[0],
        brute_force.read(sample_dir, "benchmark").text[0],
    )
    rows = [(doc_id, *row) for doc_id, row in enumerate(clean_rows)]
    rows += [(10, None, lang), (11, "12 345", None), (12, "雨の歌 雨の歌", None)]
    rows += [
        rows[1],
        (20, base_text.replace(" ", "", 3), lang),
        (30, f"{base_text} more", None),
    ]
    rows += [(40, f"{base_text[:900]} {question}", lang)]
    docs = add_conflicting_columns(documents(spark, rows, "lang"))

    ids_after_stage = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, sample_dir))
        assert docs.columns == ["doc_id", "text", "lang", *CONFLICTING_COLUMNS]
        ids_after_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_after_stage[0] == [0, 1, 1, 2, 3, 20, 30, 40]
    assert ids_after_stage[1:] == [[0, 1, 2, 3, 30, 40], [0, 1, 2, 3, 40], [0, 1, 2, 3]]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir).collect()
    assert {piece.doc_id for piece in pieces} == {0, 1, 2, 3}
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


def test_pipeline_and_classifier_jobs_handle_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        brute_force.read(sample_dir, name)[:0].to_parquet(tmp_path / f"{name}.parquet")
    for job in (
        corpus_pipeline.run,
        queries.document_quality,
        queries.document_toxicity,
    ):
        assert job(spark, str(tmp_path)).collect() == []
