"""Tests for the corpus pipeline. The documents and the credential are synthetic."""

import pytest

import corpus_pipeline
from tests.helpers import assert_rows, records
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "score",
    "ambiguous",
    "key",
    "fingerprint",
    "redacted",
    "document",
    "decoded",
    "token_ids",
]
ALPHABETS = {"xx": "abcdefgh", "yy": "mnopqrst"}
PASSAGE = generate_text(30, 1_000, ALPHABETS["xx"])


def make_document(doc_id, text, lang="xx"):
    return doc_id, text, lang, None, None if text is None else len(text)


@pytest.fixture
def folder(spark, tmp_path):
    create_df(spark, [(0, PASSAGE)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    clean_rows = [
        make_document(i, generate_text(2_000, i, ALPHABETS[lang]), lang)
        for i, lang in enumerate(["xx", "yy"] * 5)
    ]
    clean_rows.append(make_document(10, generate_text(50, 10, ALPHABETS["yy"]), None))
    base_text = generate_text(50, 11, ALPHABETS["xx"])
    dirty_rows = [
        make_document(20, "123 !!!"),
        make_document(21, None),
        make_document(22, clean_rows[0][1] + " abc"),
        make_document(23, generate_text(50, 12, ALPHABETS["xx"]) + " " + PASSAGE),
        make_document(24, base_text + " token=0011223344556677"),
    ]
    create_df(
        spark,
        [*clean_rows, clean_rows[1], *dirty_rows],
        DOCUMENTS_SCHEMA,
        CONFLICTING_COLUMNS,
    ).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert_rows(
        result.select(result.columns[:5]),
        [*clean_rows, make_document(24, base_text + " [REDACTED]")],
    )
    for row in records(result):
        assert row["decodes_back"] and row["n_tokens"] == len(row["token_ids"]) > 0
        assert {row[name] for name in CONFLICTING_COLUMNS[:-1]} == {"extra"}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    rows = [make_document(i or None, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA, CONFLICTING_COLUMNS[:-1])
    result = stage(spark, docs, folder)
    assert (
        result.dtypes[
            : None if stage is not corpus_pipeline.tokenise else len(docs.columns)
        ]
        == docs.dtypes
    )
    assert len(records(result)) == len(rows) - {
        "language_id": 4,
        "simhash_near_dedup": 3,
    }.get(name, 0)
    assert records(stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), folder)) == []
