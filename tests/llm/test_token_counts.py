import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from driftwell.llm import bloom, queries, token_counts
from driftwell.llm.token_counts import count_tokens
from tests.helpers import assert_rows, table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text


@pytest.fixture
def byte_level():
    return queries.tokenizer_file(queries.TOKENIZER_FILE)


def expected_token_counts(rows, path):
    encoded = Tokenizer.from_file(path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (i, len((text or "").encode()), len(ids))
        for (i, text), ids in zip(rows, encoded)
    ]


def test_document_token_counts_match_tokenizers_library(spark, sample_dir, byte_level):
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    expected = [
        (*row, row[2] > 1024) for row in expected_token_counts(rows, byte_level)
    ]
    assert_rows(queries.document_token_counts(spark, sample_dir), expected)


def test_counts_edge_case_rows_per_tokenizer_with_shared_cache(
    spark, tmp_path, byte_level
):
    rng = random.Random(2)
    fragments = [*"   \n\t'sl1é語.\u00a0\u0085\u3000\x1f", "<|endoftext|>"]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + random_texts),
        (None, "no id"),
        (3, "one"),
        (3, "another text under that id"),
    ]
    docs = create_df(spark, rows, clashing=["n_tokens", "content_digest", "salt", "id"])
    for path in (byte_level, queries.tokenizer_file("word_bpe_49k.json")):
        assert_rows(
            count_tokens(docs, path, str(tmp_path)), expected_token_counts(rows, path)
        )


def test_model_file_token_counts_match_sentencepiece(spark, tmp_path):
    path = queries.tokenizer_file("piece_bpe_32k.model")
    rows = list(enumerate(EDGE_CASE_TEXTS))
    encode = SentencePieceProcessor(model_file=path).encode
    expected = [
        (i, len((text or "").encode()), len(encode(text or ""))) for i, text in rows
    ]
    assert_rows(count_tokens(create_df(spark, rows), path, str(tmp_path)), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, byte_level, any_scale
):
    count_tokens(
        create_df(spark, [(i, "the same text") for i in range(50)]),
        byte_level,
        str(tmp_path),
    )
    assert pq.read_table(tmp_path)["n_tokens"].to_pylist() == [3]

    # Seed a second cache with a deliberately wrong count to verify that cache hits are not re-encoded.
    (partition,) = tmp_path.iterdir()
    seeded_partition = tmp_path / "doctored" / partition.name
    seeded_partition.mkdir(parents=True)
    entry = pa.table(
        {"content_digest": pq.read_table(partition)["content_digest"], "n_tokens": [99]}
    )
    pq.write_table(
        pa.concat_tables([entry, entry]), seeded_partition / "part-0.parquet"
    )
    rows = [
        (0, "the same text"),
        (1, "new"),
        (2, "new"),
        (3, "also new"),
        (4, "new as well"),
    ]
    result_df = count_tokens(
        create_df(spark, rows), byte_level, str(seeded_partition.parent)
    )
    assert_rows(result_df, [(0, 13, 99), *expected_token_counts(rows[1:], byte_level)])
    assert sorted(pq.read_table(seeded_partition)["n_tokens"].to_pylist()) == [
        1,
        2,
        3,
        99,
        99,
    ]


@pytest.mark.parametrize("filter_words", [1, 8, bloom.MAX_WORDS])
def test_cache_misses_are_encoded_once_at_any_bloom_filter_size(
    spark, tmp_path, byte_level, monkeypatch, filter_words
):
    cached = [(i, generate_text(5, i)) for i in range(100)]
    rows = [*cached, *((i, generate_text(5, i % 300)) for i in range(100, 500))]
    count_tokens(create_df(spark, cached), byte_level, str(tmp_path))
    n_encoded = spark.sparkContext.accumulator(0)
    make_counter = token_counts._make_tokenizers_counter

    def make_spy(definition):
        def spy_counter(texts):
            n_encoded.add(sum(map(bool, texts.to_pylist())))
            return make_counter(definition)(texts)

        return spy_counter

    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    monkeypatch.setattr(
        token_counts,
        "once_per_worker",
        lambda session, definition, _: lambda: make_spy(definition),
    )
    assert_rows(
        count_tokens(create_df(spark, rows), byte_level, str(tmp_path)),
        expected_token_counts(rows, byte_level),
    )
    assert (n_encoded.value, len(pq.read_table(tmp_path))) == (200, 300)


def test_empty_input_returns_no_counts(spark, tmp_path, byte_level):
    assert_rows(count_tokens(create_df(spark, []), byte_level, str(tmp_path)), [])
