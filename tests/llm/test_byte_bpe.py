import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from driftwell.llm import byte_bpe, queries
from driftwell.llm.transducers import START, MergeTransducer, StreamDecoder
from tests.helpers import assert_rows, table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, collect_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(queries.tokenizer_file(queries.RANKS_FILE))


def make_tiktoken_encoder(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, sample_dir, ranks):
    encode = make_tiktoken_encoder(ranks)
    expected = []
    for row in table(sample_dir, "documents"):
        ids = encode(row["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (packed, row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(queries.bpe_round_trips(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "vocabulary", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_and_random_texts_round_trip(spark, vocabulary):
    ranks = byte_bpe.read_ranks(queries.tokenizer_file(vocabulary))
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("  \n\t'stlre1²éЖ語🙂.\u00a0\u0085\u3000\x1f\u0301", k=40))
        for _ in range(500)
    ]
    texts = EDGE_CASE_TEXTS + random_texts
    encode = make_tiktoken_encoder(ranks)
    docs = create_df(
        spark, list(enumerate(texts)), clashing=["token_ids", "decoded", "result"]
    )
    result = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert result.columns == docs.columns
    expected = [
        (i, encode(text or ""), text or "", "extra") for i, text in enumerate(texts)
    ]
    assert sorted(collect_rows(result.drop("text"))) == expected


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        collect_rows(
            byte_bpe.decode(byte_bpe.encode(create_df(spark, []), ranks), ranks)
        )
        == []
    )


def test_null_and_unknown_ids_decode_to_replacement_character(spark, ranks):
    rows = [
        (0, None),
        (1, []),
        (2, [ranks[b"a"], None, 10**6]),
        (3, [ranks[b"\xe2"]]),
        (4, [ranks[b"b"]]),
    ]
    decoded = byte_bpe.decode(
        create_df(spark, rows, "id int, token_ids array<int>").coalesce(1), ranks
    )
    assert_rows(
        decoded.select("id", "decoded"),
        [(0, ""), (1, ""), (2, "a\ufffd\ufffd"), (3, "\ufffd"), (4, "b")],
    )


@pytest.mark.parametrize("seed", range(40))
def test_transducer_matches_tiktoken_for_random_merge_ranks_with_cache_eviction(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)
    )
    ranks = SINGLE_BYTES | {token: 256 + rank for rank, token in enumerate(tokens)}
    transducer = MergeTransducer(ranks, max_transitions=30)
    encode = make_tiktoken_encoder(ranks, ".+")
    for _ in range(100):
        piece = "".join(rng.choices("ab", k=rng.randint(1, 30)))
        assert transducer.encode(piece.encode()) == encode(piece)


@pytest.mark.parametrize("unit", [b"a", b"-", b"the", b"internationalization"])
def test_lookahead_is_bounded_for_long_inputs(ranks, unit):
    transducer = MergeTransducer(ranks)
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    state = START
    buffered_bytes = 0
    max_token_length = max(token_lengths.values())
    for byte in (unit * 2_000)[:2_000]:
        emitted, state = transducer.transition(state, byte)
        buffered_bytes += 1 - sum(token_lengths[token] for token in emitted)
        assert buffered_bytes <= 2 * max_token_length


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xf5")
    ).map(bytes)
)
def test_incremental_decoding_matches_one_shot_decoding(data):
    decoder = StreamDecoder(SINGLE_BYTES)
    assert "".join(
        decoder.feed([byte]) for byte in data
    ) + decoder.finish() == data.decode(errors="replace")
    assert decoder.feed(list(data)) + decoder.finish() == data.decode(errors="replace")


def test_multibyte_character_is_buffered_until_complete():
    decoder = StreamDecoder(SINGLE_BYTES)
    assert [decoder.feed([byte]) for byte in "a🙂".encode()] == ["a", "", "", "", "🙂"]
