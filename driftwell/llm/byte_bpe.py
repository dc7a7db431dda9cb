"""Byte-level BPE encoding and decoding of DataFrame columns, producing the same token ids as tiktoken."""

import base64
import hashlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from driftwell.llm.batches import (
    Kernel,
    with_kernel_columns,
    once_per_worker,
    sanitize_text,
)
from driftwell.llm.characters import SegmentCache
from driftwell.llm.transducers import MergeTransducer, StreamDecoder

# Pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
IDS_FIELD = "token_ids array<int>"
MAX_VOCABULARY_BYTES = 64 << 20
SEGMENT_CHUNK_BYTES = 4 << 20


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file on the driver. Raises ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_bytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a ``.tiktoken`` file. Ranks serve as both merge order and token ids."""
    lines = (
        line.split() for line in read_vocabulary(path).splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some single bytes have no token"
        )
    return ranks


def _make_encode_kernel(ranks: dict[bytes, int]) -> Kernel:
    transducer = MergeTransducer(ranks)
    pretokenize = regex.compile(SPLIT_PATTERN).findall

    def encode_segments(segments: list[str]) -> Iterator[list[int]]:
        for segment in segments:
            ids = []
            for piece in pretokenize(segment):
                ids += transducer.encode(piece.encode())
            yield ids

    cache = SegmentCache(encode_segments, pa.list_(pa.int32()))

    def kernel(texts: pa.Array) -> list:
        ids, text_offsets = cache.values(texts)
        return [pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)]

    return kernel


def _to_id_arrays(id_lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each row's token ids to a NumPy array. Null lists become empty arrays and null ids become -1."""
    end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    return np.split(id_lists.flatten().fill_null(-1).to_numpy(), end_offsets)[:-1]


def _make_decode_kernel(ranks: dict[bytes, int]) -> Kernel:
    decoder = StreamDecoder(ranks)
    return lambda id_lists: [
        [decoder.feed(ids) + decoder.finish() for ids in _to_id_arrays(id_lists)]
    ]


def _make_round_trip_kernel(ranks: dict[bytes, int]) -> Kernel:
    encoder = _make_encode_kernel(ranks)
    decoder = _make_decode_kernel(ranks)

    def kernel(texts: pa.Array) -> list:
        (id_lists,) = encoder(texts)
        return [
            id_lists,
            *decoder(id_lists),
            [
                hashlib.sha256(ids.astype("<u4")).hexdigest()
                for ids in _to_id_arrays(id_lists)
            ],
        ]

    return kernel


def encode(
    docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Tokenize each row's full text into a ``token_ids`` column, without special tokens.

    Null and empty texts produce an empty array. Duplicate rows get identical ids. An existing ``token_ids`` column is
    replaced.
    """
    make_kernel = once_per_worker(docs.sparkSession, ranks, _make_encode_kernel)
    return with_kernel_columns(
        docs, sanitize_text(text_col), IDS_FIELD, make_kernel, SEGMENT_CHUNK_BYTES
    )


def decode(
    encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` text column.

    A null or empty array decodes to an empty string. Null or unknown ids and malformed bytes decode to U+FFFD. An
    existing ``decoded`` column is replaced.
    """
    return with_kernel_columns(
        encoded,
        col(ids_col),
        "decoded string",
        once_per_worker(encoded.sparkSession, ranks, _make_decode_kernel),
    )


def round_trip(
    docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one Python worker per task, with the same edge-case handling.

    Also adds ``ids_sha256``, the hex digest of the ids as little-endian 32-bit integers (the training shard format).
    """
    make_kernel = once_per_worker(docs.sparkSession, ranks, _make_round_trip_kernel)
    fields = f"{IDS_FIELD}, decoded string, ids_sha256 string"
    return with_kernel_columns(
        docs, sanitize_text(text_col), fields, make_kernel, SEGMENT_CHUNK_BYTES
    )
