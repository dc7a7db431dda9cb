"""Document scoring with an unpruned n-gram language model trained on the corpus itself.

The model grows with the corpus, so it stays distributed. Documents are packed into blocks. For each n-gram length,
every block's distinct n-grams and training counts are shuffled to hash buckets (requests), summed, and shuffled back
as corpus totals (replies). Each block then builds and traverses only the part of the backoff automaton reachable from
its texts. This pre-aggregation avoids skew: even a word that makes up a third of all tokens costs one entry per block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import ArrayType, StructField, StructType
from xxhash import xxh64_intdigest

from driftwell.llm.backoff_automaton import END, BackoffAutomaton, TokenStream
from driftwell.llm.batches import (
    arrow_schema,
    to_binary_array,
    limit_arrow_batch_size,
    iter_chunk_slices,
    lengths_to_offsets,
    sanitize_text,
    flatten_bytes,
    to_record_batch,
)
from driftwell.llm.frames import checkpoint_and_release
from driftwell.session import get_shuffle_partitions

BLOCK_BYTES = 6 << 20
TOKENS_PER_BUCKET = 1 << 20
TOKENS_PER_TASK = 1 << 22
LARGE_COUNT = 255
BLOCK_FIELDS = "partition long, place long, trains array<boolean>, n_tokens long, n_trained long, vocabulary binary, tokens binary"
REQUEST_FIELDS = (
    "bucket long, block long, ngrams binary, counts binary, large_counts binary"
)
REPLY_FIELDS = (
    "bucket long, block long, n_types long, counts binary, large_counts binary"
)
TOTALS_FIELDS = "block long, n_types long, totals binary"
SCORE_FIELDS = "trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle an array and compress it with zstd. Grouping bytes by significance helps small integers compress."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _unpack(packed: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd"),
        np.uint8,
    )
    return (
        np.stack(byte_planes.reshape(np.dtype(dtype).itemsize, -1), axis=1)
        .view(dtype)
        .ravel()
    )


def _encode_counts(
    counts: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Encode each slice of counts as one byte per count, plus an overflow array of the large counts at full width."""
    large_indices = np.flatnonzero(counts >= LARGE_COUNT)
    return (
        to_binary_array(np.minimum(counts, LARGE_COUNT).astype(np.uint8), offsets),
        to_binary_array(counts[large_indices], np.searchsorted(large_indices, offsets)),
    )


def _decode_counts(messages: pa.Table) -> np.ndarray:
    """Decode the output of :func:`_encode_counts` into a single flat array."""
    counts = flatten_bytes(messages["counts"])[0].astype(np.int64)
    counts[counts == LARGE_COUNT] = flatten_bytes(messages["large_counts"])[0].view(
        np.int64
    )
    return counts


def tokenise(texts: pa.Array) -> TokenStream:
    """Lower-case ASCII letters and split the texts on ASCII whitespace into a dictionary-encoded token stream."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).cast(pa.large_binary()).dictionary_encode()
    doc_offsets = lengths_to_offsets(non_empty)[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    unique_words = [b"", *encoded.dictionary.to_numpy(zero_copy_only=False)]
    vocabulary = np.fromiter(map(xxh64_intdigest, unique_words), np.uint64)
    return TokenStream(
        vocabulary, np.insert(encoded.indices.to_numpy() + 1, doc_offsets, END)
    )


def _read_token_stream(block: dict) -> TokenStream:
    return TokenStream(
        np.frombuffer(block["vocabulary"], np.uint64),
        _unpack(block["tokens"], np.int32),
    )


def _document_lengths(stream: TokenStream) -> np.ndarray:
    return np.diff(np.flatnonzero(stream.tokens == END))


def _build_token_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    fields = StructType(
        [
            StructField("ids", ArrayType(docs.schema["id"].dataType)),
            *StructType.fromDDL(BLOCK_FIELDS),
        ]
    )
    schema = arrow_schema(fields)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"], block_bytes)
        )
        for chunk_index, chunk in enumerate(chunks):
            stream = tokenise(chunk["text"])
            train_mask = chunk["trains"].to_numpy(zero_copy_only=False)
            lengths = _document_lengths(stream)
            block_key = [TaskContext.get().partitionId(), chunk_index]
            sizes = [lengths.sum(), lengths[train_mask].sum()]
            row = [
                chunk["id"].to_pylist(),
                *block_key,
                train_mask,
                *sizes,
                stream.vocabulary.tobytes(),
                _pack(stream.tokens),
            ]
            yield to_record_batch([[value] for value in row], schema)

    return docs.mapInArrow(pack_blocks, fields)


def _group_round_robin(df: DataFrame, key_col: str, n_tasks: int) -> GroupedData:
    """Group by a sequential integer key, assigning groups to partitions round-robin.

    Each task gets only a few large groups, so hash partitioning would cause skew.
    """
    partition_id = pmod(key_col, lit(n_tasks)).cast("int")
    return (
        df.withColumn("task", partition_id)
        .repartitionById(n_tasks, "task")
        .groupBy("task", key_col)
    )


def _sort_by_bucket(
    ngrams: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort a block's distinct n-grams by bucket, and the sorted bucket ids.

    Requests and replies both use this order.
    """
    buckets = (ngrams % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    sort_indices = np.argsort(buckets, kind="stable")
    return sort_indices, buckets[sort_indices].astype(np.int64)


def _count_corpus_ngrams(
    blocks: DataFrame, ngram_length: int, n_buckets: int, n_tasks: int
) -> DataFrame:
    """Return the corpus-wide training counts of each block's distinct n-grams of the given length."""
    request_schema, reply_schema, totals_schema = map(
        arrow_schema, (REQUEST_FIELDS, REPLY_FIELDS, TOTALS_FIELDS)
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            stream = _read_token_stream(block)
            train_mask = np.append(
                False, np.repeat(block["trains"], _document_lengths(stream))
            )
            *_, (ends, hashes) = stream.ngrams(ngram_length)
            codes, ngrams = pd.factorize(hashes)
            counts = np.bincount(codes[train_mask[ends]], minlength=len(ngrams))
            sort_indices, buckets = _sort_by_bucket(ngrams, n_buckets)
            offsets = np.append(
                np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets)
            )
            payload = to_binary_array(ngrams[sort_indices], offsets), *_encode_counts(
                counts[sort_indices], offsets
            )
            yield to_record_batch(
                [
                    buckets[offsets[:-1]],
                    np.full(len(offsets) - 1, block["block"]),
                    *payload,
                ],
                request_schema,
            )

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        ngrams, offsets = flatten_bytes(requests["ngrams"])
        codes = pd.factorize(ngrams.view(np.uint64))[0]
        totals = np.bincount(codes, _decode_counts(requests)).astype(np.int64)
        n_types = np.pad([np.count_nonzero(totals)], (0, len(requests) - 1))
        keys = [requests[name].to_numpy() for name in ("bucket", "block")]
        return pa.table(
            to_record_batch(
                [*keys, n_types, *_encode_counts(totals[codes], offsets // 8)],
                reply_schema,
            )
        )

    def merge_replies(replies: pa.Table) -> pa.Table:
        totals = _decode_counts(replies.sort_by("bucket"))
        row = [
            replies["block"][0].as_py(),
            pc.sum(replies["n_types"]).as_py(),
            _pack(totals),
        ]
        return pa.table(to_record_batch([[value] for value in row], totals_schema))

    requests = blocks.drop("ids").mapInArrow(build_requests, REQUEST_FIELDS)
    replies = _group_round_robin(requests, "bucket", n_tasks).applyInArrow(
        aggregate_bucket, REPLY_FIELDS
    )
    totals = _group_round_robin(replies, "block", n_tasks).applyInArrow(
        merge_replies, TOTALS_FIELDS
    )
    return totals.withColumn("length", lit(ngram_length))


def score_documents(
    docs: DataFrame,
    train_on: Column,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train an ``order``-gram model on the rows where ``train_on`` is true, and score every row's full text.

    Returns the id, ``trained``, ``n_tokens`` (words plus one end token), ``n_known`` (tokens seen in training),
    ``train_tokens``, and the log10 probability under the add-one unigram model (``base_score``) and under the full
    model (``score``). Words and n-grams are identified by 64-bit hashes.

    A null text is treated as empty and has only the end token. A null ``train_on`` is treated as false; with no
    training rows, all scores are 0. Duplicate rows are each counted and scored. Other columns are ignored.
    ``block_bytes`` sets how much text a task processes at a time and does not affect the results.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(
        col(id_col).alias("id"),
        train_on.eqNullSafe(True).alias("trains"),
        sanitize_text(text_col).alias("text"),
    )
    blocks = checkpoint_and_release(_build_token_blocks(texts, block_bytes))
    corpus_stats = blocks.agg(
        F.sum("n_tokens"), F.sum("n_trained"), F.max("place") + 1
    ).first()
    n_tokens, n_train_tokens, max_blocks_per_partition = (
        value or 0 for value in corpus_stats
    )
    blocks = blocks.withColumn(
        "block", col("partition") * max_blocks_per_partition + col("place")
    )
    n_tasks = max(get_shuffle_partitions(spark), math.ceil(n_tokens / TOKENS_PER_TASK))
    n_buckets = n_tasks * max(1, math.ceil(n_tokens / n_tasks / TOKENS_PER_BUCKET))

    totals = checkpoint_and_release(_count_corpus_ngrams(blocks, 1, n_buckets, n_tasks))
    n_types = totals.agg(F.sum("n_types")).first()[0] or 0
    for ngram_length in range(2, order + 1):
        totals = totals.union(
            checkpoint_and_release(
                _count_corpus_ngrams(blocks, ngram_length, n_buckets, n_tasks)
            )
        )

    fields = StructType(
        [
            StructField(id_col, texts.schema["id"].dataType),
            *StructType.fromDDL(SCORE_FIELDS),
        ]
    )
    schema = arrow_schema(fields)

    def score_block(block_table: pa.Table, totals_table: pa.Table) -> pa.Table:
        (block,), packed = block_table.to_pylist(), {
            row["length"]: row["totals"] for row in totals_table.to_pylist()
        }
        stream, counts = _read_token_stream(block), []
        for ngram_length, (_, hashes) in enumerate(stream.ngrams(order), start=1):
            sort_indices, _ = _sort_by_bucket(pd.unique(hashes), n_buckets)
            counts.append(np.empty(len(sort_indices), np.int64))
            if len(sort_indices):
                counts[-1][sort_indices] = _unpack(packed[ngram_length], np.int64)
        automaton = BackoffAutomaton(stream, counts, n_train_tokens, n_types)
        tokens = stream.tokens[1:]
        lengths = _document_lengths(stream)
        is_known = np.minimum(automaton.word_counts, 1)
        per_token = (
            is_known[tokens],
            automaton.unigram_weights[tokens],
            automaton.traverse(tokens),
        )
        n_known, *scores = (
            np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
            for values in per_token
        )
        token_counts = [lengths, n_known, np.full(len(lengths), n_train_tokens)]
        return pa.table(
            to_record_batch(
                [block["ids"], block["trains"], *token_counts, *scores], schema
            )
        )

    grouped_blocks, grouped_totals = (
        _group_round_robin(df, "block", n_tasks) for df in (blocks, totals)
    )
    return grouped_blocks.cogroup(grouped_totals).applyInArrow(score_block, fields)
