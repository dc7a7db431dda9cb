"""Token counting with a digest-keyed cache, so that no text is tokenised twice with the same tokenizer."""

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, octet_length, sha2, unhex, xxhash64

from driftwell.llm.batches import (
    Kernel,
    with_kernel_columns,
    arrow_schema,
    iter_chunk_slices,
    lengths_to_offsets,
    once_per_worker,
    sanitize_text,
    to_record_batch,
)
from driftwell.llm.bloom import BloomFilter
from driftwell.llm.byte_bpe import SEGMENT_CHUNK_BYTES, read_vocabulary
from driftwell.llm.characters import SegmentCache
from driftwell.llm.frames import salted_lookup, checkpoint_and_release
from driftwell.session import ensure_min_partitions
from driftwell.sources.tables import read_or_empty

CACHE_SCHEMA = "content_digest binary, n_tokens long"
PENDING_FIELDS = "content_digest binary, counted long, text string"
TEXTS_PER_CALL = 256


def _has_additive_token_counts(definition: dict) -> bool:
    """Return whether token counts can be summed over space-prefixed segments, as with plain byte-level splitting."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in definition["added_tokens"]
        )
    )


def _make_sentencepiece_counter(definition: bytes) -> Kernel:
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=definition)
    return lambda texts: [[len(tokenizer.encode(text)) for text in texts.to_pylist()]]


def _make_tokenizers_counter(definition: bytes) -> Kernel:
    # Disable parallelism: each task has one core, and every extra thread would hold its own heap.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_counts(texts: list[str]) -> list[int]:
        batches = (
            texts[start : start + TEXTS_PER_CALL]
            for start in range(0, len(texts), TEXTS_PER_CALL)
        )
        return [
            len(ids)
            for batch in batches
            for ids in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    segment_cache = SegmentCache(get_token_counts, pa.int32())

    def sum_segment_counts(texts: pa.Array) -> list:
        counts, offsets = segment_cache.values(texts)
        return [np.diff(lengths_to_offsets(counts.to_numpy())[offsets])]

    return (
        sum_segment_counts
        if _has_additive_token_counts(json.loads(definition))
        else lambda texts: [get_token_counts(texts.to_pylist())]
    )


def _encode_cache_misses(
    texts: DataFrame, digests: DataFrame, make_counter: Callable[[], Kernel]
) -> DataFrame:
    """Build a cache entry for each row of ``digests`` with null ``n_tokens``, encoding each text once.

    Two Bloom filters keep most texts out of the shuffle: definite cache hits are skipped, and definite misses with no
    duplicates are encoded map-side. The rest are deduplicated within each task and then resolved by an exact join.
    """
    key = xxhash64("content_digest")
    misses = digests.filter("n_tokens IS NULL")
    miss_filter = BloomFilter(misses.select(key))
    cached_or_duplicate_filter = BloomFilter(
        digests.filter("n_tokens IS NOT NULL OR count > 1").select(key)
    )
    schema = arrow_schema(PENDING_FIELDS)

    def encode_or_defer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"], SEGMENT_CHUNK_BYTES)
        ):
            keys = chunk["key"].to_numpy()
            possible_misses = miss_filter.matches(keys)
            ambiguous = cached_or_duplicate_filter.matches(keys[possible_misses])
            deferred = chunk.take(possible_misses[ambiguous])
            unique_misses = chunk.take(np.delete(possible_misses, ambiguous))
            if len(deferred):
                yield to_record_batch(
                    [
                        deferred["content_digest"],
                        pa.nulls(len(deferred)),
                        deferred["text"],
                    ],
                    schema,
                )
            if len(unique_misses):
                yield to_record_batch(
                    [
                        unique_misses["content_digest"],
                        *make_counter()(unique_misses["text"]),
                        pa.nulls(len(unique_misses)),
                    ],
                    schema,
                )

    pending = (
        ensure_min_partitions(texts)
        .withColumn("key", key)
        .mapInArrow(encode_or_defer, PENDING_FIELDS)
    )
    uncached = pending.dropDuplicates(["content_digest"]).join(
        misses, "content_digest", "left_semi"
    )
    encoded = with_kernel_columns(
        uncached,
        sanitize_text("text"),
        "n_tokens long",
        make_counter,
        SEGMENT_CHUNK_BYTES,
    )
    return encoded.select(
        "content_digest", coalesce("counted", "n_tokens").alias("n_tokens")
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_bytes`` and ``n_tokens`` of every row, without adding special tokens.

    A ``.model`` file is loaded with ``sentencepiece``, and any other file with ``tokenizers``.

    The cache is a Parquet table partitioned by a digest of the tokenizer file and library version. Within a partition,
    entries are keyed by the SHA-256 of the normalised text. Normalisation only replaces null with an empty string and
    repairs invalid UTF-8, since anything more could change a count. Only distinct uncached texts are encoded, and their
    counts are appended to the cache. Duplicate entries from reruns or concurrent jobs are harmless.

    Every input row produces one output row, even if its id is null or duplicated. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = read_vocabulary(tokenizer_path)
    is_sentencepiece = tokenizer_path.endswith(".model")
    library, make_counter = (
        (sentencepiece, _make_sentencepiece_counter)
        if is_sentencepiece
        else (tokenizers, _make_tokenizers_counter)
    )
    tokenizer_digest = hashlib.sha256(
        library.__version__.encode() + b"\0" + definition
    ).hexdigest()
    partition_path = f"{cache_path}/tokenizer_digest={tokenizer_digest}"

    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    texts = texts.withColumn("content_digest", unhex(sha2("text", 256)))
    keyed = checkpoint_and_release(
        texts.select(
            "id", "content_digest", octet_length("text").cast("long").alias("n_bytes")
        )
    )

    cached = read_or_empty(spark, partition_path, CACHE_SCHEMA).dropDuplicates(
        ["content_digest"]
    )
    digests = checkpoint_and_release(
        keyed.groupBy("content_digest").count().join(cached, "content_digest", "left")
    )
    counts = digests.filter("n_tokens IS NOT NULL").drop("count")
    if not digests.filter("n_tokens IS NULL").isEmpty():
        new_entries = checkpoint_and_release(
            _encode_cache_misses(
                texts, digests, once_per_worker(spark, definition, make_counter)
            )
        )
        new_entries.write.mode("append").parquet(partition_path)
        counts = counts.unionByName(new_entries)

    doc_counts = salted_lookup(keyed, counts, "content_digest", col("id"))
    return doc_counts.select(col("id").alias(id_col), "n_bytes", "n_tokens")
