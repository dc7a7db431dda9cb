"""Vectorised operations on a chunk of texts: lowercasing, word hashing and splitting into segments at spaces."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftwell.llm.batches import to_binary_array, lengths_to_offsets, flatten_bytes

# The odd 64-bit constants of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)
MAX_CACHE_BYTES = 24 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def to_lowercase_code_points(
    texts: pa.Array, predicate: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of all texts as a flat array, along with each text's offset into it.

    Characters that fail ``predicate`` become 0, and each text is padded with a 0 on both sides.
    """
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        f" {'  '.join(strings)} ".encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct_points[-1] + 1, np.uint32)
    lookup[distinct_points] = [
        ord(char.lower()[0]) if predicate(char) else 0
        for char in map(chr, distinct_points.tolist())
    ]
    return lookup.take(code_points), lengths_to_offsets(
        [len(text) + 2 for text in strings]
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-insensitive 64-bit hash of each alphanumeric run, and each text's offset into the hashes."""
    code_points, offsets = to_lowercase_code_points(texts, str.isalnum)
    is_word_char = code_points != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    packed_starts = lengths_to_offsets(lengths)[:-1]
    char_positions = np.arange(lengths.sum()) - np.repeat(packed_starts, lengths)
    multipliers = mix64(
        np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64) * GOLDEN
    )
    sums = np.add.reduceat(
        code_points[is_word_char] * multipliers.take(char_positions), packed_starts
    )
    return mix64(sums), np.searchsorted(starts, offsets)


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before spaces that follow a visible character, a boundary no byte-level BPE token crosses.

    Returns the distinct segments, each segment's dictionary index, and each text's offset into those indices.
    """
    data, offsets = flatten_bytes(texts)
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 upward are never whitespace.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & ends_visible_char[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, boundaries).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


class SegmentCache:
    """Computes a value once per distinct segment, caching up to ``MAX_CACHE_BYTES`` in Arrow arrays."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable], value_type: pa.DataType
    ):
        self._compute = compute
        self._segments = pa.array([], pa.binary())
        self._values = pa.array([], value_type)

    def values(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the value of every segment in order, and each text's offset into those values."""
        distinct_segments, indices, text_offsets = split_segments(texts)
        if self._segments.nbytes + self._values.nbytes > MAX_CACHE_BYTES:
            # Evict the newer half, since frequent segments tend to be cached first.
            self._segments, self._values = (
                cached[: len(cached) // 2] for cached in (self._segments, self._values)
            )
        match_indices = pc.index_in(self._segments, distinct_segments)
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[match_indices.drop_null()] = pc.indices_nonzero(
            match_indices.is_valid()
        )
        cache_misses = distinct_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(
            len(cache_misses)
        )
        # Release the memory of the hash tables above, which Arrow would otherwise hold during the slow compute step.
        pa.default_memory_pool().release_unused()
        computed = self._compute(
            cache_misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        self._segments = pa.concat_arrays([self._segments, cache_misses])
        self._values = pa.concat_arrays(
            [self._values, pa.array(computed, self._values.type)]
        )
        return self._values.take(cache_indices[indices]), text_offsets
