"""Bounded-size Bloom filters for dropping non-matching rows before a shuffle."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

MAX_WORDS = 1 << 21
# Each key sets three bits in one 64-bit word. These shifts extract the three bit indices from the key.
BIT_SHIFTS = (0, 6, 12)
WORD_SHIFT = 32


class BloomFilter:
    """A broadcast Bloom filter of at most 16 MB, built from a single-column DataFrame of 64-bit hashes.

    The false positive rate rises as the filter saturates, but there are no false negatives.
    """

    def __init__(self, keys: DataFrame, bits_per_key: int = 16):
        n_words = min(
            MAX_WORDS, 1 << math.ceil(math.log2(bits_per_key * keys.count() // 64 + 1))
        )
        bit_mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in BIT_SHIFTS
            )
        )
        word_index = shiftright("key", WORD_SHIFT).bitwiseAND(n_words - 1)
        words = keys.toDF("key").groupBy(word_index).agg(bit_or(bit_mask)).toArrow()
        bitmap = np.zeros(n_words, np.int64)
        bitmap[words[0].to_numpy()] = words[1].to_numpy()
        self._bitmap = keys.sparkSession.sparkContext.broadcast(bitmap)

    def matches(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys that may be in the filter (all of their bits are set)."""
        bitmap = self._bitmap.value
        words = bitmap.take((keys >> WORD_SHIFT) & (len(bitmap) - 1))
        positions = np.flatnonzero(words != 0)
        for shift in BIT_SHIFTS:
            positions = positions[
                (words[positions] >> ((keys[positions] >> shift) & 63)) & 1 == 1
            ]
        return positions
