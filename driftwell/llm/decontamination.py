"""Finding benchmark passages in training text with spaced seeds (Ma, Tromp and Li, 2002).

A document overlaps a benchmark item where, of 13 consecutive aligned words, at least 10 are the same. A seed is a hash
of the words at a mask's ones; the words at its zeros are ignored. Wherever three of 13 words differ, one of the masks
fits around them, so joining the seeds of both sides misses no overlap. The words around each hit then verify it.

The corpus is never shuffled: a bitmap of bounded size lets through only seeds that the benchmark may have. The
benchmark itself may be of any size. One that would crowd the bitmap is shared out over several, with a scan for each.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    count_distinct,
    explode,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from driftwell.llm.batches import (
    arrow_schema,
    limit_arrow_batch_size,
    iter_chunk_slices,
    sanitize_text,
    to_record_batch,
)
from driftwell.llm.bloom import BloomFilter
from driftwell.llm.characters import GOLDEN, mix64, hash_words
from driftwell.llm.frames import (
    document_key,
    fits_broadcast,
    prepare_join_side,
    salted_lookup,
    checkpoint_and_release,
    unique_column_name,
)

# So sparse that most of the corpus's seeds are turned away by an empty word.
FILTER_BITS_PER_SEED = 1_024
# With so many seeds, the largest filter still turns away more than 99 in 100 of the others.
SEEDS_PER_SCAN = 1 << 22


@dataclass(frozen=True)
class SpacedSeeds:
    """What counts as an overlap, and the masks that find it.

    An item with fewer words than an overlap needs must be found whole. Items of under ``min_item_words`` words are too
    common to be evidence of anything, and match nothing.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "1110111",
        "11011011",
        "110101011",
        "11011000011",
        "11000011011",
    )
    min_item_words: int = 8

    def __post_init__(self):
        if self.context > 63 or self.min_item_words < min(map(len, self.masks)):
            raise ValueError(
                "The window is too long, or no mask fits into the shortest item"
            )
        placements = [
            {start + place for place in ones}
            for ones in self.ones
            for start in range(self.window - ones[-1])
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"The masks would miss an overlap with substitutions at {changed}"
                )

    @property
    def ones(self) -> list[list[int]]:
        return [
            [place for place, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """How many words before a seed a window around it can begin."""
        return self.window - min(map(len, self.masks))

    @property
    def context(self) -> int:
        return self.lead + self.window


def _extract_seeds(
    texts: DataFrame, scheme: SpacedSeeds, wanted: BloomFilter | None = None
) -> DataFrame:
    """For rows of ``key`` and ``text``: every seed, or the wanted ones, with the hashed words around it."""
    fields = StructType(
        [
            texts.schema["key"],
            *StructType.fromDDL(
                "seed long, position int, n_words int, context array<int>"
            ),
        ]
    )
    schema = arrow_schema(fields)
    around = np.arange(scheme.context) - scheme.lead

    def seeds_of(keys: pa.Array, chunk: pa.Array) -> Iterator[pa.RecordBatch]:
        words, starts = hash_words(chunk)
        factors = mix64(np.arange(1, scheme.window + 1, dtype=np.uint64) * GOLDEN) | 1
        padded = np.pad(words, (0, scheme.window))
        placed = [
            padded[place : place + len(words)] * factor
            for place, factor in enumerate(factors)
        ]
        for ones in scheme.ones:
            seeds = sum(placed[place] for place in ones).view(np.int64)
            at = wanted.matches(seeds) if wanted else np.arange(len(seeds))
            row = np.searchsorted(starts, at, "right") - 1
            fits = at + ones[-1] < starts[row + 1]
            at, row = at[fits], row[fits]
            if len(at):
                nearby = at[:, None] + around
                outside = (nearby < starts[row, None]) | (
                    nearby >= starts[row + 1, None]
                )
                hashes = pa.array(
                    words.take(nearby.ravel(), mode="clip").astype(np.int32),
                    mask=outside.ravel(),
                )
                context = pa.FixedSizeListArray.from_arrays(hashes, len(around))
                yield to_record_batch(
                    [
                        keys.take(row),
                        seeds[at],
                        at - starts[row],
                        np.diff(starts)[row],
                        context,
                    ],
                    schema,
                )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"]):
                yield from seeds_of(batch["key"][rows], batch["text"][rows])

    limit_arrow_batch_size(texts.sparkSession)
    return texts.mapInArrow(scan, fields)


def _hits(texts: DataFrame, item_seeds: DataFrame, scheme: SpacedSeeds) -> DataFrame:
    """The seeds of the texts beside the equal ones of the benchmark. A common passage's hits never share one task."""
    n_scans = max(1, math.ceil(item_seeds.count() / SEEDS_PER_SCAN))

    def scan(number: int) -> DataFrame:
        in_share = pmod(xxhash64("seed"), lit(n_scans)) == number
        wanted = BloomFilter(
            item_seeds.select("seed").filter(in_share), FILTER_BITS_PER_SEED
        )
        return _extract_seeds(texts, scheme, wanted).filter(in_share)

    seeds = reduce(DataFrame.union, map(scan, range(n_scans)))
    if fits_broadcast(item_seeds):
        return seeds.join(broadcast(item_seeds), "seed")
    return salted_lookup(
        checkpoint_and_release(seeds),
        item_seeds,
        "seed",
        struct("key", "position"),
        "inner",
    )


def _verify_hits(hits: DataFrame, scheme: SpacedSeeds) -> DataFrame:
    """The windows around hits that have enough equal words, each from its first equal word to after its last."""
    equal = [
        when(col("context")[i] == col("item_context")[i], 1 << i)
        .otherwise(0)
        .cast("long")
        for i in range(scheme.context)
    ]
    windows = [
        col("equal").bitwiseAND(((1 << scheme.window) - 1) << start)
        for start in range(scheme.lead + 1)
    ]
    bits = col("window")

    def word_at(highest_bit: Column) -> Column:
        return col("position") - scheme.lead + length(F.bin(highest_bit)) - 1

    return (
        hits.withColumn("equal", reduce(Column.bitwiseOR, equal))
        .withColumn("window", explode(array(*windows)))
        .filter(bit_count(bits) >= col("needed"))
        .withColumns(
            {"start": word_at(bits.bitwiseAND(-bits)), "end": word_at(bits) + 1}
        )
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """One row per alignment of a document with an item: ``key``, ``item_id`` and its words ``start`` to ``end``.

    ``key`` is the document's id with a hash of its text. Words are runs of letters and digits in either case, so
    punctuation and spacing do not matter. A passage that several items share is credited to the one with the least id.
    Null and empty texts on either side match nothing, and repeated rows add nothing.
    """
    items = benchmark.select(
        col(item_col).alias("key"), sanitize_text(text_col).alias("text")
    )
    item_seeds = checkpoint_and_release(
        _extract_seeds(items, scheme)
        .filter(col("n_words") >= scheme.min_item_words)
        .groupBy(
            "seed",
            col("context").alias("item_context"),
            least("n_words", lit(scheme.window - scheme.substitutions)).alias("needed"),
        )
        .agg(F.min(struct("key", "position")).alias("item"))
    )
    texts = docs.select(
        document_key(id_col, text_col).alias("key"),
        sanitize_text(text_col).alias("text"),
    )
    return (
        _verify_hits(_hits(texts, item_seeds, scheme), scheme)
        .groupBy(
            "key",
            col("item.key").alias("item_id"),
            (col("position") - col("item.position")).alias("shift"),
        )
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("shift")
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every row's id, ``contaminated``, ``n_items``, the least such ``item_id`` and ``longest_overlap`` in words.

    Rows with null or repeated ids are each judged by their own text. Other columns are ignored, and an empty benchmark
    leaves all rows clean.
    """
    found = (
        find_overlaps(docs, benchmark, scheme, id_col, text_col)
        .groupBy("key")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.min("item_id").alias("item_id"),
            F.max(col("end") - col("start")).cast("long").alias("longest_overlap"),
        )
    )
    return (
        docs.select(document_key(id_col, text_col).alias("key"))
        .join(checkpoint_and_release(found), "key", "left")
        .select(
            col("key.id").alias(id_col),
            isnotnull("n_items").alias("contaminated"),
            *found.columns[1:],
        )
        .fillna(0, ["n_items", "longest_overlap"])
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows without any overlap, repeats included, with all their columns."""
    key = unique_column_name(docs, "key")
    leaked = (
        find_overlaps(docs, benchmark, scheme, id_col, text_col)
        .select(col("key").alias(key))
        .distinct()
    )
    return (
        docs.withColumn(key, document_key(id_col, text_col))
        .join(prepare_join_side(leaked), key, "left_anti")
        .drop(key)
    )
