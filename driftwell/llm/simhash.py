"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), using exact pairwise comparison of tiles.

A tile holds a bounded number of distinct fingerprints with the same popcount. If two fingerprints are within the
Hamming radius, their popcounts differ by at most that radius, so all other tile pairs are pruned. The remaining pairs
are compared exhaustively with XOR and popcount. To avoid quadratic growth with corpus size, tiles are built within
cells: buckets of fingerprints that match under a bit mask. The masks guarantee that every pair within the radius shares
a cell, so there are no false negatives.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from driftwell.llm.batches import (
    with_kernel_columns,
    arrow_schema,
    sanitize_text,
    to_record_batch,
)
from driftwell.llm.components import connected_components
from driftwell.llm.frames import (
    document_key,
    prepare_join_side,
    salted_lookup,
    checkpoint_and_release,
    unique_column_name,
)
from driftwell.operators.joins import find_hot_keys, salted_join
from driftwell.session import get_shuffle_partitions

SEED = 42
TILE_SIZE = 1_024
TILES_PER_CELL = 8
TILE_PAIRS_PER_TASK = 20_000
# Tile rows compared at once: enough to amortise NumPy's overhead, but few enough for the result to fit in CPU cache.
STRIP_ROWS = 64
LINKS_PER_FOREST = 1 << 20
SHINGLES_PER_COUNT = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash as a signed 64-bit integer. A bit is set if more than half of the shingle hashes set it."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, itertools.repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def cell_masks(n_fingerprints: int, radius: int, cell_size: int) -> list[int]:
    """Return bit masks such that fingerprints within the radius match under at least one, and few other pairs do.

    Given ``radius + k`` disjoint bit blocks, flipping ``radius`` bits leaves at least ``k`` blocks unchanged
    (Manku et al., 2007).
    """
    required_bits = math.ceil(math.log2(max(n_fingerprints / cell_size, 1)))
    if 2**required_bits <= radius + 1:
        return [0]
    k = next((k for k in range(1, 4) if k * (63 // (radius + k)) >= required_bits), 4)
    width = min(math.ceil(required_bits / k), 63 // (radius + k))
    blocks = [((1 << width) - 1) << (width * block) for block in range(radius + k)]
    return sorted(
        {sum(combination) for combination in itertools.combinations(blocks, k)}
    )


def _candidate_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return the tile pairs that may contain near-duplicates.

    Skewed cells are split into many tiles, whose pairs are distributed across all tasks.
    """
    n_fingerprints = fingerprints.count()
    masks = cell_masks(n_fingerprints, radius, tile_size * TILES_PER_CELL)
    fingerprint_col = col("fingerprint")
    bucket_cols = ["mask", "cell", "population"]
    bucketed = fingerprints.select(
        fingerprint_col,
        bit_count(fingerprint_col).alias("population"),
        posexplode(array(*[fingerprint_col.bitwiseAND(mask) for mask in masks])).alias(
            "mask", "cell"
        ),
    )
    large_buckets = (
        bucketed.groupBy(bucket_cols)
        .agg(ceil(count("*") / tile_size).alias("n_tiles"))
        .filter("n_tiles > 1")
    )
    tiles = checkpoint_and_release(
        bucketed.join(checkpoint_and_release(large_buckets), bucket_cols, "left")
        .groupBy(
            *bucket_cols,
            pmod(xxhash64(fingerprint_col), coalesce("n_tiles", lit(1))).alias("tile"),
        )
        .agg(collect_list(fingerprint_col).alias("members"))
    )
    other_tiles = tiles.select(
        "mask",
        "cell",
        posexplode(sequence("population", col("population") + radius)).alias(
            "gap", "population"
        ),
        col("tile").alias("other_tile"),
        col("members").alias("others"),
    )
    pairs = tiles.join(other_tiles, bucket_cols).filter("gap > 0 OR other_tile <= tile")
    n_partitions = (
        n_fingerprints * len(masks) * (radius + 1) // (tile_size * TILE_PAIRS_PER_TASK)
    )
    n_partitions = max(n_partitions, get_shuffle_partitions(fingerprints.sparkSession))
    return pairs.repartition(
        n_partitions, *bucket_cols, "tile", "gap", "other_tile"
    ).select("members", "others")


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to one edge per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _compare_tiles(pairs: DataFrame, radius: int) -> DataFrame:
    """Return edges connecting all fingerprints within the radius, reduced to spanning forests within each task."""
    fields = "fingerprint long, linked long"
    schema = arrow_schema(fields)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, n_edges = [], 0
        for batch in batches:
            for pair in zip(*batch.columns):
                members, others = (tile.values.to_numpy() for tile in pair)
                for start in range(0, len(members), STRIP_ROWS):
                    strip = members[start : start + STRIP_ROWS]
                    matches = np.flatnonzero(
                        np.bitwise_count((strip[:, None] ^ others).view(np.uint64))
                        <= radius
                    )
                    if len(matches):
                        edges.append(
                            np.stack(
                                [
                                    strip[matches // len(others)],
                                    others[matches % len(others)],
                                ]
                            )
                        )
                        n_edges += len(matches)
                if n_edges >= LINKS_PER_FOREST:
                    yield to_record_batch(spanning_forest(np.hstack(edges)), schema)
                    edges, n_edges = [], 0
        if edges:
            yield to_record_batch(spanning_forest(np.hstack(edges)), schema)

    return pairs.mapInArrow(find_edges, fields)


def group_fingerprints(
    fingerprints: DataFrame, radius: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the minimum ``key`` in its connected component, returned as ``first``."""
    distinct = checkpoint_and_release(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    edges = _compare_tiles(
        _candidate_tile_pairs(distinct.select("fingerprint"), radius, tile_size), radius
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    components = checkpoint_and_release(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    min_keys = checkpoint_and_release(
        components.groupBy("root").agg(F.min("key").alias("first"))
    )
    return salted_join(
        components, min_keys, ["root"], find_hot_keys(components, ["root"])
    ).select("fingerprint", "first")


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    def kernel(texts: pa.Array) -> list:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    key = struct(
        isnull(id_col).alias("unnamed"),
        document_key(id_col, text_col).alias("document"),
    )
    keyed = docs.select(key.alias("key"), sanitize_text(text_col).alias("text"))
    return with_kernel_columns(
        keyed, col("text"), "fingerprint long", lambda: kernel
    ).drop("text")


def near_duplicate_groups(
    docs: DataFrame,
    radius: int = 3,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (16 hex digits) and ``component_id`` (its connected component's minimum id).

    Text is split on ASCII whitespace, and A to Z are lower-cased. A text shorter than ``shingle_words`` words forms a
    single shingle. Null and blank texts have fingerprint zero and are matched like any other. Every input row produces
    an output row, including duplicates. ``component_id`` is null only if all ids in the component are null. Other
    columns are ignored.
    """
    fingerprints = checkpoint_and_release(
        _compute_fingerprints(docs, shingle_words, id_col, text_col)
    )
    return salted_lookup(
        fingerprints,
        group_fingerprints(fingerprints, radius),
        "fingerprint",
        col("key"),
    ).select(
        col("key.document.id").alias(id_col),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.document.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    radius: int = 3,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`near_duplicate_groups` group, preserving all columns.

    If that row has duplicates, only one copy is kept. Rows to drop are selected using keys alone, so texts are shuffled
    only if those keys are too numerous to broadcast.
    """
    fingerprints = checkpoint_and_release(
        _compute_fingerprints(docs, shingle_words, id_col, text_col)
    )
    canonical_keys = group_fingerprints(fingerprints, radius).select(
        col("first").alias("key"), lit(True).alias("stays")
    )
    key_counts = (
        fingerprints.groupBy("key")
        .count()
        .join(canonical_keys.distinct(), "key", "left")
    )
    duplicate_keys = checkpoint_and_release(
        key_counts.filter("stays IS NULL OR count > 1").select("key.document", "stays")
    )

    key_col = unique_column_name(docs, "key")
    keyed = docs.withColumn(key_col, document_key(id_col, text_col))
    deduplicated = keyed.join(
        prepare_join_side(duplicate_keys.select("document").toDF(key_col)),
        key_col,
        "left_anti",
    )
    repeated_canonical_keys = (
        duplicate_keys.filter("stays").select("document").toDF(key_col)
    )
    if not repeated_canonical_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed.join(
                prepare_join_side(repeated_canonical_keys), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)
