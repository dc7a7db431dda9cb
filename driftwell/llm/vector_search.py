"""Approximate nearest neighbour search over an IVF index with adaptive dimension sampling (Gao and Long, 2023).

Each vector is assigned to the inverted list of its nearest centroid, and each query probes its nearest lists. Within a
list, vectors are randomly rotated and stored in column blocks. After rotation, the distance over the leading dimensions
estimates the full distance, so a hypothesis test after each block prunes candidates that are very unlikely to be closer
than the query's current k-th neighbour. Remaining candidates are scored exactly using the original vectors.

Lists are concatenated and split into segments of bounded size, so skewed lists are spread across tasks. The queries
that probe a segment are grouped into blocks of bounded size, and the segment is replicated once per block. The first
pass scans each query's nearest list to get a distance bound, which the second pass uses to prune its other lists.

The number of lists to probe is calibrated by first running a brute-force search for a small sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_repeat,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from driftwell.llm.batches import (
    with_kernel_columns,
    arrow_schema,
    lengths_to_offsets,
    to_record_batch,
)
from driftwell.llm.frames import prepare_join_side, checkpoint_and_release
from driftwell.session import get_shuffle_partitions

MAX_SAMPLE_VALUES = 1 << 23
SAMPLE_ROWS_PER_LIST = 16
KMEANS_PASSES = 8
# Maximum vector components per segment or query block, and maximum pairs compared at a time.
VALUES_PER_GROUP = 1 << 21
PAIRS_PER_STEP = 1 << 16
CANDIDATES_PER_STEP = 256
HIT_FIELDS = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters that control the trade-off between recall and cost.

    ``sample_rows`` limits the sample used to fit the centroids. The probe count is chosen to reach ``target_recall``
    on ``trial_queries`` sampled queries, measured against their true neighbours in the full table. A candidate is
    pruned after ``d`` dimensions if its estimated distance exceeds the bound by a factor of
    ``1 + significance / sqrt(d)``.
    """

    k: int = 10
    target_recall: float = 0.99
    significance: float = 2.1
    block_dimensions: int = 16
    sample_rows: int = 32_768
    trial_queries: int = 512
    seed: int = 42


@dataclass(frozen=True)
class IVFIndex:
    """Fitted index parameters, whose size does not depend on the number of rows."""

    centroids: np.ndarray
    rotation: np.ndarray


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return list_array.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _iter_shifted_sq_distances(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield squared distances to ``targets``, minus each point's own squared norm, in bounded chunks of points."""
    sq_norms = np.einsum("ij,ij->i", targets, targets)
    chunk_size = max(1, 16 * PAIRS_PER_STEP // len(targets))
    return (
        sq_norms - 2 * points[start : start + chunk_size] @ targets.T
        for start in range(0, len(points), chunk_size)
    )


def _assign_lists(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            distances.argmin(axis=1)
            for distances in _iter_shifted_sq_distances(points, centroids)
        ]
    )


def _rank_lists(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            distances.argsort(axis=1, kind="stable")
            for distances in _iter_shifted_sq_distances(points, centroids)
        ]
    )


def fit_index(sample: np.ndarray, n_rows: int, config: SearchConfig) -> IVFIndex:
    """Fit k-means centroids on the distinct sample vectors and generate a random rotation."""
    rng = np.random.default_rng(config.seed)
    sample = rng.permutation(np.unique(sample, axis=0))
    n_lists = max(1, min(math.isqrt(n_rows), len(sample) // SAMPLE_ROWS_PER_LIST))
    centroids = sample[:n_lists].copy()
    for _ in range(KMEANS_PASSES):
        assignments = _assign_lists(sample, centroids)
        sizes = np.bincount(assignments, minlength=n_lists)
        sums = np.stack(
            [np.bincount(assignments, column, n_lists) for column in sample.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1], sample.shape[1])))[0]
    return IVFIndex(centroids, rotation)


class ColumnBlocks:
    """Original vectors, plus a rotated copy split into contiguous blocks of dimensions."""

    def __init__(self, vectors: np.ndarray, index: IVFIndex, block_dimensions: int):
        rotated = (vectors - index.centroids.mean(axis=0)) @ index.rotation
        self.original = vectors
        self.blocks = [
            np.ascontiguousarray(rotated[:, start : start + block_dimensions])
            for start in range(0, vectors.shape[1], block_dimensions)
        ]
        # Slightly underestimate the squared norms so that rounding errors never prune a candidate.
        self.norms = [
            np.einsum("ij,ij->i", block, block) * (1 - 1e-12) for block in self.blocks
        ]


def adaptive_scan(
    queries: ColumnBlocks,
    active_queries: np.ndarray,
    bounds: np.ndarray,
    candidates: ColumnBlocks,
    rows: slice,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate row indices of the pairs that pass every partial-distance test."""
    scanned_dims = np.cumsum([block.shape[1] for block in candidates.blocks])
    thresholds = np.minimum(
        scanned_dims
        / scanned_dims[-1]
        * (1 + significance / np.sqrt(scanned_dims)) ** 2,
        1,
    )
    sq_bounds = bounds[active_queries] ** 2
    sq_distances = queries.norms[0][active_queries, None] + candidates.norms[0][rows]
    sq_distances -= 2 * queries.blocks[0][active_queries] @ candidates.blocks[0][rows].T
    keep_mask, block = sq_distances <= thresholds[0] * sq_bounds[:, None], 1
    # While many pairs remain, one dense matrix product is cheaper than per-pair dot products.
    while block < len(thresholds) and 16 * np.count_nonzero(keep_mask) > keep_mask.size:
        sq_distances += (
            queries.norms[block][active_queries, None] + candidates.norms[block][rows]
        )
        sq_distances -= (
            2 * queries.blocks[block][active_queries] @ candidates.blocks[block][rows].T
        )
        keep_mask &= sq_distances <= thresholds[block] * sq_bounds[:, None]
        block += 1
    query_idx, row_idx = np.nonzero(keep_mask)
    sq_distances = sq_distances[query_idx, row_idx]
    sq_bounds = sq_bounds[query_idx]
    query_idx = active_queries[query_idx]
    row_idx = row_idx + rows.start
    for block in range(block, len(thresholds)):
        dot_products = np.einsum(
            "ij,ij->i",
            queries.blocks[block][query_idx],
            candidates.blocks[block][row_idx],
        )
        sq_distances += (
            queries.norms[block][query_idx]
            + candidates.norms[block][row_idx]
            - 2 * dot_products
        )
        keep_mask = sq_distances <= thresholds[block] * sq_bounds
        sq_distances = sq_distances[keep_mask]
        sq_bounds = sq_bounds[keep_mask]
        query_idx = query_idx[keep_mask]
        row_idx = row_idx[keep_mask]
    return query_idx, row_idx


def _search_segment(
    segment: pa.Table, probes: pa.Table, index: IVFIndex, config: SearchConfig
) -> list[np.ndarray]:
    """Return each query's top ``k`` rows in one segment, restricted to its probed lists and distance bound."""
    segment, k = segment.sort_by([("list", "ascending"), ("id", "ascending")]), config.k
    candidates, queries = (
        ColumnBlocks(
            _to_matrix(table["vector"], len(index.rotation)),
            index,
            config.block_dimensions,
        )
        for table in (segment, probes)
    )
    ids = segment["id"].to_numpy()
    query_ids = probes["id"].to_numpy()
    bounds = probes["bound"].to_numpy().copy()
    lists_per_query = probes["lists"].combine_chunks()
    probed_lists = lists_per_query.flatten().to_numpy()
    probe_query_idx = lists_per_query.value_parent_indices().to_numpy()
    best_scores = np.full((len(probes), k), np.inf)
    best_ids = np.zeros((len(probes), k), np.int64)

    def update_top_k(query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        scores = np.sqrt(
            ((queries.original[query_idx] - candidates.original[row_idx]) ** 2).sum(
                axis=1
            )
        )
        kth_scores = best_scores[query_idx, -1]
        is_better = (scores < kth_scores) | (scores == kth_scores) & (
            ids[row_idx] < best_ids[query_idx, -1]
        )
        is_better &= ids[row_idx] != query_ids[query_idx]
        updated = np.unique(query_idx[is_better])
        merged_query_idx = np.append(np.repeat(updated, k), query_idx[is_better])
        scores = np.append(best_scores[updated], scores[is_better])
        merged_ids = np.append(best_ids[updated], ids[row_idx[is_better]])
        order = np.lexsort((merged_ids, scores, merged_query_idx))
        top_k = order[
            np.searchsorted(merged_query_idx[order], updated)[:, None] + np.arange(k)
        ]
        best_scores[updated], best_ids[updated] = scores[top_k], merged_ids[top_k]
        bounds[updated] = np.minimum(bounds[updated], best_scores[updated, -1])

    for list_id, list_start, size in zip(
        *np.unique(segment["list"].to_numpy(), return_index=True, return_counts=True)
    ):
        active_queries = probe_query_idx[probed_lists == list_id]
        for start in range(list_start, list_start + size, CANDIDATES_PER_STEP):
            rows = slice(start, min(start + CANDIDATES_PER_STEP, list_start + size))
            for offset in range(
                0, len(active_queries), PAIRS_PER_STEP // CANDIDATES_PER_STEP
            ):
                query_chunk = active_queries[
                    offset : offset + PAIRS_PER_STEP // CANDIDATES_PER_STEP
                ]
                update_top_k(
                    *adaptive_scan(
                        queries,
                        query_chunk,
                        bounds,
                        candidates,
                        rows,
                        config.significance,
                    )
                )
    is_filled = np.isfinite(best_scores)
    return [
        np.repeat(query_ids, is_filled.sum(axis=1)),
        best_ids[is_filled],
        best_scores[is_filled],
    ]


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    # Spark orders NaN above infinity, so the upper bound also filters out NaN.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = F.size(array_compact("vector")) == F.size("vector")
    return vectors.filter(
        isnotnull("id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


def _sample_vectors(corpus: DataFrame, share: float, seed: int) -> pa.Table:
    """Sample about ``share`` of the rows (at least one) and return distinct vectors with ``digest`` and ``count``."""
    sample_key = pmod(xxhash64(lit(seed), "id", "vector"), lit(1 << 40)) / (1 << 40)

    def collect_vector_counts(rows: DataFrame) -> pa.Table:
        return (
            rows.groupBy("vector", xxhash64("vector").alias("digest")).count().toArrow()
        )

    sample = collect_vector_counts(corpus.filter(sample_key < share))
    return (
        sample
        if len(sample)
        else collect_vector_counts(corpus.orderBy(sample_key).limit(1))
    )


def _collapse_duplicate_vectors(
    corpus: DataFrame, digests: np.ndarray, k: int
) -> DataFrame:
    """Drop excess duplicates of the vectors with the given digests, so ties are broken once instead of per query.

    Identical vectors are equidistant from every query and are ranked by id. A result can therefore contain only their
    ``k + 1`` smallest ids, each at most ``k`` times. The choice of ``digests`` does not affect the results.
    """
    if not len(digests):
        return corpus
    is_duplicate = expr(
        f"xxhash64(vector) IN ({', '.join(f'{digest}L' for digest in digests)})"
    )
    capped_duplicates = (
        corpus.filter(is_duplicate)
        .groupBy("id", "vector")
        .agg(least(count("*"), lit(k)).cast("int").alias("repeats"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("vector").orderBy("id"))
        )
        .filter(col("place") <= k + 1)
        .select("id", explode(array_repeat("vector", "repeats")).alias("vector"))
    )
    return corpus.filter(~is_duplicate).unionByName(capped_duplicates)


def _find_ground_truth_lists(
    indexed: DataFrame, query_ids: np.ndarray, points: np.ndarray, k: int
) -> DataFrame:
    """Return the ``list`` of each of the exact ``k`` nearest neighbours per ``trial`` (an index into ``query_ids``)."""
    fields = "trial int, closeness double, list int"
    schema = arrow_schema(fields)
    broadcast_points = indexed.sparkSession.sparkContext.broadcast(points)
    chunk_size = max(k, 8 * PAIRS_PER_STEP // len(points))

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        best_distances, list_ids = np.full((len(query_ids), k), np.inf), np.zeros(
            (len(query_ids), k), np.int32
        )
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            distances = np.vstack(
                [
                    *_iter_shifted_sq_distances(
                        broadcast_points.value,
                        _to_matrix(chunk["vector"], broadcast_points.value.shape[1]),
                    )
                ]
            )
            distances[query_ids[:, None] == chunk["id"].to_numpy()] = np.inf
            best_distances = np.hstack([best_distances, distances])
            list_ids = np.hstack(
                [list_ids, np.broadcast_to(chunk["list"].to_numpy(), distances.shape)]
            )
            top_k = best_distances.argpartition(k - 1, axis=1)[:, :k]
            best_distances, list_ids = (
                np.take_along_axis(values, top_k, axis=1)
                for values in (best_distances, list_ids)
            )
        is_filled = np.isfinite(best_distances)
        yield to_record_batch(
            [np.nonzero(is_filled)[0], best_distances[is_filled], list_ids[is_filled]],
            schema,
        )

    rank = row_number().over(Window.partitionBy("trial").orderBy("closeness", "list"))
    return (
        indexed.mapInArrow(find_partition_top_k, fields)
        .withColumn("place", rank)
        .filter(col("place") <= k)
    )


def estimate_n_probes(
    indexed: DataFrame, queries: DataFrame, centroids: np.ndarray, config: SearchConfig
) -> int:
    """Estimate how many lists each query must probe to reach ``target_recall``, using a sample of trial queries.

    Neighbours are closer in a large table than in a sample of it, so the fraction of lists to probe decreases as the
    table grows.
    """
    n_lists, dimensions = centroids.shape
    if config.target_recall >= 1 or n_lists == 1:
        return n_lists
    n_trials = min(config.trial_queries, math.ceil(VALUES_PER_GROUP / dimensions))
    trials = queries.orderBy(xxhash64(lit(config.seed), "id")).limit(n_trials).toArrow()
    if not len(trials):
        return n_lists
    points = _to_matrix(trials["vector"], dimensions)
    ground_truth = _find_ground_truth_lists(
        indexed, trials["id"].to_numpy(), points, config.k
    ).toArrow()
    list_ranks = _rank_lists(points, centroids).argsort(axis=1)[
        ground_truth["trial"].to_numpy(), ground_truth["list"].to_numpy()
    ]
    return (
        int(np.quantile(list_ranks, config.target_recall, method="higher")) + 1
        if len(list_ranks)
        else n_lists
    )


class _SegmentLayout:
    """Layout of concatenated inverted lists split into segments. A row's hash determines its offset in its list."""

    def __init__(self, list_sizes: np.ndarray, dimensions: int):
        self.sizes = list_sizes
        self.starts = lengths_to_offsets(list_sizes)[:-1]
        self.segment_rows = max(
            1, min(VALUES_PER_GROUP // dimensions, 8 * math.isqrt(list_sizes.sum()))
        )

    def segmented(self, indexed: DataFrame) -> DataFrame:
        start, size = (
            lit(values.astype(np.int64))[col("list")]
            for values in (self.starts, self.sizes)
        )
        offset = start + pmod(xxhash64("id", "vector"), size)
        return indexed.withColumn("segment", floor(offset / self.segment_rows))

    def segments_of(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into ``lists`` and segment ids, one entry per segment that a list spans."""
        first_segment = self.starts[lists] // self.segment_rows
        n_segments = np.where(
            self.sizes[lists],
            (self.starts + self.sizes - 1)[lists] // self.segment_rows
            - first_segment
            + 1,
            0,
        )
        list_idx = np.repeat(np.arange(len(lists)), n_segments)
        return (
            list_idx,
            first_segment[list_idx]
            + np.arange(len(list_idx))
            - lengths_to_offsets(n_segments)[list_idx],
        )


def _build_probes(
    queries: DataFrame,
    broadcast_index: Broadcast,
    layout: _SegmentLayout,
    k: int,
    n_probes: int,
    first_pass: bool,
) -> DataFrame:
    """Return one row per query and probed segment, with the lists to probe in that segment.

    The first pass probes the nearest lists until they total more than ``k`` rows. The second runs the remaining probes.
    """
    fields = queries.withColumns(
        {"segment": lit(None).cast("long"), "lists": lit(None).cast("array<int>")}
    ).schema
    schema = arrow_schema(fields)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = IVFIndex(**broadcast_index.value)
        chunk_size = max(
            1,
            PAIRS_PER_STEP
            // (len(index.centroids) + layout.sizes.sum() // layout.segment_rows),
        )
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            ranked_lists = _rank_lists(
                _to_matrix(chunk["vector"], len(index.rotation)), index.centroids
            )
            in_first_pass = (
                np.cumsum(layout.sizes[ranked_lists], axis=1)
                - layout.sizes[ranked_lists]
                <= k
            )
            query_idx, rank = np.nonzero(
                in_first_pass if first_pass else ~in_first_pass[:, :n_probes]
            )
            probe_idx, segment = layout.segments_of(ranked_lists[query_idx, rank])
            order = np.lexsort((segment, query_idx[probe_idx]))
            query_idx = query_idx[probe_idx][order]
            rank = rank[probe_idx][order]
            segment = segment[order]
            group_starts = np.flatnonzero(
                (np.diff(query_idx, prepend=-1) != 0)
                | (np.diff(segment, prepend=-1) != 0)
            )
            lists = pa.ListArray.from_arrays(
                np.append(group_starts, len(query_idx)).astype(np.int32),
                ranked_lists[query_idx, rank],
            )
            yield to_record_batch(
                [
                    *chunk.take(query_idx[group_starts]).columns,
                    segment[group_starts],
                    lists,
                ],
                schema,
            )

    return queries.mapInArrow(route_queries, fields)


def _assign_blocks(
    segments: DataFrame, probes: DataFrame, dimensions: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``block`` salt to both sides, hashing probes into blocks and replicating each segment once per block.

    The number of blocks scales with a segment's probe count. Segments with no probes are dropped.
    """
    required_blocks = ceil(count("*") * dimensions / VALUES_PER_GROUP).cast("int")
    block_counts = prepare_join_side(
        probes.groupBy("segment").agg(required_blocks.alias("n_blocks"))
    )
    n_blocks = col("n_blocks")
    block_exprs = explode(sequence(lit(0), n_blocks - 1)), pmod(F.hash("id"), n_blocks)
    return tuple(
        side.join(block_counts, "segment")
        .withColumn("block", block_expr)
        .drop("n_blocks")
        for side, block_expr in zip((segments, probes), block_exprs)
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision Euclidean distance between the original vectors. Ranks start at 1, and ties are
    broken by the smaller id. A query never matches a row with its own id, and returns all other rows if there are at
    most ``k``. Rows are excluded if the id is null, or if the vector is null, is zero, has a null or non-finite
    component, or differs from the table's most common length. Duplicate rows are separate candidates. Queries are
    deduplicated by id, keeping the minimum vector. Other columns are ignored, and the result is empty if either input
    is empty.
    """
    spark = vectors.sparkSession
    corpus, valid_queries = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (vectors, queries)
    )
    most_common_size = (
        corpus.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    if most_common_size is None:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    dimensions, n_rows = most_common_size
    corpus, valid_queries = (
        df.filter(F.size("vector") == dimensions) for df in (corpus, valid_queries)
    )

    sample = _sample_vectors(
        corpus,
        min(config.sample_rows, MAX_SAMPLE_VALUES // dimensions) / n_rows,
        config.seed,
    )
    index = fit_index(_to_matrix(sample["vector"], dimensions), n_rows, config)
    broadcast_index = spark.sparkContext.broadcast(vars(index))
    corpus = _collapse_duplicate_vectors(
        corpus,
        sample["digest"].to_numpy()[sample["count"].to_numpy() > config.k],
        config.k,
    )

    def assign_list_ids(chunk: pa.Array) -> list:
        return [
            _assign_lists(
                _to_matrix(chunk, dimensions), broadcast_index.value["centroids"]
            )
        ]

    indexed = checkpoint_and_release(
        with_kernel_columns(corpus, col("vector"), "list int", lambda: assign_list_ids)
    )
    list_sizes = dict(indexed.groupBy("list").count().collect())
    layout = _SegmentLayout(
        np.array(
            [list_sizes.get(list_id, 0) for list_id in range(len(index.centroids))]
        ),
        dimensions,
    )

    valid_queries = checkpoint_and_release(
        valid_queries.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    n_probes = estimate_n_probes(indexed, valid_queries, index.centroids, config)
    n_partitions = max(
        get_shuffle_partitions(spark), math.ceil(n_rows * dimensions / VALUES_PER_GROUP)
    )
    segments = layout.segmented(indexed)
    hit_schema = arrow_schema(HIT_FIELDS)

    def scan_segment(segment: pa.Table, probes: pa.Table) -> pa.Table:
        if not len(segment) or not len(probes):
            return hit_schema.empty_table()
        return pa.table(
            to_record_batch(
                _search_segment(
                    segment, probes, IVFIndex(**broadcast_index.value), config
                ),
                hit_schema,
            )
        )

    def run_search_pass(bounded_queries: DataFrame, first_pass: bool) -> DataFrame:
        sides = _assign_blocks(
            segments,
            _build_probes(
                bounded_queries, broadcast_index, layout, config.k, n_probes, first_pass
            ),
            dimensions,
        )
        group_cols = ["segment", "block"]
        left, right = (
            side.repartition(n_partitions, *group_cols).groupBy(group_cols)
            for side in sides
        )
        return left.cogroup(right).applyInArrow(scan_segment, HIT_FIELDS)

    def select_top_k(hits: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= config.k
        )

    first_pass_hits = checkpoint_and_release(
        select_top_k(
            run_search_pass(
                valid_queries.withColumn("bound", lit(math.inf)), first_pass=True
            )
        )
    )
    bounds = first_pass_hits.filter(col("rank") == config.k).selectExpr(
        "query_id AS id", "score AS bound"
    )
    second_pass_hits = run_search_pass(
        valid_queries.join(bounds, "id", "left").fillna(math.inf, "bound"),
        first_pass=False,
    )
    return select_top_k(first_pass_hits.drop("rank").unionByName(second_pass_hits))


def measure_recall(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> float:
    """Return recall@k relative to an exhaustive search that scans every list without pruning."""
    retrieved = nearest_neighbours(vectors, queries, config).select(
        "query_id", "vec_id"
    )
    exhaustive_config = SearchConfig(config.k, target_recall=1.0, significance=math.inf)
    ground_truth = checkpoint_and_release(
        nearest_neighbours(vectors, queries, exhaustive_config).select(
            "query_id", "vec_id"
        )
    )
    return 1 - ground_truth.exceptAll(retrieved).count() / max(ground_truth.count(), 1)
