"""Nearest neighbour search within each class, without an all-pairs comparison.

1. Among duplicate points, only the ``k + 1`` with the lowest ids can be neighbours. The rest are dropped before
   the first shuffle, so large numbers of identical readings do not cause skew.
2. Large classes are partitioned into cells of similar size, using a k-d tree built from a bounded sample. If the
   cells are still too large for a task, each is sharded by a hash of the id, and the shards probe each other.
3. Each cell is searched independently, which gives every point a search radius containing enough neighbours.
4. A point whose radius crosses its cell's boundary is sent as a probe to only the cells that the radius overlaps.
5. A point's hits (candidate neighbours) are stored in one row. Only probing or duplicate points need a merge.
6. The nearest hits of each distinct point are joined back to the rows with the same class and coordinates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from driftwell.functions.draws import HashRandom
from driftwell.operators.joins import add_salt, find_hot_keys, salted_join
from driftwell.operators.kdtree import SplitTree, nearest
from driftwell.schema import FEATURES, LABEL, SEED
from driftwell.session import (
    MAX_SLICES,
    materialize,
    rows_per_slice,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

SAMPLES_PER_CELL = 32

# Searching for a point's neighbours costs several times as much as sorting a row, so cells are smaller than slices.
CELLS_PER_SLICE = 8

_CELL = ["_class", "_cell", "_shard"]

# In probe rows, ``_cell`` is the target cell. In hit rows, it marks the hits as partial (to be merged) or final.
_PARTIAL = -1
_SETTLED = -2


@dataclass(frozen=True)
class Tolerance:
    """Error bounds for an approximate search. The default is an exact search.

    For all but a fraction ``exempt`` of each class, a neighbour is at most ``stretch`` times as far away as the true
    neighbour of the same rank. This bound is guaranteed, and makes probes unnecessary in large cells. Since results
    then depend on the cells, their size is fixed at ``cell_points`` regardless of table size and session settings.
    """

    stretch: float = 1.0
    exempt: float = 0.0
    cell_points: int | None = None


EXACT = Tolerance()
APPROXIMATE = Tolerance(stretch=1.1, exempt=0.1, cell_points=16_384)


@dataclass(frozen=True)
class _CellSearch:
    """Neighbour search in one cell. Points have the columns ``_class``, ``_id``, ``_lot``, ``_cell`` and the axes."""

    axes: list[str]
    keep: int
    tolerance: Tolerance

    def _coordinates(self, points: pa.Table) -> np.ndarray:
        return np.array([points[axis].to_numpy() for axis in self.axes]).T

    def _rows(
        self,
        queries: pa.Table,
        cell_ids: np.ndarray,
        sq_radius: np.ndarray,
        hits: pa.Array,
    ) -> pa.Table:
        key_cols = {name: queries[name] for name in ("_class", *self.axes)}
        return pa.table(
            key_cols | {"_cell": cell_ids, "_reach": sq_radius, "_hits": hits}
        )

    def _hits(
        self, queries: pa.Table, sq_radius: np.ndarray, points: pa.Table
    ) -> pa.ListArray:
        """Return the nearest points for each query, within squared distance ``sq_radius``."""
        coordinates = self._coordinates(points)
        ids = points["_id"]
        query_idx, point_idx, sq_distances = nearest(
            coordinates,
            ids.to_numpy(),
            self._coordinates(queries),
            sq_radius,
            self.keep,
        )
        offsets = np.arange(len(point_idx) + 1, dtype=np.int32) * len(self.axes)
        hit_fields = [
            ids.take(point_idx).combine_chunks(),
            pa.ListArray.from_arrays(offsets, coordinates[point_idx].ravel()),
        ]
        hits = pa.StructArray.from_arrays(
            [sq_distances, *hit_fields], ["squared_distance", "id", "point"]
        )
        return pa.ListArray.from_arrays(
            query_idx.searchsorted(np.arange(len(queries) + 1)).astype(np.int32), hits
        )

    def answers(self, probes: pa.Table, points: pa.Table) -> pa.Table:
        """Return each probe's hits among ``points``, dropping probes that have none."""
        sq_radius = probes["_reach"].to_numpy()
        hits = self._hits(probes, sq_radius, points)
        return self._rows(
            probes, np.full(len(probes), _PARTIAL), sq_radius, hits
        ).filter(np.diff(hits.offsets) > 0)

    def hits_and_probes(
        self, points: pa.Table, cell_tree: SplitTree | None, n_shards: int = 1
    ) -> pa.Table:
        """Return each point's hits within its cell, followed by probes to other cells that may have nearer neighbours.

        If the points are only one shard of their cell, that cell is probed as well.
        """
        points, sq_radius = points.sort_by(
            [("_lot", "ascending"), ("_id", "ascending")]
        ), np.full(len(points), math.inf)
        hits = self._hits(points, sq_radius, points)
        if cell_tree is None:
            return self._rows(points, np.full(len(points), _PARTIAL), sq_radius, hits)
        sq_distances = (
            hits.values.field("squared_distance").to_numpy().reshape(len(points), -1)
        )
        if len(points) >= self.keep:
            sq_radius = sq_distances[:, -1]
        point_idx, target_cells = cell_tree.leaves_within(
            self._coordinates(points), sq_radius / self.tolerance.stretch**2
        )
        needs_probe = (target_cells != points["_cell"][0].as_py()) | (n_shards > 1)
        # Never exempt a point that has too few hits or that may represent many duplicate rows.
        exemptible = np.unique(
            point_idx[
                needs_probe
                & (sq_radius[point_idx] > 0)
                & (sq_radius[point_idx] < math.inf)
            ]
        )
        needs_probe &= ~np.isin(
            point_idx, exemptible[: int(len(points) * self.tolerance.exempt)]
        )
        probe_idx = point_idx[needs_probe]
        is_final = ((sq_distances == 0).sum(axis=1) == 1) & (n_shards == 1)
        is_final[probe_idx] = False
        probes = self._rows(
            points.take(probe_idx),
            target_cells[needs_probe],
            sq_radius[probe_idx],
            pa.nulls(len(probe_idx), hits.type),
        )
        return pa.concat_tables(
            [
                self._rows(
                    points, np.where(is_final, _SETTLED, _PARTIAL), sq_radius, hits
                ),
                probes,
            ]
        )


def _build_cell_trees(
    points: DataFrame, axes: Sequence[str], cell_points: int
) -> tuple[dict[str, SplitTree], int]:
    """Return a k-d tree for each class that is too large for a single cell, and the number of shards per cell."""
    n_points = max(points.count(), 1)
    n_cells = min(math.ceil(n_points / cell_points), MAX_SLICES)
    fraction = min(1.0, n_cells * SAMPLES_PER_CELL / n_points)
    leaf_size = math.ceil(n_points * fraction / n_cells)
    sample = (
        points.where(col("_lot") < fraction)
        .select("_class", *axes)
        .toArrow()
        .to_pandas()
    )
    large_classes = sample[
        sample.groupby("_class")["_class"].transform("size") > leaf_size
    ]
    trees = {
        name: SplitTree.grow(rows[axes].to_numpy(), leaf_size)
        for name, rows in large_classes.groupby("_class")
    }
    return trees, math.ceil(n_points / (n_cells * cell_points))


def _assign_cells(points: DataFrame, axes: list[str], trees: Broadcast) -> DataFrame:
    """Add the ``_cell`` column. A class without a tree is treated as a single cell."""

    @pandas_udf("long")
    def get_cell_ids(batch: pd.DataFrame) -> pd.Series:
        cell_ids = np.zeros(len(batch), dtype=np.int64)
        coordinates = batch[axes].to_numpy()
        for name, row_idx in batch.groupby("_class").indices.items():
            if name in trees.value:
                cell_ids[row_idx] = SplitTree(*trees.value[name]).leaf_of(
                    coordinates[row_idx]
                )
        return pd.Series(cell_ids)

    return points.withColumn("_cell", get_cell_ids(struct("_class", *axes)))


def _repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, since data size is a poor predictor of processing time."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _merged(hits: DataFrame, place: Sequence[str]) -> DataFrame:
    return hits.groupBy(*place).agg(flatten(collect_list("_hits")).alias("_hits"))


def _find_neighbour_candidates(
    points: DataFrame, search: _CellSearch, n_rows: int
) -> DataFrame:
    """Return one row per distinct point, with candidates in ``_hits`` that include its ``search.keep`` nearest."""
    spark = points.sparkSession
    axes = search.axes
    point_keys = ["_class", *search.axes]
    hit = struct(
        lit(0.0).alias("squared_distance"),
        col("_id").alias("id"),
        array(*axes).alias("point"),
    )
    result_cols = [expr("0L AS _cell"), expr("0D AS _reach"), array(hit).alias("_hits")]
    schema = points.select(*point_keys, *result_cols).schema.toNullable()
    cell_points = search.tolerance.cell_points or max(
        1, rows_per_slice(spark) // CELLS_PER_SLICE
    )
    if n_rows <= cell_points:
        # Fast path: every class is a single cell, as it would be in the general path, so no probes are needed.
        cell_results = points.groupBy("_class").applyInArrow(
            lambda cell: search.hits_and_probes(cell, None), schema
        )
        return _merged(cell_results, point_keys)

    points = materialize(points)
    cell_trees, n_shards = _build_cell_trees(points, axes, cell_points)
    # Broadcast plain tuples so executors can unpickle them without this package. The sample size bounds their size.
    broadcast_trees = spark.sparkContext.broadcast(
        {name: tuple(tree) for name, tree in cell_trees.items()}
    )
    sharded_points = _assign_cells(points, axes, broadcast_trees).withColumn(
        "_shard", pmod(F.hash("_id"), lit(n_shards))
    )
    single_leaf_tree = SplitTree.grow(np.empty((0, len(axes))), 1)
    empty_result = to_arrow_schema(schema).empty_table()

    def search_cell(cell: pa.Table) -> pa.Table:
        tree = SplitTree(
            *broadcast_trees.value.get(cell["_class"][0].as_py(), single_leaf_tree)
        )
        return search.hits_and_probes(cell, tree, n_shards)

    def probe_cell(probes: pa.Table, cell: pa.Table) -> pa.Table:
        return (
            search.answers(probes, cell) if len(probes) and len(cell) else empty_result
        )

    cell_results = materialize(
        _repartition_and_group(sharded_points, _CELL).applyInArrow(search_cell, schema)
    )
    final_hits, partial_hits = (
        cell_results.where(col("_cell") == status) for status in (_SETTLED, _PARTIAL)
    )
    probes = cell_results.where("_cell >= 0").drop("_hits")
    if n_probes := probes.count():
        probes = probes.withColumn(
            "_shard", explode(sequence(lit(0), lit(n_shards - 1)))
        )
        probes, sharded_points, keys = add_salt(
            probes,
            sharded_points,
            _CELL,
            find_hot_keys(probes, _CELL, n_probes * n_shards),
        )
        probe_hits = (
            _repartition_and_group(probes, keys)
            .cogroup(_repartition_and_group(sharded_points, keys))
            .applyInArrow(probe_cell, schema)
        )
        partial_hits = partial_hits.unionByName(probe_hits)
    return final_hits.select(*point_keys, "_hits").unionByName(
        _merged(partial_hits, point_keys)
    )


def with_neighbours(
    rows: DataFrame,
    population: DataFrame,
    key: str,
    k: int,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    tolerance: Tolerance = EXACT,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``neighbours``: the ``k`` nearest other members of each row's class, by Euclidean distance.

    ``rows`` must come from ``population``, in which every row must have a unique key, a label and finite features.
    Each neighbour is a struct of ``squared_distance``, ``id`` and ``point`` (its feature array). Neighbours are sorted
    nearest first, with ties broken by lowest id. ``n_rows`` is the row count of the larger table, if known.
    """
    n_rows = max(rows.count(), population.count()) if n_rows is None else n_rows
    axes = [f"_x{i}" for i in range(len(features))]
    point_keys = ["_class", *axes]
    # Adding 0 normalises -0.0 to 0.0, so that identical points have identical keys.
    point_cols = [col(label), *(col(name).cast("double") + 0.0 for name in features)]
    point_cols = [column.alias(name) for name, column in zip(point_keys, point_cols)]

    duplicate_rank = row_number().over(Window.partitionBy(*point_keys).orderBy("_id"))
    all_points = population.select(*point_cols, col(key).alias("_id"))
    points = (
        all_points.withColumn("_copy_no", duplicate_rank)
        .where(col("_copy_no") <= k + 1)
        .drop("_copy_no")
    )
    # A seeded hash of the id selects the sampled and exempt points, so results do not depend on row order.
    points = points.withColumn("_lot", HashRandom(["_id"], SEED).unit("lot"))
    hits = _find_neighbour_candidates(
        points, _CellSearch(axes, k + 1, tolerance), n_rows
    )
    nearest_hits = hits.select(
        *point_keys,
        F.slice(array_distinct(sort_array("_hits")), 1, k + 1).alias("_best"),
    )

    queries = rows.select("*", *point_cols)
    neighbours = F.slice(F.filter("_best", lambda hit: hit["id"] != col(key)), 1, k)
    joined_df = salted_join(
        queries, nearest_hits, point_keys, find_hot_keys(queries, point_keys, n_rows)
    )
    return joined_df.select(*rows.columns, neighbours.alias("neighbours"))


def class_neighbours(
    df: DataFrame,
    key: str,
    k: int,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    tolerance: Tolerance = EXACT,
    n_rows: int | None = None,
) -> DataFrame:
    """Return the key, ``neighbour_rank``, label, ``neighbour_id`` and ``distance`` for each (row, neighbour) pair."""
    neighbours_df = with_neighbours(df, df, key, k, features, label, tolerance, n_rows)
    return neighbours_df.select(
        key, label, posexplode("neighbours").alias("place", "neighbour")
    ).select(
        key,
        (col("place") + 1).alias("neighbour_rank"),
        label,
        col("neighbour.id").alias("neighbour_id"),
        sqrt("neighbour.squared_distance").alias("distance"),
    )
