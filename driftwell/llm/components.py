"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
)

from driftwell.llm.frames import checkpoint_and_release
from driftwell.operators.joins import find_hot_keys, salted_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``input_edges`` has two columns of node ids. Each iteration makes a node's smallest neighbour its parent, moves its
    other edges to that parent, and applies pointer jumping, so path lengths halve and the edge count never grows. The
    loop converges when every component is a star. A star's centre is a hot key, but it only appears in min
    aggregations, which are partially computed before the shuffle, and in salted joins. Every iteration is checkpointed.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("smaller"),
    )
    edges = checkpoint_and_release(edges.filter("node != smaller").distinct())
    n_edges = edges.count()

    def join_with_salting(
        left: DataFrame, right: DataFrame, key: str, how: str
    ) -> DataFrame:
        return salted_join(left, right, [key], find_hot_keys(left, [key], n_edges), how)

    while True:
        parents = checkpoint_and_release(
            edges.groupBy("node").agg(F.min("smaller").alias("parent"))
        )
        rewired_edges = (
            join_with_salting(edges, parents, "node", "inner")
            .filter("smaller != parent")
            .select(
                col("smaller").alias("node"),
                col("parent").alias("smaller"),
                lit(True).alias("moved"),
            )
        )
        shortcut_edges = join_with_salting(
            parents, parents.toDF("parent", "grandparent"), "parent", "left"
        ).select(
            "node",
            coalesce("grandparent", "parent").alias("smaller"),
            isnotnull("grandparent").alias("moved"),
        )
        observation = Observation()
        merged = (
            rewired_edges.unionByName(shortcut_edges)
            .groupBy("node", "smaller")
            .agg(F.max("moved").alias("moved"))
        )
        edges = checkpoint_and_release(
            merged.observe(observation, count_if("moved").alias("moved")).drop("moved")
        )
        if not observation.get.get("moved"):
            return edges.withColumnRenamed("smaller", "root")
