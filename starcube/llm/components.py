"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node
min aggregation and a salted join, so no task ever holds a whole neighbourhood or component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from starcube.operators.joins import lookup_counted
from starcube.sources.scratch import materialize


def connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each `node` to the smallest node of its component (`parent`), omitting the roots.

    `edges` must be materialized, with a `node` and a smaller `parent` in each row. Every step is
    materialized in `scratch_dir`, so losing an executor recomputes at most one step.
    """
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, scratch_dir), scratch_dir)
    return edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other neighbour."""
    bounds = (F.min("parent").alias("least"), F.max("parent").alias("greatest"))
    nodes = _symmetrize_edges(edges).groupBy("node").agg(*bounds)
    return nodes.where("least < node AND least < greatest").count() == 0


def _large_star(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy(col("node").alias("centre"))
        .agg(F.min(least("node", "parent")).alias("least"), count("*").alias("degree"))
    )
    min_neighbours = materialize(min_neighbours, scratch_dir).withColumnRenamed(
        "centre", "parent"
    )
    new_edges = lookup_counted(edges, min_neighbours, ["parent"], "degree", ["node"])
    return materialize(
        new_edges.select("node", col("least").alias("parent")), scratch_dir
    )


def _small_star(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(
        F.min("parent").alias("least"), count("*").alias("degree")
    )
    min_parents = materialize(min_parents, scratch_dir)
    other_parents = lookup_counted(
        edges, min_parents, ["node"], "degree", ["parent"]
    ).where("parent > least")
    new_edges = min_parents.select("node", "least").union(
        other_parents.select("parent", "least").distinct()
    )
    return materialize(new_edges.toDF("node", "parent"), scratch_dir)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "parent").union(edges.select("parent", "node"))
