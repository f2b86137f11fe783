"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import lookup_join
from tickloom.sources.workspace import iterate_until_converged


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("other"), F.col("node")).alias("least")
    )
    return lookup_join(edges, min_neighbours, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select("other", "least").toDF("node", "other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_edges = _with_min_neighbour(edges).select(
        F.explode(F.array("node", "other")), "least"
    )
    return (
        new_edges.toDF("node", "other")
        .filter(F.col("node") != F.col("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def component_roots(edges: DataFrame) -> DataFrame:
    """Given undirected edges (``node``, ``other``), map each ``node`` to ``root``, its component's minimum node.

    Roots themselves are omitted. Long paths shrink geometrically, and adjacency lists are never collected.
    """
    oriented_edges = edges.select(
        F.greatest("node", "other"), F.least("node", "other")
    ).toDF("node", "other")
    simple_edges = oriented_edges.filter(F.col("node") != F.col("other")).distinct()
    return iterate_until_converged(
        simple_edges, lambda current: _small_star(_large_star(current)), _is_star_forest
    ).toDF("node", "root")
