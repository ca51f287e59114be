"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from fullyear.operators.joins import join_lookup
from fullyear.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given undirected (`node`, `root`) edges.

    The minimum nodes themselves have no output row. Uses the alternating large-star/small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path
    graph takes a logarithmic number of iterations, and no adjacency list is collected in one task.
    """
    edges = _canonicalize_edges(edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root"),
    )
    return materialize(
        edges.where(col("node") != col("root")).select(*endpoints).distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, ["root"], "left")
    return _canonicalize_edges(
        joined.select("node", coalesce("lowest", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges), ["node"])
    endpoints = explode(array("node", "root")).alias("node")
    return _canonicalize_edges(joined.select(endpoints, col("lowest").alias("root")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    return (
        edges.select(posexplode(array("node", "root")).alias("end", "node"))
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("end").alias("first_end"))
        .where((col("degree") > 1) & (col("first_end") == 0))
        .isEmpty()
    )
