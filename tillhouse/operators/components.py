"""Connected components of a graph given as an edge table.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), which collapse a path of length n in roughly log(n) iterations. Each step is a per-node minimum followed by
a join, so a node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keyed import aggregate_by_key
from tillhouse.session import IntermediateTables, materialize_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), return each node's `component`: the smallest node ID it is connected to.

    Isolated nodes and the smallest node of each component are omitted from the result.
    """
    oriented_edges = edges.select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    with IntermediateTables(edges.sparkSession) as intermediates:
        oriented_edges = intermediates.write(
            oriented_edges.filter(F.col("high") != F.col("low")).distinct()
        )
        while not _is_star_forest(oriented_edges):
            oriented_edges = intermediates.advance(
                oriented_edges, _small_star(_large_star(oriented_edges))
            )
        return materialize_parquet(
            oriented_edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, ["high"], F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(_min_neighbours(edges), "high")
    return joined.select(
        source_node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or(F.col("end") == "high").alias("points")
    )
    return degrees.filter(F.col("points") & (F.col("links") > 1)).count() == 0
