"""Connected components by alternating large-star and small-star (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Iterations grow logarithmically with graph diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.joins import join_lookup
from clickledger.sources.folders import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookup(edges, min_neighbours, ["low"])
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_lookup(edges, _min_neighbours(edges), ["high"], "inner")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node of its component.

    Root nodes get no row of their own.
    """
    node_cols = edges.columns
    ordered = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = materialize(ordered.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")
