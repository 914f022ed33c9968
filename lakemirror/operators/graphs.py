"""Connected components using alternating large-star and small-star contractions (Kiveris et al., 2014).

Each iteration needs only the minimum neighbour of every node, so high-degree nodes are not a bottleneck, and
the number of iterations grows logarithmically with the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from lakemirror.operators.keyed import skew_join
from lakemirror.storage.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``input_edges`` (a, b) with its component's minimum node, ``least``.

    The minimum nodes themselves and isolated nodes are omitted.
    """
    edges = input_edges.filter("a != b").select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("least"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = skew_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = skew_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(source.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 and degree > 1").isEmpty()
