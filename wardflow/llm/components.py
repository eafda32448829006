"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from wardflow.llm.scratch import staged
from wardflow.operators.skew import salted_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two node columns. Large-star and small-star steps (Kiveris et al., 2014)
    rewire the edges until each component is a star, in a number of iterations logarithmic in its
    size. Each step uses only min aggregations and joins, so adjacency lists are never materialised.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    while True:
        edges = staged(edges.filter("high != low").distinct(), "edges")
        if _has_converged(edges):
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = salted_join(edges, min_neighbours, ["low"], "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    edges = staged(edges.distinct(), "edges")
    joined_df = salted_join(edges, _min_neighbours(edges), ["high"], "left")
    return joined_df.select(explode(array("high", "low")), "lowest").toDF("high", "low")


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
