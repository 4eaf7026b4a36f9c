"""Distributed connected components for graphs too large for a single machine.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The edge count never grows, and a chain of n nodes converges in about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the minimum node in its component (`least`).

    The minimum nodes themselves have no output row.
    """
    endpoints = edges.columns
    directed_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("other")
    )
    with scratch_scope(edges.sparkSession) as persist_result:
        graph = materialize(
            directed_edges.filter(col("node") != col("other")).distinct()
        )
        while not _has_converged(graph):
            graph = materialize(_small_star(materialize(_large_star(graph))))
        return persist_result(graph.withColumnRenamed("other", "least"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if the neighbour is smaller."""
    min_neighbours = _min_neighbours(graph).withColumnRenamed("node", "other")
    return skew_join(graph, min_neighbours, "other", "left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    with_min_neighbour = skew_join(graph, _min_neighbours(graph), "node")
    return with_min_neighbour.select(
        source_node.alias("node"), col("least").alias("other")
    ).distinct()


def _min_neighbours(graph: DataFrame) -> DataFrame:
    return graph.groupBy("node").agg(F.min("other").alias("least"))


def _has_converged(graph: DataFrame) -> bool:
    """Return whether every component is a star: a node with an edge to a smaller node has no other edges."""
    endpoints = union_by_name(
        [
            graph.select("node", lit(True).alias("links_down")),
            graph.select(col("other").alias("node")),
        ]
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("links_down") & (count("*") > 1)).alias("is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()
