"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of a chain, and the edge count never grows.
"""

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

from tripframe.scaling.joins import aggregate_for_join
from tripframe.scaling.workspace import LoopCheckpointer


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own.
    """
    edges = pairs.select(greatest(*pairs.columns), least(*pairs.columns)).toDF(
        "high", "low"
    )
    checkpointer = LoopCheckpointer()
    edges = checkpointer.advance(edges.where(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.advance(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return aggregate_for_join(edges, "high", F.min("low")).toDF(node_column, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    is_lowest = col("low") == col("lowest")
    new_high = when(is_lowest, col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.min("end").alias("end")
    )
    return degrees.where((col("end") == 0) & (col("links") > 1)).isEmpty()
