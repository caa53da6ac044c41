"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Adjacency lists are never
collected: each node's minimum neighbor is aggregated, materialized and joined back, so that Spark can split a
high-degree node's edges across partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from cartflow.llm.corpus import Materializer


def star_components(pairs: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected ``component``.

    ``pairs`` is a two-column edge list. Self-loops are ignored, so nodes with no other edges are omitted.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("larger"), least(*pairs.columns).alias("smaller")
    )
    edges = edges.filter(col("larger") > col("smaller"))
    while True:
        edges = materialize(edges.distinct())
        nodes = materialize(
            edges.union(edges.select("smaller", "larger"))
            .toDF("node", "neighbor")
            .groupBy("node")
            .agg(
                least("node", F.min("neighbor")).alias("component"),
                count("*").alias("degree"),
            )
        )
        if nodes.filter(
            (col("component") < col("node")) & (col("degree") > 1)
        ).isEmpty():
            return nodes.drop("degree")
        edges = _small_star(_large_star(edges, nodes), materialize)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of that node and its neighbors."""
    return edges.join(nodes, col("smaller") == col("node")).select(
        "larger", col("component").alias("smaller")
    )


def _small_star(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum of those neighbors."""
    min_neighbors = materialize(
        edges.groupBy("larger").agg(F.min("smaller").alias("lowest"))
    )
    source_node = when(col("smaller") == col("lowest"), col("larger")).otherwise(
        col("smaller")
    )
    return edges.join(min_neighbors, "larger").select(
        source_node.alias("larger"), col("lowest").alias("smaller")
    )
