"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never increases, and a path of length n converges in O(log n) iterations.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from cartflow.operators.skew import aggregate_over_group, smallest
from cartflow.runtime import materialize
from cartflow.sources.files import temporary_folder


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the minimum node id in its ``component``."""
    spark = input_edges.sparkSession
    edges = materialize(
        input_edges.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("neighbor"),
        )
        .filter(col("node") != col("neighbor"))
        .distinct()
    )
    # Write each iteration to Parquet: a checkpoint retains the plan's size estimate, which every self-join squares.
    with temporary_folder(spark, "components") as temp_dir:
        for iteration in itertools.count():
            if _has_converged(edges):
                break
            _small_star(_large_star(edges)).write.parquet(f"{temp_dir}/{iteration}")
            edges = spark.read.schema(edges.schema).parquet(f"{temp_dir}/{iteration}")
        roots = edges.select(col("neighbor").alias("node"), "neighbor").distinct()
        return materialize(
            edges.unionByName(roots).withColumnRenamed("neighbor", "component")
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of its neighborhood, including the node itself."""
    return (
        _with_min_neighbor(_symmetrize_edges(edges))
        .filter(col("neighbor") > col("node"))
        .select("neighbor", least("node", "lowest"))
        .toDF("node", "neighbor")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    source_node = when(col("neighbor") == col("lowest"), col("node")).otherwise(
        col("neighbor")
    )
    return (
        _with_min_neighbor(edges)
        .select(source_node, "lowest")
        .toDF("node", "neighbor")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbor").alias("lowest"), count("*").alias("degree"))
        .filter((col("lowest") < col("node")) & (col("degree") > 1))
        .isEmpty()
    )


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return aggregate_over_group(
        edges, keys=["node"], spread_by=["neighbor"], lowest=smallest("neighbor")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "neighbor").union(edges.select("neighbor", "node"))
