"""Connected components of a graph given as an edge table.

This is the alternating large-star and small-star method of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The edge table never grows, and long chains shrink geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from tillsift.operators.skew import join_lookup
from tillsift.runtime.scratch import materialize, materialize_if_large


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Label each linked ``node`` with ``component``, the smallest node that it is connected to."""
    edges = (
        input_edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("neighbour"),
        )
        .distinct()
    )
    while True:
        edges = materialize(edges, "edges")
        symmetric_edges = edges.union(edges.select("neighbour", "node"))
        labels, has_converged = _find_min_neighbours(symmetric_edges)
        if has_converged:
            return labels
        edges = _small_star(materialize_if_large(_large_star(edges, labels), "edges"))


def _find_min_neighbours(symmetric_edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return the minimum of each node and its neighbours, and whether every component is a star."""
    node_stats = symmetric_edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("component"), count("*").alias("degree")
    )
    is_internal_node = (col("component") < col("node")) & (col("degree") > 1)
    labels = materialize(node_stats, "labels")
    return labels.drop("degree"), labels.filter(is_internal_node).isEmpty()


def _large_star(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    labelled_edges = join_lookup(
        edges, labels.withColumnRenamed("node", "neighbour"), "neighbour"
    )
    return labelled_edges.select("node", col("component").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    child_node = when(col("neighbour") == col("smallest"), col("node"))
    return (
        join_lookup(edges, min_neighbours, "node")
        .select(child_node.otherwise(col("neighbour")).alias("node"), "smallest")
        .withColumnRenamed("smallest", "neighbour")
        .distinct()
    )
