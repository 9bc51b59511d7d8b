"""Connected components, by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter, and the number of edges
never increases. A node's neighbours are only aggregated with `min`, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    ifnull,
    least,
    posexplode,
    when,
)

from tillhouse.operators.rows import join_aggregate
from tillhouse.sources.scratch import ScratchFolder, saved


def group_by_shared_label(df: DataFrame, node_col: str, labels_col: str) -> DataFrame:
    """Return each node with the `group_id` (minimum node) and `group_size` of its component.

    `df` has one row per node. Nodes are connected when their `labels_col` arrays share a non-null
    element. Each is linked to the minimum node with that label, so n nodes produce n - 1 edges.
    """
    nodes = saved(df.select(col(node_col).alias("child"), labels_col))
    node_labels = nodes.select("child", explode(labels_col).alias("label")).dropna()
    label_stats = node_labels.groupBy("label").agg(
        F.min("child").alias("parent"), count("*").alias("n")
    )
    edges = join_aggregate(node_labels, label_stats.filter("n > 1"), ["label"]).select(
        "child", "parent"
    )
    members = find_connected_components(edges)
    sizes = members.groupBy("parent").agg((count("*") + 1).alias("group_size"))
    grouped = nodes.join(members, "child", "left").withColumn(
        "parent", ifnull("parent", "child")
    )
    return (
        join_aggregate(grouped, sizes, ["parent"], "left")
        .select(
            col("child").alias(node_col), col("parent").alias("group_id"), "group_size"
        )
        .fillna({"group_size": 1})
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given undirected edges (`child`, `parent`).

    The minimum nodes themselves have no output row.
    """
    oriented_edges = edges.filter("child != parent").select(
        greatest("child", "parent").alias("child"),
        least("child", "parent").alias("parent"),
    )
    with ScratchFolder(edges.sparkSession) as scratch:
        edges = scratch.save(oriented_edges.distinct())
        while not _has_converged(edges):
            edges = scratch.save(_small_star(_large_star(edges)))
        return saved(edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each node's larger neighbours to its minimum neighbour, if smaller than the node."""
    min_neighbours = (
        edges.groupBy("child").agg(F.min("parent")).toDF("parent", "lowest")
    )
    joined = join_aggregate(edges, min_neighbours, ["parent"], "left")
    return joined.select("child", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("child").agg(F.min("parent").alias("lowest"))
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    relinked = join_aggregate(edges, min_neighbours, ["child"]).select(
        new_child, "lowest"
    )
    return relinked.toDF("child", "parent").distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.select(posexplode(array("child", "parent")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return nodes.filter("end = 0 AND edges > 1").isEmpty()
