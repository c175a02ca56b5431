"""Connected components of a similarity graph, using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

import numpy as np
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

from viewledger.llm.storage import materialise


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to (nodes, the smallest node in each node's component).

    The task then emits one row per member of a near-duplicate cluster instead of one per pair.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[root]


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``pairs_df`` has two columns of node IDs, in either direction and possibly with duplicates.
    Roots themselves get no row. Adjacency lists are never collected: each step aggregates a
    minimum and joins it back, and a chain of n nodes converges in about log n iterations.
    """
    pairs_df = pairs_df.toDF("node", "root").filter(col("node") != col("root"))
    oriented_df = pairs_df.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges_df = materialise(oriented_df.distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = materialise(_large_star(_small_star(edges_df)).distinct(), "links")
    return edges_df


def label_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id`` (the component's minimum ``first_id``) to each ``node``."""
    rooted_df = nodes_df.join(connected_components(edges_df), "node", "left")
    rooted_df = materialise(
        rooted_df.withColumn("root", coalesce("root", "node")), "roots"
    )
    component_ids_df = rooted_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return materialise(
        rooted_df.join(materialise(component_ids_df, "component-ids"), "root"),
        "components",
    )


def _compute_parents(edges_df: DataFrame, join_key: str) -> DataFrame:
    # Materialise the result, because AQE only splits a skewed key in a join of two plain shuffles.
    parents_df = edges_df.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("parent")
    )
    return materialise(parents_df, "parents")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = when(col("root") == col("parent"), col("node")).otherwise(col("root"))
    joined_df = edges_df.join(_compute_parents(edges_df, "node"), "node")
    return joined_df.select(child_node.alias("node"), col("parent").alias("root"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined_df = edges_df.join(_compute_parents(edges_df, "root"), "root", "left")
    return joined_df.select("node", coalesce("parent", "root").alias("root"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("is_leaf", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("n")
    )
    return degrees_df.filter((col("is_leaf") == 1) & (col("n") > 1)).count() == 0
