"""Connected components of a graph whose node ids are longs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, greatest, least

from riskloom.workspace import checkpoint


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to at most one per node, pointing to its smallest reachable node."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    is_non_root = parents != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parents[is_non_root]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``(high, low)`` edges to its ``root``, the smallest reachable node.

    ``high`` must be greater than ``low``, and root nodes have no output row. Each iteration hooks a
    node to its smallest neighbour, does one step of pointer jumping, and replaces the endpoints of
    all other edges with their parents (Liu and Tarjan, 2019). The edge count never grows, and a
    path of n nodes takes O(log^2 n) iterations. Both sides of the joins are plain shuffles, so that
    adaptive query execution can split the skewed partitions of a very large component.
    """
    edges = checkpoint(edges.select("high", "low").distinct())
    while True:
        parents = checkpoint(
            edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("root"))
        )
        rewired_edges = (
            edges.join(parents.toDF("high", "above_high"), "high")
            .join(parents.toDF("low", "above_low"), "low", "left")
            .selectExpr(
                "IF(low = above_high, high, above_high) AS one",
                "coalesce(above_low, low) AS other",
                "low != above_high OR above_low IS NOT NULL AS moved",
            )
        )
        edges = checkpoint(
            rewired_edges.filter("one != other")
            .groupBy(
                greatest("one", "other").alias("high"),
                least("one", "other").alias("low"),
            )
            .agg(bool_and("moved").alias("is_new"))
        )
        if not edges.filter("is_new").count():
            return parents
