"""Local and distributed connected components for graphs with 64-bit integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.corpus import checkpoint_to_storage
from cohortkit.operators.joins import lookup_join


def local_stars(links: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[children], nodes[root[children]]])


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has no other edges."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    has_extra_edges = F.expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    return endpoints.groupBy("node").agg(has_extra_edges).where("tangled").isEmpty()


def _min_neighbours(links: DataFrame, node_column: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(node_column)).agg(
        F.min("low").alias("least")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        links, _min_neighbours(links, "low"), "low", "left", spread_by=["high"]
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(
        links, _min_neighbours(links, "high"), "high", spread_by=["low"]
    )
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges go from ``high`` to a smaller ``low``. Roots have no row of their own. Alternating
    large-star and small-star steps (Kiveris et al., 2014) converges in few iterations even on long
    chains and never collects a whole component in one task.
    """
    links = checkpoint_to_storage(links.select("high", "low").distinct())
    while not _is_star_forest(links):
        links = checkpoint_to_storage(
            _small_star(checkpoint_to_storage(_large_star(links)))
        )
    return links.selectExpr("high AS node", "low AS root")
