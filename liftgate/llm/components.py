"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame

from liftgate.functions.sql import aggregate_by
from liftgate.llm.scratch import ScratchDirectory


def connected_components(links: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Reduce edges ``(node, parent)``, with ``parent < node``, to one star graph per component.

    In the result, ``parent`` is the smallest node in the component; these root nodes have no row
    of their own. Neighbours are aggregated to their minimum rather than collected, and paths
    shrink geometrically, so neither high-degree nodes nor long paths become a bottleneck.
    """
    steps = cycle([_large_star, _small_star])
    while True:
        links = scratch.table(links.distinct())
        endpoints = links.selectExpr(
            "stack(2, node, 1, parent, 0) AS (vertex, is_child)", "parent"
        )
        degree_exprs = {"parents": "sum(is_child)", "neighbours": "count(*)"}
        vertices = scratch.table(
            aggregate_by(endpoints, ["vertex"], lowest="min(parent)", **degree_exprs)
        )
        if vertices.filter("parents > 0 AND neighbours > 1").count() == 0:
            return links
        links = next(steps)(links, vertices)


def _large_star(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Reconnect each node's children to the minimum of the node and its neighbours."""
    joined = links.join(vertices.selectExpr("vertex AS parent", "lowest"), "parent")
    return joined.selectExpr("node", "lowest AS parent")


def _small_star(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined = links.join(vertices.selectExpr("vertex AS node", "lowest"), "node")
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
