"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge
count never grows, and a path of n edges converges in about log n iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hearthline.operators import skew
from hearthline.sources.folders import Scratch, materialize

# Once the minimum neighbors are broadcast, extra hops are nearly free and save full iterations.
_HOPS_PER_BROADCAST = 4


def connected_components_by_group(
    memberships: DataFrame, member_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Find connected components of members linked directly or transitively by a shared group.

    `memberships` must contain distinct, non-null (member, group) rows. The result has `member_col` and
    `component`, the minimum member ID in the component; that minimum member has no row of its own.
    Each group is linked as a star around its minimum member rather than pairwise.
    """
    group_roots = (
        memberships.groupBy(*group_cols)
        .agg(F.min(member_col).alias("low"), count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    edges = skew.salted_join(memberships, group_roots, group_cols, "inner").selectExpr(
        f"{member_col} AS high", "low"
    )
    return connected_components(edges.filter("high > low"), member_col)


def connected_components(edges: DataFrame, member_col: str) -> DataFrame:
    """Find connected components from (`high`, `low`) edges. See `connected_components_by_group` for the output."""
    with Scratch(edges.sparkSession, "edges") as scratch:
        while True:
            edges = scratch.table(edges.distinct(), "edges")
            num_edges, num_unconverged = _convergence_stats(edges)
            if not num_unconverged:
                return materialize(
                    edges.selectExpr(f"high AS {member_col}", "low AS component"),
                    "components",
                )
            if num_edges <= skew.MAX_BROADCAST_ROWS:
                edges = _large_star(edges, num_edges, _HOPS_PER_BROADCAST)
            else:
                edges = scratch.table(
                    _large_star(edges, num_edges, 1).distinct(), "edges"
                )
            edges = _small_star(edges, num_edges)


def _large_star(edges: DataFrame, num_edges: int, hops: int) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's minimum neighbor, `hops` times."""
    min_neighbors = _min_neighbors(edges, "low")
    for _ in range(hops):
        edges = skew.broadcast_or_salted_join(
            edges, min_neighbors, ["low"], "left", num_edges
        ).selectExpr("high", "coalesce(least, low) AS low")
    return edges


def _small_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node and its other lower neighbors to its minimum neighbor."""
    joined_df = skew.broadcast_or_salted_join(
        edges, _min_neighbors(edges, "high"), ["high"], "left", num_edges
    )
    return joined_df.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _min_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Return the edge count and the number of nodes that are not yet solely a star center or a leaf."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("lower_neighbors"), count("*").alias("degree")
    )
    num_edges, num_unconverged = nodes.selectExpr(
        "coalesce(sum(lower_neighbors), 0)",
        "count_if(lower_neighbors > 0 AND degree > 1)",
    ).first()
    return num_edges, num_unconverged
