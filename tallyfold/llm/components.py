"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step materialises a minimum per node and joins it back, so high-degree nodes are partially aggregated before the
shuffle and their skewed join partitions can be split. The number of iterations is logarithmic in a component's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from tallyfold.llm.tables import with_group_aggregates
from tallyfold.session import checkpoint


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest node, ``root``. Roots have no row of their own."""
    non_loop_edges_df = edges_df.toDF("one", "other").where("one != other")
    oriented_edges_df = checkpoint(
        non_loop_edges_df.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_star_forest(oriented_edges_df):
        oriented_edges_df = checkpoint(_small_star(_large_star(oriented_edges_df)))
    return oriented_edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbour_df = checkpoint(
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    )
    return edges_df.join(min_neighbour_df, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined_df = with_group_aggregates(edges_df, "node", F.min("root").alias("lowest"))
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node that points to a root appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    violation_flags_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return not violation_flags_df.agg(bool_or("tangled")).first()[0]
