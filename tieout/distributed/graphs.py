"""Graph algorithms implemented as iterative joins, taking O(log n) iterations.

Each iteration is materialized to shared storage, so executor loss recomputes at most part of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from tieout.distributed.frames import union_by_name
from tieout.distributed.joins import lookup_join
from tieout.distributed.scratch import materialize

# More jumps per iteration mean fewer writes, but send already resolved rows through more joins.
_JUMPS_PER_PASS = 3


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Follow ``(node, parent)`` edges to each node's last existing ancestor, at any depth.

    Uses pointer jumping: each node skips to its current ancestor's pointer, so every iteration
    multiplies the distance covered. Depths are contiguous, so if no node resolves at the maximum
    depth searched so far, none is deeper and all unresolved nodes lead into a cycle.

    Returns:
        ``node, root, depth, broken``. ``broken`` is true if the root references a parent that does
        not exist. The last three columns are null for nodes in or leading into a cycle.
    """
    parents_df = edges_df.select(
        col("node").alias("parent"), lit(True).alias("has_parent")
    )
    has_parent = col("has_parent").isNotNull()
    null_parent_df = edges_df.filter(col("parent").isNull())
    non_null_parent_df = edges_df.filter(col("parent").isNotNull()).join(
        parents_df, "parent", "left"
    )
    # `broken` stays null until the node's root is resolved.
    pointers_df = union_by_name([non_null_parent_df, null_parent_df]).select(
        "node",
        when(has_parent, col("parent")).otherwise(col("node")).alias("root"),
        has_parent.cast("long").alias("depth"),
        when(~has_parent, col("parent").isNotNull()).alias("broken"),
    )

    resolved_dfs: list[DataFrame] = []
    jump_distance = 1
    while True:
        pointers_df = materialize(pointers_df.hint("rebalance"), "walkers")
        is_resolved = col("broken").isNotNull()
        resolved_dfs.append(pointers_df.filter(is_resolved))
        unresolved_df = pointers_df.filter(~is_resolved)
        if pointers_df.filter(
            is_resolved & (col("depth") == jump_distance - 1)
        ).isEmpty():
            return union_by_name([*resolved_dfs, unresolved_df.select("node")])

        next_hop_df = union_by_name([*resolved_dfs, unresolved_df]).toDF(
            "root", "next_root", "next_depth", "next_broken"
        )
        pointers_df = unresolved_df
        for _ in range(_JUMPS_PER_PASS):
            pointers_df = pointers_df.join(next_hop_df, "root").selectExpr(
                "node",
                "next_root AS root",
                "depth + next_depth AS depth",
                "next_broken AS broken",
            )
        jump_distance *= _JUMPS_PER_PASS + 1


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node with its connected component, given undirected ``(node, other)`` edges.

    Each iteration contracts every node into the one with the lowest random priority within two
    hops, and drops the resulting self-loops. The graph shrinks by a constant factor in
    expectation, even if it is one long path (Boegeholz, Brand and Todor, "In-database connected
    component analysis", 2020), and a star graph of any size contracts in one iteration.

    Returns:
        ``node, component``. The label is the ID of an arbitrary node in the component.
    """
    mapping_dfs: list[DataFrame] = []
    edges_df = materialize(edges_df, "edges")
    while not mapping_dfs or not edges_df.isEmpty():
        mapping_df = materialize(
            _min_priority_within_two_hops(edges_df, seed=len(mapping_dfs)), "merges"
        )
        mapping_dfs.append(mapping_df)
        contracted_df = (
            edges_df.join(mapping_df.toDF("node", "one"), "node")
            .join(mapping_df.toDF("other", "two"), "other")
            .filter("one != two")
            .selectExpr("least(one, two) AS node", "greatest(one, two) AS other")
        )
        edges_df = materialize(contracted_df.distinct(), "edges")

    # Compose from the last, smallest mapping back to the first.
    labels_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        labels_df = mapping_df.join(
            labels_df.toDF("component", "merged_into"), "component", "left"
        ).select("node", coalesce("merged_into", "component").alias("component"))
    return labels_df


def _min_priority_within_two_hops(edges_df: DataFrame, seed: int) -> DataFrame:
    neighbours_df = edges_df.selectExpr(
        "stack(4, node, other, other, node, node, node, other, other) AS (node, neighbour)"
    )

    def select_min_priority(candidates_df: DataFrame, column: str) -> DataFrame:
        priority = xxhash64(lit(seed), column)
        return candidates_df.groupBy("node").agg(
            min_by(column, priority).alias("component")
        )

    one_hop_df = select_min_priority(neighbours_df, "neighbour").withColumnRenamed(
        "node", "neighbour"
    )
    return select_min_priority(
        lookup_join(neighbours_df, one_hop_df, "neighbour"), "component"
    )
