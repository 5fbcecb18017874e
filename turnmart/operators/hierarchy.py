"""Weight rollups over a hierarchy of any depth, which may have cycles and multiple parents.

A long chain or cycle has a quadratic number of node-ancestor pairs. To avoid enumerating them, the
hierarchy is decomposed into trees and sums are propagated up each tree. Reachability is only
computed between the tree roots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, least, lit, when

from turnmart.operators.graph import reachable_pairs
from turnmart.operators.joins import salted_join, union_by_name
from turnmart.runtime import materialize


def roll_up(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``weight``, ``descendants`` count and rolled-up ``total``.

    ``edges`` has the columns ``node`` and ``parent``, and ``weights`` must have a ``node`` and
    ``weight`` for every node in ``edges``. The total includes the node's own weight. A descendant
    is counted once even if reachable by several paths, and a node is never its own descendant.
    """
    edges = edges.filter(col("node") != col("parent")).distinct()
    node_totals = weights.select(
        "node", lit(1).alias("nodes"), col("weight").alias("total")
    )
    return (
        union_by_name([weights, _contributions_by_tree(edges, node_totals)])
        .groupBy("node")
        .agg(
            F.max("weight").alias("weight"),
            (F.sum("nodes") - 1).alias("descendants"),
            F.sum("total").alias("total"),
        )
    )


def _rollup_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("nodes", "total")]


def _contributions_by_tree(edges: DataFrame, node_totals: DataFrame) -> DataFrame:
    """Sum per tree and node: the whole tree if its root reaches the node, otherwise a subtree."""
    roots = _find_tree_roots(edges, node_totals.select("node"))
    tree_nodes = node_totals.join(roots, "node")
    edges_with_root = edges.join(roots, "node")
    root_edges = edges_with_root.filter(col("node") == col("top")).select(
        "top", col("parent").alias("node")
    )

    cross_tree_edges = root_edges.join(roots.toDF("node", "entered"), "node").select(
        "top", "entered"
    )
    reachable_trees = reachable_pairs(cross_tree_edges).toDF("top", "via")
    transitive_edges = reachable_trees.join(root_edges.toDF("via", "node"), "via")
    entry_nodes = union_by_name([root_edges, transitive_edges.drop("via")]).withColumn(
        "whole", lit(True)
    )
    tree_edges = edges_with_root.filter(col("node") != col("top")).select(
        "node", "parent"
    )
    contributions = _propagate_to_ancestors(
        union_by_name([tree_nodes, entry_nodes]), tree_edges
    )

    reachable_nodes = contributions.filter(col("whole")).select("node", "top")
    whole_tree_totals = salted_join(
        reachable_nodes, tree_nodes.groupBy("top").agg(*_rollup_aggregates()), ["top"]
    )
    return union_by_name(
        [contributions.filter(col("whole").isNull()), whole_tree_totals]
    )


def _find_tree_roots(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Find each node's tree root (``top``) by pointer jumping.

    A root is a node with no parent or multiple parents, or the minimum node of a cycle. The
    ``ahead`` pointer doubles its distance in each iteration. If both halves of the path have the
    same minimum node (``least``), the path has completed a cycle.
    """
    single_parents = edges.groupBy("node").agg(
        when(count("*") == 1, F.min("parent")).alias("ahead")
    )
    ancestor = col("ahead")
    paths = materialize(
        nodes.join(single_parents, "node", "left").withColumns(
            {"least": ancestor, "top": when(ancestor.isNull(), col("node"))}
        )
    )
    while not paths.filter(col("top").isNull()).isEmpty():
        ancestor_paths = paths.toDF("ahead", "further", "least_beyond", "top_beyond")
        cycle_root = when(col("least") == col("least_beyond"), col("least"))
        unresolved_paths = paths.filter(col("top").isNull()).join(
            ancestor_paths, "ahead"
        )
        extended_paths = unresolved_paths.select(
            "node",
            "further",
            least("least", "least_beyond"),
            coalesce("top_beyond", cycle_root),
        )
        paths = materialize(paths.filter(col("top").isNotNull()).union(extended_paths))
    return paths.select("node", "top")


def _propagate_to_ancestors(
    contributions: DataFrame, tree_edges: DataFrame
) -> DataFrame:
    """Add each node's contributions to all its ancestors in a forest, using pointer jumping."""

    def sum_contributions(df: DataFrame) -> DataFrame:
        return df.groupBy("node", "top").agg(
            *_rollup_aggregates(), bool_or("whole").alias("whole")
        )

    contributions = sum_contributions(contributions)
    pointers = materialize(tree_edges)
    while not pointers.isEmpty():
        propagated = (
            contributions.join(pointers, "node")
            .drop("node")
            .withColumnRenamed("parent", "node")
        )
        contributions = materialize(
            sum_contributions(union_by_name([contributions, propagated]))
        )
        next_pointers = pointers.toDF("node", "via").join(
            pointers.toDF("via", "parent"), "via"
        )
        pointers = materialize(next_pointers.drop("via"))
    return contributions
