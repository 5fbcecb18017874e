"""Connected components and reachability, computed with iterative joins.

Both take a number of iterations that grows with the logarithm of the longest path. Each iteration
is materialized to shared scratch space, and adjacency lists are never collected into a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from turnmart.operators.joins import null_safe_join
from turnmart.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` and its ``component`` for a two-column undirected edge list.

    A component's ID is its minimum node. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase
    the edge count, until every component is a star centred on that node.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    oriented_edges = materialize(
        oriented_edges.filter(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    roots = oriented_edges.select(col("low").alias("high"), "low").distinct()
    return oriented_edges.unionByName(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = null_safe_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = null_safe_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of a two-column directed edge list.

    Returns (``origin``, ``target``) pairs, excluding self-pairs. Cycles and diamonds are allowed.
    Each iteration doubles the distance covered by extending only the pairs at exactly the previous
    maximum distance, so each pair on a chain is generated only once.
    """
    pair_cols = ["origin", "target"]
    endpoints_differ = col("origin") != col("target")
    distinct_edges = edges.toDF(*pair_cols).filter(endpoints_differ).distinct()
    closure = frontier = materialize(distinct_edges.withColumn("steps", lit(1)))
    max_distance = 1
    while not frontier.isEmpty():
        path_suffixes = closure.withColumnRenamed("origin", "via")
        extended_paths = (
            frontier.select("origin", col("target").alias("via"))
            .join(path_suffixes, "via")
            .filter(endpoints_differ)
            .groupBy(*pair_cols)
            .agg((F.min("steps") + max_distance).alias("steps"))
        )
        new_pairs = materialize(extended_paths.join(closure, pair_cols, "left_anti"))
        max_distance *= 2
        closure = closure.unionByName(new_pairs)
        frontier = new_pairs.filter(col("steps") == max_distance)
    return closure.drop("steps")
