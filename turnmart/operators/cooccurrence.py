"""Item co-occurrence and frequent pair mining."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from turnmart.operators.joins import salted_join
from turnmart.runtime import materialize


def frequent_pairs(
    df: DataFrame, min_support: int, min_jaccard: Fraction = Fraction(0)
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_support`` rows of a single array column.

    Returns ``item_a`` < ``item_b``, their co-occurrence count (``together``), the row count of
    each item (``rows_a``, ``rows_b``), and their Jaccard similarity (``overlap``), which is at
    least ``min_jaccard``. Null items and duplicates within a row are ignored.

    Candidate pairs are generated within each row's array, avoiding a self-join. Identical rows
    are first collapsed into one weighted row, and item frequencies are used to prune pairs that
    cannot qualify, so the result is exact.
    """
    items = sort_array(array_distinct(array_compact(df[0]))).alias("items")
    baskets = materialize(
        df.groupBy(items)
        .agg(count("*").alias("copies"))
        .withColumn("basket", monotonically_increasing_id())
    )
    basket_items = baskets.select("basket", "copies", explode("items").alias("item"))
    item_counts = basket_items.groupBy("item").agg(F.sum("copies").alias("rows"))
    sorted_baskets = (
        salted_join(
            basket_items,
            item_counts.filter(col("rows") >= min_support),
            ["item"],
            "inner",
        )
        .groupBy("basket", "copies")
        .agg(sort_array(collect_list(struct("rows", "item"))).alias("items"))
    )

    def meets_min_jaccard(intersection: Column, union: Column) -> Column:
        return intersection * min_jaccard.denominator >= union * min_jaccard.numerator

    # Prune on the Jaccard upper bound, reached when every row with the rarer item has both items.
    candidates = F.filter(
        F.slice("items", col("index") + 2, array_size("items")),
        lambda candidate: meets_min_jaccard(col("rarer.rows"), candidate["rows"]),
    )
    support = col("together")
    less_frequent = col("rarer")
    more_frequent = col("commoner")
    union_size = less_frequent["rows"] + more_frequent["rows"] - support
    pairs = (
        sorted_baskets.select("*", posexplode("items").alias("index", "rarer"))
        .select("copies", "rarer", explode(candidates).alias("commoner"))
        .groupBy("rarer", "commoner")
        .agg(F.sum("copies").alias("together"))
        .filter((support >= min_support) & meets_min_jaccard(support, union_size))
    )
    is_ordered = less_frequent["item"] < more_frequent["item"]
    a = when(is_ordered, less_frequent).otherwise(more_frequent)
    b = when(is_ordered, more_frequent).otherwise(less_frequent)
    return pairs.select(
        a["item"].alias("item_a"),
        b["item"].alias("item_b"),
        support,
        a["rows"].alias("rows_a"),
        b["rows"].alias("rows_b"),
        (support / union_size).alias("overlap"),
    )
