"""Exact percentiles for groups of any size, computed by iterative histogram refinement.

Spark's exact ``percentile`` holds all distinct values of a group in one task. Here, a first pass
builds a log-scale histogram to locate the bucket containing each target rank, and a second pass
examines only those buckets. Buckets that are too large to sort are first subdivided until they
are small enough.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    floor,
    lit,
    log,
    signum,
    try_divide,
    when,
)

from turnmart.operators.joins import broadcast_if_small, null_safe_join, semi_join
from turnmart.runtime import materialize

BUCKET_RATIO = 1.008
SPLIT_PARTS = 4096
MAX_SORTED_ROWS = 500_000

# Exceeds the absolute bucket index of any double, so buckets keep the sign of their values.
_BUCKET_OFFSET = 100_000


def log_bucket(value: Column) -> Column:
    """Return an order-preserving bucket index, shared only by values within 0.8% of each other."""
    magnitude = floor(log(F.abs(value)) / math.log(BUCKET_RATIO)) + _BUCKET_OFFSET
    return when(value == 0, 0).otherwise(signum(value) * magnitude).cast("int")


def nearest_rank(percent: Column | int, total: Column) -> Column:
    """Return a percentile's ascending rank among ``total`` values: ceil(percent / 100 * total)."""
    return call_function("div", total * percent + 99, lit(100))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight_col: str | None = None,
    max_sorted_rows: int = MAX_SORTED_ROWS,
    pools: Column | None = None,
) -> DataFrame:
    """Compute each group's count of non-null values (``total``) and nearest-rank percentiles.

    ``percentiles`` maps output column names to integers from 1 to 100. ``weight_col`` names an
    optional column of frequency weights. ``df`` is read at least twice.

    For overlapping groups, ``pools`` is an array expression, derived from the first key, listing
    the values of that key a row contributes to. Only histogram buckets and the rows in buckets
    containing a target rank are replicated.
    """
    values = df.filter(col(value_col).isNotNull()).select(
        *keys,
        col(value_col).alias("value"),
        (col(weight_col) if weight_col else lit(1)).alias("weight"),
        log_bucket(col(value_col)).alias("bucket"),
    )
    bucket_keys = [*keys, "bucket"]
    histogram = _histogram(values, bucket_keys)
    if pools is not None:
        pooled_buckets = materialize(histogram).withColumn("own", col(keys[0]))
        pooled_buckets = pooled_buckets.withColumn(keys[0], explode(pools))
        agg_funcs = {"weight": F.sum, "rows": F.sum, "low": F.min, "high": F.max}
        histogram = pooled_buckets.groupBy(*bucket_keys).agg(
            *(agg_funcs[name](name).alias(name) for name in agg_funcs)
        )
    buckets = (
        histogram.withColumn("total", F.sum("weight").over(Window.partitionBy(*keys)))
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("rank", nearest_rank(col("percent"), col("total")))
    )
    ranges = materialize(_find_rank_ranges(buckets, keys))
    if pools is not None:
        target_buckets = null_safe_join(
            pooled_buckets, ranges.select(*bucket_keys), bucket_keys, "left_semi"
        )
        values = semi_join(
            values, target_buckets.select(col("own").alias(keys[0]), *bucket_keys[1:])
        )
        values = values.withColumn(keys[0], explode(pools))

    needs_split = (col("rows") > max_sorted_rows) & (col("low") < col("high"))
    relative_position = try_divide(col("value") - col("low"), col("high") - col("low"))
    while not ranges.filter(needs_split).isEmpty():
        ranges = materialize(
            _narrow_rank_ranges(
                values, ranges, keys, floor(relative_position * SPLIT_PARTS)
            )
        )

    exact_ranges = _narrow_rank_ranges(values, ranges, keys, col("value"))
    return exact_ranges.groupBy(*keys, "total").agg(
        *(
            F.max(when(col("percent") == percent, col("low"))).alias(name)
            for name, percent in percentiles.items()
        )
    )


def _histogram(values: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    return values.groupBy(*group_cols).agg(
        F.sum("weight").alias("weight"),
        count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_rank_ranges(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the bucket containing each target rank and make the rank relative to that bucket."""
    window = Window.partitionBy(*keys, "percent").orderBy("low")
    preceding_weight = F.sum("weight").over(window) - col("weight")
    relative_ranks = histogram.withColumn("rank", col("rank") - preceding_weight)
    return relative_ranks.filter(col("rank").between(1, col("weight"))).drop("weight")


def _narrow_rank_ranges(
    values: DataFrame, ranges: DataFrame, keys: Sequence[str], sub_bucket: Column
) -> DataFrame:
    values_in_range = null_safe_join(
        values, broadcast_if_small(ranges), [*keys, "bucket"]
    ).filter(col("value").between(col("low"), col("high")))
    group_cols = [*keys, "bucket", "total", "percent", "rank", sub_bucket.alias("part")]
    return _find_rank_ranges(_histogram(values_in_range, group_cols), keys).drop("part")
