"""Incremental merge logic, expressed as DataFrame transformations.

``turnmart.plans`` applies the same logic to stored tables.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lit

from turnmart.operators.joins import null_safe_join, union_by_name

EPOCH = date(1970, 1, 1)


def max_value_subquery(df: DataFrame, column: str) -> Column:
    """Return a column's maximum as a scalar subquery, which is null if there are no values."""
    return df.agg(F.max(column)).scalar()


def is_after_watermark(watermark: Column) -> Column:
    """Return whether a row starts strictly after ``watermark``; true if the watermark is null.

    Late-arriving rows, rows exactly at the watermark and rows with a null start need a backfill.
    """
    return watermark.isNull() | (col("timestamp_start") > watermark)


def merge_new_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert into the ``target`` fact the ``source`` rows that start after its watermark.

    All rows for a key are replaced together, so either side may have duplicate keys. Key matching
    is null-safe, and columns missing from one side are filled with nulls.
    """
    new_rows = source.filter(
        is_after_watermark(max_value_subquery(target, "timestamp_start"))
    )
    upsert_keys = new_rows.select(*keys).distinct()
    return union_by_name(
        [null_safe_join(target, upsert_keys, keys, "left_anti"), new_rows]
    )


def merge_groups(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two summaries that each have one row per key, preferring ``source`` on a match."""
    combined = union_by_name(
        [target.withColumn("_age", lit(1)), source.withColumn("_age", lit(0))]
    )
    min_age = F.min("_age").over(Window.partitionBy(*keys))
    return (
        combined.withColumn("_wins", col("_age") == min_age)
        .filter("_wins")
        .drop("_age", "_wins")
    )


def merge_recent_groups(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    date_col: str,
    lookback_days: int,
) -> DataFrame:
    """Upsert the ``source`` groups within the lookback window into the ``target`` mart.

    Older groups, groups with a null date and groups missing from ``source`` are left unchanged.
    """
    lookback_start = date_sub(
        coalesce(max_value_subquery(target, date_col), lit(EPOCH)), lookback_days
    )
    return merge_groups(target, source.filter(col(date_col) >= lookback_start), keys)
