"""Deduplication of turns that were delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from turnmart.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    split_by_bloom_filter,
)
from turnmart.schema import TURN_KEY


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the greatest row by ``order_by`` per key, with the key's row count in ``copies``.

    Nulls sort lowest. The remaining columns break ties, so the result is independent of input
    order. This uses an aggregate rather than a window so that each task shuffles only one row per
    key, regardless of the number of duplicates.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tiebreak_cols)).alias("kept"),
        count("*").alias("copies"),
    )
    return deduplicated.select(*keys, "kept.*", "copies").select(*df.columns, "copies")


def deduplicate_staged_turns(staging: DataFrame) -> DataFrame:
    """Keep the latest staged row for each turn, ordered by start time and then end time.

    Duplicates are detected from the key columns alone. All other rows bypass the shuffle.
    """
    duplicate_keys = (
        staging.groupBy(*TURN_KEY).count().filter(col("count") > 1).drop("count")
    )
    possible_duplicates, unique_turns = split_by_bloom_filter(staging, duplicate_keys)
    deduplicated = deduplicate_by_key(
        possible_duplicates, TURN_KEY, ["timestamp_start", "timestamp_end"]
    )
    return deduplicated.unionByName(unique_turns.withColumn("copies", lit(1)))


def filter_latest_load_per_turn(staging: DataFrame) -> DataFrame:
    """For each turn, keep all of its rows from the latest load that contains it.

    Few turns appear in multiple loads, so the nested rows usually need no shuffle.
    """
    load_times = staging.groupBy(*TURN_KEY).agg(
        F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load")
    )
    reloaded_turns = load_times.filter(col("first_load") < col("last_load")).drop(
        "first_load"
    )
    return (
        null_safe_join(staging, broadcast_if_small(reloaded_turns), TURN_KEY, "left")
        .filter(col("last_load").isNull() | (col("loaded_at") == col("last_load")))
        .drop("last_load")
    )
