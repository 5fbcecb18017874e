"""Compact daily summaries of the turn fact that can be rolled up to any longer period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    hll_sketch_agg,
    sort_array,
    struct,
    when,
    xxhash64,
)

from turnmart.functions.dates import start_day
from turnmart.operators.joins import null_safe_join
from turnmart.operators.quantiles import log_bucket

DAY_AND_VERSION = ("day", "graph_version")

# 2 ** 14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14


def _turn_and_thread_aggregates() -> list[Column]:
    # HLL sketches ignore empty strings, so hash the IDs first.
    thread_hash = when(col("thread_id").isNotNull(), xxhash64("thread_id"))
    return [
        count("*").alias("turns"),
        hll_sketch_agg(thread_hash, SKETCH_BITS).alias("threads"),
    ]


def thread_sketches(turns: DataFrame) -> DataFrame:
    """Count turns with a thread ID and build an HLL sketch of those IDs, per day and version."""
    valid_turns = turns.dropna(subset=["thread_id", "timestamp_start"])
    return valid_turns.groupBy(start_day(), "graph_version").agg(
        *_turn_and_thread_aggregates()
    )


def latency_histograms(turns: DataFrame) -> DataFrame:
    """Build a response latency histogram per day and version, with buckets that are 0.8% wide.

    The range from 1 ms to 1 hour needs fewer than 2,000 buckets, regardless of data volume.
    """
    latency = col("graph_latency_ms")
    bucket = struct("bucket", "turns", "highest_ms")
    return (
        turns.dropna(subset=["timestamp_start", "graph_latency_ms"])
        .groupBy(start_day(), "graph_version", log_bucket(latency).alias("bucket"))
        .agg(count("*").alias("turns"), F.max(latency).alias("highest_ms"))
        .groupBy(*DAY_AND_VERSION)
        .agg(sort_array(collect_list(bucket)).alias("buckets"))
    )


def turn_summaries(turns: DataFrame) -> DataFrame:
    """Compute the turn count, thread sketch and latency histogram per day and version."""
    dated_turns = turns.dropna(subset="timestamp_start")
    daily_counts = dated_turns.groupBy(start_day(), "graph_version").agg(
        *_turn_and_thread_aggregates()
    )
    return null_safe_join(
        daily_counts, latency_histograms(dated_turns), DAY_AND_VERSION, "left"
    )
