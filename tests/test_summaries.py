"""Tests that estimates from merged daily summaries stay within their documented error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, length, lit, timestamp_seconds
from tests.rows import read_rows
from turnmart.models.summaries import thread_sketches
from turnmart.plans.queries import refresh_trend_summaries
from turnmart.reports import queries, summaries


def test_active_thread_estimates_are_close_to_exact_counts(spark, data_dir):
    thread_ids = defaultdict(list)
    for row in read_rows(data_dir, "daily_load"):
        if row["timestamp_start"] and row["thread_id"] is not None:
            thread_ids[row["timestamp_start"].date(), row["graph_version"]].append(
                row["thread_id"]
            )
    daily_rows = queries.approx_unique_threads(spark, data_dir).collect()

    assert len(daily_rows) == len(thread_ids)
    for day, version, turn_count, *estimates in daily_rows:
        assert turn_count == len(thread_ids[day, version])
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            daily_thread_ids = (
                thread_ids.get((day - timedelta(offset), version), ())
                for offset in range(window_days)
            )
            exact = len(set().union(*daily_thread_ids))
            assert abs(estimate - exact) <= 0.03 * exact


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    turns_df = spark.range(600_000).select(
        (col("id") % 250_000).cast("string").alias("thread_id"),
        timestamp_seconds(floor(col("id") / 200_000) * 86_400).alias("timestamp_start"),
        lit("one").alias("graph_version"),
    )
    sketches_df = thread_sketches(turns_df)
    assert sketches_df.agg(F.max(length("threads"))).first()[0] < 17_000
    latest_row = summaries.active_threads(sketches_df).orderBy(desc("day")).first()
    assert math.isclose(latest_row.threads_1d, 200_000, rel_tol=0.03)
    assert math.isclose(latest_row.threads_7d, 250_000, rel_tol=0.03)


def test_weekly_percentiles_are_within_one_bucket_of_exact_values(spark, data_dir):
    latencies = defaultdict(list)
    for row in read_rows(data_dir, "daily_load"):
        if (start := row["timestamp_start"]) and row["graph_latency_ms"] is not None:
            week = start.date() - timedelta(start.weekday())
            latencies[week, row["graph_version"]].append(row["graph_latency_ms"] / 1000)
    weekly_rows = queries.approx_latency_rollup(spark, data_dir).collect()

    assert len(weekly_rows) == len(latencies)
    for week, version, turn_count, *estimates in weekly_rows:
        sorted_latencies = sorted(latencies[week, version])
        assert turn_count == len(sorted_latencies) and estimates == sorted(estimates)
        for percentile, estimate in zip((50, 90, 99), estimates, strict=True):
            exact = sorted_latencies[math.ceil(percentile * turn_count / 100) - 1]
            assert abs(estimate - exact) <= 0.008 * abs(exact)
