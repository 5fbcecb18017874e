"""Trend reports that merge daily summaries instead of rescanning turns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    sequence,
    when,
)

from turnmart.functions.dates import trailing_days_window, week_start
from turnmart.functions.turns import ms_to_seconds
from turnmart.operators.joins import null_safe_join
from turnmart.operators.quantiles import nearest_rank
from turnmart.reports.latency import DAY_AND_VERSION, LATENCY_PERCENTILES
from turnmart.sources.tables import Table

THREAD_SKETCHES = Table("thread_sketches_daily", key=DAY_AND_VERSION)
LATENCY_HISTOGRAMS = Table("latency_histograms_daily", key=DAY_AND_VERSION)


def active_threads(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct threads per day and version over each trailing window."""
    estimates = {
        f"threads_{days}d": hll_sketch_estimate(
            hll_union_agg("threads").over(
                trailing_days_window(["graph_version"], "day", days - 1)
            )
        )
        for days in window_days
    }
    return sketches.withColumns(estimates).drop("threads")


def weekly_percentiles(histograms: DataFrame) -> DataFrame:
    """Estimate latency percentiles per week and version to within 0.8% of the exact value."""
    histograms_with_week = histograms.withColumn("week_start", week_start("day"))
    return _merged_percentiles(histograms_with_week, ("week_start", "graph_version"))


def trends(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Return turn counts, active threads and trailing latency percentiles per day and version."""
    window_end = explode(sequence("day", date_add("day", days - 1)))
    percentiles = _merged_percentiles(
        summaries.withColumn("day", window_end), DAY_AND_VERSION
    ).select(
        *DAY_AND_VERSION,
        *(
            col(name).alias(f"p{pct}_{days}d_s")
            for name, pct in LATENCY_PERCENTILES.items()
        ),
    )
    thread_counts = active_threads(summaries.drop("buckets"))
    return null_safe_join(thread_counts, percentiles, DAY_AND_VERSION, "left")


def _merged_percentiles(histograms: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    buckets = (
        histograms.select(*group_cols, inline("buckets"))
        .groupBy(*group_cols, "bucket")
        .agg(
            F.sum("turns").alias("in_bucket"),
            ms_to_seconds(F.max("highest_ms")).alias("highest_s"),
        )
        .withColumn("turns", F.sum("in_bucket").over(group_window))
        .withColumn("so_far", F.sum("in_bucket").over(group_window.orderBy("bucket")))
    )
    rank_reached = {
        name: col("so_far") >= nearest_rank(pct, col("turns"))
        for name, pct in LATENCY_PERCENTILES.items()
    }
    return buckets.groupBy(*group_cols, "turns").agg(
        *(
            F.min(when(cond, col("highest_s"))).alias(name)
            for name, cond in rank_reached.items()
        )
    )
