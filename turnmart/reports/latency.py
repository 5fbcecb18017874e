"""Chatbot latency reports: trends, outliers, incidents and concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    get,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    when,
    zeroifnull,
)

from turnmart.functions.dates import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    trailing_days_window,
    start_day,
    time_bucket,
    utc_hour,
)
from turnmart.functions.turns import (
    answer_path,
    is_slow,
    is_slow_first_token,
    ms_to_seconds,
    turn_number,
)
from turnmart.operators.joins import null_safe_join
from turnmart.operators.ordered import find_consecutive_runs, with_preceding_aggregate
from turnmart.operators.quantiles import exact_percentiles, nearest_rank
from turnmart.runtime import materialize
from turnmart.schema import CONVERSATION_KEY, LATENCIES, TURN_KEY

LATENCY_PERCENTILES = {"p50_s": 50, "p90_s": 90, "p99_s": 99}
DAY_AND_VERSION = ("day", "graph_version")


def trailing_percentiles(turns: DataFrame, days: int = 7) -> DataFrame:
    """Compute exact answer latency percentiles over the trailing ``days``, per version and day.

    Only days with turns are reported. Daily percentiles cannot be merged across days, but daily
    histograms can narrow the search for the exact values.
    """
    latencies = turns.select(start_day(), "graph_version", "graph_latency_ms")
    valid_latencies = latencies.dropna(subset=["day", "graph_latency_ms"])
    window_ends = array(*(date_add("day", offset) for offset in range(days)))
    percentiles = exact_percentiles(
        valid_latencies,
        DAY_AND_VERSION,
        "graph_latency_ms",
        LATENCY_PERCENTILES,
        pools=window_ends,
    )
    active_days = valid_latencies.select(*DAY_AND_VERSION).distinct()
    return null_safe_join(
        percentiles, active_days, DAY_AND_VERSION, "left_semi"
    ).select(
        *DAY_AND_VERSION,
        col("total").alias("window_turns"),
        *(ms_to_seconds(name).alias(name) for name in LATENCY_PERCENTILES),
    )


def breakdown_by_path(staging: DataFrame) -> DataFrame:
    """Compute the mean of each latency component in seconds, per version and answer path."""
    total_ms, graph_ms, first_token_ms, evaluation_ms = (
        col(name) for name in LATENCIES
    )
    components = {
        "first_token_s": first_token_ms,
        "generation_s": graph_ms - first_token_ms,
        "evaluation_s": evaluation_ms,
        "overhead_s": total_ms - graph_ms - evaluation_ms,
        "total_s": total_ms,
    }
    means = (
        ms_to_seconds(avg(latency)).alias(name) for name, latency in components.items()
    )
    return (
        staging.dropna(subset=LATENCIES)
        .groupBy("graph_version", answer_path().alias("answer_path"))
        .agg(count("*").alias("turns"), *means)
    )


def slowest_turns(staging: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` turns by latency per day and version, deduplicating redeliveries.

    Spark applies the window group limit within each task before the shuffle.
    """
    turns = (
        staging.dropna(subset=["timestamp_start", "total_latency_ms"])
        .groupBy(start_day(), "graph_version", *CONVERSATION_KEY, turn_number())
        .agg(F.max("total_latency_ms").alias("total_latency_ms"))
    )
    rank_window = Window.partitionBy(*DAY_AND_VERSION).orderBy(
        desc("total_latency_ms"), *map(asc_nulls_last, TURN_KEY)
    )
    return (
        turns.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(*DAY_AND_VERSION, "place", *TURN_KEY, "total_latency_ms")
    )


def slow_incidents(
    turns: DataFrame, min_turns: int = 5, slow_percent: int = 20
) -> DataFrame:
    """Group consecutive degraded hours into latency incidents.

    An hour is degraded if it has at least ``min_turns`` turns and over ``slow_percent``% are slow.
    """
    hourly_stats = (
        turns.dropna(subset="timestamp_start")
        .groupBy(time_bucket("timestamp_start", SECONDS_PER_HOUR).alias("hour"))
        .agg(
            count("*").alias("turns"),
            count_if(is_slow() | is_slow_first_token()).alias("slow_turns"),
            F.max("total_latency_ms").alias("worst_latency_ms"),
        )
    )
    turn_count = col("turns")
    slow_count = col("slow_turns")
    degraded_hours = hourly_stats.filter(
        (turn_count >= min_turns) & (slow_count * 100 > turn_count * slow_percent)
    )
    measures = {"turns": F.sum, "slow_turns": F.sum, "worst_latency_ms": F.max}
    return find_consecutive_runs(degraded_hours, [], "hour", measures).select(
        timestamp_seconds(col("first") * SECONDS_PER_HOUR).alias("incident_start"),
        timestamp_seconds((col("last") + 1) * SECONDS_PER_HOUR).alias("incident_end"),
        col("length").alias("bad_hours"),
        *measures,
    )


def peak_concurrency(turns: DataFrame) -> DataFrame:
    """Compute the peak number of in-flight attempts per hour, measured at attempt start times.

    Runs a sweep line over start and end events, parallelized by minute. Each minute depends only
    on the number of attempts still open before it, which is propagated using one row per minute.
    """
    attempts = (
        turns.filter(col("timestamp_end") > col("timestamp_start"))
        .select(*TURN_KEY, "timestamp_start", "timestamp_end")
        .distinct()
    )
    events = posexplode(array("timestamp_end", "timestamp_start")).alias(
        "is_start", "instant"
    )
    deltas = materialize(
        attempts.select(events)
        .groupBy("instant")
        .agg(
            F.sum("is_start").alias("starts"),
            F.sum(col("is_start") * 2 - 1).alias("change"),
        )
    )
    window_args = {
        "order": "instant",
        "block": time_bucket("instant", SECONDS_PER_MINUTE),
        "levels": 2,
    }
    running_totals = with_preceding_aggregate(
        deltas, "open", F.sum, col("change"), **window_args
    )
    start_events = running_totals.filter(col("starts") > 0).withColumn(
        "in_flight", zeroifnull("open") + col("change")
    )
    return start_events.groupBy(utc_hour("instant").alias("hour_start")).agg(
        F.sum("starts").alias("attempts"),
        F.max("in_flight").alias("peak_in_flight"),
        min_by("instant", struct(-col("in_flight"), "instant")).alias("peak_at"),
    )


def anomaly_days(
    turns: DataFrame, history_days: int = 14, min_history: int = 7, spreads: float = 5.0
) -> DataFrame:
    """Compute each version's daily median latency and flag spikes above its rolling baseline.

    The baseline is the median of the preceding daily medians. A day is anomalous if it exceeds the
    baseline by more than ``spreads`` times their median absolute deviation (MAD). Using medians
    keeps one outlier from masking the next.
    """
    valid_turns = turns.dropna(subset="timestamp_start").withColumn("day", start_day())
    medians = exact_percentiles(
        valid_turns, DAY_AND_VERSION, "graph_latency_ms", {"median_ms": 50}
    )
    prior_medians = collect_list("median_ms").over(
        trailing_days_window(["graph_version"], "day", history_days, 1)
    )
    history = col("history")
    baseline = col("baseline_ms")
    return (
        medians.withColumn("history", prior_medians)
        .withColumn(
            "baseline_ms", when(array_size(history) >= min_history, _median(history))
        )
        .withColumn(
            "spread_ms", _median(transform(history, lambda ms: F.abs(ms - baseline)))
        )
        .select(
            *DAY_AND_VERSION,
            col("total").alias("turns"),
            "median_ms",
            "baseline_ms",
            "spread_ms",
            (col("median_ms") > baseline + spreads * col("spread_ms")).alias(
                "is_anomaly"
            ),
        )
    )


def _median(values: Column) -> Column:
    return get(sort_array(values), nearest_rank(50, array_size(values)).cast("int") - 1)
