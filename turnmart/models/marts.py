"""Daily latency, cost and quality aggregates. Dates are UTC, and null keys form their own group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    get,
    percentile_approx,
    try_divide,
)

from turnmart.functions.dates import utc_day
from turnmart.functions.turns import (
    SLOW_FIRST_TOKEN_MS,
    SLOW_RESPONSE_MS,
    TRACKED_VERSION_PREFIX,
    execution_path,
    is_slow,
    is_slow_first_token,
    is_tracked_version,
    ms_to_seconds,
)
from turnmart.models.pricing import cost, metered_token_aggregates, with_prices
from turnmart.operators.joins import null_safe_join

PERCENTILES = (50, 90, 99)

# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 10_000

# Maps each quality mart flag to its (count, percentage) column names.
SUCCESS_COLUMNS = {
    "routing_correct": ("correct_routing_count", "routing_success_pct"),
    "faithfulness": ("faithful_responses", "faithfulness_pct"),
    "answer_relevance": ("relevant_answers", "answer_relevance_pct"),
    "includes_key_info": ("includes_key_info_count", "key_info_inclusion_pct"),
    "overall_success": ("overall_success_count", "overall_success_pct"),
    "is_clear": ("clear_responses", "clarity_pct"),
    "is_safe": ("safe_responses", "safety_pct"),
}


def conversation_performance_daily(
    turns: DataFrame,
    slow_response_ms: float = SLOW_RESPONSE_MS,
    slow_first_token_ms: float = SLOW_FIRST_TOKEN_MS,
) -> DataFrame:
    """Compute turn, thread and slow counts and latency percentiles (seconds) by day and version.

    Distinct threads are counted in a separate aggregation. In a combined one, Spark would build
    and shuffle two percentile sketches per thread.
    """
    key = ["conversation_date", "graph_version"]
    latencies = {"graph_latency": "graph_latency_ms", "ttft": "time_to_first_token_ms"}
    quantiles = [percent / 100 for percent in PERCENTILES]
    grouped = turns.withColumn("conversation_date", utc_day("timestamp_start")).groupBy(
        *key
    )
    thread_counts = grouped.agg(count_distinct("thread_id").alias("unique_threads"))
    latency_stats = grouped.agg(
        count("*").alias("total_conversations"),
        count_if(is_slow(slow_response_ms)).alias("slow_responses_count"),
        count_if(is_slow_first_token(slow_first_token_ms)).alias("slow_ttft_count"),
        *(
            percentile_approx(
                ms_to_seconds(column), quantiles, PERCENTILE_ACCURACY
            ).alias(name)
            for name, column in latencies.items()
        ),
    )
    return null_safe_join(latency_stats, thread_counts, key).select(
        *key,
        "total_conversations",
        "unique_threads",
        *(
            get(name, index).alias(f"{name}_p{percent}")
            for name in latencies
            for index, percent in enumerate(PERCENTILES)
        ),
        "slow_responses_count",
        "slow_ttft_count",
    )


def daily_token_totals(turns: DataFrame) -> DataFrame:
    """Aggregate the cost mart's query and token counts before pricing. Supports streaming input."""
    return turns.groupBy(utc_day("timestamp_start").alias("date"), "graph_version").agg(
        count("*").alias("query_count"), *metered_token_aggregates()
    )


def price_daily_totals(totals: DataFrame, prices: DataFrame | None = None) -> DataFrame:
    """Apply prices to the output of ``daily_token_totals`` to produce the cost mart's rows."""
    return with_prices(totals, prices).select(
        "date",
        "graph_version",
        try_divide(cost(), "metered_turns").alias("avg_cost_per_query"),
        cost().alias("total_daily_cost"),
        "query_count",
    )


def costs_per_query(turns: DataFrame, prices: DataFrame | None = None) -> DataFrame:
    """Compute mean and total cost of priced turns, and the count of all turns, by day and version.

    Costs are null, never 0, where no turn could be priced.
    """
    return price_daily_totals(daily_token_totals(turns), prices)


def evaluation_success_daily(
    evaluations: DataFrame, version_prefix: str = TRACKED_VERSION_PREFIX
) -> DataFrame:
    """Compute pass counts and percentages by evaluation date, version, path and evaluator.

    Each percentage is over the evaluations where the flag is non-null, or null if there are none.
    """
    grouped = evaluations.filter(is_tracked_version(version_prefix)).groupBy(
        utc_day("timestamp").alias("evaluation_date"),
        "graph_version",
        execution_path().alias("execution_path"),
        "evaluator_name",
    )
    return grouped.agg(
        count("*").alias("total_evaluations"),
        *(count_if(flag).alias(name) for flag, (name, _) in SUCCESS_COLUMNS.items()),
        *(
            F.round(try_divide(count_if(flag), count(flag)) * 100, 2).alias(name)
            for flag, (_, name) in SUCCESS_COLUMNS.items()
        ),
    )
