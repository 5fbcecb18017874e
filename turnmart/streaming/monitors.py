"""Streaming cost, token, quality, latency and safety metrics over staged turns.

No watermark is used: turns can arrive days late, clocks are unreliable, and no row may be dropped.
Aggregation state is one small row per period and version. Only deduplication needs a state row per
attempt or alert, and that state is stored on disk.

Each public function starts a query; see ``turnmart.streaming.sink.start`` for ``every``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, window, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from turnmart.functions.dates import utc_hour
from turnmart.functions.ratios import percent
from turnmart.functions.turns import (
    execution_path,
    is_slow,
    is_slow_first_token,
    is_tracked_version,
    ms_to_seconds,
    turn_number,
)
from turnmart.models.catalog import COSTS
from turnmart.models.marts import daily_token_totals, price_daily_totals
from turnmart.operators.unnest import evaluations
from turnmart.plans.merge import get_partition_days, upsert_groups
from turnmart.schema import ATTEMPT_COLUMNS, CONVERSATION_KEY, NODE_KEY, TOKEN_COUNTS
from turnmart.sources.tables import Table
from turnmart.sources.warehouse import Change, Warehouse
from turnmart.streaming import sink
from turnmart.streaming.distinct import deduplicate_stream


def _define_windowed_table(name: str, period_col: str, *group_cols: str) -> Table:
    key = (period_col, *group_cols)
    return Table(
        name, key, "day", day_of=period_col, cluster_by=group_cols, arrangement="daily"
    )


TOKEN_USAGE = _define_windowed_table(
    "token_usage_hourly", "hour_start", "graph_version"
)
SUCCESS_RATES = _define_windowed_table(
    "success_hourly", "hour_start", "graph_version", "execution_path"
)
LATENCY_WINDOWS = _define_windowed_table(
    "latency_windows", "window_start", "graph_version"
)
SAFETY_ALERTS = Table("safety_alerts", key=(*NODE_KEY, "graph_version"))


def _start_upsert_stream(
    aggregated_df: DataFrame, warehouse: Warehouse, table: Table, every: str | None
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation into ``table``."""

    def upsert_batch(change: Change, batch_df: DataFrame) -> None:
        upsert_groups(change, table, batch_df)

    return sink.start(aggregated_df, warehouse, [table], upsert_batch, every)


def daily_costs(
    staging: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    prices: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain the daily cost mart so that it matches a full rebuild over all streamed rows."""
    costs_df = price_daily_totals(daily_token_totals(staging), prices)
    return _start_upsert_stream(costs_df, warehouse, COSTS.table, every)


def success_rates(
    staging: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the pass rate per evaluation hour, tracked version and execution path."""
    evaluations_df = evaluations(
        staging.filter(is_tracked_version()),
        "timestamp",
        "node_name",
        "overall_success",
        keep=["graph_version"],
    )
    rates_df = (
        evaluations_df.dropna(subset="timestamp")
        .groupBy(
            utc_hour("timestamp").alias("hour_start"),
            "graph_version",
            execution_path().alias("execution_path"),
        )
        .agg(
            count("*").alias("evaluations"),
            count("overall_success").alias("assessed"),
            count_if("overall_success").alias("passed"),
        )
        .withColumn("success_pct", percent("passed", "assessed"))
    )
    return _start_upsert_stream(rates_df, warehouse, SUCCESS_RATES, every)


def latency_windows(
    staging: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain latency and slow-turn counts per version in 1-hour windows sliding by 15 minutes."""
    windows = staging.groupBy(
        window("timestamp_start", "1 hour", "15 minutes"), "graph_version"
    )
    latency_df = windows.agg(
        count("*").alias("turns"),
        ms_to_seconds(avg("graph_latency_ms")).alias("mean_latency_s"),
        ms_to_seconds(F.max("graph_latency_ms")).alias("max_latency_s"),
        count_if(is_slow()).alias("slow_responses_count"),
        count_if(is_slow_first_token()).alias("slow_ttft_count"),
    )
    result_df = latency_df.select(col("window.start").alias("window_start"), "*").drop(
        "window"
    )
    return _start_upsert_stream(result_df, warehouse, LATENCY_WINDOWS, every)


def token_usage(
    staging: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain token usage per hour and version, deduplicating redelivered attempts.

    A retry with a different start time or token counts was billed again, so it counts separately.
    """
    attempts = deduplicate_stream(
        staging.dropna(subset="timestamp_start").select(*ATTEMPT_COLUMNS)
    )
    return sink.start(
        attempts,
        warehouse,
        [TOKEN_USAGE],
        _update_hourly_totals,
        every,
        state_on_disk=True,
    )


def _update_hourly_totals(change: Change, attempts: DataFrame) -> None:
    """Add new attempts to the stored hourly totals."""

    def sum_tokens(token_type: str) -> Column:
        graph_tokens = TOKEN_COUNTS[f"graph_{token_type}"]
        eval_tokens = TOKEN_COUNTS[f"eval_{token_type}"]
        return (zeroifnull(graph_tokens) + zeroifnull(eval_tokens)).alias(
            f"{token_type}_tokens"
        )

    usage_df = attempts.select(
        utc_hour("timestamp_start").alias("hour_start"),
        "graph_version",
        lit(1).alias("attempts"),
        sum_tokens("prompt"),
        sum_tokens("completion"),
    )
    if change.warehouse.exists(TOKEN_USAGE):
        usage_df = usage_df.unionByName(
            change.warehouse.read(
                TOKEN_USAGE, get_partition_days(TOKEN_USAGE, usage_df)
            )
        )
    totals = (
        F.sum(name).alias(name)
        for name in usage_df.columns
        if name not in TOKEN_USAGE.key
    )
    change.add(
        TOKEN_USAGE,
        usage_df.groupBy(*TOKEN_USAGE.key).agg(*totals),
        replacing="their days",
    )


def safety_alerts(
    staging: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append one alert for each node of a turn as soon as any evaluator flags it as unsafe."""
    evaluations_df = evaluations(
        staging,
        "node_name",
        "is_safe",
        keep=[*CONVERSATION_KEY, turn_number(), "graph_version"],
    )
    alerts_df = deduplicate_stream(
        evaluations_df.filter(~col("is_safe")).drop("is_safe")
    )

    def append_alerts(change: Change, batch_df: DataFrame) -> None:
        if not (warehouse.exists(SAFETY_ALERTS) and batch_df.isEmpty()):
            change.add(SAFETY_ALERTS, batch_df)

    return sink.start(
        alerts_df, warehouse, [SAFETY_ALERTS], append_alerts, every, state_on_disk=True
    )
