"""Reports that compare chatbot versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from turnmart.functions.dates import start_day, utc_day
from turnmart.functions.ratios import pass_percent, percent
from turnmart.functions.turns import (
    BASELINE_VERSION,
    is_slow,
    is_tracked_version,
    ms_to_seconds,
    turn_passed,
)
from turnmart.models.pricing import cost, metered_token_aggregates, with_prices
from turnmart.operators.joins import null_safe_join, union_by_name
from turnmart.operators.quantiles import exact_percentiles
from turnmart.operators.unnest import evaluations
from turnmart.runtime import materialize
from turnmart.schema import TOKEN_COUNTS, TURN_KEY

# Critical value for a two-sided z-test at the 5% significance level.
CRITICAL_Z = 1.96


def _with_baseline(versions_df: DataFrame, baseline: str) -> DataFrame:
    """Add the baseline's row to each version as the struct ``base``, or null if it is missing."""
    versions_df = materialize(versions_df)
    baseline_df = versions_df.filter(col("graph_version") == baseline).select(
        struct(*versions_df.columns)
    )
    return versions_df.withColumn("base", baseline_df.scalar())


def comparison(
    turns: DataFrame,
    evals: DataFrame,
    prices: DataFrame | None,
    baseline: str = BASELINE_VERSION,
) -> DataFrame:
    """Compare turn count, exact median latency, mean cost and success rate with the baseline."""
    group_cols = ["graph_version"]
    eval_results_df = evaluations(evals, "overall_success", keep=group_cols)
    totals_df = (
        union_by_name(
            [
                turns.select(
                    *group_cols, *TOKEN_COUNTS.values(), lit(True).alias("turn")
                ),
                eval_results_df,
            ]
        )
        .groupBy(*group_cols)
        .agg(
            count("turn").alias("turns"),
            pass_percent("overall_success").alias("success_pct"),
            *metered_token_aggregates(),
        )
    )
    medians_df = exact_percentiles(
        turns, group_cols, "graph_latency_ms", {"median_ms": 50}
    )
    metrics_df = null_safe_join(
        with_prices(totals_df, prices), medians_df, group_cols, "left"
    ).select(
        *group_cols,
        "turns",
        ms_to_seconds("median_ms").alias("median_latency_s"),
        try_divide(cost(), "metered_turns").alias("mean_cost"),
        "success_pct",
    )
    diff_cols = {
        f"{name.removesuffix('_s')}_diff": col(name) - col(f"base.{name}")
        for name in metrics_df.columns[1:]
    }
    return _with_baseline(metrics_df, baseline).withColumns(diff_cols).drop("base")


def significance(staging: DataFrame, baseline: str = BASELINE_VERSION) -> DataFrame:
    """Run a two-proportion z-test of each version's turn pass rate against the baseline's.

    Each turn counts as one trial, since duplicate deliveries are not independent observations.
    """
    pass_rates_df = (
        staging.filter(turn_passed().isNotNull())
        .groupBy("graph_version", *TURN_KEY)
        .agg(bool_and(turn_passed()).alias("passed"))
        .groupBy("graph_version")
        .agg(count("*").alias("trials"), count_if("passed").alias("passed"))
        .withColumn("pass_rate", col("passed") / col("trials"))
    )
    trials = col("trials")
    base_trials = col("base.trials")
    pooled_rate = (col("passed") + col("base.passed")) / (trials + base_trials)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / trials + 1 / base_trials)
    )
    z_score = try_divide(col("pass_rate") - col("base.pass_rate"), standard_error)
    return (
        _with_baseline(pass_rates_df, baseline)
        .withColumn(
            "z_score", when(~col("graph_version").eqNullSafe(baseline), z_score)
        )
        .withColumn("significant", F.abs("z_score") > CRITICAL_Z)
        .drop("base")
    )


def daily_health(
    turns: DataFrame, evals: DataFrame, prices: DataFrame | None
) -> DataFrame:
    """Aggregate latency, cost and quality by day and version, using each mart's date logic.

    Metrics are computed from the source rows because the quality mart's rounded percentages
    cannot be re-aggregated across paths and evaluators.
    """
    totals_df = turns.groupBy(start_day(), "graph_version").agg(
        count("*").alias("turns"),
        percent(count_if(is_slow()), count("*")).alias("slow_pct"),
        *metered_token_aggregates(),
    )
    eval_fields = ("timestamp", "overall_success", "is_safe")
    quality_df = (
        evaluations(
            evals.filter(is_tracked_version()), *eval_fields, keep=["graph_version"]
        )
        .groupBy(utc_day("timestamp").alias("day"), "graph_version")
        .agg(
            count("*").alias("evaluations"),
            pass_percent("overall_success").alias("success_pct"),
            pass_percent("is_safe").alias("safety_pct"),
        )
    )
    metric_cols = ("slow_pct", "total_daily_cost", "success_pct", "safety_pct")
    return (
        union_by_name(
            [
                with_prices(totals_df, prices).withColumn("total_daily_cost", cost()),
                quality_df,
            ]
        )
        .groupBy("day", "graph_version")
        .agg(
            *(zeroifnull(F.max(name)).alias(name) for name in ("turns", "evaluations")),
            *(F.max(name).alias(name) for name in metric_cols),
        )
    )
