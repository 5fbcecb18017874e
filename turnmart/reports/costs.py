"""Token usage and cost reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    grouping_id,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from turnmart.functions.dates import start_day, week_start
from turnmart.functions.turns import turn_passed
from turnmart.models.pricing import (
    cost,
    is_metered,
    metered_token_aggregates,
    create_price_table,
    with_turn_prices,
    with_prices,
)
from turnmart.operators.unnest import evaluations
from turnmart.schema import ATTEMPT_COLUMNS, TOKEN_COUNTS

ANSWER_TOKEN_KINDS = ("graph_prompt", "graph_completion")
EVALUATION_TOKEN_KINDS = ("eval_prompt", "eval_completion")


def token_usage(turns: DataFrame) -> DataFrame:
    """Compute the total and mean count of each token kind, per day and version."""
    measures = (
        agg_func(column).alias(f"{kind}_{suffix}")
        for kind, column in TOKEN_COUNTS.items()
        for suffix, agg_func in (("sum", F.sum), ("mean", avg))
    )
    return turns.groupBy(start_day(), "graph_version").agg(
        count("*").alias("turns"), *measures
    )


def spending_statement(turns: DataFrame, prices: DataFrame | None) -> DataFrame:
    """Sum answer and evaluation costs by month and version, with subtotals and a grand total."""
    month = trunc(start_day(), "month").alias("month_start")
    totals = (
        turns.filter(is_metered())
        .groupBy(month, "graph_version")
        .agg(*metered_token_aggregates())
    )
    grains = lit(["month_version", "month", "version", "total"])
    cost_cube = (
        with_prices(totals, prices, "inner")
        .cube("month_start", "graph_version")
        .agg(
            grains[grouping_id()].alias("grain"),
            F.sum("metered_turns").alias("priced_turns"),
            F.sum(cost(ANSWER_TOKEN_KINDS)).alias("graph_cost"),
            F.sum(cost(EVALUATION_TOKEN_KINDS)).alias("eval_cost"),
            F.sum(cost()).alias("total_cost"),
        )
    )
    return cost_cube.select(
        "grain", *(name for name in cost_cube.columns if name != "grain")
    )


def repricing(turns: DataFrame, prices: DataFrame | None) -> DataFrame:
    """Compute each version's cost under every price list, and the ratio to its actual cost.

    This distinguishes lower model prices from lower token usage. Usage is aggregated to one row
    per version before being expanded across the configured price lists.
    """
    totals = (
        turns.filter(is_metered())
        .groupBy("graph_version")
        .agg(*metered_token_aggregates())
    )
    prices = create_price_table(turns.sparkSession) if prices is None else prices
    renamed_prices = prices.withColumnRenamed("graph_version", "price_version")
    price_lists = renamed_prices.agg(
        collect_list(struct(*renamed_prices.columns))
    ).scalar()
    repriced = (
        totals.withColumn("price_lists", price_lists)
        .select("*", inline("price_lists"))
        .select(
            "graph_version",
            "price_version",
            col("metered_turns").alias("turns"),
            cost().alias("repriced_cost"),
        )
    )
    is_same_version = col("graph_version") == col("price_version")
    actual_cost = F.max(when(is_same_version, col("repriced_cost"))).over(
        Window.partitionBy("graph_version")
    )
    return repriced.withColumns(
        {
            "cost_per_turn": col("repriced_cost") / col("turns"),
            "cost_ratio": try_divide("repriced_cost", actual_cost),
        }
    )


def double_counted(turns: DataFrame, prices: DataFrame | None) -> DataFrame:
    """Compute how much of the cost mart's total comes from redelivered rows, per day and version.

    Rows with the same key, start time and token counts are duplicates of a single billed attempt.
    """
    attempts = with_turn_prices(
        turns.filter(is_metered()).groupBy(*ATTEMPT_COLUMNS).count(), prices
    )
    row_count = col("count")
    duplicate_count = col("count") - 1
    return (
        attempts.filter(cost().isNotNull())
        .groupBy(start_day(), "graph_version")
        .agg(
            count("*").alias("attempts"),
            F.sum(duplicate_count).alias("redelivered_rows"),
            F.sum(cost() * row_count).alias("reported_cost"),
            F.sum(cost() * duplicate_count).alias("double_counted_cost"),
        )
    )


def cost_per_pass(staging: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute total cost, cost per passed turn and cost of failed turns, per week and version.

    Only evaluated turns are included.
    """
    week = week_start(start_day()).alias("week_start")
    totals = (
        staging.filter(is_metered() & turn_passed().isNotNull())
        .groupBy(week, "graph_version", turn_passed().alias("passed"))
        .agg(*metered_token_aggregates())
    )
    passed = col("passed")
    return (
        with_prices(totals, prices, "inner")
        .groupBy("week_start", "graph_version")
        .agg(
            F.sum("metered_turns").alias("judged_turns"),
            F.sum(when(passed, col("metered_turns")).otherwise(0)).alias(
                "passed_turns"
            ),
            F.sum(cost()).alias("total_cost"),
            F.sum(when(~passed, cost()).otherwise(0.0)).alias("failed_cost"),
        )
        .withColumn("cost_per_pass", try_divide("total_cost", "passed_turns"))
    )


def evaluator_spend(evals: DataFrame, prices: DataFrame | None) -> DataFrame:
    """Compute evaluation tokens, cost and cost per failure found, by version, node and evaluator."""
    group_keys = ("graph_version", "node_name", "evaluator_name")
    token_columns = dict(
        zip(EVALUATION_TOKEN_KINDS, ("prompt_tokens", "completion_tokens"), strict=True)
    )
    eval_rows = evaluations(
        evals,
        *group_keys[1:],
        "overall_success",
        *token_columns.values(),
        keep=group_keys[:1],
    )
    has_token_counts = (
        col("prompt_tokens").isNotNull() & col("completion_tokens").isNotNull()
    )
    totals = eval_rows.groupBy(*group_keys).agg(
        count("*").alias("evaluations"),
        count_if(~col("overall_success")).alias("failures"),
        *(F.sum(column).alias(column) for column in token_columns.values()),
        *(
            F.sum(when(has_token_counts, col(column))).alias(TOKEN_COUNTS[kind])
            for kind, column in token_columns.items()
        ),
    )
    return with_prices(totals, prices).select(
        *group_keys,
        "evaluations",
        "failures",
        *token_columns.values(),
        cost(EVALUATION_TOKEN_KINDS).alias("eval_cost"),
        try_divide(cost(EVALUATION_TOKEN_KINDS), "failures").alias("cost_per_failure"),
    )
