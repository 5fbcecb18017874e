"""Capability pass rates, failure segments and failure co-occurrence reports."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bit_count,
    coalesce,
    col,
    count_if,
    get,
    getbit,
    grouping_id,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zip_with,
)

from turnmart.functions.dates import trailing_days_window, utc_day
from turnmart.functions.ratios import exact_product, percent
from turnmart.functions.turns import (
    RAG_NODE,
    ROUTER_NODE,
    SIMPLE_NODE,
    answer_path,
    execution_path,
    visited_node,
)
from turnmart.operators.unnest import evaluations
from turnmart.runtime import materialize
from turnmart.schema import CAPABILITY_FLAGS

# Capability funnel stages, in order, mapped to the flags that each stage checks.
FUNNEL_STAGES = {
    "Base Functionality": ("overall_success",),
    "Behavioral Compliance": ("persona_adherence", "follows_rules", "format_valid"),
    "Content Quality": ("faithfulness", "answer_relevance", "context_relevance"),
    "Advanced Capabilities": ("handles_irrelevance", "includes_key_info"),
}

SEGMENT_COLUMNS = ("graph_version", "node_name", "evaluator_name", "classification")


def capability_funnel(
    evals: DataFrame, stages: Mapping[str, Sequence[str]] = FUNNEL_STAGES
) -> DataFrame:
    """Count the evaluations that enter, are assessed in and pass each stage, per version.

    The first stage requires an explicit pass. Later stages only drop evaluations with a failed
    flag, since most nodes are not assessed for most capabilities.
    """
    entered = lit(True)
    stage_counts = []
    for stage_number, (stage_name, flags) in enumerate(stages.items(), start=1):
        stage_passed = array_min(array(*flags))
        survived = entered & coalesce(stage_passed, lit(stage_number > 1))
        stage_counts.append(
            struct(
                lit(stage_number).alias("stage"),
                lit(stage_name).alias("stage_name"),
                count_if(entered).alias("entered"),
                count_if(entered & stage_passed.isNotNull()).alias("assessed"),
                count_if(survived).alias("survived"),
            )
        )
        entered = survived
    flag_cols = (flag for flags in stages.values() for flag in flags)
    return (
        evaluations(evals, *flag_cols, keep=["graph_version"])
        .groupBy("graph_version")
        .agg(array(*stage_counts).alias("stages"))
        .select("graph_version", inline("stages"))
        .withColumn("survival_pct", percent("survived", "entered"))
    )


def pass_rates(evals: DataFrame) -> DataFrame:
    """Compute assessment coverage and pass rate per version, node and flag."""
    flags = ("overall_success", *CAPABILITY_FLAGS)
    flag_counts = (
        struct(
            lit(flag).alias("flag"),
            F.count(flag).alias("assessed"),
            count_if(flag).alias("passed"),
        )
        for flag in flags
    )
    return (
        evaluations(evals, "node_name", *flags, keep=["graph_version"])
        .groupBy("graph_version", "node_name")
        .agg(F.count("*").alias("evaluations"), array(*flag_counts).alias("flags"))
        .select("*", inline("flags"))
        .filter(col("assessed") > 0)
        .withColumn("pass_pct", percent("passed", "assessed"))
        .withColumn("assessed_pct", percent("assessed", "evaluations"))
        .drop("evaluations", "flags")
    )


def classification_mix(evals: DataFrame) -> DataFrame:
    """Compute the count and share of each classification per version and node."""
    node_total = F.sum("evaluations").over(
        Window.partitionBy("graph_version", "node_name")
    )
    return (
        evaluations(evals, "node_name", "classification", keep=["graph_version"])
        .groupBy("graph_version", "node_name", "classification")
        .agg(F.count("*").alias("evaluations"))
        .withColumn("share_pct", percent("evaluations", node_total))
    )


def success_trend(evals: DataFrame) -> DataFrame:
    """Compute trailing and previous 7-day pooled success rates per version and path."""
    partition_cols = ("graph_version", "execution_path")
    daily_counts = (
        evaluations(
            evals, "timestamp", "node_name", "overall_success", keep=["graph_version"]
        )
        .dropna(subset=["timestamp", "overall_success"])
        .withColumns(
            {
                "evaluation_date": utc_day("timestamp"),
                "execution_path": execution_path(),
            }
        )
        .groupBy("evaluation_date", *partition_cols)
        .agg(
            F.count("*").alias("assessed"), count_if("overall_success").alias("passed")
        )
    )
    current_week = trailing_days_window(partition_cols, "evaluation_date", 6)
    previous_week = trailing_days_window(partition_cols, "evaluation_date", 13, 7)
    assessed = F.sum("assessed")
    passed = F.sum("passed")
    return daily_counts.withColumns(
        {
            "assessed_7d": assessed.over(current_week),
            "success_pct_7d": percent(
                passed.over(current_week), assessed.over(current_week)
            ),
            "previous_pct_7d": percent(
                passed.over(previous_week), assessed.over(previous_week)
            ),
        }
    ).drop("passed")


def flag_failure_pairs(evals: DataFrame) -> DataFrame:
    """Compute failure co-occurrence counts and lift for each pair of flags.

    Evaluations are pre-aggregated by bitmasks of their assessed and failed flags, so flag pairs
    are exploded once per pattern rather than once per evaluation.
    """
    bits = {flag: 1 << index for index, flag in enumerate(sorted(CAPABILITY_FLAGS))}

    def build_bitmask(conds: Mapping[str, Column]) -> Column:
        return reduce(
            add, (when(cond, bits[flag]).otherwise(0) for flag, cond in conds.items())
        )

    pattern_counts = (
        evaluations(evals, *bits)
        .groupBy(
            build_bitmask({flag: col(flag).isNotNull() for flag in bits}).alias(
                "known"
            ),
            build_bitmask({flag: ~col(flag) for flag in bits}).alias("failed"),
        )
        .count()
    )
    flags = lit(list(bits))
    pairs = (
        pattern_counts.select("*", posexplode(flags).alias("a", "flag_a"))
        .filter(getbit("known", "a") == 1)
        .select("*", posexplode(flags).alias("b", "flag_b"))
        .filter((getbit("known", "b") == 1) & (col("a") < col("b")))
    )
    count = col("count")
    a_failed = getbit("failed", "a")
    b_failed = getbit("failed", "b")
    expected_both_failed = col("a_failed") / col("assessed") * col("b_failed")
    return (
        pairs.groupBy("flag_a", "flag_b")
        .agg(
            F.sum(count).alias("assessed"),
            F.sum(count * a_failed).alias("a_failed"),
            F.sum(count * b_failed).alias("b_failed"),
            F.sum(count * a_failed * b_failed).alias("both_failed"),
        )
        .withColumn("lift", try_divide("both_failed", expected_both_failed))
    )


def failure_segments(
    evals: DataFrame, min_failed: int = 10, min_lift: Fraction = Fraction(3, 2)
) -> DataFrame:
    """Find version, node, evaluator and classification segments with elevated failure rates."""
    results = evaluations(
        evals, *SEGMENT_COLUMNS[1:], "overall_success", keep=["graph_version"]
    )
    counts = materialize(
        results.dropna(subset="overall_success")
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.count("*").alias("assessed"),
            count_if(~col("overall_success")).alias("failed"),
        )
    )
    # Null means "any value" in the output, so exclude segments grouped on an actual null.
    num_dims = len(SEGMENT_COLUMNS) - bit_count(grouping_id())
    num_non_null = reduce(
        add, (col(name).isNotNull().cast("int") for name in SEGMENT_COLUMNS)
    )
    segments = (
        counts.cube(*SEGMENT_COLUMNS)
        .agg(
            num_dims.alias("fixed"),
            *(F.sum(name).alias(name) for name in ("assessed", "failed")),
        )
        .filter(
            (num_non_null == col("fixed"))
            & (num_non_null > 0)
            & (col("failed") >= min_failed)
        )
        .withColumns(
            {f"all_{c}": counts.agg(F.sum(c)).scalar() for c in ("assessed", "failed")}
        )
    )
    failure_pct = percent("failed", "assessed")
    return segments.filter(
        exact_product("failed", "all_assessed") * min_lift.denominator
        >= exact_product("assessed", "all_failed") * min_lift.numerator
    ).select(
        *SEGMENT_COLUMNS,
        "assessed",
        "failed",
        failure_pct.alias("failure_pct"),
        try_divide(failure_pct, percent("all_failed", "all_assessed")).alias("lift"),
    )


def routing_outcomes(staging: DataFrame) -> DataFrame:
    """Compute answer pass rates by router classification, routing correctness and answer path."""
    nodes = col("evaluations.node_name")
    first_router_index = array_position(nodes, ROUTER_NODE).cast("int") - 1
    answer_results = zip_with(
        nodes,
        "evaluations.overall_success",
        lambda node, passed: when(node.isin(RAG_NODE, SIMPLE_NODE), passed),
    )
    routed_turns = staging.filter(visited_node(ROUTER_NODE)).select(
        get("evaluations.classification", first_router_index).alias("classification"),
        get("evaluations.routing_correct", first_router_index).alias("routing_correct"),
        answer_path().alias("answer_path"),
        array_min(answer_results).alias("answer_passed"),
    )
    return (
        routed_turns.groupBy("classification", "routing_correct", "answer_path")
        .agg(
            F.count("*").alias("turns"),
            F.count("answer_passed").alias("judged_answers"),
            count_if("answer_passed").alias("passed_answers"),
        )
        .withColumn("answer_pass_pct", percent("passed_answers", "judged_answers"))
    )
