"""Reports on turns, threads and transitions between consecutive turns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    arrays_zip,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from turnmart.functions.dates import start_day, week_start
from turnmart.functions.ratios import false_count, percent
from turnmart.functions.turns import (
    RAG_NODE,
    SIMPLE_NODE,
    answer_path,
    document_count,
    evaluation_count,
    ms_to_seconds,
    top_score,
    turn_number,
    turn_passed,
    visited_node,
)
from turnmart.models.pricing import cost, with_turn_prices
from turnmart.operators.ordered import find_consecutive_runs
from turnmart.schema import CONVERSATION_KEY, TURN_KEY


def build_turn_scorecard(staging: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate cost, document and evaluation metrics across deliveries into one row per turn key.

    Arrays are aggregated within each delivery's row, which avoids join fan-out.
    """
    eval_results = arrays_zip(
        *(
            col(f"evaluations.{n}").alias(n)
            for n in ("timestamp", "node_name", "overall_success")
        )
    )
    failures = F.filter(
        eval_results,
        lambda e: ~e["overall_success"]
        & e["timestamp"].isNotNull()
        & e["node_name"].isNotNull(),
    )
    failure_count = zeroifnull(false_count("evaluations.overall_success"))
    return (
        with_turn_prices(staging, prices)
        .groupBy(*CONVERSATION_KEY, turn_number())
        .agg(
            count("*").alias("deliveries"),
            F.min("timestamp_start").alias("first_start"),
            F.sum(cost()).alias("total_cost"),
            F.sum(document_count()).alias("documents"),
            F.max(top_score()).alias("top_doc_score"),
            F.sum(evaluation_count()).alias("evaluations"),
            F.sum(failure_count).alias("failed_evaluations"),
            F.min(array_min(failures))["node_name"].alias("first_failed_node"),
        )
    )


def thread_summary(staging: DataFrame, prices: DataFrame) -> DataFrame:
    """Summarize each thread's activity, latest version, failures and cost across its runs."""
    start = col("timestamp_start")
    version = col("graph_version")
    timestamped_version = when(
        start.isNotNull() & version.isNotNull(), struct(start, version)
    )
    return (
        with_turn_prices(staging.dropna(subset="thread_id"), prices)
        .groupBy("thread_id")
        .agg(
            count("*").alias("turns"),
            count_distinct("run_id").alias("runs"),
            array_size(collect_set(start_day())).cast("long").alias("active_days"),
            F.min(start).alias("first_start"),
            F.max(start).alias("last_start"),
            F.max(timestamped_version)["graph_version"].alias("last_version"),
            count_if(~turn_passed()).alias("failed_turns"),
            F.sum(cost()).alias("total_cost"),
        )
    )


def thread_retention(turns: DataFrame) -> DataFrame:
    """Compute weekly thread retention, with cohorts defined by first active week."""
    active_weeks = (
        turns.dropna(subset=["thread_id", "timestamp_start"])
        .groupBy("thread_id")
        .agg(collect_set(week_start(start_day())).alias("weeks"))
        .select(array_min("weeks").alias("first_week"), explode("weeks").alias("week"))
    )
    week_offset = (datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    cohort_size = F.max("active_threads").over(Window.partitionBy("first_week"))
    return (
        active_weeks.groupBy("first_week", week_offset)
        .agg(count("*").alias("active_threads"))
        .withColumn("retained_pct", percent("active_threads", cohort_size))
    )


def quality_by_depth(staging: DataFrame, deepest: int = 20) -> DataFrame:
    """Compute pass rate, mean prompt size and mean latency per version and turn number.

    Turns numbered ``deepest`` or higher share one bucket.
    """
    depth = (least("turn_index", lit(deepest - 1)) + 1).alias("turn_depth")
    evaluated_count = count(turn_passed())
    passed_count = count_if(turn_passed())
    return (
        staging.dropna(subset="turn_index")
        .groupBy("graph_version", depth)
        .agg(
            count("*").alias("turns"),
            evaluated_count.alias("judged_turns"),
            passed_count.alias("passed_turns"),
            percent(passed_count, evaluated_count).alias("pass_pct"),
            avg("graph_total_prompt_tokens").alias("mean_prompt_tokens"),
            ms_to_seconds(avg("graph_latency_ms")).alias("mean_latency_s"),
        )
    )


def _turns_with_next(staging: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Return one row per non-null turn key with its ``flags`` and the next turn's as ``next_*``.

    A flag is true if it is true for any delivery. Each delivery is emitted under its own turn index
    and the previous one, so a single aggregation suffices and no conversation has to fit in one
    task. ``next_exists`` is null when there is no next turn.
    """
    flags = {**flags, "exists": lit(True)}
    exploded = (
        staging.dropna(subset=TURN_KEY)
        .select(*TURN_KEY, *(flag.alias(name) for name, flag in flags.items()))
        .withColumn("back", explode(lit([0, 1])))
        .withColumn("turn_index", col("turn_index") - col("back"))
    )
    flag_aggregates = (
        bool_or(when(col("back") == offset, col(name))).alias(prefix + name)
        for offset, prefix in enumerate(("", "next_"))
        for name in flags
    )
    return exploded.groupBy(*TURN_KEY).agg(*flag_aggregates).filter(col("exists"))


def path_transitions(staging: DataFrame) -> DataFrame:
    """Count transitions from each answer path to the next or to ``End``, by failure status."""
    flags = {
        "rag": visited_node(RAG_NODE),
        "simple": visited_node(SIMPLE_NODE),
        "failed": ~turn_passed(),
    }
    next_path = answer_path(col("next_rag"), col("next_simple"))
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("from_path", "from_failed")
    )
    return (
        _turns_with_next(staging, flags)
        .groupBy(
            answer_path(col("rag"), col("simple")).alias("from_path"),
            col("failed").eqNullSafe(True).alias("from_failed"),
            when(col("next_exists"), next_path).otherwise("End").alias("to_path"),
        )
        .agg(count("*").alias("transitions"))
        .withColumn("share_pct", percent("transitions", outgoing_total))
    )


def failure_streaks(staging: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of consecutive failed turns per conversation, with the next turn's outcome."""
    next_outcome = (
        when(~col("next_failed"), "passed")
        .when(col("next_exists"), "unjudged")
        .otherwise("nothing")
    )
    is_streak_end = ~col("next_failed").eqNullSafe(True)
    failed_turns = (
        _turns_with_next(staging, {"failed": ~turn_passed()})
        .filter(col("failed"))
        .withColumn("followed_by", when(is_streak_end, next_outcome))
    )
    streaks = find_consecutive_runs(
        failed_turns, CONVERSATION_KEY, "turn_index", {"followed_by": F.max}
    )
    return streaks.filter(col("length") >= min_length).select(
        *CONVERSATION_KEY,
        (col("first") + 1).alias("first_turn"),
        (col("last") + 1).alias("last_turn"),
        col("length").alias("streak_length"),
        "followed_by",
    )
