"""Entry points that run each report on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from turnmart.models.catalog import COSTS
from turnmart.models.marts import daily_token_totals
from turnmart.models.summaries import latency_histograms, thread_sketches
from turnmart.operators.incremental import merge_new_rows, merge_recent_groups
from turnmart.operators.unnest import documents, evaluations
from turnmart.reports import (
    audits,
    conversations,
    costs,
    evaluators,
    knowledge_base,
    latency,
    quality,
    questions,
    retrieval,
    summaries,
    versions,
)
from turnmart.schema import NODE_KEY, TURN_KEY
from turnmart.sources.datasets import daily_load, next_load, token_prices
from turnmart.sources.warehouse import Warehouse


def latency_trend_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per version over the trailing seven days."""
    return latency.trailing_percentiles(daily_load(spark, data_dir))


def latency_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down turn latency per version and answer path."""
    return latency.breakdown_by_path(daily_load(spark, data_dir))


def slowest_turns_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest turns per day and version."""
    return latency.slowest_turns(daily_load(spark, data_dir))


def slow_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect latency incidents: runs of hours with many slow responses."""
    return latency.slow_incidents(daily_load(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent turns per hour."""
    return latency.peak_concurrency(daily_load(spark, data_dir))


def latency_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a version's median latency spikes above its recent baseline."""
    return latency.anomaly_days(daily_load(spark, data_dir))


def token_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response and evaluation token usage per day and version."""
    return costs.token_usage(daily_load(spark, data_dir))


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up costs by month and version, with subtotals."""
    return costs.spending_statement(
        daily_load(spark, data_dir), token_prices(spark, data_dir)
    )


def cost_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each version's traffic under every price list."""
    return costs.repricing(daily_load(spark, data_dir), token_prices(spark, data_dir))


def double_counted_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each day's reported cost comes from redelivered rows."""
    return costs.double_counted(
        daily_load(spark, data_dir), token_prices(spark, data_dir)
    )


def cost_per_passed_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly cost per passed turn and the cost of failed turns."""
    return costs.cost_per_pass(
        daily_load(spark, data_dir), token_prices(spark, data_dir)
    )


def evaluator_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evaluation cost and cost per detected failure by node and evaluator."""
    return costs.evaluator_spend(
        daily_load(spark, data_dir), token_prices(spark, data_dir)
    )


def capability_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evaluation drop-off across the four capability stages per version."""
    return quality.capability_funnel(daily_load(spark, data_dir))


def capability_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates for all fifteen flags per version and node."""
    return quality.pass_rates(daily_load(spark, data_dir))


def classification_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each classification per version and node."""
    return quality.classification_mix(daily_load(spark, data_dir))


def success_trend_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trailing 7-day success rate with the previous week's."""
    return quality.success_trend(daily_load(spark, data_dir))


def flag_failure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure failure co-occurrence for each pair of capability flags."""
    return quality.flag_failure_pairs(daily_load(spark, data_dir))


def failure_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find evaluation segments with elevated failure rates."""
    return quality.failure_segments(daily_load(spark, data_dir))


def routing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute answer pass rates by routing decision and answer path."""
    return quality.routing_outcomes(daily_load(spark, data_dir))


def evaluator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement and Cohen's kappa for each pair of evaluators."""
    return evaluators.agreement(daily_load(spark, data_dir))


def turn_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide row per turn for drill-down."""
    return conversations.build_turn_scorecard(
        daily_load(spark, data_dir), token_prices(spark, data_dir)
    )


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each thread's activity, version, failures and cost."""
    return conversations.thread_summary(
        daily_load(spark, data_dir), token_prices(spark, data_dir)
    )


def thread_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute thread retention by weekly cohort."""
    return conversations.thread_retention(daily_load(spark, data_dir))


def quality_by_turn_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rate, prompt size and latency by turn depth."""
    return conversations.quality_by_depth(daily_load(spark, data_dir))


def path_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between answer paths after passed and failed turns."""
    return conversations.path_transitions(daily_load(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conversations with three or more consecutive failed turns."""
    return conversations.failure_streaks(daily_load(spark, data_dir))


def top_failing_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 questions with the most failed turns."""
    return questions.top_failing(daily_load(spark, data_dir))


def version_question_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline version and its successor on the same questions."""
    return questions.regressions(daily_load(spark, data_dir))


def approx_frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions that account for at least 1 in 500 turns."""
    return questions.frequent(daily_load(spark, data_dir))


def version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version with the baseline on volume, latency, cost and success."""
    staging = daily_load(spark, data_dir)
    return versions.comparison(staging, staging, token_prices(spark, data_dir))


def version_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each version's pass rate differs significantly from the baseline's."""
    return versions.significance(daily_load(spark, data_dir))


def daily_health_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize latency, cost and quality in one row per day and version."""
    staging = daily_load(spark, data_dir)
    return versions.daily_health(staging, staging, token_prices(spark, data_dir))


def retrieval_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retrieval volume, scores and reranking gain per day, version and source."""
    return retrieval.daily_quality(daily_load(spark, data_dir))


def retrieval_index_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare usage and scores by index, namespace and language."""
    return retrieval.index_comparison(daily_load(spark, data_dir))


def retrieval_score_vs_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute answer quality by top retrieval score bucket."""
    return retrieval.quality_by_retrieval_score(daily_load(spark, data_dir))


def rerank_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much reranking changes the order of a turn's documents."""
    return retrieval.rerank_impact(daily_load(spark, data_dir))


def retrieval_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in each index's score distribution."""
    return retrieval.score_drift(daily_load(spark, data_dir))


def document_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage, score and answer faithfulness per document."""
    return knowledge_base.document_scorecard(daily_load(spark, data_dir))


def document_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of documents that are retrieved together."""
    return knowledge_base.document_pairs(daily_load(spark, data_dir))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents that are retrieved together."""
    return knowledge_base.document_groups(daily_load(spark, data_dir))


def document_content_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content change history of each document."""
    return knowledge_base.content_history(daily_load(spark, data_dir))


def section_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up retrieval counts through the section hierarchy."""
    return knowledge_base.section_rollup(daily_load(spark, data_dir))


def evaluation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of turns with at least one evaluation."""
    return audits.evaluation_coverage(daily_load(spark, data_dir))


def evaluation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag in days between turns and their evaluations."""
    return audits.evaluation_lag(daily_load(spark, data_dir))


def eval_token_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find turns whose billed evaluation tokens do not match their evaluation records."""
    return audits.token_mismatches(daily_load(spark, data_dir))


def missing_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each conversation's turn index sequence."""
    return audits.missing_turns(daily_load(spark, data_dir))


def load_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each load's late-arriving rows and those the high-water mark would skip."""
    return audits.load_lateness(daily_load(spark, data_dir))


def field_completeness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each logged field is missing or negative, per day and version."""
    return audits.field_completeness(daily_load(spark, data_dir))


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with conflicting values across deliveries of the same turn."""
    return audits.redelivery_conflicts(daily_load(spark, data_dir))


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next load and validate the three resulting fact tables without writing."""
    loads = daily_load(spark, data_dir), next_load(spark, data_dir)
    cols = [*TURN_KEY, "timestamp_start"]
    return audits.fact_checks(
        merge_new_rows(*loads, TURN_KEY),
        merge_new_rows(
            *(documents(load, cols, score="score") for load in loads), TURN_KEY
        ),
        merge_new_rows(
            *(evaluations(load, "node_name", keep=cols) for load in loads), NODE_KEY
        ),
        token_prices(spark, data_dir),
    )


def stale_mart_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost mart groups that the next run will leave out of sync with the turn fact table."""
    staging = daily_load(spark, data_dir)
    table = COSTS.table
    turns = merge_new_rows(staging, next_load(spark, data_dir), TURN_KEY)
    target = daily_token_totals(staging)
    source = daily_token_totals(turns)
    mart = merge_recent_groups(
        target, source, table.key, table.partition_by, COSTS.lookback_days
    )
    return audits.stale_groups(turns, mart)


def approx_unique_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HLL sketches and use them to estimate distinct threads over 1, 7 and 28 days."""
    warehouse = Warehouse.temporary(spark)
    table = summaries.THREAD_SKETCHES
    warehouse.write(table, thread_sketches(daily_load(spark, data_dir)))
    return summaries.active_threads(warehouse.read(table))


def approx_latency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily latency histograms and use them to estimate weekly percentiles."""
    warehouse = Warehouse.temporary(spark)
    table = summaries.LATENCY_HISTOGRAMS
    warehouse.write(table, latency_histograms(daily_load(spark, data_dir)))
    return summaries.weekly_percentiles(warehouse.read(table))
