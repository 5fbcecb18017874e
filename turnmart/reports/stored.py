"""Run reports over the full history stored in the warehouse's fact tables."""

import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from turnmart.models.catalog import DOCUMENTS, EVALUATIONS, TURNS
from turnmart.reports import (
    audits,
    conversations,
    costs,
    evaluators,
    knowledge_base,
    latency,
    quality,
    questions,
    rejoined,
    retrieval,
    versions,
)
from turnmart.runtime import run_concurrently, materialize, use_write_settings
from turnmart.sources.tables import Table
from turnmart.sources.warehouse import Warehouse

FACT_REPORTS = {
    "capability_funnel": quality.capability_funnel,
    "capability_pass_rates": quality.pass_rates,
    "classification_mix": quality.classification_mix,
    "cost_repricing": costs.repricing,
    "cost_rollup": costs.spending_statement,
    "daily_health_overview": versions.daily_health,
    "document_content_history": knowledge_base.content_history,
    "double_counted_costs": costs.double_counted,
    "evaluation_coverage": audits.evaluation_coverage,
    "evaluation_lag": audits.evaluation_lag,
    "evaluator_agreement": evaluators.agreement,
    "evaluator_spend": costs.evaluator_spend,
    "failure_segments": quality.failure_segments,
    "field_completeness_daily": audits.field_completeness,
    "flag_failure_pairs": quality.flag_failure_pairs,
    "latency_anomaly_days": latency.anomaly_days,
    "latency_trend_7d": latency.trailing_percentiles,
    "peak_concurrency": latency.peak_concurrency,
    "redelivery_conflicts": audits.redelivery_conflicts,
    "retrieval_index_comparison": retrieval.index_comparison,
    "retrieval_quality_daily": retrieval.daily_quality,
    "retrieval_score_drift": retrieval.score_drift,
    "retrieval_score_vs_quality": rejoined.score_against_quality,
    "section_tree_rollup": knowledge_base.section_rollup,
    "slow_incidents": latency.slow_incidents,
    "success_trend_7d": quality.success_trend,
    "thread_retention_weekly": conversations.thread_retention,
    "token_usage_daily": costs.token_usage,
    "turn_scorecard": rejoined.turn_scorecard,
    "version_comparison": versions.comparison,
}

# Reports that take turns in the staging format. Only EVALUATED_TURN_REPORTS need evaluations.
TURN_REPORTS = {
    "missing_turns": audits.missing_turns,
    "slowest_turns_daily": latency.slowest_turns,
}
EVALUATED_TURN_REPORTS = {
    "approx_frequent_questions": questions.frequent,
    "cost_per_passed_turn": costs.cost_per_pass,
    "failure_streaks": conversations.failure_streaks,
    "latency_by_path": latency.breakdown_by_path,
    "path_transitions": conversations.path_transitions,
    "quality_by_turn_depth": conversations.quality_by_depth,
    "routing_outcomes": quality.routing_outcomes,
    "thread_summary": conversations.thread_summary,
    "top_failing_questions": questions.top_failing,
    "version_question_regressions": questions.regressions,
    "version_significance": versions.significance,
}
REPORTS = FACT_REPORTS | TURN_REPORTS | EVALUATED_TURN_REPORTS

DASHBOARD_REPORTS = (
    "turn_scorecard",
    "thread_summary",
    "missing_turns",
    "routing_outcomes",
    "retrieval_score_vs_quality",
    "version_significance",
    "top_failing_questions",
    "slowest_turns_daily",
)

_FACTS = {"turns": TURNS.table, "docs": DOCUMENTS.table, "evals": EVALUATIONS.table}


def run_report(
    warehouse: Warehouse, name: str, prices: DataFrame | None = None
) -> DataFrame:
    """Run a report from ``REPORTS``, resolving its input fact tables by parameter name."""
    return _build_reports(warehouse, [name], prices)[name]


def _build_reports(
    warehouse: Warehouse, names: Sequence[str], prices: DataFrame | None
) -> dict[str, DataFrame]:
    params_by_report = {
        name: inspect.signature(REPORTS[name]).parameters for name in names
    }
    all_params = set().union(*params_by_report.values())
    inputs = {
        fact: warehouse.read(table)
        for fact, table in _FACTS.items()
        if fact in all_params
    }
    inputs["prices"] = prices
    if eval_reports := EVALUATED_TURN_REPORTS.keys() & names:
        fact_dfs = (warehouse.read(fact.table) for fact in (TURNS, EVALUATIONS))
        joined = rejoined.join_turn_evaluations(*fact_dfs)
        # Materialize the join when several reports share it. None of them reads "response".
        inputs["staging"] = (
            materialize(joined.drop("response")) if len(eval_reports) > 1 else joined
        )
    elif "staging" in all_params:
        inputs["staging"] = rejoined.with_zero_based_turn_index(
            warehouse.read(TURNS.table)
        )
    return {
        name: REPORTS[name](**{key: inputs[key] for key in inputs.keys() & params})
        for name, params in params_by_report.items()
    }


def report_table(name: str) -> Table:
    """Return the table that ``refresh_dashboard`` writes the named report to."""
    return Table(f"report_{name}", arrangement="as is")


def refresh_dashboard(
    warehouse: Warehouse,
    prices: DataFrame | None = None,
    names: Sequence[str] = DASHBOARD_REPORTS,
) -> None:
    """Rebuild the named reports from the fact tables and overwrite their output tables."""
    warehouse.recover(list(_FACTS.values()))
    with use_write_settings(warehouse.spark):
        reports = {
            report_table(name): df
            for name, df in _build_reports(warehouse, names, prices).items()
        }
        run_concurrently(
            warehouse.spark,
            lambda table: warehouse.write(table, reports[table]),
            reports,
        )
