"""Entry points that run the table jobs against a data directory.

Each builds its tables in a temporary warehouse and reads the result back. To persist the tables,
call the underlying job with your own ``Warehouse``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from turnmart.functions.turns import document_count, evaluation_count
from turnmart.models import facts
from turnmart.models.catalog import (
    COSTS,
    DOCUMENTS,
    EVALUATIONS,
    EXTRA_FLAGS,
    PERFORMANCE,
    SUCCESS,
    SUMMARIES,
    TURNS,
    Model,
    bind_prices,
)
from turnmart.operators.deduplicate import deduplicate_staged_turns
from turnmart.operators.incremental import max_value_subquery
from turnmart.operators.joins import null_safe_join, union_by_name
from turnmart.plans.backfill import backfill
from turnmart.plans.catch_up import catch_up
from turnmart.plans.erase import erase
from turnmart.plans.inventory import count_covered_rows, rows_per_table_and_day
from turnmart.plans.staging import QUARANTINE, STAGING, expire, count_rows_per_load
from turnmart.plans.transform import run_transform
from turnmart.reports.stored import refresh_dashboard, run_report, report_table
from turnmart.reports.summaries import trends
from turnmart.runtime import materialize
from turnmart.schema import TURN_KEY
from turnmart.sources.datasets import (
    daily_load,
    log_files,
    log_lines,
    next_load,
    token_prices,
)
from turnmart.sources.detection import profile_field_types
from turnmart.sources.jsonl import get_rejected_lines, validate_lines
from turnmart.sources.tables import Table
from turnmart.sources.warehouse import Warehouse

DEDUPLICATED_STAGING = Table(
    "daily_load_deduplicated", key=TURN_KEY, arrangement="as is"
)


def _build_warehouse(
    spark: SparkSession, data_dir: str, models: Sequence[Model]
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    run_transform(warehouse, daily_load(spark, data_dir), models, full_refresh=True)
    return warehouse


def _build_updated_warehouse(
    spark: SparkSession, data_dir: str, models: Sequence[Model]
) -> Warehouse:
    warehouse = _build_warehouse(spark, data_dir, models)
    run_transform(warehouse, next_load(spark, data_dir), models)
    return warehouse


def _build_backfilled_warehouse(
    spark: SparkSession, data_dir: str, models: Sequence[Model]
) -> Warehouse:
    warehouse = _build_warehouse(spark, data_dir, models)
    backfill(warehouse, next_load(spark, data_dir), models)
    return warehouse


def _turn_and_cost_models(spark: SparkSession, data_dir: str) -> list[Model]:
    return bind_prices(token_prices(spark, data_dir), [TURNS, COSTS])


def conversation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the turn fact: one flat row per logged turn."""
    return _build_warehouse(spark, data_dir, [TURNS]).read(TURNS.table)


def retrieved_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document fact: one row per retrieved document."""
    return _build_warehouse(spark, data_dir, [DOCUMENTS]).read(DOCUMENTS.table)


def node_evals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the evaluation fact: one row per node evaluation."""
    return _build_warehouse(spark, data_dir, [EVALUATIONS]).read(EVALUATIONS.table)


def conversation_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily latency mart from the turn fact."""
    return _build_mart(spark, data_dir, TURNS, PERFORMANCE)


def costs_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily cost mart from the turn fact."""
    return _build_mart(spark, data_dir, *_turn_and_cost_models(spark, data_dir))


def evaluation_success_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily quality mart from the evaluation fact."""
    return _build_mart(spark, data_dir, EVALUATIONS, SUCCESS)


def _build_mart(
    spark: SparkSession, data_dir: str, fact: Model, mart: Model
) -> DataFrame:
    """Write a mart without materializing its fact, to avoid reading or writing the text columns."""
    warehouse = Warehouse.temporary(spark)
    warehouse.write(mart.table, mart.build(fact.build(daily_load(spark, data_dir))))
    return warehouse.read(mart.table)


def conversation_turns_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turn fact after upserting the next batch."""
    return _build_updated_warehouse(spark, data_dir, [TURNS]).read(TURNS.table)


def retrieved_docs_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document fact after upserting the next batch."""
    return _build_updated_warehouse(spark, data_dir, [DOCUMENTS]).read(DOCUMENTS.table)


def node_evals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evaluation fact after upserting the next batch."""
    return _build_updated_warehouse(spark, data_dir, [EVALUATIONS]).read(
        EVALUATIONS.table
    )


def conversation_performance_incremental(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the latency mart after applying the next batch with a three-day lookback."""
    return _build_updated_warehouse(spark, data_dir, [TURNS, PERFORMANCE]).read(
        PERFORMANCE.table
    )


def costs_per_query_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost mart after applying the next batch with a three-day lookback."""
    return _build_updated_warehouse(
        spark, data_dir, _turn_and_cost_models(spark, data_dir)
    ).read(COSTS.table)


def evaluation_success_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality mart after applying the next batch with a one-day lookback."""
    return _build_updated_warehouse(spark, data_dir, [EVALUATIONS, SUCCESS]).read(
        SUCCESS.table
    )


def full_refresh_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all six tables and return row counts per table and day."""
    models = bind_prices(token_prices(spark, data_dir))
    return rows_per_table_and_day(_build_warehouse(spark, data_dir, models))


def incremental_run_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all six tables from the next batch and return row counts per table and day."""
    models = bind_prices(token_prices(spark, data_dir))
    return rows_per_table_and_day(_build_updated_warehouse(spark, data_dir, models))


def six_hourly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the next loads to the turn fact sequentially and return the run log."""
    return catch_up(
        _build_warehouse(spark, data_dir, [TURNS]), next_load(spark, data_dir)
    )


def append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``client_region`` to the turn fact's schema without rewriting historical data."""
    warehouse = _build_warehouse(spark, data_dir, [TURNS])
    evolved_model = TURNS.configured(extra_columns=["client_region"])
    run_transform(warehouse, next_load(spark, data_dir), [evolved_model])
    turns = warehouse.read(TURNS.table)
    return turns.select(*TURN_KEY, "graph_version", "timestamp_start", "client_region")


def backfill_late_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the next batch, including late turns and corrections, and return the cost mart."""
    return _build_backfilled_warehouse(
        spark, data_dir, _turn_and_cost_models(spark, data_dir)
    ).read(COSTS.table)


def backfill_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all six tables from the next batch and return row counts per table and day."""
    models = bind_prices(token_prices(spark, data_dir))
    return rows_per_table_and_day(_build_backfilled_warehouse(spark, data_dir, models))


def capability_flags_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and update the evaluation fact with all fifteen flags, then return its funnel report."""
    warehouse = _build_updated_warehouse(
        spark, data_dir, [EVALUATIONS.configured(extra_columns=EXTRA_FLAGS)]
    )
    funnel = run_report(warehouse, "capability_funnel")
    return funnel.select(
        "graph_version", "stage", "stage_name", "entered", "assessed", "survived"
    )


def dashboard_refresh_from_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch, expire staging, refresh the dashboard reports and return the scorecard."""
    warehouse = _build_updated_warehouse(
        spark, data_dir, [TURNS, DOCUMENTS, EVALUATIONS]
    )
    warehouse.write(
        STAGING,
        union_by_name(load(spark, data_dir) for load in (daily_load, next_load)),
    )
    expire(warehouse)
    refresh_dashboard(warehouse, token_prices(spark, data_dir))
    return warehouse.read(report_table("turn_scorecard")).drop("first_failed_node")


def refresh_trend_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily summaries from the next batch and return their trends."""
    return trends(
        _build_updated_warehouse(spark, data_dir, [TURNS, SUMMARIES]).read(
            SUMMARIES.table
        )
    )


def erase_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the latest load's threads and count covered rows per table and day, before and after."""
    staging = daily_load(spark, data_dir)
    models = bind_prices(token_prices(spark, data_dir))
    warehouse = _build_warehouse(spark, data_dir, models)
    warehouse.write(STAGING, staging)
    counts_before = materialize(count_covered_rows(warehouse, "covered_before"))
    erase(
        warehouse,
        staging.filter(col("loaded_at") == max_value_subquery(staging, "loaded_at")),
        models,
    )
    counts_after = count_covered_rows(warehouse, "covered_after")
    return null_safe_join(
        counts_before, counts_after, ["table_name", "day"], "left"
    ).fillna(0)


def turn_cost_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read the ``turn_costs`` view, which holds the cost of each turn."""
    turns = facts.conversation_turns(daily_load(spark, data_dir))
    return facts.create_turn_cost_view(turns, token_prices(spark, data_dir))


def deduplicate_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record for each turn, still nested, and return a summary of each record."""
    warehouse = Warehouse.temporary(spark)
    warehouse.write(
        DEDUPLICATED_STAGING, deduplicate_staged_turns(daily_load(spark, data_dir))
    )
    return warehouse.read(DEDUPLICATED_STAGING).select(
        *TURN_KEY,
        "timestamp_start",
        "timestamp_end",
        "copies",
        "graph_version",
        "response",
        document_count().alias("document_count"),
        evaluation_count().alias("evaluation_count"),
    )


def expire_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging, apply the three-day retention and count rows per load, before and after."""
    staging = daily_load(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.write(STAGING, staging)
    expire(warehouse)
    counts_after = count_rows_per_load(warehouse.read(STAGING), "rows_after")
    return (
        count_rows_per_load(staging, "rows_before")
        .join(counts_after, "loaded_at", "left")
        .fillna(0)
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid raw line with its source location and rejection reason."""
    rejected = get_rejected_lines(validate_lines(log_lines(spark, data_dir)))
    with_file_names = rejected.join(log_files(spark, data_dir), "file_id", "left")
    warehouse = Warehouse.temporary(spark)
    columns = ("file_id", "line_no", "file_name", "reason", "line_text")
    warehouse.write(QUARANTINE, with_file_names.select(*columns))
    return warehouse.read(QUARANTINE)


def detect_jsonl_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the raw lines with its observed types."""
    return profile_field_types(log_lines(spark, data_dir))
