"""Transform staged turns into fact tables, and fact tables into marts."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from turnmart.functions.dates import SECONDS_PER_DAY
from turnmart.models.catalog import (
    ALL_MODELS,
    Fact,
    Mart,
    Model,
    get_facts,
    get_marts,
    get_tables,
)
from turnmart.operators.incremental import is_after_watermark, merge_groups
from turnmart.plans.merge import upsert
from turnmart.runtime import run_concurrently
from turnmart.sources.tables import Day, Table
from turnmart.sources.warehouse import Change, Warehouse


def run_transform(
    warehouse: Warehouse,
    staging: DataFrame,
    models: Sequence[Model] = ALL_MODELS,
    full_refresh: bool = False,
) -> None:
    """Update the tables of ``models`` from ``staging``, processing facts before marts.

    Missing tables, or all tables on a ``full_refresh``, are built from their full input. An
    existing fact upserts the rows after its own high-water mark. An existing mart recomputes and
    upserts the groups in its lookback window. For a mart without a lookback, the partitions
    affected by its fact's upsert are overwritten in the same change.

    Logs usually arrive in date order. When staging is already clustered by day, facts are built
    from it without a shuffle.

    Runs on the same staging data are idempotent, and rerunning completes an interrupted run.
    """

    def needs_rebuild(model: Model) -> bool:
        return full_refresh or not warehouse.exists(model.table)

    prepartitioned = _find_prepartitioned_facts(
        get_tables(filter(needs_rebuild, get_facts(models))), staging
    )

    def update_model(change: Change, model: Model) -> None:
        is_fact = isinstance(model, Fact)
        if needs_rebuild(model):
            source = staging if is_fact else warehouse.read(model.source)
            change.rebuild(
                prepartitioned.get(model.table.name, model.table), model.build(source)
            )
        elif is_fact:
            new_rows = staging.filter(
                is_after_watermark(warehouse.high_water_mark(model.table))
            )
            changed_days = upsert(change, model.table, model.build(new_rows)).days
            for mart in get_marts(models):
                if mart.source == model.table and mart.lookback_days is None:
                    refresh_mart_partitions(change, mart, changed_days)
        elif model.lookback_days is not None:
            _refresh_lookback(change, model)

    tables = [*get_tables(models), *(mart.source for mart in get_marts(models))]
    for layer in filter(None, (get_facts(models), get_marts(models))):
        with warehouse.change(tables) as change:
            run_concurrently(warehouse.spark, partial(update_model, change), layer)


def _find_prepartitioned_facts(
    facts: Sequence[Table], staging: DataFrame
) -> dict[str, Table]:
    """Find facts whose partitioning staging already matches; return "as is" copies keyed by name."""
    balanced = [
        t for t in facts if t.arrangement == "balanced" and t.day_of in staging.columns
    ]
    table_by_time_column = {table.day_of: table for table in balanced}
    clustered_columns = {
        name
        for name, table in table_by_time_column.items()
        if table.lies_by_day(staging)
    }
    return {
        t.name: replace(t, arrangement="as is")
        for t in balanced
        if t.day_of in clustered_columns
    }


def refresh_mart_partitions(change: Change, mart: Mart, days: Sequence[Day]) -> None:
    """Recompute ``days`` of an existing mart from its fact, including this change's pending writes."""
    if days and change.warehouse.exists(mart.table):
        change.add(
            mart.table, mart.build(change.preview(mart.source, days)), replacing=days
        )


def _refresh_lookback(change: Change, mart: Mart) -> None:
    """Recompute a mart starting ``lookback_days`` before its latest date (the epoch if it has none)."""
    warehouse, table = change.warehouse, mart.table
    first_day = (warehouse.latest_day(table) or 0) - mart.lookback_days
    existing = warehouse.read(table, warehouse.days_since(table, first_day))
    recomputed = mart.build(fact_rows_since(warehouse, mart, first_day))
    change.add(
        table, merge_groups(existing, recomputed, table.key), replacing="their days"
    )


def fact_rows_since(warehouse: Warehouse, mart: Mart, first_day: int) -> DataFrame:
    """Return fact rows whose mart date is on or after ``first_day`` (days since the epoch).

    If the mart's date column also determines the fact's partitions, older partitions are pruned
    without being listed. An evaluation can be any number of days from its turn, so evaluations
    rely on row group skipping alone.
    """
    if mart.dated_by == mart.source.day_of:
        return warehouse.read(mart.source, warehouse.days_since(mart.source, first_day))
    window_start = timestamp_seconds(lit(first_day * SECONDS_PER_DAY))
    return warehouse.read(mart.source).filter(col(mart.dated_by) >= window_start)
