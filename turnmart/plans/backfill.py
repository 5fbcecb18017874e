"""Backfills that upsert turns regardless of age and recompute only the affected mart dates.

Unlike the scheduled run, a backfill merges late-arriving rows and deletes stale mart groups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from turnmart.functions.dates import SECONDS_PER_DAY, utc_day
from turnmart.functions.turns import turn_number
from turnmart.models.catalog import (
    ALL_MODELS,
    Fact,
    Mart,
    Model,
    get_facts,
    get_marts,
    get_tables,
)
from turnmart.operators.deduplicate import filter_latest_load_per_turn
from turnmart.operators.joins import null_safe_join, union_by_name
from turnmart.plans.merge import distinct_days, upsert
from turnmart.runtime import run_concurrently
from turnmart.schema import CONVERSATION_KEY
from turnmart.sources.tables import Day, day_number
from turnmart.sources.warehouse import Change, Warehouse


def backfill(
    warehouse: Warehouse, staging: DataFrame, models: Sequence[Model] = ALL_MODELS
) -> None:
    """Upsert each turn's latest load from ``staging``, replacing all stored rows of that turn.

    This is idempotent. Marts that were consistent with their facts remain consistent.
    """
    with warehouse.change(get_tables(models)) as change:
        turns = change.hold(filter_latest_load_per_turn(staging))
        turn_keys = turns.select(*CONVERSATION_KEY, turn_number())
        restate(change, lambda fact: fact.build(turns), turn_keys, models)


def restate(
    change: Change,
    rows_of: Callable[[Fact], DataFrame],
    replaced: DataFrame,
    models: Sequence[Model],
) -> None:
    """Stage ``rows_of(fact)`` to replace each fact's rows that match the keys in ``replaced``.

    A turn's old documents and evaluations are deleted even if its new version has none. Every mart
    date that gains or loses a row is fully recomputed, so groups with no rows left are removed.
    """
    warehouse = change.warehouse

    def restate_fact(fact: Fact) -> None:
        batch = rows_of(fact)
        affected_days = upsert(change, fact.table, batch, replaced).days

        def recompute_mart(mart: Mart) -> None:
            if not warehouse.exists(mart.table):
                mart_days = []
                fact_rows = change.preview(fact.table)
            elif mart.dated_by == fact.table.day_of:
                mart_days = affected_days
                fact_rows = change.preview(fact.table, affected_days)
            else:
                affected_dfs = [batch]
                if warehouse.exists(fact.table):
                    existing_rows = warehouse.read(fact.table, affected_days)
                    affected_dfs += [
                        null_safe_join(
                            existing_rows, replaced, replaced.columns, "semi"
                        )
                    ]
                mart_days = distinct_days(
                    union_by_name(affected_dfs).select(
                        utc_day(mart.dated_by).alias("day")
                    )
                )
                fact_rows = change.preview(fact.table).filter(
                    is_on_days(mart.dated_by, mart_days)
                )
            change.add(mart.table, mart.build(fact_rows), replacing=mart_days)

        marts = [mart for mart in get_marts(models) if mart.source == fact.table]
        run_concurrently(warehouse.spark, recompute_mart, marts)

    run_concurrently(warehouse.spark, restate_fact, get_facts(models))


def is_on_days(timestamp_col: str, days: Sequence[Day]) -> Column:
    """Return whether ``timestamp_col`` is on one of ``days``, as range predicates for pushdown."""
    day_numbers = {day_number(day) for day in days if day}
    starts = sorted(number for number in day_numbers if number - 1 not in day_numbers)
    ends = sorted(number + 1 for number in day_numbers if number + 1 not in day_numbers)

    def is_on_or_after(day: int) -> Column:
        return col(timestamp_col) >= timestamp_seconds(lit(day * SECONDS_PER_DAY))

    def any_of(predicates: Sequence[Column]) -> Column:
        mid = len(predicates) // 2
        return (
            any_of(predicates[:mid]) | any_of(predicates[mid:])
            if mid
            else predicates[0]
        )

    ranges = (
        is_on_or_after(start) & ~is_on_or_after(end)
        for start, end in zip(starts, ends, strict=True)
    )
    return any_of([col(timestamp_col).isNull() & lit(None in days), *ranges])
