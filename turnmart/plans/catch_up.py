"""Catch-up of missed turn fact runs, applying and logging one load at a time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from turnmart.models.catalog import SUMMARIES, TURNS
from turnmart.operators.incremental import is_after_watermark
from turnmart.plans.merge import upsert
from turnmart.plans.transform import refresh_mart_partitions
from turnmart.runtime import materialize
from turnmart.sources.tables import Table
from turnmart.sources.warehouse import Warehouse

RUN_LOG = Table("run_log", key=("loaded_at",))


def catch_up(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Apply each ``staging`` load missing from the run log, oldest first, and return the log.

    Order matters because each load advances the watermark for the next. A load's rows and its log
    entry are committed together, so an interruption cannot cause a load to be applied twice. A
    load with no rows after its watermark is only logged, without scanning the fact.
    """
    tables = [TURNS.table, SUMMARIES.table, RUN_LOG]
    warehouse.recover(tables)
    runs = materialize(_pending_runs(warehouse, staging))
    if not warehouse.exists(RUN_LOG):
        warehouse.write(RUN_LOG, _build_log_entry(runs.limit(0), 0, 0))
    rows_stored = (
        warehouse.read(TURNS.table).count() if warehouse.exists(TURNS.table) else 0
    )

    schedule = runs.select(unix_micros("loaded_at"), unix_micros("mark"), "rows_taken")
    for loaded_at, watermark, new_row_count in sorted(schedule.collect()):
        is_current_load = col("loaded_at") == _timestamp_literal(loaded_at)
        rows_replaced = 0
        with warehouse.change(tables) as change:
            if new_row_count:
                new_rows = staging.filter(
                    is_current_load & is_after_watermark(_timestamp_literal(watermark))
                )
                affected_days, rows_replaced = upsert(
                    change, TURNS.table, TURNS.build(new_rows)
                )
                refresh_mart_partitions(change, SUMMARIES, affected_days)
            rows_stored += new_row_count - rows_replaced
            change.add(
                RUN_LOG,
                _build_log_entry(
                    runs.filter(is_current_load), rows_replaced, rows_stored
                ),
            )
    return warehouse.read(RUN_LOG)


def _pending_runs(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Compute each unlogged load's watermark (``mark``) and its input and accepted row counts.

    A row is only replaced by one after the watermark, so the watermark is the latest start time in
    the fact and all earlier loads. Two scans of two columns therefore cover any number of loads.
    """
    loads = staging.groupBy("loaded_at").agg(F.max("timestamp_start").alias("latest"))
    if warehouse.exists(RUN_LOG):
        loads = loads.join(warehouse.read(RUN_LOG), "loaded_at", "left_anti")
    preceding_window = Window.orderBy("loaded_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = greatest(
        warehouse.high_water_mark(TURNS.table), F.max("latest").over(preceding_window)
    )
    # Safe to broadcast: there is one row per load, and the schedule bounds the number of loads.
    watermarks = broadcast(loads.select("loaded_at", watermark.alias("mark")))
    new_row_count = count_if(is_after_watermark(col("mark")))
    return (
        staging.select("loaded_at", "timestamp_start")
        .join(watermarks, "loaded_at")
        .groupBy("loaded_at", "mark")
        .agg(F.count("*").alias("rows_offered"), new_row_count.alias("rows_taken"))
    )


def _timestamp_literal(micros: int | None) -> Column:
    return timestamp_micros(lit(micros).cast("long"))


def _build_log_entry(run: DataFrame, rows_replaced: int, rows_stored: int) -> DataFrame:
    counts = {"rows_replaced": rows_replaced, "rows_stored": rows_stored}
    return run.withColumns(
        {name: lit(count).cast("long") for name, count in counts.items()}
    )
