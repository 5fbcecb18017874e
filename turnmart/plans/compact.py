"""Compact the small files produced by frequent loads and micro-batches."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from turnmart.runtime import run_concurrently, settings
from turnmart.sources.tables import Day, Table
from turnmart.sources.warehouse import Warehouse

SMALL_FILE_BYTES = 16 << 20
TARGET_FILE_BYTES = 128 << 20

# Spark settings applied while writing the output of ``folded``.
COMPACTION_SETTINGS = {
    # Each task writes one day partition. A spare writer lets Spark skip the sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Prevent a union of single-partition DataFrames from collapsing into a single task.
    "spark.sql.unionOutputPartitioning": "false",
}


def compact_all(warehouse: Warehouse, tables: Iterable[Table]) -> dict[str, list[Day]]:
    """Compact each existing table in ``tables`` and return the rewritten days by table name."""
    existing_tables = list(filter(warehouse.exists, tables))
    days = run_concurrently(
        warehouse.spark, lambda table: compact(warehouse, table), existing_tables
    )
    return {
        table.name: rewritten
        for table, rewritten in zip(existing_tables, days, strict=True)
    }


def compact(
    warehouse: Warehouse,
    table: Table,
    min_files: int = 2,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> list[Day]:
    """Compact day partitions with too many small files and return the rewritten days.

    A partition qualifies if it has at least ``min_files`` files and more files than it would need
    at ``small_file_bytes`` each. Better compression can leave the compacted files small again. In
    that case compaction repeats, so that a second run is a no-op.
    """
    with warehouse.change([table]) as change:
        stats_before = warehouse.file_totals(table)
        target_file_counts = {
            day: math.ceil(total_bytes / max(TARGET_FILE_BYTES, small_file_bytes))
            for day, (file_count, total_bytes) in stats_before.items()
            if file_count >= min_files
            and file_count > math.ceil(total_bytes / small_file_bytes)
        }
        if not target_file_counts:
            return []
        coalesced = folded(warehouse, table, target_file_counts)
        with settings(warehouse.spark, COMPACTION_SETTINGS):
            change.add(
                replace(table, arrangement="as is"),
                coalesced,
                replacing=list(target_file_counts),
            )
    stats_after = warehouse.file_totals(table)
    if any(
        1 < stats_after[day][0] < stats_before[day][0] for day in target_file_counts
    ):
        compact(warehouse, table, min_files, small_file_bytes)
    return list(target_file_counts)


def folded(
    warehouse: Warehouse, table: Table, tasks_per_day: Mapping[Day, int]
) -> DataFrame:
    """Read the partitions in ``tasks_per_day``, coalescing each to at most its task count.

    No task reads more than one day partition, so the files can be rewritten without a shuffle.
    """
    partitions = run_concurrently(
        warehouse.spark,
        lambda day: warehouse.scan(table, [day]).coalesce(tasks_per_day[day]),
        tasks_per_day,
    )
    return (
        reduce(lambda acc, df: acc.union(df), partitions)
        if partitions
        else warehouse.scan(table, [])
    )
