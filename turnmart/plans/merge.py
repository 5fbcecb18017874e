"""Copy-on-write upserts that rewrite only the files containing replaced rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, sort_array

from turnmart.operators.incremental import merge_groups
from turnmart.operators.joins import (
    MAX_BROADCAST_BYTES,
    null_safe_join,
    semi_join,
    estimate_row_bytes,
    split_by_bloom_filter,
    union_by_name,
)
from turnmart.sources.tables import Day, Table
from turnmart.sources.warehouse import Change


class MergeResult(NamedTuple):
    """Result of an upsert: the changed day partitions and the number of existing rows removed."""

    days: list[Day]
    rows_replaced: int


def distinct_days(dates: DataFrame) -> list[Day]:
    """Collect the distinct dates of a one-column DataFrame. Their low cardinality makes this safe."""
    return [
        day for (day,) in dates.distinct().select(dates[0].cast("string")).collect()
    ]


def get_partition_days(table: Table, df: DataFrame) -> list[Day]:
    """Return the partitions of ``table`` that the rows of ``df`` belong to."""
    return distinct_days(table.with_day(df).select(table.partition_by))


def upsert(
    change: Change,
    table: Table,
    batch: DataFrame,
    replaced: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> MergeResult:
    """Stage ``batch`` to replace all existing rows with matching keys, in any partition.

    If ``replaced`` is given, existing rows that match it on all of its columns are removed
    instead. Unless the join keys allow partition pruning, the key columns of the whole table are
    scanned. The batch is written to new files, and only files with matching rows are rewritten.

    Retained rows are copied directly between files. If the matched keys exceed
    ``max_broadcast_bytes``, rows that a Bloom filter on those keys cannot rule out are shuffled.
    """
    if not change.warehouse.exists(table):
        return MergeResult(change.add(table, batch).changed_days, 0)

    keys = batch.select(*table.key) if replaced is None else replaced
    days_to_scan = (
        get_partition_days(table, keys) if table.day_of in keys.columns else None
    )
    day = col(table.partition_by).cast("string").alias("day")
    existing = change.warehouse.scan(table, days_to_scan, with_file=True)
    matches = semi_join(
        existing.select(day, "_file", *keys.columns), keys, max_broadcast_bytes
    )
    matches = change.hold(matches.groupBy(*matches.columns).count())
    match_stats = (
        matches.groupBy("day")
        .agg(
            sort_array(collect_set("_file")).alias("files"),
            F.sum("count").alias("rows"),
            F.sum(estimate_row_bytes(keys.columns)).alias("size"),
        )
        .collect()
    )

    stale_files = {stats.day: stats.files for stats in match_stats}
    matched_keys = matches.select(*keys.columns)
    stale_file_rows = change.warehouse.scan_files(table, stale_files)
    if sum(stats.size for stats in match_stats) <= max_broadcast_bytes:
        retained = null_safe_join(
            stale_file_rows, broadcast(matched_keys), keys.columns, "left_anti"
        )
    else:
        candidates, retained = split_by_bloom_filter(stale_file_rows, matched_keys)
        false_positives = null_safe_join(
            candidates, matched_keys.hint("merge"), keys.columns, "left_anti"
        )
        batch = union_by_name([false_positives, batch])
    write = change.revise(table, batch, stale_files, retained)
    return MergeResult(write.changed_days, sum(stats.rows for stats in match_stats))


def upsert_groups(change: Change, table: Table, groups: DataFrame) -> None:
    """Stage an upsert of aggregated rows into a table whose key includes the partition day."""
    if change.warehouse.exists(table):
        existing = change.warehouse.read(table, get_partition_days(table, groups))
        groups = merge_groups(existing, groups, table.key)
    change.add(table, groups, replacing="their days")
