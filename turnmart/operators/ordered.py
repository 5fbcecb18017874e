"""Order-dependent operators for groups that are too large for a single task.

A window function processes each group in a single task. These operators split a group's ordered
rows into blocks, process the blocks in parallel, and pass only one or two rows per block to the
stage that needs the whole group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    desc,
    get,
    lag,
    lit,
    posexplode,
    shiftright,
    sort_array,
    when,
)

from turnmart.operators.joins import union_by_name

# An aggregate that can be reapplied to its own partial results, such as sum, min or max.
AggregateFunction = Callable[[Column | str], Column]

BLOCK_BITS = 12


def with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: AggregateFunction,
    value: Column,
    *,
    order: str,
    block: Column,
    keys: Sequence[str] = (),
    levels: int = 1,
) -> DataFrame:
    """Add column ``name`` with ``agg_func`` of ``value`` over all preceding rows in the group.

    ``order`` must be unique within a group, and ``block`` must be non-decreasing in ``order``. The
    first row of each group gets null. ``rows`` is read twice. For groups with very many blocks,
    increase ``levels`` to group the blocks recursively into coarser ones.
    """
    blocked_rows = rows.withColumns({"_block": block, "_value": value})
    preceding_frame = (Window.unboundedPreceding, -1)
    block_totals = blocked_rows.groupBy(*keys, col("_block").alias("_number")).agg(
        agg_func("_value").alias("_total")
    )
    if levels > 1:
        next_level_kwargs = {
            "block": shiftright("_number", BLOCK_BITS),
            "keys": keys,
            "levels": levels - 1,
        }
        prefix_totals = with_preceding_aggregate(
            block_totals,
            "_sum",
            agg_func,
            col("_total"),
            order="_number",
            **next_level_kwargs,
        )
    else:
        group_window = (
            Window.partitionBy(*keys).orderBy("_number").rowsBetween(*preceding_frame)
        )
        prefix_totals = block_totals.withColumn(
            "_sum", agg_func("_total").over(group_window)
        )
    carry_rows = prefix_totals.drop("_total").withColumnsRenamed(
        {"_number": "_block", "_sum": "_value"}
    )

    # Prepend the aggregate of the preceding blocks to each block as an extra row to avoid a join.
    block_window = Window.partitionBy(*keys, "_block").orderBy(desc("_carried"), order)
    return (
        union_by_name([blocked_rows, carry_rows.withColumn("_carried", lit(True))])
        .withColumn(
            name, agg_func("_value").over(block_window.rowsBetween(*preceding_frame))
        )
        .filter(col("_carried").isNull())
        .drop("_block", "_value", "_carried")
    )


def find_consecutive_runs(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    measures: Mapping[str, AggregateFunction],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Find each group's maximal runs of consecutive integer positions (gaps and islands).

    Positions must be unique within a group. Returns each run's ``first`` and ``last`` position,
    its ``length`` and each of ``measures`` aggregated over its rows.
    """
    single_row_runs = rows.select(
        *keys,
        col(position_col).alias("first"),
        col(position_col).alias("last"),
        lit(1).alias("length"),
        *measures,
    )
    block = shiftright("first", block_bits)
    block_runs = _merge_adjacent_runs(single_row_runs, keys, block, measures)

    # Only runs that touch a block boundary can continue into another block.
    offset_mask = (1 << block_bits) - 1
    is_interior = (col("first").bitwiseAND(offset_mask) != 0) & (
        col("last").bitwiseAND(offset_mask) != offset_mask
    )
    return _merge_adjacent_runs(block_runs, keys, when(is_interior, block), measures)


def _merge_adjacent_runs(
    runs: DataFrame,
    keys: Sequence[str],
    scope: Column,
    measures: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Merge runs that have no gap between them, within each group and ``scope``."""
    window = Window.partitionBy(*keys, "_scope").orderBy("first")
    return (
        runs.withColumn("_scope", scope)
        .withColumn("_skipped", col("last") - F.sum("length").over(window))
        .groupBy(*keys, "_scope", "_skipped")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
            *(agg_func(name).alias(name) for name, agg_func in measures.items()),
        )
        .drop("_scope", "_skipped")
    )


def find_gaps(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Find maximal ranges (``first``, ``last``) of missing positions below each group's maximum.

    Positions are 1-based and may repeat. A block has at most 2 ** ``block_bits`` distinct ones.
    """
    blocks = rows.groupBy(
        *keys, shiftright(position_col, block_bits).alias("block")
    ).agg(sort_array(collect_set(position_col)).alias("present"))
    previous_max = lag("high", 1, 0).over(Window.partitionBy(*keys).orderBy("block"))
    between_blocks = blocks.select(
        *keys,
        "block",
        array_min("present").alias("low"),
        array_max("present").alias("high"),
    ).select(*keys, previous_max.alias("before"), col("low").alias("after"))
    within_blocks = blocks.select(
        *keys, "present", posexplode("present").alias("index", "after")
    ).select(*keys, get("present", col("index") - 1).alias("before"), "after")
    return (
        union_by_name([between_blocks, within_blocks])
        .select(
            *keys, (col("before") + 1).alias("first"), (col("after") - 1).alias("last")
        )
        .filter(col("first") <= col("last"))
    )
