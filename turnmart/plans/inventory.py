"""Row counts and storage statistics, computed from the warehouse tables after a run."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
)

from turnmart.functions.dates import start_day
from turnmart.functions.turns import top_score
from turnmart.models.catalog import (
    ALL_MODELS,
    COSTS,
    DOCUMENTS,
    EVALUATIONS,
    PERFORMANCE,
    SUCCESS,
    TURNS,
    Model,
)
from turnmart.operators.joins import null_safe_join, union_by_name
from turnmart.plans.staging import STAGING
from turnmart.runtime import run_concurrently
from turnmart.schema import LOGGED_TURN_SCHEMA, TURN_KEY
from turnmart.sources.tables import Table
from turnmart.sources.warehouse import Warehouse

# For each mart, the column that counts the fact rows it aggregates.
MART_COUNT_COLUMNS = {
    PERFORMANCE: "total_conversations",
    COSTS: "query_count",
    SUCCESS: "total_evaluations",
}
FACT_COUNT_COLUMNS = {
    TURNS: "turns",
    DOCUMENTS: "documents",
    EVALUATIONS: "evaluations",
}

_FILE_STATS_SCHEMA = pa.schema(
    {"table_name": "string", "day": "string", "files": "int64", "bytes": "int64"}
)


def flatten_staged_turns(staging: DataFrame) -> DataFrame:
    """Flatten staged turns, replacing the two array columns with their sizes and maximum values."""
    count_aliases = {
        "retrieved_docs": "document_count",
        "evaluations": "evaluation_count",
    }
    return staging.select(
        *(name for name in LOGGED_TURN_SCHEMA.names if name not in count_aliases),
        *(
            array_size(array).cast("long").alias(name)
            for array, name in count_aliases.items()
        ),
        top_score().alias("top_doc_score"),
        array_max("evaluations.timestamp").alias("last_evaluated_at"),
    )


def rows_per_table_and_day(warehouse: Warehouse) -> DataFrame:
    """Count stored rows and the fact rows they represent, per day, for each of the six tables."""

    def read_row_coverage(model: Model) -> DataFrame:
        fact_row_count = (
            col(MART_COUNT_COLUMNS[model]) if model in MART_COUNT_COLUMNS else lit(1)
        )
        return warehouse.scan(model.table).select(
            lit(model.table.name).alias("table_name"),
            col(model.table.partition_by).alias("day"),
            fact_row_count.alias("covered"),
        )

    return (
        union_by_name(run_concurrently(warehouse.spark, read_row_coverage, ALL_MODELS))
        .groupBy("table_name", "day")
        .agg(count("*").alias("row_count"), F.sum("covered").alias("rows_covered"))
    )


def count_covered_rows(warehouse: Warehouse, count_column: str) -> DataFrame:
    """Count the rows covered per day by staging and each of the six tables, as ``count_column``."""
    staging_counts = (
        warehouse.read(STAGING).groupBy(lit(STAGING.name), start_day()).count()
    )
    table_counts = rows_per_table_and_day(warehouse).drop("row_count")
    return table_counts.union(staging_counts).withColumnRenamed(
        "rows_covered", count_column
    )


def storage_per_day(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Count rows, distinct turn keys, files and bytes per non-empty day partition of ``tables``."""
    file_records = [
        dict(zip(_FILE_STATS_SCHEMA.names, (table.name, day, *totals), strict=True))
        for table in tables
        for day, totals in warehouse.file_totals(table).items()
    ]
    raw_file_stats = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(file_records, _FILE_STATS_SCHEMA)
    )
    keys = union_by_name(
        warehouse.scan(table).select(
            lit(table.name).alias("table_name"),
            col(table.partition_by).alias("day"),
            struct(*TURN_KEY).alias("key"),
        )
        for table in tables
    )
    row_counts = keys.groupBy("table_name", "day").agg(
        count("*").alias("rows"), count_distinct("key").alias("turn_keys")
    )
    file_stats = raw_file_stats.withColumn("day", col("day").cast("date"))
    return null_safe_join(row_counts, file_stats, ["table_name", "day"])


def _aggregate_by_day_and_version(
    warehouse: Warehouse, marts: Sequence[Model], *measures: Column
) -> DataFrame:
    """Compute fact row counts and mart ``measures`` for each day and version in any input table."""

    def read_model(model: Model) -> DataFrame:
        df = warehouse.scan(model.table).withColumnRenamed(
            model.table.partition_by, "day"
        )
        if model in FACT_COUNT_COLUMNS:
            return df.select(
                "day", "graph_version", lit(1).alias(FACT_COUNT_COLUMNS[model])
            )
        return df

    return (
        union_by_name(
            run_concurrently(warehouse.spark, read_model, [*FACT_COUNT_COLUMNS, *marts])
        )
        .groupBy("day", "graph_version")
        .agg(
            *(count(name).alias(name) for name in FACT_COUNT_COLUMNS.values()),
            *measures,
        )
    )


def compare_facts_to_mart_counts(warehouse: Warehouse) -> DataFrame:
    """Return fact row counts alongside the cost mart's turn count, per day and version."""
    query_count = coalesce(F.sum("query_count"), lit(0)).alias("query_count")
    return _aggregate_by_day_and_version(warehouse, [COSTS], query_count)


def compare_facts_to_mart_metrics(warehouse: Warehouse) -> DataFrame:
    """Return fact row counts and mart thread, slow-response and cost metrics per day and version."""
    metric_columns = ("unique_threads", "slow_responses_count", "total_daily_cost")
    measures = (F.max(name).alias(name) for name in metric_columns)
    return _aggregate_by_day_and_version(warehouse, [PERFORMANCE, COSTS], *measures)


def count_child_rows_per_turn(warehouse: Warehouse) -> DataFrame:
    """Return each stored turn with the number of documents and evaluations that share its key."""
    child_rows = union_by_name(
        warehouse.read(fact.table).select(
            *TURN_KEY, lit(1).alias(FACT_COUNT_COLUMNS[fact])
        )
        for fact in (DOCUMENTS, EVALUATIONS)
    )
    child_counts = child_rows.groupBy(*TURN_KEY).agg(
        count("documents").alias("documents"), count("evaluations").alias("evaluations")
    )
    turns = warehouse.read(TURNS.table).select(
        *TURN_KEY, "graph_version", "timestamp_start"
    )
    turns_with_counts = null_safe_join(turns, child_counts, TURN_KEY, "left")
    return turns_with_counts.fillna(0, ["documents", "evaluations"])
