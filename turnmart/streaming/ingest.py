"""Streaming ingestion of raw lines into the facts and marts, keeping each turn's latest delivery."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from turnmart.functions.turns import turn_number
from turnmart.models.catalog import (
    ALL_MODELS,
    Model,
    start_day_partitioned_table,
    get_tables,
)
from turnmart.operators.deduplicate import deduplicate_by_key
from turnmart.operators.joins import broadcast_if_small, null_safe_join, semi_join
from turnmart.plans.backfill import restate
from turnmart.plans.merge import upsert
from turnmart.plans.staging import QUARANTINE
from turnmart.runtime import run_concurrently
from turnmart.schema import CONVERSATION_KEY, TURN_KEY
from turnmart.sources.datasets import LOG_FILE_SCHEMA
from turnmart.sources.jsonl import get_rejected_lines, validate_lines, get_valid_turns
from turnmart.sources.tables import Table
from turnmart.sources.warehouse import Change, Warehouse
from turnmart.streaming import sink
from turnmart.streaming.arrivals import read_raw_lines, with_place

# The sort key for deliveries of the same turn; greater values are more recent.
DELIVERY_ORDER = ("landed_at", "file_id", "place")

# Tracks the source line of each stored turn. It also records the turn's day, which allows
# partition pruning on the facts. Files are sorted so that a batch can skip unrelated runs.
LATEST_DELIVERIES = replace(
    start_day_partitioned_table("standing_deliveries", TURN_KEY), cluster_by=TURN_KEY
)


def ingest_files(
    folder: str,
    warehouse: Warehouse,
    every: str | None = None,
    models: Sequence[Model] = ALL_MODELS,
    **source_options: str,
) -> StreamingQuery:
    """Upsert each turn's latest delivery into the facts, keeping the marts equal to a full rebuild.

    JSONL files arriving in ``folder`` are ordered by modification time, and lines by their
    position in the file. ``source_options`` are passed to Spark's file source, for example
    ``maxBytesPerTrigger``, or ``cleanSource`` and ``sourceArchiveDir`` to archive processed files.
    """
    checked = validate_lines(read_raw_lines(warehouse.spark, folder, **source_options))
    process_batch = partial(_ingest_batch, models=models)
    return sink.start(
        checked,
        warehouse,
        _get_output_tables(models),
        process_batch,
        every,
        prepare=with_place,
    )


def ingest_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    listing_path: str,
    every: str | None = None,
    models: Sequence[Model] = ALL_MODELS,
) -> StreamingQuery:
    """Ingest a stream of ``file_id``, ``line_no`` and ``line_text``, as in ``ingest_files``.

    The table at ``listing_path`` provides each file's arrival time and is reloaded for every batch;
    lines from unlisted files are ignored. Lines may arrive out of order: a line older than the
    stored delivery of its turn has no effect.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        files_df = (
            warehouse.spark.read.schema(LOG_FILE_SCHEMA)
            .parquet(listing_path)
            .drop("folder")
        )
        joined_df = batch_df.join(broadcast_if_small(files_df), "file_id")
        _ingest_batch(change, joined_df.withColumn("place", col("line_no")), models)

    return sink.start(
        validate_lines(lines),
        warehouse,
        _get_output_tables(models),
        process_batch,
        every,
    )


def _get_output_tables(models: Sequence[Model]) -> list[Table]:
    return [LATEST_DELIVERIES, QUARANTINE, *get_tables(models)]


def _ingest_batch(change: Change, checked: DataFrame, models: Sequence[Model]) -> None:
    latest_df = change.hold(
        _get_latest_deliveries(
            change.warehouse, get_valid_turns(checked, keep=DELIVERY_ORDER)
        )
    )
    key = [*CONVERSATION_KEY, turn_number()]
    superseded_df = latest_df.filter(col("stored").isNotNull()).select(
        *key, "stored.timestamp_start"
    )
    deliveries_df = latest_df.select(*key, "timestamp_start", *DELIVERY_ORDER)
    steps = [
        lambda: change.add(QUARANTINE, get_rejected_lines(checked).drop("place")),
        lambda: upsert(change, LATEST_DELIVERIES, deliveries_df, superseded_df),
        lambda: restate(
            change, lambda fact: fact.build(latest_df), superseded_df, models
        ),
    ]
    run_concurrently(change.warehouse.spark, call, steps)


def _get_latest_deliveries(warehouse: Warehouse, turns_df: DataFrame) -> DataFrame:
    """Join each turn's latest delivery in a batch to the ``stored`` one, dropping stale ones."""
    latest_df = deduplicate_by_key(turns_df, TURN_KEY, DELIVERY_ORDER)
    stored_delivery = struct(struct(*DELIVERY_ORDER).alias("order"), "timestamp_start")
    if not warehouse.exists(LATEST_DELIVERIES):
        return latest_df.withColumn("stored", when(lit(False), stored_delivery))
    run_id = col("run_id")
    min_id, max_id, has_null_id = turns_df.agg(
        F.min(run_id), F.max(run_id), bool_or(run_id.isNull())
    ).first()
    candidates_df = warehouse.read(LATEST_DELIVERIES).filter(
        run_id.between(min_id, max_id) | run_id.isNull() & bool(has_null_id)
    )
    stored_df = candidates_df.select(
        *CONVERSATION_KEY,
        (col("turn_index") - 1).alias("turn_index"),
        stored_delivery.alias("stored"),
    )
    matched_df = semi_join(stored_df, turns_df.select(*TURN_KEY))
    return null_safe_join(latest_df, matched_df, TURN_KEY, "left").filter(
        col("stored").isNull() | (struct(*DELIVERY_ORDER) > col("stored.order"))
    )
