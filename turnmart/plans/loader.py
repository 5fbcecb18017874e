"""Incremental file ingestion and the end-to-end pipeline from the landing zone to the marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from turnmart.models.catalog import ALL_MODELS, Model
from turnmart.operators.joins import union_by_name
from turnmart.plans.staging import (
    QUARANTINE,
    STAGING,
    validate_load,
    load_time,
    stage_turns,
)
from turnmart.plans.transform import run_transform
from turnmart.runtime import cached, run_concurrently
from turnmart.schema import LOGGED_TURN_SCHEMA
from turnmart.sources.jsonl import get_rejected_lines
from turnmart.sources.landing import ARCHIVE_DIR, RAW_DIR, LandingZone
from turnmart.sources.tables import Table
from turnmart.sources.warehouse import Change, Warehouse

LEDGER = Table("file_ledger", key=("file_id",))
TRANSFORMED_LOADS = Table("transformed_loads", key=("loaded_at", "table_name"))


def run_from_files(
    warehouse: Warehouse,
    landing: LandingZone,
    models: Sequence[Model] = ALL_MODELS,
    schema: StructType = LOGGED_TURN_SCHEMA,
    autodetect: bool = False,
) -> None:
    """Stage and archive pending files, then transform any unprocessed loads.

    The first run builds the tables and later runs update them. With no pending files, a run is a
    no-op unless it resumes an interrupted run. With ``autodetect``, staging also keeps undeclared
    fields; a fact table includes them only if its model lists them.
    """
    ingest(warehouse, landing, schema=schema, autodetect=autodetect)
    pending = pending_loads(warehouse, models)
    day = col(STAGING.partition_by).cast("string")
    day_by_load = dict(
        STAGING.with_day(pending).select(unix_micros("loaded_at"), day).collect()
    )

    if not all(warehouse.exists(model.table) for model in models):
        staging = warehouse.read(STAGING)
    elif day_by_load:
        is_pending = col("loaded_at").isin(
            [timestamp_micros(lit(micros)) for micros in day_by_load]
        )
        staging = warehouse.read(STAGING, sorted(set(day_by_load.values()))).filter(
            is_pending
        )
    else:
        return
    run_transform(warehouse, staging, models)
    with warehouse.change([TRANSFORMED_LOADS]) as change:
        change.add(TRANSFORMED_LOADS, pending)


def pending_loads(warehouse: Warehouse, models: Sequence[Model]) -> DataFrame:
    """Return the unprocessed (``loaded_at``, ``table_name``) pairs for the loads in the ledger."""
    table_names = explode(lit([model.table.name for model in models]))
    candidates = (
        warehouse.read(LEDGER)
        .select("loaded_at")
        .distinct()
        .withColumn("table_name", table_names)
    )
    if not warehouse.exists(TRANSFORMED_LOADS):
        return candidates
    return candidates.join(
        warehouse.read(TRANSFORMED_LOADS), list(TRANSFORMED_LOADS.key), "left_anti"
    )


def ingest(
    warehouse: Warehouse,
    landing: LandingZone,
    listing: DataFrame | None = None,
    schema: StructType = LOGGED_TURN_SCHEMA,
    autodetect: bool = False,
) -> None:
    """Append valid lines from new uploads to staging, then archive the uploads.

    Only the first upload of each file name is loaded. Staged rows, quarantined lines and the
    ledger of processed uploads are committed in one change, so a restart loads nothing twice. An
    upload is archived only after it is recorded in the ledger. ``listing`` is an optional object
    store inventory with the same columns as ``LandingZone.listing``.
    """
    listing = landing.listing() if listing is None else listing
    with warehouse.change([STAGING, QUARANTINE, LEDGER]) as change:
        ledger = warehouse.read(LEDGER) if warehouse.exists(LEDGER) else None
        uploads = change.hold(find_new_uploads(listing, ledger))
        if ledger is None or not uploads.isEmpty():
            _load_uploads(change, landing, uploads, schema, autodetect)
    pending_uploads = listing.filter(col("folder") == RAW_DIR)
    landing.archive(
        pending_uploads.join(warehouse.read(LEDGER), "file_id", "left_semi")
    )


def find_new_uploads(listing: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Return pending uploads that are not in the ledger, each with the ``status`` to record."""
    pending_uploads = listing.filter(col("folder") == RAW_DIR)
    processed_names = [listing.filter(col("folder") == ARCHIVE_DIR).select("file_name")]
    if ledger is not None:
        pending_uploads = pending_uploads.join(ledger, "file_id", "left_anti")
        processed_names.append(ledger.select("file_name"))
    grouped_by_name = union_by_name([pending_uploads, *processed_names]).groupBy(
        "file_name"
    )
    history = grouped_by_name.agg(
        bool_or(col("file_id").isNull()).alias("handled"),
        min_by("file_id", struct("landed_at", "file_id")).alias("first_upload"),
    )
    status = (
        when(col("handled"), "already_archived")
        .when(col("file_id") == col("first_upload"), "loaded")
        .otherwise("repeat_upload")
    )
    return pending_uploads.join(history, "file_name").select(
        "file_id", "file_name", "entry", status.alias("status")
    )


def _load_uploads(
    change: Change,
    landing: LandingZone,
    uploads: DataFrame,
    schema: StructType,
    autodetect: bool,
) -> None:
    now = load_time()
    lines = landing.lines(uploads.filter(col("status") == "loaded"))
    validated = validate_load(lines, schema, autodetect)
    with cached(validated):
        line_counts = validated.groupBy("entry").agg(
            count_if(col("reason").isNull()).alias("rows_loaded"),
            count("reason").alias("bad_lines"),
        )
        outputs = {
            QUARANTINE: get_rejected_lines(validated).join(
                uploads.drop("status"), "entry"
            ),
            LEDGER: uploads.join(line_counts, "entry", "left").fillna(0),
        }

        def append(table: Table) -> None:
            if table is STAGING:
                stage_turns(change, validated, schema, now)
            else:
                change.add(
                    table, outputs[table].drop("entry").withColumn("loaded_at", now)
                )

        run_concurrently(landing.spark, append, [STAGING, *outputs])
