"""Load raw lines into the nested staging table and enforce its retention period."""

from datetime import UTC, datetime, timedelta
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from turnmart.functions.dates import utc_day
from turnmart.plans.merge import distinct_days
from turnmart.runtime import cached, run_concurrently
from turnmart.schema import LOGGED_TURN_SCHEMA
from turnmart.sources.detection import with_detected_schema
from turnmart.sources.evolution import (
    cast_to_schema,
    merge_schemas,
    find_incompatible_paths,
)
from turnmart.sources.jsonl import (
    get_rejected_lines,
    validate_lines,
    get_valid_lines,
    get_valid_turns,
)
from turnmart.sources.tables import Table
from turnmart.sources.warehouse import Change, Warehouse

STAGING = Table(
    "daily_load", partition_by="load_day", day_of="loaded_at", arrangement="as is"
)
QUARANTINE = Table("quarantine")

RETENTION = timedelta(days=3)


def load_time(loaded_at: datetime | None = None) -> Column:
    """Return ``loaded_at`` as a timestamp literal, defaulting to the current time."""
    return lit((loaded_at or datetime.now(UTC)).astimezone(UTC).isoformat()).cast(
        "timestamp"
    )


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    loaded_at: datetime | None = None,
    schema: StructType = LOGGED_TURN_SCHEMA,
    autodetect: bool = False,
) -> None:
    """Append valid ``lines`` to staging and invalid ones to the quarantine table.

    A line is valid if it conforms to ``schema``. By default only the schema's fields are stored.
    With ``autodetect``, all fields are stored, with types inferred from all valid lines.
    """
    now = load_time(loaded_at)
    validated = validate_load(lines, schema, autodetect)
    with warehouse.change([STAGING, QUARANTINE]) as change, cached(validated):
        steps = [
            lambda: stage_turns(change, validated, schema, now),
            lambda: change.add(
                QUARANTINE, get_rejected_lines(validated).withColumn("loaded_at", now)
            ),
        ]
        run_concurrently(warehouse.spark, call, steps)


def validate_load(lines: DataFrame, schema: StructType, autodetect: bool) -> DataFrame:
    """Validate ``lines`` against ``schema``. With ``autodetect``, valid lines are left unparsed."""
    validated = validate_lines(lines, schema, keep_good_text=autodetect)
    return validated.drop("record") if autodetect else validated


def stage_turns(
    change: Change, validated: DataFrame, schema: StructType, now: Column
) -> None:
    """Append the valid lines from ``validate_load`` to staging, adding new fields to its schema.

    If an existing type must be widened, staging is rewritten in full; it holds only a few days.
    """
    warehouse = change.warehouse
    existing = warehouse.read(STAGING) if warehouse.exists(STAGING) else None
    if "record" in validated.columns:
        turns = get_valid_turns(validated)
    else:
        existing_schema = (
            existing.drop("loaded_at").schema if existing else StructType()
        )
        reserved_columns = ["loaded_at", STAGING.partition_by]
        turns = with_detected_schema(
            get_valid_lines(validated), schema, reserved_columns, existing_schema
        )
    turns = turns.withColumn("loaded_at", now)
    merged_schema = existing and merge_schemas(existing.schema, turns.schema)
    if existing and find_incompatible_paths(
        existing.schema, merged_schema, STAGING.name
    ):
        change.rebuild(
            STAGING,
            cast_to_schema(turns, merged_schema).union(
                cast_to_schema(existing, merged_schema)
            ),
        )
    else:
        change.add(STAGING, turns)


def expire(
    warehouse: Warehouse, retention: timedelta = RETENTION, now: datetime | None = None
) -> None:
    """Delete loads that are at least ``retention`` old from the staging table.

    Without ``now``, age is measured from the latest load, so a stalled loader causes no data loss.
    Rows are rewritten only in the partition that contains the cutoff.
    """
    with warehouse.change([STAGING]) as change:
        as_of = load_time(now) if now else warehouse.high_water_mark(STAGING)
        cutoff = timestamp_micros(
            unix_micros(as_of) - retention // timedelta(microseconds=1)
        )
        day = col(STAGING.partition_by)
        is_expired = col("loaded_at") <= cutoff
        expired = warehouse.scan(STAGING).filter((day <= utc_day(cutoff)) & is_expired)
        if days := distinct_days(expired.select(day)):
            retained = warehouse.scan(STAGING, days).filter(
                (day == utc_day(cutoff)) & ~is_expired
            )
            change.add(STAGING, retained, replacing=days)


def count_rows_per_load(staging: DataFrame, count_column: str) -> DataFrame:
    """Count staged rows per load, as ``count_column``."""
    return staging.groupBy("loaded_at").agg(count("*").alias(count_column))
