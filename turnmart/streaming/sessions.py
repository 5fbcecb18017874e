"""Streaming sessionization of turns by thread.

A late turn can merge two sessions of any age. Spark's ``session_window`` supports that only by
keeping all sessions in state and emitting them all in every batch. Here the stored table serves as
the state instead, and each batch rewrites only the sessions that its turns extend or merge.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from turnmart.functions.dates import MICROS_PER_SECOND, utc_day
from turnmart.functions.turns import turn_passed
from turnmart.operators.joins import semi_join, union_by_name
from turnmart.operators.sessions import (
    SESSION_GAP_SECONDS,
    merge_sessions,
    assign_session_ids,
    build_partial_sessions,
)
from turnmart.plans.merge import upsert
from turnmart.sources.tables import Table
from turnmart.sources.warehouse import Change, Warehouse
from turnmart.streaming import sink

SESSIONS = Table(
    "thread_sessions",
    ("thread_id", "last_start"),
    partition_by="last_day",
    day_of="last_start",
)


def thread_sessions(
    staging: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per session, including open ones. A gap over 30 minutes ends a session."""
    turns = staging.select(
        "thread_id", "timestamp_start", (~turn_passed()).alias("failed")
    )
    return sink.start(turns, warehouse, [SESSIONS], _upsert_sessions, every)


def _upsert_sessions(change: Change, turns: DataFrame) -> None:
    partial_sessions_df = build_partial_sessions(turns)
    if not change.warehouse.exists(SESSIONS):
        change.add(SESSIONS, merge_sessions(partial_sessions_df))
        return
    stored_df = _read_candidate_sessions(change.warehouse, turns).withColumn(
        "stored", lit(True)
    )
    has_new_turns = bool_or(col("stored").isNull()).over(
        Window.partitionBy("thread_id", "session")
    )
    combined_df = assign_session_ids(union_by_name([partial_sessions_df, stored_df]))
    affected_df = change.hold(
        combined_df.withColumn("grows", has_new_turns).filter("grows")
    )
    superseded_df = affected_df.filter("stored").select(*SESSIONS.key)
    upsert(change, SESSIONS, merge_sessions(affected_df), replaced=superseded_df)


def _read_candidate_sessions(warehouse: Warehouse, turns: DataFrame) -> DataFrame:
    """Read stored sessions for the threads in ``turns``, pruning partitions too old to be affected."""
    gap_micros = SESSION_GAP_SECONDS * MICROS_PER_SECOND
    cutoff = timestamp_micros(unix_micros(F.min("timestamp_start")) - gap_micros)
    first_day = turns.agg(utc_day(cutoff)).scalar()
    recent_df = warehouse.scan(SESSIONS).filter(col(SESSIONS.partition_by) >= first_day)
    return semi_join(SESSIONS.without_day(recent_df), turns.select("thread_id"))
