"""Sessionization using partial sessions that can be built separately and merged in any order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, unix_micros

from turnmart.functions.dates import MICROS_PER_SECOND, SECONDS_PER_MINUTE, time_bucket

SESSION_GAP_SECONDS = 30 * SECONDS_PER_MINUTE


def build_partial_sessions(
    turns: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each thread's turns into time buckets of ``gap_seconds``.

    ``turns`` needs ``thread_id``, ``timestamp_start`` and ``failed``. Turns in one bucket always
    share a session. The result has one row per thread and bucket, regardless of turn volume.
    """
    return (
        turns.dropna(subset=["thread_id", "timestamp_start"])
        .groupBy("thread_id", time_bucket("timestamp_start", gap_seconds).alias("slot"))
        .agg(
            F.min("timestamp_start").alias("session_start"),
            F.max("timestamp_start").alias("last_start"),
            count("*").alias("turns"),
            count_if("failed").alias("failed_turns"),
        )
        .drop("slot")
    )


def assign_session_ids(
    partial_sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Assign one ``session`` ID to a thread's rows that overlap or lie within ``gap_seconds``."""
    window = Window.partitionBy("thread_id").orderBy("session_start")
    last_activity = F.max("last_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("session_start") - unix_micros(last_activity)
    return (
        partial_sessions.withColumn(
            "opens", idle_micros > gap_seconds * MICROS_PER_SECOND
        )
        .withColumn("session", count_if("opens").over(window))
        .drop("opens")
    )


def merge_sessions(
    partial_sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge partial or existing sessions that get the same ID from ``assign_session_ids``."""
    return (
        assign_session_ids(partial_sessions, gap_seconds)
        .groupBy("thread_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_start").alias("last_start"),
            F.sum("turns").alias("turns"),
            F.sum("failed_turns").alias("failed_turns"),
        )
        .drop("session")
    )
