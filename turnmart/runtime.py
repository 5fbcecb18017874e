"""Shared scratch space, session settings for writes, and concurrent job submission."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from turnmart.sources.files import FileStore, literal

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# Applied to every write by this library, regardless of how the session was built.
WRITE_SETTINGS = {
    # Unlike INT96, these timestamps have statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed partitions in joins and writes, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied to table writes unless the session overrides them.
STORAGE_DEFAULTS = {
    # Logs are mostly text, which zstd compresses much better than Snappy.
    "spark.sql.parquet.compression.codec": "zstd",
    # Each task sorts its rows by day. Rows are ten times larger in memory than in Parquet, so
    # Spark's default 128 MB partitions would spill to disk.
    "spark.sql.files.maxPartitionBytes": "32m",
}

_scratch_lock = threading.Lock()
_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[str, str]] = Counter()
_previous_settings: dict[tuple[str, str], str | None] = {}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings. The last thread to exit restores the previous values."""
    session_id = spark._jsparkSession.sessionUUID()
    with _settings_lock:
        for name, value in values.items():
            _previous_settings.setdefault(
                (session_id, name), spark.conf.get(name, None)
            )
            _setting_ref_counts[session_id, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in values:
                _setting_ref_counts[session_id, name] -= 1
                if not _setting_ref_counts[session_id, name]:
                    del _setting_ref_counts[session_id, name]
                    if (
                        previous_value := _previous_settings.pop((session_id, name))
                    ) is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, previous_value)


def use_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply ``WRITE_SETTINGS`` and ``STORAGE_DEFAULTS``."""
    storage_settings = {
        name: spark.conf.get(name, value) for name, value in STORAGE_DEFAULTS.items()
    }
    return settings(spark, WRITE_SETTINGS | storage_settings)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    with _scratch_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="turnmart-"))
        return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Make a folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    path = f"{get_checkpoint_dir(spark)}/turnmart-{uuid.uuid4().hex}"
    FileStore(spark, path).create_folder(path).discard_on_exit()
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, so they are computed only once.

    The result survives executor loss and has no lineage. Spark also knows its actual size, so
    a join broadcasts it only if it is small and shuffles it otherwise.
    """
    spark = rows.sparkSession
    return written(spark, rows, f"{create_scratch_dir(spark)}/rows")


def written(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back with ``spark``."""
    with settings(rows.sparkSession, WRITE_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(literal(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.count()
        yield
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent action per item concurrently, so stragglers don't idle the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
