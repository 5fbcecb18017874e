"""Exactly-once sink that applies each micro-batch to a warehouse."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from turnmart.runtime import is_local, settings
from turnmart.sources.tables import Table
from turnmart.sources.warehouse import Change, Warehouse

STATE_PARTITIONS_KEY = "spark.turnmart.streaming.statePartitions"
LOCAL_STATE_PARTITIONS = "8"
CLUSTER_STATE_PARTITIONS = "200"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_UNLOAD_ON_COMMIT_KEY = "spark.sql.streaming.stateStore.unloadOnCommit"

_settings_lock = threading.Lock()


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[Table],
    apply_batch: Callable[[Change, DataFrame], object],
    every: str | None = None,
    *,
    state_on_disk: bool = False,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Start a streaming query that upserts each micro-batch into ``tables`` via ``apply_batch``.

    By default, the query processes the available data and stops. With a trigger interval such as
    ``every="1 minute"``, it keeps running. On restart, it resumes from a checkpoint named after
    the first table. Use ``prepare`` for transformations that are unsupported on streaming
    DataFrames and need the rows as they were read.

    Spark replays the last batch if the query stopped before committing it. To keep writes
    idempotent, the batch ID is stored in the same transaction as the rows, and a batch that has
    already been applied is skipped.
    """
    checkpoint_dir = f"_checkpoints/{tables[0].name}"
    last_batch_path = f"{checkpoint_dir}/last_applied_batch"
    warehouse.recover(tables)
    is_new_stream = not warehouse.files.exists(f"{warehouse.root}/{last_batch_path}")
    if is_new_stream and (
        existing_tables := [table.name for table in tables if warehouse.exists(table)]
    ):
        raise ValueError(
            f"A new stream cannot know which rows {', '.join(existing_tables)} already counted"
        )

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.change(tables) as change:
            # Even a replayed batch must be fully consumed, or Spark cannot commit its state.
            prepared_df = change.hold(prepare(batch_df))
            if warehouse.files.read_text(f"{warehouse.root}/{last_batch_path}") != str(
                batch_id
            ):
                apply_batch(change, prepared_df)
                change.note(last_batch_path, str(batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(apply_batch_once)
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    with _settings_lock, settings(
        spark, get_state_settings(spark, state_on_disk, ends=not every)
    ):
        return writer.start(checkpointLocation=f"{warehouse.root}/{checkpoint_dir}")


def get_state_settings(
    spark: SparkSession, on_disk: bool = False, ends: bool = False
) -> dict[str, str]:
    """Return the state store settings that a query copies from the session at startup.

    The number of state partitions is fixed when a stream first starts, and each partition writes
    files in every batch. Set it with ``STATE_PARTITIONS_KEY`` or ``spark.sql.shuffle.partitions``.
    If neither is set, a cluster uses Spark's default partition count, since it may have only a few
    of its cores at startup.

    A loaded state store holds threads, files and local disk, even for a while after its query
    stops. For a self-terminating query (``ends=True``), each task therefore unloads its state
    store on commit, unless the session config disables this.
    """
    num_partitions = spark.conf.get(STATE_PARTITIONS_KEY, None) or spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    )
    default_partitions = (
        LOCAL_STATE_PARTITIONS if is_local(spark) else CLUSTER_STATE_PARTITIONS
    )
    provider_conf = (
        {_STATE_PROVIDER_KEY: spark.conf.get(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)}
        if on_disk
        else {}
    )
    unload_conf = (
        {_UNLOAD_ON_COMMIT_KEY: spark.conf.get(_UNLOAD_ON_COMMIT_KEY, "true")}
        if ends
        else {}
    )
    return {
        _SHUFFLE_PARTITIONS_KEY: num_partitions or default_partitions,
        **provider_conf,
        **unload_conf,
    }
