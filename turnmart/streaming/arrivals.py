"""Streaming readers for landing directories. ``options`` are passed to Spark's file source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct, xxhash64
from pyspark.sql.streaming import DataStreamReader

from turnmart.schema import STAGED_TURN_SCHEMA


def _create_stream_reader(
    spark: SparkSession, options: dict[str, str]
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    return spark.readStream.options(**{"maxFileAge": "36500d", **options})


def read_staged_turns(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream Parquet files using the staging schema."""
    return (
        _create_stream_reader(spark, options).schema(STAGED_TURN_SCHEMA).parquet(folder)
    )


def read_raw_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream lines of text files, each with its source file metadata and block offset."""
    lines_df = _create_stream_reader(spark, options).text(folder)
    return lines_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        "_metadata.file_name",
        col("_metadata.file_modification_time").alias("landed_at"),
        "_metadata.file_block_start",
        col("value").alias("line_text"),
    )


def with_place(batch: DataFrame) -> DataFrame:
    """Add ``place``, which orders lines within each file, to a ``read_raw_lines`` micro-batch.

    The text source has no line numbers, but each block is read sequentially by a single task.
    """
    position = struct("file_block_start", monotonically_increasing_id().alias("row"))
    return batch.withColumn("place", position).drop("file_block_start")
