"""Streaming deduplication over the full history of a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. The current timestamp is constant within a micro-batch, even on replay,
    so a row is new if and only if all its occurrences share one timestamp.
    """
    flagged_df = (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    return flagged_df.filter("is_new").drop("is_new")
