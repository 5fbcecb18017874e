"""Table definitions and their storage layout as plain, day-partitioned Parquet files."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, spark_partition_id, when
from pyspark.sql.types import StructType

from turnmart.functions.dates import utc_day
from turnmart.runtime import use_write_settings
from turnmart.sources.evolution import (
    cast_to_schema,
    merge_schemas,
    find_incompatible_paths,
    quoted,
)
from turnmart.sources.files import literal

# A partition date as Spark formats it in the directory name. None denotes the null partition, or
# all rows of an unpartitioned table.
Day = str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A write can skip the shuffle if this fraction of rows lands in files of at least
# ``FULL_FILE_ROWS`` rows, and files average at least ``MEAN_FILE_ROWS`` rows.
FULL_FILE_RATIO = 0.75
FULL_FILE_ROWS = 5_000
MEAN_FILE_ROWS = 1_000


@dataclass(frozen=True)
class Table:
    """A table's name, key and storage layout.

    Attributes:
        name: The table's directory name in the warehouse.
        key: The key columns for upserts.
        partition_by: The date partition column, if the table is partitioned.
        day_of: If set, ``partition_by`` is derived as the UTC date of this timestamp column.
        cluster_by: The sort order within files.
        arrangement: How rows are distributed across write tasks. "balanced" writes evenly sized
            files, splitting large partitions across tasks. "daily" writes one file per day, for
            aggregates. "as is" suits rows already distributed evenly by input splits or a shuffle.
        gains_columns: Whether new incoming columns are added (schema evolution) or ignored.
    """

    name: str
    key: Sequence[str] = ()
    partition_by: str | None = None
    day_of: str | None = None
    cluster_by: Sequence[str] = ()
    arrangement: Literal["balanced", "daily", "as is"] = "balanced"
    gains_columns: bool = True

    def with_day(self, df: DataFrame) -> DataFrame:
        """Add the partition column if it is derived."""
        return (
            df.withColumn(self.partition_by, utc_day(self.day_of))
            if self.day_of
            else df
        )

    def without_day(self, df: DataFrame) -> DataFrame:
        """Drop the partition column if it is derived."""
        return df.drop(self.partition_by) if self.day_of else df

    def folder_of(self, path: str, day: Day) -> str:
        """Return the partition directory for ``day`` under ``path``."""
        return (
            f"{path}/{self.partition_by}={day or _NULL_PARTITION}"
            if self.partition_by
            else path
        )

    def days_among(self, names: Sequence[str]) -> list[Day]:
        """Parse partition dates from the entry names in a table directory."""
        if not self.partition_by:
            return [None] if names else []
        values = (name.partition("=")[2] for name in names)
        return [None if value == _NULL_PARTITION else value for value in values]

    def owns(self, name: str) -> bool:
        """Return whether a directory entry's name matches the table's layout."""
        return name.startswith(
            f"{self.partition_by}=" if self.partition_by else "part-"
        )

    def lies_by_day(self, df: DataFrame) -> bool:
        """Return whether ``df`` can be written without a shuffle. Runs a job over its dates only."""
        file_counts_df = (
            self.with_day(df).groupBy(spark_partition_id(), self.partition_by).count()
        )
        row_count = col("count")
        is_mostly_full = (
            F.sum(when(row_count >= FULL_FILE_ROWS, row_count))
            >= F.sum(row_count) * FULL_FILE_RATIO
        )
        with use_write_settings(df.sparkSession):
            return bool(
                file_counts_df.agg(
                    is_mostly_full & (avg(row_count) >= MEAN_FILE_ROWS)
                ).first()[0]
            )

    def spread(self, df: DataFrame) -> DataFrame:
        """Distribute ``df`` across write tasks according to the table's ``arrangement``."""
        if self.arrangement == "as is":
            return df
        if self.arrangement == "daily":
            num_partitions = df.sparkSession.sparkContext.defaultParallelism
            return df.repartition(num_partitions, self.partition_by)
        return df.hint("rebalance", *filter(None, [self.partition_by]))

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that partitions and clusters ``df`` without a shuffle."""
        if not self.partition_by:
            return df.write
        if self.cluster_by:
            df = df.sortWithinPartitions(self.partition_by, *self.cluster_by)
        return df.write.partitionBy(self.partition_by)

    def conform(self, df: DataFrame, stored_schema: StructType) -> DataFrame:
        """Cast ``df`` to the stored schema, appending new fields if the table allows them.

        Fields are matched by name at every nesting level, and missing fields are set to null.
        Existing files prevent type widening, which requires a rebuild.
        """
        if df.schema.toNullable() == stored_schema:
            return df
        merged_schema = merge_schemas(stored_schema, df.schema.toNullable())
        if paths := find_incompatible_paths(stored_schema, merged_schema, self.name):
            raise TypeError(
                f"The new rows do not fit the stored type of {', '.join(paths)}"
            )
        return cast_to_schema(
            df, merged_schema if self.gains_columns else stored_schema
        )


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = (
        lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def day_number(day: str) -> int:
    """Convert a date to days since the epoch. Supports years past 9999 from faulty clocks."""
    return int(np.datetime64(day, "D").astype(int))


def serialize_schema(df: DataFrame) -> str:
    """Serialize the schema of ``df`` to JSON, with all fields nullable as they are in storage."""
    return df.schema.toNullable().json()


def parse_schema(schema_json: str) -> StructType:
    """Parse a JSON schema produced by ``serialize_schema``."""
    return StructType.fromJson(json.loads(schema_json))


def read_parts(
    spark: SparkSession,
    path: str,
    schema: StructType,
    input_paths: Sequence[str],
    with_file: bool = False,
) -> DataFrame:
    """Read the given files or directories, possibly none, of the table at ``path``.

    ``with_file`` adds each row's source file name as ``_file``.
    """
    if input_paths:
        df = (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*map(literal, input_paths))
        )
        file_name = col("_metadata.file_name")
    else:
        df = create_empty_dataframe(spark, schema)
        file_name = lit("")
    # Restore the column order, since Spark moves the partition column to the end.
    df = df if df.columns == schema.names else df.select(*map(quoted, schema.names))
    return df.withColumn("_file", file_name) if with_file else df
