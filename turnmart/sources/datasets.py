"""Readers for the input tables, each stored in the data directory as ``NAME.parquet``.

Schemas are explicit, so reads trigger no schema inference job and missing columns read as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from turnmart.schema import STAGED_TURN_SCHEMA, TOKEN_COUNTS

LOG_FILE_SCHEMA = "file_id long, file_name string, folder string, landed_at timestamp"
LOG_LINE_SCHEMA = "file_id long, line_no long, line_text string"
TOKEN_PRICE_SCHEMA = ", ".join(
    ["graph_version string", *(f"{k}_price double" for k in TOKEN_COUNTS)]
)


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested staging table, which has one row per delivery of a turn."""
    return _read(spark, data_dir, "daily_load", STAGED_TURN_SCHEMA)


def next_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging table for subsequent runs, which adds the ``client_region`` column."""
    schema = StructType(
        [*STAGED_TURN_SCHEMA, StructField("client_region", StringType())]
    )
    return _read(spark, data_dir, "next_load", schema)


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the object store's listing of uploaded log files."""
    return _read(spark, data_dir, "log_files", LOG_FILE_SCHEMA)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the uploaded log files."""
    return _read(spark, data_dir, "log_lines", LOG_LINE_SCHEMA)


def token_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each priced version's price per million tokens for the four token types."""
    return _read(spark, data_dir, "token_prices", TOKEN_PRICE_SCHEMA)
