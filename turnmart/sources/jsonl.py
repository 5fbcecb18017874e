"""Read and validate raw JSONL lines, and parse the valid ones into turns.

A DataFrame of lines has a ``line_text`` column, plus any columns that identify the line's source.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    replace,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from turnmart.functions.json_values import parse_record
from turnmart.schema import LOGGED_TURN_SCHEMA
from turnmart.sources.files import literal


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every line of the given files and directories, with its ``source_file``.

    Globs are not expanded. Large files are split across tasks, and compressed ones decompressed.
    """
    lines_df = spark.read.text(
        [literal(path) for path in paths], recursiveFileLookup=True
    )
    # The path is a URI, in which a plus sign is a literal and not an encoded space.
    source_file = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return lines_df.select(
        source_file.alias("source_file"), col("value").alias("line_text")
    )


def validate_lines(
    lines_df: DataFrame,
    schema: StructType = LOGGED_TURN_SCHEMA,
    keep_good_text: bool = False,
) -> DataFrame:
    """Return the non-blank lines, each with its parsed ``record`` or rejection ``reason``.

    A line is valid if it is one JSON object whose declared fields, at any depth, are absent, null
    or of the declared type. Duplicate keys resolve to their last value; Spark supports that only
    through a setting, which this function enables for the session.
    """
    lines_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = col("line_text")
    # Filters are not pushed down through a generator, so none of them re-parses the line.
    parsed = inline(array(parse_record(text, schema)))
    validated_df = lines_df.filter(trim(text) != "").select("*", parsed)
    if keep_good_text:
        return validated_df
    return validated_df.withColumn("line_text", when(col("reason").isNotNull(), text))


def get_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated_df.filter(col("reason").isNull())


def get_valid_turns(validated_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the declared fields of every valid line, followed by the ``keep`` columns."""
    return get_valid_lines(validated_df).select("record.*", *keep)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return every rejected line, unchanged, with its source columns and ``reason``."""
    return validated_df.filter(col("reason").isNotNull()).drop("record")
