"""Count the fields in JSON lines by grouping the lines by inferred schema.

Spark has no expression that lists paths of arbitrary depth, but it can infer a line's schema (its
``shape``). Lines are counted per schema, and Python parses each distinct schema once. A line with
an ambiguous schema, such as one with a mixed-type array, is parsed from its raw text instead.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    when,
)

from turnmart.functions.json_values import (
    ISO_TIMESTAMP_PATTERN,
    ISO_ZONE,
    parse_single_value,
)
from turnmart.runtime import materialize, settings

_MONTH_DAY_PATTERN = (
    r"(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
_VALID_TIMESTAMP_PATTERN = (
    rf'"(?<!\\")[12]\d{{3}}-{_MONTH_DAY_PATTERN}T{_TIME_PATTERN}{ISO_ZONE}"'
)
# JSON has no timestamp type, so timestamps are replaced by a marker object for schema inference.
_TIMESTAMP_MARKER = "an instant"
_MARK = json.dumps({_TIMESTAMP_MARKER: True})
_MARK_SCHEMA = f"OBJECT<`{_TIMESTAMP_MARKER}`: BOOLEAN>"
# Possible unmarked timestamps, and empty objects that would be merged into a marker's schema.
_AMBIGUOUS_TEXT_PATTERNS = (r"-\d\dT\d", r"\\u00[2-7]", r"\{\s*\}")
# Mixed types, numeric types that may mix integers and floats, and quoted field names.
_AMBIGUOUS_SCHEMA_PATTERNS = ("VARIANT", "DOUBLE", r"DECIMAL\((?:19|[23]\d)", "`")


def count_line_shapes(lines_df: DataFrame) -> DataFrame:
    """Count lines per ``shape``, or per ``line_text`` where the schema is ambiguous."""
    marked_df = lines_df.withColumn(
        "marked", regexp_replace("line_text", _VALID_TIMESTAMP_PATTERN, _MARK)
    )
    schema = schema_of_variant(parse_single_value(col("marked")))
    inferred_df = marked_df.withColumn(
        "schema", replace(schema, lit(_MARK_SCHEMA), lit("INSTANT"))
    )
    is_ambiguous = (
        col("line_text").contains(_TIMESTAMP_MARKER)
        | greatest(*map(col("marked").rlike, _AMBIGUOUS_TEXT_PATTERNS))
        | greatest(*map(col("schema").rlike, _AMBIGUOUS_SCHEMA_PATTERNS))
    )
    normalized_schema = regexp_replace("schema", r"\(.*?\)", "")
    shapes_df = inferred_df.withColumn("shape", when(~is_ambiguous, normalized_schema))
    fallback_text = when(col("shape").isNull(), col("line_text")).alias("line_text")
    # Without case sensitivity, an array's schema merges fields whose names differ only in case.
    with settings(lines_df.sparkSession, {"spark.sql.caseSensitive": "true"}):
        return materialize(shapes_df.groupBy("shape", fallback_text).count())


def count_fields(
    lines_df: DataFrame, spell: Callable[[str], str], oversized: str
) -> DataFrame:
    """Count JSON object lines per ``path`` and ``value_type``, formatting names with ``spell``.

    ``oversized`` is the type reported for integers that overflow 64 bits. The helpers are nested
    so that executors do not need this package installed.
    """
    python_type_names = {
        dict: "object",
        list: "array",
        bool: "boolean",
        float: "double",
    }
    schema_type_names = {"BIGINT": "long", "DECIMAL": "double", "INSTANT": "timestamp"}
    match_timestamp = re.compile(ISO_TIMESTAMP_PATTERN, re.ASCII).fullmatch

    def extract_schema_fields(shape: str) -> set[tuple[str, str]]:
        fields, parent_paths, path = set(), [], ""
        for name, type_name, bracket in re.findall(r"(\w+): |(\w+)|([<>])", shape):
            if name:
                path = f"{parent_paths[-1]}.{spell(name)}"
            elif bracket == "<":
                parent_paths.append(path)
                path += "[]"
            elif bracket:
                parent_paths.pop()
            elif type_name != "VOID":
                fields.add((path, schema_type_names.get(type_name, type_name.lower())))
        return fields

    def infer_string_type(text: str) -> str:
        try:
            is_timestamp = match_timestamp(text) and datetime.fromisoformat(text)
        except ValueError:
            is_timestamp = False
        return "timestamp" if is_timestamp else "string"

    def extract_line_fields(line: str) -> set[tuple[str, str]]:
        try:
            # NaN and Infinity are not valid JSON; parse_constant=int rejects them.
            fields, stack = set(), [("", json.loads(line, parse_constant=int))]
        except (ValueError, RecursionError):
            return set()
        while stack:
            path, value = stack.pop()
            value_type = type(value)
            if value_type is str:
                fields.add((path, infer_string_type(value)))
            elif value_type is int:
                fields.add((path, "long" if -(2**63) <= value < 2**63 else oversized))
            elif value is not None:
                fields.add((path, python_type_names[value_type]))
                if value_type is dict:
                    stack += [
                        (f"{path}.{spell(name)}", item) for name, item in value.items()
                    ]
                elif value_type is list:
                    stack += [(f"{path}[]", item) for item in value]
        return fields

    def count_batch_fields(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for shape, line, line_count in zip(
                *batch.to_pydict().values(), strict=True
            ):
                fields = (
                    extract_schema_fields(shape)
                    if shape
                    else extract_line_fields(line or "")
                )
                counts.update(dict.fromkeys(fields, line_count))
            if rows := [
                {
                    "path": path.encode(errors="replace").decode(),
                    "value_type": value_type,
                    "lines": n,
                }
                for (path, value_type), n in counts.items()
                if path.startswith(".")
            ]:
                yield pa.RecordBatch.from_pylist(rows)

    return (
        count_line_shapes(lines_df.select("line_text"))
        .mapInArrow(count_batch_fields, "path string, value_type string, lines long")
        .groupBy("path", "value_type")
        .agg(F.sum("lines").alias("line_count"))
    )
