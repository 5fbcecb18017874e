"""Pure-Python reference implementation of raw log line parsing and validation."""

import json
import re
from datetime import datetime

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StructType,
    TimestampType,
)

from turnmart.schema import LOGGED_TURN_SCHEMA

_ZONED_TIMESTAMP_PATTERN = re.compile(
    r"[\d-]{10}T[\d:]{5}(:\d\d([.,]\d+)?)?[Z+-][\d:]*"
)
_PYTHON_TYPES = {
    "string": [str],
    "bigint": [int],
    "double": [int, float],
    "boolean": [bool],
}


def instant(value: object) -> datetime:
    """Parse an ISO 8601 timestamp with a time zone, raising ValueError for anything else."""
    if not isinstance(value, str) or not _ZONED_TIMESTAMP_PATTERN.fullmatch(value):
        raise ValueError(value)
    return datetime.fromisoformat(value)


def convert_to_type(value: object, data_type: DataType = LOGGED_TURN_SCHEMA) -> object:
    """Convert a JSON value to its declared type, raising ValueError on a type mismatch."""
    if value is None:
        return None
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: convert_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [convert_to_type(item, data_type.elementType) for item in value]
    if isinstance(data_type, TimestampType):
        return instant(value)
    if type(value) not in _PYTHON_TYPES.get(data_type.simpleString(), []):
        raise ValueError(value)
    if isinstance(data_type, LongType) and not -(2**63) <= value < 2**63:
        raise ValueError(value)
    return float(value) if isinstance(data_type, DoubleType) else value


def _reject_constant(name: str) -> None:
    raise ValueError(name)


def classify_line(line: str) -> str:
    """Return 'blank', 'good', or the line's rejection reason."""
    if not line.strip(" "):
        return "blank"
    try:
        value = json.loads(line, parse_constant=_reject_constant)
    except ValueError:
        return "not_json"
    if not isinstance(value, dict):
        return "not_object"
    try:
        convert_to_type(value)
    except ValueError:
        return "wrong_type"
    return "good"


def parse_valid_turns(lines: list[dict]) -> list[dict]:
    """Parse each valid line into a turn, merged with the line's original columns."""
    valid_lines = (line for line in lines if classify_line(line["line_text"]) == "good")
    return [
        {**line, **convert_to_type(json.loads(line["line_text"]))}
        for line in valid_lines
    ]


def fields(value: object, path: str = "") -> set[tuple[str, str]]:
    """Return (path, type) pairs for a JSON value and all nested values, skipping nulls."""
    if isinstance(value, dict):
        nested_types = (fields(item, f"{path}.{name}") for name, item in value.items())
        return {(path, "object")}.union(*nested_types)
    if isinstance(value, list):
        return {(path, "array")}.union(*(fields(item, f"{path}[]") for item in value))
    if value is None:
        return set()
    try:
        instant(value)
    except ValueError:
        return {
            (
                path,
                {str: "string", int: "long", float: "double", bool: "boolean"}[
                    type(value)
                ],
            )
        }
    return {(path, "timestamp")}
