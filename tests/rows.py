"""Builders for small test inputs. All turns, documents and evaluations are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from turnmart.schema import STAGED_TURN_SCHEMA, TOKEN_COUNTS

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_STAGING_SCHEMA = to_arrow_schema(STAGED_TURN_SCHEMA)
SCHEMAS = {
    "daily_load": _STAGING_SCHEMA,
    "next_load": _STAGING_SCHEMA.append(pa.field("client_region", pa.string())),
    "log_files": pa.schema(
        {
            "file_id": "int64",
            "file_name": "string",
            "folder": "string",
            "landed_at": _UTC_TIMESTAMP,
        }
    ),
    "log_lines": pa.schema(
        {"file_id": "int64", "line_no": "int64", "line_text": "string"}
    ),
    "token_prices": pa.schema(
        {
            "graph_version": "string",
            **{f"{token_type}_price": "double" for token_type in TOKEN_COUNTS},
        }
    ),
}


def january_date(day: int) -> date:
    """Return the date for the given day of January 2025."""
    return date(2025, 1, day)


def january_timestamp(day: int, time: str = "12:00") -> datetime:
    """Return a UTC timestamp for the given day and time in January 2025."""
    return datetime.fromisoformat(f"{january_date(day)}T{time}").replace(tzinfo=UTC)


def turn(thread: str | None, start: datetime | None, **fields) -> dict:
    """Build a thread's first turn, costing 4.0 at default prices; ``fields`` add or override values."""
    return {
        "run_id": "run",
        "thread_id": thread,
        "turn_index": 0,
        "graph_version": "i1.0.0",
        "timestamp_start": start,
        **dict.fromkeys(TOKEN_COUNTS.values(), 1_000_000),
        "loaded_at": january_timestamp(20),
        **fields,
    }


def document(doc_id: str, **fields) -> dict:
    """Build a retrieved document record."""
    return {
        "content": f"text of {doc_id}",
        "score": 0.5,
        "metadata": {"id": doc_id},
        **fields,
    }


def make_evaluation(
    node: str, evaluated_at: datetime | None, passed: bool | None = True, **fields
) -> dict:
    """Build an evaluation record for a node."""
    field_names = ("node_name", "evaluator_name", "timestamp", "overall_success")
    return {**dict(zip(field_names, (node, "first", evaluated_at, passed))), **fields}


def create_staging_df(spark: SparkSession, *turns: dict) -> DataFrame:
    """Create a staging DataFrame from the given turns."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(turns), SCHEMAS["next_load"])
    )


def as_line(logged: dict) -> str:
    """Serialize a turn as a JSON log line, omitting ``loaded_at``."""
    fields = {name: value for name, value in logged.items() if name != "loaded_at"}
    return json.dumps(fields, default=datetime.isoformat)


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows as one Parquet file with the schema of an input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), path)


def write_dataset(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def snapshot_data_files(directory: str) -> set[str]:
    """Return the relative path and modification time of each Parquet file under a directory."""
    paths = Path(directory).rglob("*.parquet")
    return {
        f"{path.relative_to(directory)} {path.stat().st_mtime_ns}" for path in paths
    }
