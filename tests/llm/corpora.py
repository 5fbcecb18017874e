"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row identity text_hash words start hash fingerprint score label training length lot rank "
    "address slot shard_id size shingle weight count copy at place tree path root turns"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne su ta ri vo pe da gu fé".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences and lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).strip()


# Covers null and duplicate ids, duplicate rows, and blank, very short, non-ASCII and long texts.
EDGE_CASE_ROWS = [
    (-5, None),
    (0, ""),
    (1, " \t\r\n\x0b\x0c"),
    (2, "One"),
    (3, "Two WORDS"),
    (
        4,
        "ÉCOLE İstanbul \u212a\u00a0straße e\u0301 \u0301x 日本語 😀\x00\x1c<|endoftext|>it's",
    ),
    (5, generate_text("repeated", 40)),
    (5, generate_text("repeated", 40)),
    (5, generate_text("same id", 40)),
    (None, generate_text("no id", 40)),
    (None, None),
    (6, generate_text("long", 30_000)),
    (2**62, "x" * 20_000),
]


def table(spark: SparkSession, rows: Iterable[tuple], **column_types: str) -> DataFrame:
    """Create a multi-partition DataFrame with the given columns plus ``CONFLICTING_COLUMNS``."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in column_types
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, rows, doc_id="int64", text="string")


def reference_tokenize(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def connect_corpus_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each corpus table in ``data_dir``."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "conversations"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query_sample_rows(
    data_dir: str, sql: str = "SELECT doc_id, text FROM documents"
) -> list[tuple]:
    """Run a query on the tables in ``data_dir`` and return its rows (by default, all documents)."""
    return connect_corpus_duckdb(data_dir).sql(sql).fetchall()
