"""Readers for the training corpus tables, with helpers for document identity, folds and sampling."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

# Composite document key: rows with the same id but different text are different documents.
IDENTITY_COLUMNS = ("doc_id", "text_hash")

_SAMPLING_BUCKETS = 1 << 40


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id``, ``text`` and any metadata columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0 or 1), available for some ``doc_id`` values."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def identity() -> list[Column]:
    """Return the expressions that compute a document's ``IDENTITY_COLUMNS``."""
    return [col("doc_id"), xxhash64(text_or_empty()).alias("text_hash")]


def pack_with_identity(rows: DataFrame) -> DataFrame:
    """Add an ``identity`` key and nest the original columns in ``row`` to avoid name collisions."""
    return rows.select(struct(*identity()).alias("identity"), struct("*").alias("row"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(doc_id) % n_folds`` equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_documents(
    rows: DataFrame, labels_df: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents, returning ``doc_id``, ``label`` and ``text``.

    Sampling is deterministic and depends only on the ids. Null ids and labels other than 0 and 1
    are ignored. Rows are deduplicated by id, keeping the highest label and the text that sorts
    last.
    """
    valid_df = labels_df.filter(col(label).isin(0, 1) & col("doc_id").isNotNull())
    valid_df = valid_df.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    bucket = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
    # Prefilter so that the input to the single top-k task stays close to the sample size.
    candidates_df = valid_df.filter(
        bucket < _SAMPLING_BUCKETS * (2 * max_rows + 100) / max(valid_df.count(), 1)
    )
    sample_df = candidates_df.orderBy(bucket, "doc_id").limit(max_rows)
    texts_df = rows.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    labelled_df = texts_df.join(broadcast(sample_df), "doc_id")
    return labelled_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
