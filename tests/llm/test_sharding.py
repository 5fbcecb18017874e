"""Compare extendible hashing with a reference that splits buckets recursively."""

import os
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    query_sample_rows,
)
from turnmart.llm import queries
from turnmart.llm.sharding import assign_shards, write_shards

ROWS = [(n, generate_text(n, 5 + n % 30)) for n in range(100, 3100)]


def reference_salted_rows(rows, max_bytes):
    for (doc_id, text, row_hash), count in Counter(map(tuple, rows)).items():
        fits_in_shard = count * len((text or "").encode()) <= max_bytes
        address = row_hash % 2**64 >> 2 | 1 << 62
        seed = xxhash.xxh64_intdigest(address.to_bytes(8, "little"), 42)
        for salt in range(count):
            salted_hash = xxhash.xxh64_intdigest(salt.to_bytes(8, "little"), seed)
            yield doc_id, text, row_hash if fits_in_shard else salted_hash


def split(rows, max_bytes, shard_id=1, depth=0):
    shard_bytes = sum(len((text or "").encode()) for _, text, _ in rows)
    if shard_bytes <= max_bytes or len({row_hash for *_, row_hash in rows}) == 1:
        return [
            (doc_id, text, shard_id, depth, shard_bytes) for doc_id, text, _ in rows
        ]
    buckets = (
        [row for row in rows if row[2] >> (63 - depth) & 1 == bit] for bit in (0, 1)
    )
    low, high = (
        split(bucket, max_bytes, 2 * shard_id + bit, depth + 1)
        for bit, bucket in enumerate(buckets)
    )
    return low + high


@pytest.mark.parametrize("limit", [300, 20_000, 10**9])
def test_only_oversized_buckets_are_split(spark, limit):
    docs_df = documents(spark, [*ROWS, *EDGE_CASE_ROWS])
    hashed_rows = docs_df.select("doc_id", "text", xxhash64("doc_id", "text")).collect()
    shards_df = assign_shards(docs_df, limit)
    columns = ("doc_id", "text", "shard_id", "shard_depth", "shard_bytes")
    assert_rows_equal(
        shards_df.select(*columns),
        split(list(reference_salted_rows(hashed_rows, limit)), limit),
    )


def test_duplicate_texts_and_null_ids_do_not_skew_shards(spark):
    rows = [(n, "the same text") for n in range(500)] + [
        (None, text) for _, text in ROWS[:500]
    ]
    assert (
        assign_shards(documents(spark, rows), 1000).agg(F.max("shard_bytes")).first()[0]
        <= 1000
    )


def test_duplicates_over_size_limit_are_salted_independently_of_partitioning(spark):
    input_df = documents(spark, [*ROWS, *[(7, "the very same row")] * 1500]).drop(
        "shard_id"
    )
    shards_df, repartitioned_shards_df = (
        assign_shards(df, 2000) for df in (input_df, input_df.repartition(5))
    )
    assert_rows_equal(shards_df, repartitioned_shards_df)
    assert_rows_equal(shards_df.select(*input_df.columns), input_df)
    sizes = (
        shards_df.groupBy("shard_id", "shard_bytes")
        .agg(F.sum(octet_length("text")))
        .collect()
    )
    assert all(
        reported_bytes == actual_bytes <= 2000
        for _, reported_bytes, actual_bytes in sizes
    )


def test_adding_data_moves_rows_only_to_descendant_shards(spark):
    before, after = (
        dict(
            assign_shards(documents(spark, rows), 9000)
            .select("doc_id", "shard_id")
            .collect()
        )
        for rows in (ROWS[:2000], ROWS)
    )
    assert any(after[doc_id] != shard_id for doc_id, shard_id in before.items())
    assert all(
        bin(after[doc_id]).startswith(bin(shard_id))
        for doc_id, shard_id in before.items()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_write_shards_preserves_rows_and_partitions_by_shard_id(spark, tmp_path, rows):
    input_df = documents(spark, rows).drop("shard_id")
    output_df = write_shards(input_df, str(tmp_path / "shards"), 500)
    assert_rows_equal(output_df.select(*input_df.columns), input_df)
    partition_dirs = {
        name for name in os.listdir(tmp_path / "shards") if name.startswith("shard_id")
    }
    assert partition_dirs == {f"shard_id={row.shard_id}" for row in output_df.collect()}


def test_shard_query_returns_every_document_with_byte_size(spark, sample):
    actual_df = queries.document_shards(spark, sample).select("doc_id", "n_bytes")
    assert_rows_equal(
        actual_df,
        query_sample_rows(sample, "SELECT doc_id, strlen(text) FROM documents"),
    )
