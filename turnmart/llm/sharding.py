"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

A bucket holds the rows whose hash starts with its prefix. Only oversized buckets are split on the
next bit, so a row changes shard only when that shard exceeds the size limit.
A ``shard_id`` is a leading 1 bit followed by the prefix: 1 splits into 2 and 3, and 2 into 4 and 5.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from turnmart.llm.corpus import text_or_empty
from turnmart.operators.joins import broadcast_if_small, union_by_name
from turnmart.operators.ordered import with_preceding_aggregate
from turnmart.runtime import WRITE_SETTINGS, materialize, settings
from turnmart.sources.files import literal

MAX_SHARD_BYTES = 64 << 20
HASH_BITS = 62
BITS_PER_PASS = 11

_SHARD_COLUMNS = ("shard_id", "shard_depth", "shard_bytes")
_BUCKET_AGGREGATES = {"shard_bytes": F.sum, "lowest": F.min, "highest": F.max}


def assign_shards(
    documents: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    key: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Assign each row to a shard, adding ``shard_id``, ``shard_depth`` and ``shard_bytes``.

    Row size is the UTF-8 byte length of the text, or 0 for null. Rows with the same ``key``
    (null-safe) are co-located if they fit in one shard and salted otherwise, so a shard exceeds
    ``max_bytes`` only if it is a single oversized row. Existing shard columns are overwritten.
    """
    rows = documents.drop(*_SHARD_COLUMNS).select(
        _hash_key(*key),
        octet_length(text_or_empty()).alias("shard_bytes"),
        struct("*").alias("row"),
    )
    buckets = _split_oversized_buckets(materialize(rows.drop("row")), max_bytes)
    skewed_hashes = buckets.filter(col("shard_bytes") > max_bytes).select(
        col("lowest").alias("address")
    )
    if not skewed_hashes.isEmpty():
        rows = _salt_duplicate_hashes(rows, broadcast_if_small(skewed_hashes))
        buckets = _split_oversized_buckets(materialize(rows.drop("row")), max_bytes)
    depth = buckets.count().bit_length()
    join_condition = (_hash_prefix(lit(depth)) == col("slot")) & (
        _hash_prefix(col("shard_depth")) == col("shard_id")
    )
    directory = broadcast_if_small(
        _build_bucket_directory(buckets.drop("lowest"), depth)
    )
    return (
        rows.drop("shard_bytes")
        .join(directory, join_condition)
        .select("row.*", *_SHARD_COLUMNS)
    )


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write Parquet partitioned by shard to ``path``, which must not exist, and read it back."""
    spark = documents.sparkSession
    sharded = assign_shards(documents, max_bytes)
    with settings(spark, WRITE_SETTINGS):
        writer = sharded.hint("rebalance", "shard_id").write
        writer.parquet(path, partitionBy="shard_id", compression="zstd")
    return spark.read.schema(sharded.schema).parquet(literal(path))


def _hash_key(*key: Column | str) -> Column:
    hashed = shiftrightunsigned(xxhash64(*key), 64 - HASH_BITS)
    return hashed.bitwiseOR(1 << HASH_BITS).alias("address")


def _salt_duplicate_hashes(rows: DataFrame, skewed_hashes: DataFrame) -> DataFrame:
    """Salt ``skewed_hashes`` with a row number, as identical hashes cannot be split by prefix."""
    row_id = monotonically_increasing_id()
    duplicates = materialize(
        rows.join(skewed_hashes, "address", "semi").withColumn("serial", row_id)
    )
    partition_id = shiftright("serial", 33)
    numbered = with_preceding_aggregate(
        duplicates,
        "copy",
        F.sum,
        lit(1),
        order="serial",
        block=partition_id,
        keys=["address"],
    )
    salted = numbered.select(
        _hash_key("address", zeroifnull("copy")), "shard_bytes", "row"
    )
    return rows.join(skewed_hashes, "address", "anti").unionByName(salted)


def _shift_bits(value: Column | str, bits: Column, direction: str = "right") -> Column:
    return call_function(f"shift{direction}", value, bits)


def _hash_prefix(depth: Column, hash_column: str = "address") -> Column:
    """Return the id of the bucket that contains the hash at the given depth."""
    return _shift_bits(hash_column, HASH_BITS - depth)


def _split_oversized_buckets(entries: DataFrame, max_bytes: int) -> DataFrame:
    """Return the leaf buckets. Each pass splits on several bits, for oversized buckets only."""

    def should_split(shard_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (shard_bytes > max_bytes) & (min_hash != max_hash)

    sibling_window = Window.partitionBy(shiftright("shard_id", 1))
    flag_columns = {
        "splits": should_split(*map(col, _BUCKET_AGGREGATES)),
        "exists": (col("shard_depth") == 0)
        | should_split(
            *(
                agg(name).over(sibling_window)
                for name, agg in _BUCKET_AGGREGATES.items()
            )
        ),
    }
    leaf_buckets = []
    for min_depth in range(0, HASH_BITS + 1, BITS_PER_PASS):
        max_depth = min(min_depth + BITS_PER_PASS - 1, HASH_BITS)
        buckets = materialize(
            _bucket_totals(entries, min_depth, max_depth).withColumns(flag_columns)
        )
        leaf_buckets.append(buckets.filter(col("exists") & ~col("splits")))
        oversized = buckets.filter(col("splits") & (col("shard_depth") == max_depth))
        if oversized.isEmpty():
            break
        in_bucket = _hash_prefix(lit(max_depth)) == col("shard_id")
        entries = entries.join(
            broadcast_if_small(oversized.select("shard_id")), in_bucket, "semi"
        )
    return union_by_name(leaf_buckets).select(*_SHARD_COLUMNS, "lowest")


def _bucket_totals(entries: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Compute the size and hash range of each non-empty bucket in the inclusive depth range."""
    aggregates = [agg(name).alias(name) for name, agg in _BUCKET_AGGREGATES.items()]
    return (
        entries.withColumns({"lowest": col("address"), "highest": col("address")})
        .groupBy(_hash_prefix(lit(max_depth)).alias("deepest"))
        .agg(*aggregates)
        .withColumn("shard_depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy(
            _hash_prefix(col("shard_depth"), "lowest").alias("shard_id"), "shard_depth"
        )
        .agg(*aggregates)
    )


def _build_bucket_directory(buckets: DataFrame, depth: int) -> DataFrame:
    """Map each directory ``slot``, a hash prefix of ``depth`` bits, to its buckets.

    A shallower bucket fills several slots. Deeper buckets share a slot, so that a single oversized
    row cannot repeatedly double the directory size.
    """
    depth_diff = depth - col("shard_depth")
    start, end = (
        _shift_bits(col("shard_id") + offset, depth_diff, "left") for offset in (0, 1)
    )
    slots = when(depth_diff >= 0, sequence(start, end - 1))
    return buckets.withColumn(
        "slot", explode(slots.otherwise(array(_shift_bits("shard_id", -depth_diff))))
    )
