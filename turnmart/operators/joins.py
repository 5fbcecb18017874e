"""Joins and unions for tables in which null is a key value like any other."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from turnmart.runtime import get_shuffle_partitions

MAX_BROADCAST_BYTES = 128 << 20
# At most 32 MiB of bits, which let one stranger in forty pass for 30 million keys.
BLOOM_WORDS = 1 << 22


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """A generous measure of the room that a row's ``columns`` take."""
    return octet_length(to_json(struct(*columns), {"ignoreNullFields": "false"}))


def is_broadcastable(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``rows``, measured by a job, may be broadcast."""
    (size,) = rows.agg(zeroifnull(F.sum(estimate_row_bytes(rows.columns)))).first()
    return size <= max_bytes


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, marked for a broadcast join if they are small enough.

    Larger ones are joined by a shuffle, whose hot partitions adaptive execution splits.
    """
    return broadcast(rows) if is_broadcastable(rows) else rows.hint("merge")


def semi_join(
    rows: DataFrame, keys: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """The ``rows`` that match a row of ``keys``.

    Few keys are broadcast. Many are joined by a shuffle, but only to the rows that pass their
    Bloom filter, so the shuffle follows the number of keys and not that of the rows.
    """
    if is_broadcastable(keys, max_bytes):
        return null_safe_join(rows, broadcast(keys), keys.columns, "left_semi")
    likely, _ = split_by_bloom_filter(rows, keys)
    return null_safe_join(
        likely, keys.distinct().hint("merge"), keys.columns, "left_semi"
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, unshuffled, into those that may match a row of ``keys`` and those that don't.

    This is a blocked Bloom filter: each key sets four bits in one of ``BLOOM_WORDS`` longs, which
    bounds what is broadcast however many keys there are.
    """
    types = rows.schema.toNullable()
    hashed = xxhash64(*(col(key).cast(types[key].dataType) for key in keys.columns))
    word = pmod(hashed, lit(BLOOM_WORDS))
    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, shiftright(hashed, n)) for n in range(40, 64, 6)
    )
    mask = reduce(lambda some, more: some.bitwiseOR(more), bits)
    words = broadcast(
        keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    passes = (word == col("_word")) & (col("_bits").bitwiseOR(mask) == col("_bits"))
    return rows.join(words, passes, "left_semi"), rows.join(words, passes, "left_anti")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An inner or left equi-join in which null matches null and each key column appears once.

    Both sides of such a join are shuffled anew, which adaptive execution needs in order to split
    a hot key. It cannot split a plain join of rows to their own totals, which are in place already.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a ``table`` that is unique in ``keys``, spreading every key over all tasks.

    Rows are salted by their columns ``salt_by``, or by all. A table row is copied only to the salts
    that ask for it: a rare key costs one copy, a hot key one per partition. ``rows`` is read twice.
    """
    salt = pmod(
        xxhash64(*(salt_by or rows.columns)),
        lit(get_shuffle_partitions(rows.sparkSession)),
    )
    salted = rows.withColumn("_salt", salt)
    asked = null_safe_join(salted.select(*keys, "_salt").distinct(), table, keys)
    return null_safe_join(salted, asked, [*keys, "_salt"], how).drop("_salt")


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of ``frames``, matched by column name; a column that one lacks is null there."""
    return reduce(
        lambda top, more: top.unionByName(more, allowMissingColumns=True), frames
    )
