"""Pack token pieces into fixed-size training sequences, using exact fits to reduce their number.

Spark computes a histogram of piece lengths, ``packing_plan`` turns the histogram into slots, and
each piece is assigned to a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    shiftright,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from turnmart.llm.packing_plan import PackingPattern, plan_sequences
from turnmart.operators.ordered import with_preceding_aggregate
from turnmart.runtime import materialize, get_shuffle_partitions

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "n_ranks",
    "copies",
    "first_sequence",
    "first_offset",
)


def assign_sequence_offsets(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``max_tokens``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    assigned in row hash order, so the result does not depend on partitioning. Duplicate rows each
    get their own position. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    hashed_pieces = materialize(
        pieces.select(
            "length", xxhash64(struct("*")).alias("lot"), struct("*").alias("row")
        )
    )
    # The histogram and slot table are bounded by the sequence capacity, regardless of piece count.
    patterns = plan_sequences(
        dict(hashed_pieces.groupBy("length").count().collect()), max_tokens
    )
    schema = pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    slots = spark.createDataFrame(
        pa.Table.from_pylist(list(_iter_pattern_slots(patterns)), schema)
    )

    block = shiftright("lot", 64 - get_shuffle_partitions(spark).bit_length())
    ranked_pieces = with_preceding_aggregate(
        hashed_pieces, "rank", F.sum, lit(1), order="lot", block=block, keys=["length"]
    )
    rank_in_slot = zeroifnull("rank") - col("first_rank")
    join_condition = (col("length") == col("slot_length")) & rank_in_slot.between(
        0, col("n_ranks") - 1
    )
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_slot, col("copies")
    )
    offset = col("first_offset") + rank_in_slot % col("copies") * col("length")
    return ranked_pieces.join(broadcast(slots), join_condition).select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def _iter_pattern_slots(patterns: Iterable[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield one slot per pattern and piece length, with the range of piece ranks assigned to it."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, copies in lengths.items():
            values = (
                length,
                next_rank[length],
                copies * repeats,
                copies,
                sequence_id,
                offset,
            )
            yield dict(zip(_SLOT_COLUMNS, values, strict=True))
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece positions."""
    piece_struct = struct("offset", "length", "doc_id", "piece", "ids")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        array_sort(collect_list(piece_struct)).alias("all")
    )
    return sequences.select(
        "sequence_id",
        aggregate("all.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        transform("all", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
