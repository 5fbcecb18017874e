"""Detect near-duplicate documents by exact, tiled comparison of SimHash fingerprints.

Distinct fingerprints are partitioned into tiles of equal popcount. The Hamming distance between
two fingerprints is at least the difference of their popcounts, so only tiles whose popcounts are
within the radius are compared, using XOR and bit counts in NumPy.

To keep the work linear, tiles are compared only within groups. With the bits split into
``radius + k`` bands, fingerprints within the radius match on at least ``k`` (Manku et al., 2007),
so grouping by every combination of ``k`` bands misses no pair. ``k`` is the smallest value that
yields enough groups.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from turnmart.llm.batches import prepare_workers
from turnmart.llm.corpus import (
    IDENTITY_COLUMNS,
    pack_with_identity,
    identity,
    text_or_empty,
)
from turnmart.llm.shingles import (
    PackedBitCounter,
    ascii_lower,
    find_all_matches,
    shingle_starts,
    shingle_words,
)
from turnmart.operators.graph import connected_components
from turnmart.operators.joins import (
    broadcast_if_small,
    salted_join,
    split_by_bloom_filter,
)
from turnmart.runtime import materialize, get_shuffle_partitions

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
TILE_SIZE = 2048
WORD = r"[^\x20\x09-\x0D]+"

# A tenth of random fingerprints share the most common popcount, so those still fit in one tile.
_TILES_PER_GROUP = 8
_ROWS_PER_BLOCK = 32


def compute_fingerprints(
    documents: DataFrame, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's identity, 64-bit SimHash ``fingerprint`` and row count ``n_rows``.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's
    ``shingle_size``-word shingles, after ASCII lowercasing. Shorter texts form a single shingle,
    and texts with no words have a fingerprint of zero.
    """
    bit_counter = PackedBitCounter()
    start = col("start")
    shingle = concat_ws(" ", *shingle_words("words", start, shingle_size))
    bit_sums = [
        F.sum(packed_bits) for packed_bits in bit_counter.ballots("hash").values()
    ]
    return (
        documents.select(
            *identity(),
            find_all_matches(ascii_lower(text_or_empty()), WORD).alias("words"),
        )
        .withColumn("start", explode(shingle_starts("words", shingle_size)))
        .withColumn("hash", when(size("words") > 0, xxhash64(shingle)).otherwise(0))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            bit_counter.majority(bit_sums, F.count("*")).alias("fingerprint"),
            count_if(start == 0).alias("n_rows"),
        )
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each document's identity, ``fingerprint``, ``component_id`` and ``leads`` flag.

    Fingerprints within Hamming distance ``radius`` share an edge. Each connected component is
    identified by its smallest ``doc_id``, and ``leads`` marks that document as canonical. Null IDs
    sort last, and the text hash breaks ties. Duplicate rows count as one document. Texts with no
    words are connected through their zero fingerprint. ``tile_size`` affects only how the work is
    partitioned.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_size))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *IDENTITY_COLUMNS)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    edges = build_fingerprint_edges(
        distinct_fingerprints.select("fingerprint"), radius, tile_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(components.join(distinct_fingerprints, "fingerprint"))
    canonical_by_component = members.groupBy("component").agg(
        F.min("leader").alias("first")
    )
    canonical_by_member = salted_join(
        members.drop("leader"), canonical_by_component, ["component"]
    )
    canonical_by_fingerprint = distinct_fingerprints.join(
        canonical_by_member, "fingerprint", "left"
    ).select("fingerprint", coalesce("first", "leader").alias("leader"))
    return salted_join(fingerprints, canonical_by_fingerprint, ["fingerprint"]).select(
        *fingerprints.columns,
        col("leader.doc_id").alias("component_id"),
        (col("leader") == sort_key).alias("leads"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep one row, with all columns, for the canonical document of each near-duplicate group.

    Only rows that are candidates for removal are shuffled.
    """
    groups = group_near_duplicates(documents, shingle_size, radius).filter(
        "NOT leads OR n_rows > 1"
    )
    duplicates = materialize(
        groups.select(struct(*IDENTITY_COLUMNS).alias("identity"), "leads")
    )
    candidates, unique_rows = split_by_bloom_filter(
        pack_with_identity(documents), duplicates.select("identity")
    )
    identity_window = Window.partitionBy("identity").orderBy(
        to_json(col("row").dropFields("text"))
    )
    deduplicated = candidates.withColumn(
        "copy", row_number().over(identity_window)
    ).filter(col("copy") == 1)
    canonical_rows = deduplicated.join(
        duplicates.filter("NOT leads"), "identity", "anti"
    )
    return unique_rows.select("row.*").union(canonical_rows.select("row.*"))


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Build edges with the same connectivity as all ``fingerprint`` pairs within ``radius``.

    Each tile pair is reduced to a spanning forest, so a dense cluster never emits all its pairs.
    """

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [np.empty((2, 0), np.int64)]
            for tile, other_tile in zip(batch["tile"], batch["other"], strict=True):
                pairs = _find_close_pairs(
                    tile.values.to_numpy(), other_tile.values.to_numpy(), radius
                )
                forests.append(_build_spanning_forest(pairs))
            yield pa.record_batch(
                list(_build_spanning_forest(np.hstack(forests))), ["high", "low"]
            )

    spark = distinct_fingerprints.sparkSession
    prepare_workers(spark)
    tiles = materialize(_build_tiles(distinct_fingerprints, radius, tile_size))
    other_tiles = tiles.toDF("group", "other_ones", "other_part", "other")
    candidate_popcount = explode(sequence("ones", col("ones") + radius))
    return (
        tiles.withColumn("other_ones", candidate_popcount)
        .join(other_tiles, ["group", "other_ones"])
        .filter((col("ones") < col("other_ones")) | (col("part") <= col("other_part")))
        .repartition(
            get_shuffle_partitions(spark),
            "group",
            "ones",
            "part",
            "other_ones",
            "other_part",
        )
        .select("tile", "other")
        .mapInArrow(compare_tiles, "high long, low long")
    )


def build_band_masks(radius: int, n_groups: int) -> list[int]:
    """Build bit masks wide enough to distinguish ``n_groups`` groups.

    Any two fingerprints within ``radius`` are equal under at least one mask.
    """
    n_matching_bands = next(
        k for k in count(radius == 0) if 2 ** (64 // (radius + k) * k) >= n_groups
    )
    n_bands = radius + n_matching_bands
    bands = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(bands, n_matching_bands)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _build_tiles(
    distinct_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Partition fingerprints into tiles keyed by ``group``, popcount (``ones``) and ``part``.

    ``tile_size`` is an approximate upper bound on the number of fingerprints per tile.
    """
    n_groups = max(
        1, math.ceil(distinct_fingerprints.count() / (tile_size * _TILES_PER_GROUP))
    )
    group_ids = (
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(n_groups))
        + mask_index * n_groups
        for mask_index, mask in enumerate(build_band_masks(radius, n_groups))
    )
    bucket_keys = ["group", "ones"]
    members = distinct_fingerprints.select(
        "fingerprint",
        explode(array(*group_ids)).alias("group"),
        bit_count("fingerprint").alias("ones"),
    )
    tile_counts = members.groupBy(*bucket_keys).agg(
        ceil(F.count("*") / tile_size).alias("parts")
    )
    oversized_buckets = broadcast_if_small(
        materialize(tile_counts.filter(col("parts") > 1))
    )
    part = pmod(F.hash("fingerprint"), coalesce("parts", lit(1)))
    return (
        members.join(oversized_buckets, bucket_keys, "left")
        .groupBy(*bucket_keys, part.alias("part"))
        .agg(collect_list("fingerprint").alias("tile"))
    )


def _find_close_pairs(
    tile: np.ndarray, other_tile: np.ndarray, radius: int
) -> np.ndarray:
    """Return all pairs within Hamming distance ``radius`` as an array of shape ``(2, n)``.

    Rows are compared in blocks to keep the working set in the CPU cache.
    """
    left = tile.view(np.uint64)
    right = other_tile.view(np.uint64)
    match_indices = [
        np.flatnonzero(
            np.bitwise_count(left[row : row + _ROWS_PER_BLOCK, None] ^ right) <= radius
        )
        + row * len(right)
        for row in range(0, len(left), _ROWS_PER_BLOCK)
    ]
    rows, columns = np.divmod(np.concatenate(match_indices), len(right))
    return np.stack([tile[rows], other_tile[columns]])


def _build_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    parents = np.arange(len(nodes))
    while np.ptp(roots := parents[endpoints.reshape(pairs.shape)], axis=0).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return np.stack([nodes, nodes[parents]])[:, nodes != nodes[parents]]
