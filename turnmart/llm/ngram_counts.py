"""Count how often the n-grams ending at each token of a corpus occur in its training split.

The count table is never collected or broadcast. The corpus is split into chunks of a few
megabytes. Each chunk's distinct n-grams and partial counts are shuffled to shards by hash; each
shard sums the counts and returns the totals in request order. Even the most frequent n-gram thus
costs only one entry per chunk. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from turnmart.llm.batches import (
    ARROW_BATCH_BYTES_KEY,
    EncodedWords,
    to_binary_array,
    to_list_array,
    iter_rows,
    map_slices,
    lengths_to_offsets,
)
from turnmart.runtime import materialize, settings, get_shuffle_partitions

DOCUMENTS_SCHEMA = "doc_ids array<long>, training array<boolean>, lengths array<long>"

# Words never contain whitespace, so these sentinel tokens cannot be mistaken for words.
_START, _END = (
    np.uint64(xxhash.xxh3_64_intdigest(sentinel)) for sentinel in (b" start", b" end")
)
_ARROW_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
_OVERFLOW_COUNT = 255
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compress_integers(values: np.ndarray) -> bytes:
    """Compress small non-negative integers with Zstandard, grouping bytes by significance."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``compress_integers``."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return (
        np.ascontiguousarray(byte_planes.T)
        .view(f"<u{packed[0]}")
        .ravel()
        .astype(np.int64)
    )


def lag_within_document(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


class TokenChunk(NamedTuple):
    """Token hashes, document offsets and a per-token training mask for a chunk of documents."""

    tokens: np.ndarray
    offsets: np.ndarray
    training: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Self:
        """Decode a row produced by ``build_token_chunks``."""
        tokens = np.frombuffer(row["words"], "<u8")[unpack(row["codes"])]
        return cls(
            tokens,
            lengths_to_offsets(row["lengths"]),
            np.repeat(row["training"], row["lengths"]),
        )

    def grams(self, order: int) -> np.ndarray:
        """Hash the ``order``-token n-gram ending at each token, left-padding with start tokens."""
        hashes = self.tokens
        for _ in range(order - 1):
            context = (
                lag_within_document(hashes, self.offsets, _START) * _HASH_MULTIPLIER
            )
            hashes = (
                context ^ context >> np.uint64(32)
            ) * _HASH_MULTIPLIER + self.tokens
        return hashes


def build_token_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Tokenize rows of ``doc_id``, ``training`` and ``text`` into materialized chunks with IDs.

    Text is ASCII-lowercased and split on ASCII whitespace, and an end token is appended to each
    document.
    """

    def encode_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = EncodedWords.of(pc.ascii_lower(batch["text"]))
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.append(
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), "<u8"), _END
        )
        codes = np.insert(words.codes, words.offsets[1:], len(vocabulary))
        frequency_order = np.argsort(-np.bincount(codes))
        row = {
            "doc_ids": to_list_array(batch["doc_id"], [0, len(batch)]),
            "training": to_list_array(batch["training"], [0, len(batch)]),
            "lengths": [np.diff(words.offsets) + 1],
            "words": [hashes[frequency_order].tobytes()],
            "codes": [compress_integers(np.argsort(frequency_order)[codes])],
        }
        return pa.record_batch(row)

    chunks = map_slices(
        texts,
        encode_chunk,
        f"{DOCUMENTS_SCHEMA}, words binary, codes binary",
        chunk_bytes,
    )
    arrow_batch_conf = {
        ARROW_BATCH_BYTES_KEY: str(4 * chunk_bytes),
        _ARROW_BATCH_ROWS_KEY: "-1",
    }
    with settings(texts.sparkSession, arrow_batch_conf):
        return materialize(chunks.withColumn("chunk", monotonically_increasing_id()))


def aggregate_ngram_totals(chunks: DataFrame, order: int, n_chunks: int) -> DataFrame:
    """Return n-gram training totals per ``chunk`` and ``shard``; see ``decode_ngram_totals``.

    Most n-grams are rare, so each total takes one byte in ``small``, and only totals of 255 or more
    overflow into ``large``. ``n_distinct`` sums to the number of distinct training n-grams.
    """
    # Use at least as many shards as chunks, so a shard receives no more n-grams than a chunk holds.
    shard_bits = max(n_chunks, get_shuffle_partitions(chunks.sparkSession)).bit_length()

    def count_chunk_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            chunk = TokenChunk.of(row)
            ngrams, inverse_indices = np.unique(chunk.grams(order), return_inverse=True)
            counts = np.bincount(
                inverse_indices[chunk.training], minlength=len(ngrams)
            ).astype(np.int32)
            shards, sizes = np.unique(
                ngrams >> np.uint64(64 - shard_bits), return_counts=True
            )
            columns = {
                "chunk": np.full(len(shards), row["chunk"]),
                "shard": shards.astype(np.int64),
                "grams": to_list_array(
                    ngrams.view(np.int64), lengths_to_offsets(sizes)
                ),
                "counts": to_list_array(counts, lengths_to_offsets(sizes)),
            }
            yield pa.record_batch(columns)

    def sum_shard_counts(shard_counts: pa.Table) -> pa.Table:
        ngrams, counts = (
            pc.list_flatten(shard_counts[name]).to_numpy()
            for name in ("grams", "counts")
        )
        inverse_indices = np.unique(ngrams, return_inverse=True)[1]
        totals = np.bincount(inverse_indices, counts).astype(np.int64)
        offsets = lengths_to_offsets(
            pc.list_value_length(shard_counts["grams"]).to_numpy()
        )
        capped_totals = np.minimum(totals, _OVERFLOW_COUNT).astype(np.uint8)[
            inverse_indices
        ]
        overflow_indices = np.flatnonzero(capped_totals == _OVERFLOW_COUNT)
        columns = {
            "chunk": shard_counts["chunk"],
            "shard": shard_counts["shard"],
            "small": to_binary_array(capped_totals, offsets),
            "large": to_list_array(
                totals[inverse_indices[overflow_indices]],
                np.searchsorted(overflow_indices, offsets),
            ),
            "n_distinct": np.count_nonzero(totals)
            * (np.arange(len(shard_counts)) == 0),
        }
        return pa.table(columns)

    partial_counts = chunks.mapInArrow(
        count_chunk_ngrams,
        "chunk long, shard long, grams array<long>, counts array<int>",
    )
    return partial_counts.groupBy("shard").applyInArrow(
        sum_shard_counts,
        "chunk long, shard long, small binary, large array<long>, n_distinct long",
    )


def decode_ngram_totals(encoded_totals: pa.Table) -> np.ndarray:
    """Decode a chunk's ``aggregate_ngram_totals`` rows into distinct n-gram totals in hash order."""
    encoded_totals = encoded_totals.sort_by("shard")
    totals = np.frombuffer(
        b"".join(encoded_totals["small"].to_numpy()), np.uint8
    ).astype(np.int64)
    totals[totals == _OVERFLOW_COUNT] = pc.list_flatten(
        encoded_totals["large"]
    ).to_numpy()
    return totals
