"""Score documents with an n-gram model using Jelinek-Mercer smoothing (deleted interpolation).

A token's probability is a weighted mean of the uniform distribution and the maximum-likelihood
estimates of every order. The interpolation weights are bucketed by the longest context seen in
training and the base-2 logarithm of its count.

The weights are fitted by expectation-maximisation on leave-one-out counts: each training document
is subtracted from the counts and predicted from the rest. Its tokens are aggregated into a
histogram keyed by bucket and by their estimates, which are quantized to half a bit to bound the
histogram size per bucket.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, floor, inline, lit, zeroifnull

from turnmart.llm.batches import (
    iter_rows,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
)
from turnmart.llm.corpus import text_or_empty
from turnmart.llm.ngram_counts import (
    DOCUMENTS_SCHEMA,
    TokenChunk,
    aggregate_ngram_totals,
    compress_integers,
    lag_within_document,
    decode_ngram_totals,
    build_token_chunks,
    unpack,
)
from turnmart.operators.joins import union_by_name
from turnmart.runtime import materialize, settings

DEFAULT_ORDER = 3
MAX_ORDER = 5
CHUNK_BYTES = 8 << 20
EM_ITERATIONS = 200

_NUM_LOG2_BUCKETS = 64
_QUANTIZATION_LEVELS = 128
_LEVELS_PER_BIT = 2
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
# Clean up shuffle files eagerly: each order shuffles more data than the corpus contains, and its
# result is materialized before the next order starts.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class TrainingCounts(NamedTuple):
    """Document and token counts of the training set. ``tokens`` is a scalar or per-token array."""

    documents: int
    tokens: int | np.ndarray


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = DEFAULT_ORDER,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Train on all rows where ``held_out`` is false or null, then score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), the
    corpus-wide ``train_tokens``, and two log10 probabilities: ``score`` from this model and
    ``base_score`` from a unigram model with add-one smoothing. Null or empty text consists of just
    the end token. Duplicate rows are each counted and scored. Both scores are 0 if the training
    set is empty.

    ``chunk_bytes`` does not affect the results. A task needs about thirty times that much memory.
    The number of n-grams batched together in the shuffle grows quadratically with it, so increase
    it for terabytes of text.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 1 and {MAX_ORDER}")
    is_training = (~held_out.eqNullSafe(True)).alias("training")
    texts = documents.select(
        col("doc_id").cast("long"), is_training, text_or_empty().alias("text")
    )
    chunks = build_token_chunks(texts, chunk_bytes)
    n_chunks = chunks.count()
    sizes = _count_training_data(chunks)
    with settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        totals = [
            materialize(aggregate_ngram_totals(chunks, n, n_chunks))
            for n in range(1, order + 1)
        ]
        counts_df = materialize(_count_tokens(chunks, totals, sizes))
    (vocabulary,) = totals[0].agg(zeroifnull(F.sum("n_distinct"))).first()
    weights = _fit_bucket_weights(counts_df, order, vocabulary)
    scores = counts_df.drop("cells", "tallies").mapInArrow(
        partial(_score_batches, sizes=sizes, vocabulary=vocabulary, weights=weights),
        _SCORES_SCHEMA,
    )
    train_tokens = lit(sizes.tokens).cast("long").alias("train_tokens")
    return scores.select(*scores.columns[:-2], train_tokens, "base_score", "score")


def _count_training_data(chunks: DataFrame) -> TrainingCounts:
    training_df = chunks.select(inline(arrays_zip("training", "lengths"))).filter(
        "training"
    )
    return TrainingCounts(
        *training_df.agg(F.count("*"), zeroifnull(F.sum("lengths"))).first()
    )


def _compute_ngram_estimates(
    counts: Iterable[np.ndarray],
    offsets: np.ndarray,
    sizes: TrainingCounts,
    quantize: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for each n-gram order."""
    bucket = np.zeros(offsets[-1], np.int64)
    estimates = []
    context_count = np.broadcast_to(sizes.tokens, bucket.shape)
    for order, count in enumerate(counts, 1):
        estimates.append(quantize(count / np.maximum(context_count, 1)))
        bucket = np.where(
            context_count > 0,
            order * _NUM_LOG2_BUCKETS + np.frexp(context_count)[1] * (order > 1),
            bucket,
        )
        context_count = lag_within_document(count, offsets, sizes.documents)
    return bucket, estimates


def _histogram_shape(order: int) -> tuple[int, ...]:
    return ((order + 1) * _NUM_LOG2_BUCKETS, *[_QUANTIZATION_LEVELS] * order)


def _count_tokens(
    chunks: DataFrame, totals: Sequence[DataFrame], sizes: TrainingCounts
) -> DataFrame:
    """Compute each chunk's per-token ``counts`` for every order and its leave-one-out histogram.

    The histogram is stored as flat indices in ``cells`` and their frequencies in ``tallies``.
    """
    orders = range(1, len(totals) + 1)

    def count_chunk(chunk_table: pa.Table, totals_table: pa.Table) -> pa.Table:
        chunk = TokenChunk.of(chunk_table.to_pylist()[0])
        decoded_totals = (
            decode_ngram_totals(totals_table.filter(pc.equal(totals_table["order"], n)))
            for n in orders
        )
        packed_counts, leave_one_out_counts = zip(
            *map(partial(_compute_packed_counts, chunk), orders, decoded_totals),
            strict=True,
        )
        lengths = np.diff(chunk.offsets)
        leave_one_out_sizes = TrainingCounts(
            sizes.documents - 1, np.repeat(sizes.tokens - lengths, lengths)
        )
        bucket, levels = _compute_ngram_estimates(
            map(unpack, leave_one_out_counts),
            chunk.offsets,
            leave_one_out_sizes,
            _quantize_surprisal,
        )
        cell_indices = np.ravel_multi_index(
            [bucket, *levels], _histogram_shape(len(orders))
        )
        cells, frequencies = np.unique(cell_indices[chunk.training], return_counts=True)
        document_cols = {
            name: chunk_table[name] for name in ("doc_ids", "training", "lengths")
        }
        return pa.table(
            {
                **document_cols,
                "counts": [packed_counts],
                "cells": [cells],
                "tallies": [frequencies],
            }
        )

    totals_df = union_by_name(
        df.withColumn("order", lit(n)) for n, df in enumerate(totals, 1)
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(totals_df.drop("n_distinct").groupBy("chunk"))
        .applyInArrow(
            count_chunk,
            f"{DOCUMENTS_SCHEMA}, counts array<binary>, cells array<long>, tallies array<long>",
        )
    )


def _compute_packed_counts(
    chunk: TokenChunk, order: int, totals: np.ndarray
) -> tuple[bytes, bytes]:
    """Return each token's packed n-gram training count, with and without its own document."""
    ngram_indices = np.unique(chunk.grams(order), return_inverse=True)[1]
    doc_ngram_keys = offsets_to_segment_ids(chunk.offsets) * len(totals) + ngram_indices
    key_indices, in_doc_counts = np.unique(
        doc_ngram_keys, return_inverse=True, return_counts=True
    )[1:]
    return compress_integers(totals[ngram_indices]), compress_integers(
        totals[ngram_indices] - in_doc_counts[key_indices] * chunk.training
    )


def _quantize_surprisal(probability: np.ndarray) -> np.ndarray:
    """Quantize each probability's surprisal. The highest level represents zero probability."""
    min_probability = 2 ** -((_QUANTIZATION_LEVELS - 1) / _LEVELS_PER_BIT)
    return np.rint(
        -_LEVELS_PER_BIT * np.log2(np.clip(probability, min_probability, 1))
    ).astype(np.uint8)


def fit_mixture(
    estimates: np.ndarray, frequencies: np.ndarray, component_mask: np.ndarray
) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by EM, weighting rows by frequency.

    Each column enabled in ``component_mask`` gets a pseudocount of 1 to keep its weight above zero.
    """
    weights = component_mask / component_mask.sum()
    for _ in range(EM_ITERATIONS):
        expected_counts = (
            weights * ((frequencies / (estimates @ weights)) @ estimates)
            + component_mask
        )
        weights = expected_counts / expected_counts.sum()
    return weights


def _fit_bucket_weights(
    counts_df: DataFrame, order: int, vocabulary: int
) -> np.ndarray:
    """Fit per-bucket interpolation weights for the uniform distribution and each n-gram order.

    Unseen buckets default to equal weights.
    """
    shape = _histogram_shape(order)
    component_mask = (
        np.arange(order + 1) <= np.arange(shape[0])[:, None] // _NUM_LOG2_BUCKETS
    )

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("cells")
        bucket, *levels = np.unravel_index(histogram["cells"].to_numpy(), shape)
        uniform = np.full(len(histogram), 1 / (vocabulary + 1))
        estimates = np.column_stack(
            [uniform, *(2 ** -(x / _LEVELS_PER_BIT) for x in levels)]
        )
        fitted_weights = fit_mixture(
            estimates, histogram["tallies"].to_numpy(), component_mask[bucket[0]]
        )
        return pa.table({"bucket": bucket[:1], "weights": [fitted_weights]})

    weights_df = (
        counts_df.select(inline(arrays_zip("cells", "tallies")))
        .groupBy("cells")
        .agg(F.sum("tallies").alias("tallies"))
        .groupBy(floor(col("cells") / _QUANTIZATION_LEVELS**order))
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
    )
    weights = component_mask / component_mask.sum(axis=1, keepdims=True)
    for bucket, bucket_weights in weights_df.collect():
        weights[bucket] = bucket_weights
    return weights


def _score_batches(
    batches: Iterable[pa.RecordBatch],
    sizes: TrainingCounts,
    vocabulary: int,
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        counts = [unpack(packed) for packed in row["counts"]]
        offsets = lengths_to_offsets(row["lengths"])
        bucket, estimates = _compute_ngram_estimates(counts, offsets, sizes)
        components = zip(weights.T, [1 / (vocabulary + 1), *estimates], strict=True)
        interpolated_probs = sum(
            weight[bucket] * estimate for weight, estimate in components
        )
        add_one_probs = (counts[0] + 1) / (sizes.tokens + vocabulary + 1)
        columns = {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "held_out": ~np.array(row["training"]),
            "n_tokens": row["lengths"],
            "n_known": sum_segments(counts[0] > 0, offsets),
            "base_score": sum_segments(np.log10(add_one_probs), offsets),
            "score": sum_segments(np.log10(interpolated_probs), offsets),
        }
        yield pa.record_batch(columns)
