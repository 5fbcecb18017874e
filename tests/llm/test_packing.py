"""Check token chunks against the reference tokenizer and sequence packing against its bounds."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    query_sample_rows,
    table,
)
from turnmart.llm import queries, tokens
from turnmart.llm.corpus import get_tokenizer_path
from turnmart.llm.packing import assemble_sequences, assign_sequence_offsets
from turnmart.llm.packing_plan import best_fit_decreasing, plan_sequences

HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 30))


def reference_chunks(rows, chunk_size):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.DOCUMENT_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            chunk = np.array(ids[start : start + chunk_size], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_contiguous_sequences(packed_df, max_length):
    sequences = defaultdict(list)
    for row in packed_df.orderBy("offset").collect():
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *starts, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert starts == [chunk.offset for chunk in chunks] and end <= max_length
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    path = get_tokenizer_path(name)
    encoder = tokens.Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    fragments = st.sampled_from([*"aB'sΣ \n\x0b\x1c\u0301\u00a0.1", "<|endoftext|>"])

    @HYPOTHESIS_SETTINGS
    @given(st.lists(st.lists(fragments | st.text(max_size=3)).map("".join), min_size=1))
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_token_ids_match()


@HYPOTHESIS_SETTINGS
@given(HISTOGRAMS)
def test_plan_assigns_every_chunk_once_within_capacity(counts):
    assigned_counts = Counter()
    for lengths, repeats in plan_sequences(counts, 40):
        assert repeats > 0 and sum(lengths.elements()) <= 40
        assigned_counts.update(
            {length: count * repeats for length, count in lengths.items()}
        )
    assert assigned_counts == counts


@HYPOTHESIS_SETTINGS
@given(HISTOGRAMS)
def test_histogram_best_fit_matches_per_chunk_best_fit(counts):
    loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        if candidates := [load for load in loads if load + length <= 40]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    planned_loads = [
        sum(lengths.elements())
        for lengths, n in best_fit_decreasing(counts, 40)
        for _ in range(n)
    ]
    assert sorted(planned_loads) == sorted(loads)


@pytest.mark.parametrize(
    "counts", [{50: 6, 40: 3, 30: 6, 25: 12}, {52: 6, 40: 3, 30: 6, 16: 18}]
)
def test_pair_and_triple_packing_uses_fewer_sequences_than_best_fit(counts):
    scaled_counts = {length: n * 10**12 for length, n in counts.items()}
    lower_bound = sum(length * n for length, n in scaled_counts.items()) // 100
    assert (
        sum(pattern.repeats for pattern in plan_sequences(scaled_counts, 100))
        == lower_bound
    )
    assert (
        sum(pattern.repeats for pattern in best_fit_decreasing(scaled_counts, 100))
        > lower_bound
    )


@pytest.mark.parametrize("length", [0, 101, None])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="between 1 and 100"):
        plan_sequences({length: 1}, 100)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (7, "a " * 63), (8, "a " * 64)], []]
)
def test_chunks_round_trip_through_assembled_sequences(spark, rows):
    path = get_tokenizer_path(queries.DOCUMENT_TOKENIZER)
    packed_df = assign_sequence_offsets(
        tokens.tokenize_documents(documents(spark, rows), path, 64, 1), 64
    )
    count_contiguous_sequences(packed_df, 64)
    actual = [
        (
            p.doc_id,
            p.piece,
            64 * p.piece,
            p.length,
            bytes(row.ids[4 * p.offset :][: 4 * p.length]),
        )
        for row in assemble_sequences(packed_df).collect()
        for p in row.pieces
    ]
    assert_rows_equal(actual, reference_chunks(rows, 64))


def test_offsets_are_independent_of_tied_row_order(spark):
    rows = [(n, 7 if n % 3 else len(generate_text(n, 3))) for n in range(600)]
    ordered_df, shuffled_df = (
        assign_sequence_offsets(
            table(spark, input_rows, doc_id="int64", length="int64"), 50
        )
        for input_rows in (rows, random.Random(1).sample(rows, len(rows)))
    )
    count_contiguous_sequences(ordered_df, 50)
    assert_rows_equal(ordered_df, shuffled_df)


def test_sample_packs_within_one_sequence_of_lower_bound(spark, sample):
    packed_df = queries.packed_sequences(spark, sample)
    expected = [
        (*row, zlib.crc32(ids))
        for *row, ids in reference_chunks(query_sample_rows(sample), 4096)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    lower_bound = math.ceil(sum(row[3] for row in expected) / 4096)
    assert count_contiguous_sequences(packed_df, 4096) <= lower_bound + 1
