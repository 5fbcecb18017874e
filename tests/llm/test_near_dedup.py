"""Compare SimHash near-duplicate groups with a brute-force, all-pairs reference."""

import random
from itertools import accumulate
from operator import xor

import numpy as np
import pytest
import xxhash

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_tokenize,
    generate_text,
    query_sample_rows,
    table,
)
from turnmart.llm import queries
from turnmart.llm.near_dedup import (
    build_band_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    group_near_duplicates,
)
from turnmart.operators.graph import connected_components


def simhash(text):
    words = reference_tokenize(text)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_ids(ids, fingerprints, radius=3):
    fingerprints = np.array(fingerprints, np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    while (
        labels != (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = new_labels
    return labels.tolist()


def test_sample_fingerprints_and_groups_match_reference(spark, sample):
    ids, texts = zip(*query_sample_rows(sample))
    fingerprints = list(map(simhash, texts))
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_component_ids(ids, fingerprints),
    )
    assert_rows_equal(queries.near_duplicates(spark, sample), expected)


def test_near_duplicates_are_grouped_transitively(spark):
    ids = random.Random(1).sample(range(100), 60)
    texts = [generate_text("drifting", 400 + n // 2 * 2) for n in range(60)]
    fingerprints = list(map(simhash, texts))
    component_ids = reference_component_ids(ids, fingerprints)
    assert len(set(component_ids)) < len(set(fingerprints)) < len(texts)
    actual_df = group_near_duplicates(documents(spark, zip(ids, texts)))
    assert_rows_equal(
        actual_df.select("doc_id", "component_id"), zip(ids, component_ids)
    )


@pytest.mark.parametrize(("radius", "tile_size"), [(3, 2048), (3, 8), (5, 30)])
def test_tiling_preserves_connectivity_in_chains_and_dense_clusters(
    spark, radius, tile_size
):
    rng = random.Random(2)

    def random_bitmask(num_bits):
        return sum(1 << bit for bit in rng.sample(range(64), num_bits))

    chain = accumulate(
        (random_bitmask(radius + (n % 9 == 0)) for n in range(60)),
        xor,
        initial=2**64 - 1,
    )
    cluster = (random_bitmask(rng.randrange(4)) for _ in range(400))
    fingerprints = list({*chain, *cluster, *(rng.getrandbits(64) for _ in range(300))})
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = table(spark, zip(signed), fingerprint="int64").select(
        "fingerprint"
    )
    components = dict(
        connected_components(
            build_fingerprint_edges(fingerprints_df, radius, tile_size)
        ).collect()
    )
    assert [
        components.get(value, value) for value in signed
    ] == reference_component_ids(signed, fingerprints, radius)


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
@pytest.mark.parametrize("groups", [1, 100, 10**6, 10**9])
def test_fingerprints_within_radius_share_at_least_one_band(radius, groups):
    masks = build_band_masks(radius, groups)
    rng = random.Random(3)
    assert all(2 ** (mask % 2**64).bit_count() >= groups for mask in masks)
    for _ in range(200):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(not mask & differing_bits for mask in masks)


def test_edge_cases_yield_one_row_per_document_and_group_tokenless_texts(spark):
    groups = group_near_duplicates(documents(spark, EDGE_CASE_ROWS)).collect()
    expected = [
        (doc_id, simhash(text), doc_id if reference_tokenize(text) else -5)
        for doc_id, text in set(EDGE_CASE_ROWS)
    ]
    assert_rows_equal(
        [(g.doc_id, g.fingerprint % 2**64, g.component_id) for g in groups], expected
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    duplicates = [
        (9, generate_text("long", 30_000) + " and more"),
        (None, "ONE"),
        (10, generate_text("no id", 40)),
    ]
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (None, 0, 1)} | {
        duplicates[2]
    }
    assert_rows_equal(
        drop_near_duplicates(documents(spark, EDGE_CASE_ROWS + duplicates)),
        documents(spark, expected),
    )


def test_tie_break_for_equal_id_and_text_is_independent_of_input_order(spark):
    rows = [(1, "text", source) for source in "bac"]
    for input_rows in (rows, rows[::-1]):
        duplicates_df = table(
            spark, input_rows, doc_id="int64", text="string", source="string"
        )
        assert_rows_equal(
            drop_near_duplicates(duplicates_df).select("source"), [("a",)]
        )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(drop_near_duplicates(documents(spark, [])), [])
