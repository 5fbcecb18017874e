"""Test leak detection against a brute-force window search, using synthetic items and edits."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    query_sample_rows,
    table,
)
from turnmart.llm import queries
from turnmart.llm.decontamination import (
    LeakMatchConfig,
    drop_leaks,
    find_leaks,
    flag_leaks,
)

QUESTION_PREFIX = "Which of the following statements is true? "
BENCHMARK_ITEMS = [
    (n, QUESTION_PREFIX * (n % 2) + generate_text(f"item {n}", 12 + 9 * n))
    for n in range(7)
]


def create_benchmark_df(spark, items):
    return table(spark, items, item_id="int64", text="string")


def hash_shingles(text, width):
    words = re.findall(r"[^\W_]+", text.upper())
    hashes = []
    for start in range(max(len(words) - width + 1, 1)):
        hashes.append(42)
        for word in words[start : start + width]:
            hashes[-1] = xxhash.xxh64_intdigest(word.encode(), seed=hashes[-1])
    return hashes


def simhash_bits(hashes):
    return (
        np.unpackbits(np.array(hashes, np.uint64)[:, None].view(np.uint8), axis=1).mean(
            0
        )
        > 0.5
    )


def reference_leaks(rows, config, items=BENCHMARK_ITEMS):
    shingles_by_item = {
        item_id: hash_shingles(text, config.shingle_words) for item_id, text in items
    }
    item_frequency = Counter(
        shingle for shingles in shingles_by_item.values() for shingle in set(shingles)
    )

    def sum_weights(counts):
        return sum(
            n / (1 + math.log(item_frequency[shingle] or 1))
            for shingle, n in counts.items()
        )

    def iter_matching_windows(doc_shingles, item_shingles):
        for start in range(max(len(doc_shingles) - len(item_shingles) + 1, 1)):
            window = doc_shingles[start : start + len(item_shingles)]
            distance = int((simhash_bits(window) != simhash_bits(item_shingles)).sum())
            window_counts = Counter(
                window + [None] * (len(item_shingles) - len(window))
            )
            item_counts = Counter(item_shingles)
            similarity = round(
                sum_weights(window_counts & item_counts)
                / max(sum_weights(window_counts), sum_weights(item_counts)),
                9,
            )
            if distance <= config.radius and similarity >= config.min_similarity:
                yield start, len(item_shingles), distance, similarity

    for doc_id, text in rows:
        for item_id, item_shingles in shingles_by_item.items():
            if matches := list(
                iter_matching_windows(
                    hash_shingles(text, config.shingle_words), item_shingles
                )
            ):
                yield doc_id, item_id, *max(matches, key=lambda window: window[-1])


@pytest.mark.parametrize(
    "rule",
    [LeakMatchConfig(), LeakMatchConfig(2, 0.5, 11, 4), LeakMatchConfig(3, 0.6, 7, 8)],
)
def test_indexed_search_with_pruning_matches_brute_force(spark, rule):
    rng, rows = random.Random(4), []
    for doc_id in range(42):
        words = BENCHMARK_ITEMS[doc_id % 7][1].split()
        for _ in range(doc_id // 14):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["altered"] * rng.randrange(
                3
            )
        padding = [
            generate_text(rng.random(), rng.choice([0, 3, 70, 130])) for _ in range(2)
        ]
        rows.append((doc_id, " ".join([padding[0], *words, padding[1]])))
    expected = list(reference_leaks(rows, rule))
    assert len(expected) < len(rows) and any(leak[-1] < 1 for leak in expected)
    leaks_df = find_leaks(
        documents(spark, rows), create_benchmark_df(spark, BENCHMARK_ITEMS), rule
    )
    assert_rows_equal(
        leaks_df.select("identity.doc_id", *leaks_df.columns[1:]), expected
    )


def test_repeated_shingles_and_mixed_item_lengths_match_brute_force(spark):
    rng = random.Random(9)
    config = LeakMatchConfig(2, 0.7, 17, 6)

    def generate_repetitive_text(n_words):
        return " ".join(rng.choices(["la", "di", "da", "dum"], k=n_words))

    items = [(n, generate_repetitive_text(n)) for n in (3, 9, 20, 45, 170)]
    rows = [(n, generate_repetitive_text(n)) for n in (2, 8, 19, 41, 160, 400)]
    leaks_df = find_leaks(
        documents(spark, rows), create_benchmark_df(spark, items), config
    )
    expected = list(reference_leaks(rows, config, items))
    assert {(160, 170), (400, 3)} <= {leak[:2] for leak in expected}
    assert_rows_equal(
        leaks_df.select("identity.doc_id", *leaks_df.columns[1:]), expected
    )


def test_flags_shortened_copies_and_very_long_items(spark):
    words = BENCHMARK_ITEMS[6][1].split()
    long_item = generate_text("long item", 20_000)
    variants = [words[:-1], words[3:], words[:30] + words[31:], words[:30]]
    rows = [
        *enumerate(map(" ".join, variants)),
        (4, f"{generate_text(1, 5000)} {long_item} {generate_text(2, 5000)}"),
    ]
    flags_df = flag_leaks(
        documents(spark, rows),
        create_benchmark_df(spark, [*BENCHMARK_ITEMS, (7, long_item)]),
    )
    assert_rows_equal(
        flags_df.select("doc_id", "item_id", "first_word"),
        [(0, 6, 0), (1, 6, 0), (2, 6, 0), (3, None, None), (4, 7, 5000)],
    )


def test_drops_reformatted_leaks_and_keeps_clean_edge_case_rows(spark):
    item = "Die Straße ist naß, weil es die ganze Nacht geregnet hat."
    items = [
        (None, item),
        (None, item),
        (1, None),
        (2, " ?! "),
        (3, "two words"),
        *BENCHMARK_ITEMS,
    ]
    reformatted = "Oh!! " + item.upper().replace(" ", "!!\n")
    leaked_rows = [
        (None, item),
        (5, reformatted),
        (5, reformatted),
        (7, generate_text(7, 20_000) + " " + BENCHMARK_ITEMS[6][1]),
    ]
    clean_rows = [row for row in EDGE_CASE_ROWS if row[0] != 3] + [
        (8, f"just two words more. {QUESTION_PREFIX}")
    ]
    docs_df = documents(spark, [*clean_rows, *leaked_rows, (3, "Two WORDS")])
    assert_rows_equal(
        drop_leaks(docs_df, create_benchmark_df(spark, items)),
        documents(spark, clean_rows),
    )


def test_empty_benchmark_flags_no_documents(spark):
    flags_df = flag_leaks(
        documents(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    )
    assert_rows_equal(
        flags_df, [(doc_id, False, 0, 0.0, None, None) for doc_id, _ in EDGE_CASE_ROWS]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert_rows_equal(
        flag_leaks(documents(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)),
        [],
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for (text,) in query_sample_rows(sample, "SELECT text FROM benchmark")
    ]
    texts = [(doc_id, normalize(text)) for doc_id, text in query_sample_rows(sample)]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert any(leaked for _, leaked in expected)
    assert_rows_equal(
        queries.benchmark_leaks(spark, sample).select("doc_id", "contaminated"),
        expected,
    )
