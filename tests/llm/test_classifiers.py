"""Tests for the quality and toxicity classifiers. Junk text, insults and threats are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    query_sample_rows,
    table,
)
from turnmart.llm import corpus, queries
from turnmart.llm.abuse_grammar import CASCADE, GRAMMAR, Symbol
from turnmart.llm.batches import iter_slices
from turnmart.llm.boosting import GradientBoostingTrainer, sigmoid
from turnmart.llm.quality import fit_quality, statistics
from turnmart.llm.toxicity import ToxicityModel, fit_toxicity

CLASSIFIERS = [
    (queries.quality_scores, "quality", 0, 5),
    (queries.toxicity_scores, "toxic", 2, 4),
]
# Single symbols, plus runs of plain words longer than any transducer's context window.
SYMBOL_RUNS = st.sampled_from(
    [*([symbol] for symbol in list(Symbol)[:-1]), [Symbol.WORD] * 9]
)
CLAUSES = st.lists(SYMBOL_RUNS, min_size=1).map(lambda runs: sum(runs, []))


def create_labels_df(spark, rows):
    label_rows = ((doc_id, label, label) for doc_id, label in rows)
    return table(spark, label_rows, doc_id="int64", quality="int32", toxic="int32")


@pytest.mark.parametrize(("query", "label", "fold", "folds"), CLASSIFIERS)
def test_held_out_recall_is_high_for_both_classes(
    spark, sample, query, label, fold, folds
):
    true_labels = dict(query_sample_rows(sample, f"SELECT doc_id, {label} FROM labels"))
    scored_rows = query(spark, sample).collect()
    assert len(scored_rows) == len(query_sample_rows(sample))
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [row for row in scored_rows if row.held_out]
    for class_label in (0, 1):
        predictions = [
            row.predicted
            for row in held_out
            if true_labels.get(row.doc_id) == class_label
        ]
        assert predictions.count(class_label) >= 0.9 * len(predictions) > 0


@pytest.mark.parametrize(("query", "label", "fold", "folds"), CLASSIFIERS)
def test_held_out_labels_do_not_affect_scores(
    spark, sample, monkeypatch, query, label, fold, folds
):
    original_scores = query(spark, sample).toArrow()
    flipped_label = when(corpus.in_fold(fold, folds), 1 - col(label)).otherwise(
        col(label)
    )
    flipped_df = corpus.labels(spark, sample).withColumn(label, flipped_label)
    monkeypatch.setattr(corpus, "labels", lambda *_: flipped_df)
    assert_rows_equal(query(spark, sample), original_scores)


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
@pytest.mark.parametrize(
    "labels", [[], [(2, 1)], [(5, 0), (5, 1), (None, 1), (0, None), (-5, 0)]]
)
def test_scores_edge_case_rows_with_degenerate_labels(spark, fit, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = fit(docs_df, create_labels_df(spark, labels))
    scores = docs_df.select("text", model.score()).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        len(set(scores)) == len(dict(scores)) and dict(scores)[None] == dict(scores)[""]
    )
    assert_rows_equal(documents(spark, []).select(model.score()), [])


def test_training_sample_is_capped_and_independent_of_row_order(spark):
    rows = [(n, "text") for n in range(900)]
    labels = [(n, n % 2) for n in range(900)]
    forward_df, reversed_df = (
        corpus.sample_labelled_documents(
            documents(spark, rows), create_labels_df(spark, labels[::step]), "toxic", 40
        )
        for step in (1, -1)
    )
    assert forward_df.count() == 40
    assert_rows_equal(forward_df, reversed_df)


@given(st.lists(st.none() | st.text(max_size=30)), st.integers(1, 50))
@settings(deadline=None, derandomize=True, database=None)
def test_slices_cover_all_texts_within_byte_limit(texts, limit):
    batches = [
        texts[batch_slice]
        for batch_slice in iter_slices(pa.array(texts, pa.string()), limit)
    ]
    assert all(batches) and sum(batches, []) == texts
    assert all(
        sum(len((text or "").encode()) for text in batch[:-1]) <= limit
        for batch in batches
    )


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(5).normal(size=(3000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.5)).astype(int)
    model = GradientBoostingTrainer().fit(rows[:2000], labels[:2000])
    assert ((model.predict(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    leaf_sums = [
        sum(traverse_tree(row, *tree) for tree in zip(*model[:3])) for row in rows[:50]
    ]
    assert model.predict(rows[:50]) == pytest.approx(
        sigmoid(model.prior + np.array(leaf_sums))
    )


def test_text_statistics_are_correct_and_independent_of_batching():
    texts = ["go go GO!\ngo go GO!\nété.", *(text for _, text in EDGE_CASE_ROWS)]
    batch_stats = statistics(pa.array(texts))
    for index, text in enumerate(texts):
        single_stats = statistics(pa.array([text], pa.string()))
        assert all(
            single_stats[name][0] == batch_stats[name][index] for name in batch_stats
        )
    expected = {
        "words": 7,
        "exclamations": 2 / 26,
        "shouted_words": 2 / 7,
        "distinct_words": 3 / 7,
        "doubled_words": 2 / 7,
        "word_concentration": 14 / 42,
        "distinct_lines": 2 / 3,
    }
    assert {name: batch_stats[name][0] for name in expected} == pytest.approx(expected)


@given(st.lists(CLAUSES, min_size=1))
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
def test_composed_transducer_matches_sequential_cascade(clauses):
    def score_sequentially(symbols):
        symbols, weights = list(symbols), [1.0] * len(symbols)
        for state, transition in CASCADE:
            for position, symbol in enumerate(symbols):
                state, symbols[position], weight = transition(state, symbol)
                weights[position] *= weight
        return sum(
            weight for symbol, weight in zip(symbols, weights) if symbol == Symbol.MATCH
        )

    symbols = np.concatenate(clauses)
    offsets = np.cumsum([0, *map(len, clauses)])
    scores = GRAMMAR.score(symbols, np.ones(len(symbols)), offsets[:-1], offsets[1:])
    assert scores == pytest.approx(list(map(score_sequentially, clauses)))


def test_toxicity_depends_on_clause_context_not_isolated_words(spark):
    expected = {
        "You are an idiot.": True,
        "YOU’RE a total MORON!!!": True,
        "I will hurt you.": True,
        "I said you are an idiot.": True,
        "That is not funny, you idiot.": True,
        "She said no\nyou idiot": True,
        'The sign says "Welcome." You are an idiot.': True,
        'Take that 5" nail away you idiot': True,
        'An open " mark\nYou are an idiot\nand another " one': True,
        "You are not only stupid but also pathetic.": True,
        "Don't talk to me you idiot.": True,
        "Go kill yourself.": True,
        "You should just die.": True,
        "I hope you die.": True,
        "You are an 1d10t.": True,
        "you stuuuupid foool": True,
        "You are a m\u043er\u043en.": True,
        "You are an id\u200bi\u00adot.": True,
        "I will k1ll you.": True,
        "Your looser knot holds.": False,
        '"Listen. You are an idiot. Go away," the note read.': False,
        "That doesn't make you stupid.": False,
        "I don't think that you're stupid.": False,
        "Careful, you could hurt yourself.": False,
        "Please don't hurt yourself.": False,
        "I hope you never die.": False,
        "Old habits should die.": False,
        "You are not an idiot.": False,
        "I would never hurt you.": False,
        "He said you are an idiot.": False,
        'The note read "I will hurt you" in red.': False,
        "The idiot is a novel.": False,
        "Thank you. Idiot proof designs help.": False,
        "I will kill the process.": False,
    }
    docs_df = documents(spark, enumerate(expected))
    assert (
        dict(docs_df.select("text", ToxicityModel().score() >= 0.3).collect())
        == expected
    )


def test_matched_clauses_are_returned_with_offsets(spark):
    long_text = "word " * 200_000 + "you idiot"
    rows = [
        (7, "Hello there. You IDIOT! I hope so. I will hurt you"),
        (None, long_text),
    ]
    expected = [
        (7, 3, ["you", "idiot", "!"], 3.0),
        (7, 10, ["i", "will", "hurt", "you"], 5.0),
        (None, 0, long_text.split(), 3.0),
    ]
    assert_rows_equal(
        ToxicityModel().clauses(documents(spark, [*EDGE_CASE_ROWS, *rows])), expected
    )
    for non_toxic_rows in (EDGE_CASE_ROWS, [(1, None)], [(1, "\u200b")], []):
        assert_rows_equal(ToxicityModel().clauses(documents(spark, non_toxic_rows)), [])


def test_learned_stem_matches_unseen_variants_at_end_of_long_text(spark):
    def generate_toxic_text(seed, n_words):
        return f"{generate_text(seed, n_words)} zorg{seed}a, zorg{seed}b. Zorg{seed}c"

    rows = [
        (n, generate_toxic_text(n, 60) if n % 4 == 0 else generate_text(n, 60))
        for n in range(120)
    ]
    labels_df = create_labels_df(spark, ((n, int(n % 4 == 0)) for n, _ in rows))
    model = fit_toxicity(documents(spark, rows), labels_df)
    assert list(model.insults) == ["zorg*"]
    unseen_df = documents(
        spark, [(1, generate_toxic_text(999, 5000)), (0, generate_text(999, 5000))]
    )
    assert_rows_equal(
        unseen_df.select("doc_id", model.score() >= 0.3), [(0, False), (1, True)]
    )
