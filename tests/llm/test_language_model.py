"""Test the interpolated n-gram model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    connect_corpus_duckdb,
    documents,
    reference_tokenize,
)
from turnmart.llm import queries
from turnmart.llm.language_model import CHUNK_BYTES, fit_mixture, score_documents
from turnmart.llm.ngram_counts import compress_integers, unpack


def generate_markov_text(seed):
    """Generate text in which each word is usually determined by the previous word."""
    rng, words = random.Random(seed), [0]
    for _ in range(rng.randrange(60)):
        words.append(
            (3 * words[-1] + 1) % 11 if rng.random() < 0.7 else rng.randrange(11)
        )
    return " ".join(f"w{word}" for word in words)


def reference_scores(rows, order):
    def extract_ngrams(text):
        padded = [" start"] * order + reference_tokenize(text) + [" end"]
        ends = range(order + 1, len(padded) + 1)
        return [
            [tuple(padded[end - n : end]) for n in range(1, order + 1)] for end in ends
        ]

    def count_ngrams(texts):
        ngrams = [
            ngram
            for text in texts
            for token_ngrams in extract_ngrams(text)
            for ngram in token_ngrams
        ]
        return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)

    training_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 4]
    ngram_counts, context_counts = count_ngrams(training_texts)
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def iter_token_estimates(text, excluded_texts):
        excluded_ngrams, excluded_contexts = count_ngrams(excluded_texts)
        for token_ngrams in extract_ngrams(text):
            count_pairs = [
                (
                    ngram_counts[g] - excluded_ngrams[g],
                    context_counts[g[:-1]] - excluded_contexts[g[:-1]],
                )
                for g in token_ngrams
            ]
            count_pairs = [
                (count, context_count)
                for count, context_count in count_pairs
                if context_count
            ]
            bucket = (
                len(count_pairs),
                count_pairs[-1][1].bit_length() * (len(count_pairs) > 1),
            )
            yield bucket, [
                count / context_count for count, context_count in count_pairs
            ]

    held_out_estimates = defaultdict(list)
    for text in training_texts:
        for bucket, estimates in iter_token_estimates(text, [text]):
            quantized = [p and 2 ** (round(2 * math.log2(p)) / 2) for p in estimates]
            held_out_estimates[bucket].append([1 / (vocab_size + 1), *quantized])
    weights = {
        bucket: fit_mixture(
            np.array(observations), np.ones(len(observations)), np.ones(bucket[0] + 1)
        )
        for bucket, observations in held_out_estimates.items()
    }
    for doc_id, text in rows:
        unigram_counts = [
            ngram_counts[token_ngrams[0]] for token_ngrams in extract_ngrams(text)
        ]
        base_score = sum(
            math.log10((count + 1) / (context_counts[()] + vocab_size + 1))
            for count in unigram_counts
        )
        score = sum(
            math.log10(
                np.average(
                    [1 / (vocab_size + 1), *estimates], weights=weights.get(bucket)
                )
            )
            for bucket, estimates in iter_token_estimates(text, [])
        )
        token_stats = (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            context_counts[()],
        )
        yield doc_id, doc_id is not None and doc_id % 4 == 0, *token_stats, base_score, score


@pytest.mark.parametrize(
    ("order", "chunk_bytes"), [(1, CHUNK_BYTES), (3, CHUNK_BYTES), (3, 300)]
)
def test_scores_match_reference_implementation(spark, order, chunk_bytes):
    rows = [*EDGE_CASE_ROWS, *((n, generate_markov_text(n)) for n in range(10, 150))]
    scored_df = score_documents(
        documents(spark, rows), col("doc_id") % 4 == 0, order, chunk_bytes
    )
    assert_rows_equal(scored_df, reference_scores(rows, order))


def test_context_improves_held_out_log_likelihood(spark):
    docs_df = documents(spark, ((n, generate_markov_text(n)) for n in range(200)))
    scored_df = score_documents(docs_df, col("doc_id") < 40).filter("held_out")
    score, base_score = scored_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert 0.7 * base_score < score < 0


def test_text_probabilities_sum_to_one(spark):
    # With a one-word vocabulary, every text is a sequence of that word and out-of-vocabulary words.
    texts = [" ".join(bin(n)[3:]) for n in range(1, 2**11)]
    rows = [*((-1, "1 " * (n % 5 // 3)) for n in range(50)), *enumerate(texts)]
    scored_df = score_documents(documents(spark, rows), col("doc_id") >= 0).filter(
        "held_out"
    )
    assert 0.995 < scored_df.agg(F.sum(10 ** col("score"))).first()[0] <= 1


def test_fit_mixture_recovers_known_weights():
    components = np.array([[0.7, 0.1, 0], [0.2, 0.2, 0], [0.1, 0.7, 0]])
    weights = fit_mixture(
        components, 1e9 * components @ [0.25, 0.75, 0], np.array([1, 1, 0])
    )
    assert weights == pytest.approx([0.25, 0.75, 0], abs=1e-6)


@pytest.mark.parametrize("numbers", [[], [0], [255, 256], [70_000, 1], [2**40, 0, 3]])
def test_integer_compression_round_trips(numbers):
    assert unpack(compress_integers(np.array(numbers, np.int64))).tolist() == numbers


@pytest.mark.parametrize("rows", [[(1, "a b")], []])
def test_scores_are_zero_without_training_data(spark, rows):
    scored_df = score_documents(documents(spark, rows), lit(True))
    assert_rows_equal(scored_df, [(1, True, 3, 0, 0, 0.0, 0.0)][: len(rows)])


def test_sample_baseline_matches_sql_and_model_outperforms_it(spark, sample):
    scored_df = queries.language_model_scores(spark, sample)
    baseline = scored_df.drop("score").toArrow()
    assert_matches_sql(
        baseline, queries.ADD_ONE_UNIGRAM_SQL, connect_corpus_duckdb(sample)
    )
    assert (
        scored_df.filter("held_out")
        .agg(F.sum("score") > F.sum("base_score"))
        .first()[0]
    )
