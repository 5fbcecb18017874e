"""Topic modelling of user questions, with chatbot performance per topic.

Questions are too short to span several topics, so the model is a mixture of unigrams (Nigam et
al., 2000) rather than LDA: each question has one topic. In each expectation-maximisation
iteration, tasks score their own partitions, and only a feature-by-topic count matrix is aggregated
and collected. Feature hashing bounds the size of that matrix without dropping any words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    ln,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
)

from turnmart.functions.ratios import percent
from turnmart.functions.text import tokenize
from turnmart.functions.turns import turn_passed
from turnmart.operators.joins import null_safe_join
from turnmart.runtime import materialize

NUM_FEATURES = 1 << 17
SMOOTHING = 0.3


@dataclass(frozen=True)
class TopicModel:
    """Expected counts per topic: a row per ``vocabulary`` feature, then one of question counts."""

    vocabulary: pa.Array
    counts: np.ndarray

    def scorer(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Build a scoring function that runs on executors without this package installed.

        Given feature lists, it returns each list's topic probabilities and, for each in-vocabulary
        feature, the index of its parent list and its row index in ``counts``.
        """
        vocabulary = self.vocabulary
        counts = self.counts + SMOOTHING
        log_prior = np.log(counts[-1])
        log_likelihoods = np.log(counts[:-1] / counts[:-1].sum(axis=0)).T.copy()

        def score(feature_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            matches = pc.index_in(feature_lists.flatten(), vocabulary)
            parent_idx = (
                pc.list_parent_indices(feature_lists)
                .filter(matches.is_valid())
                .to_numpy()
            )
            vocab_idx = matches.drop_null().to_numpy()
            log_joint = log_prior + np.column_stack(
                [
                    np.bincount(parent_idx, topic[vocab_idx], len(feature_lists))
                    for topic in log_likelihoods
                ]
            )
            weights = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            return weights / weights.sum(axis=1, keepdims=True), parent_idx, vocab_idx

        return score


def summarize_topics(
    staging: DataFrame,
    n_topics: int = 20,
    iterations: int = 12,
    shown_words: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return the most distinctive words, volume and pass rate for each topic.

    Questions are deduplicated by word set before fitting, so a single frequent question cannot
    form its own topic. Turns with no words get a null topic.
    """
    questions_df = materialize(
        staging.groupBy(
            sort_array(array_distinct(tokenize("query"))).alias("words")
        ).agg(
            count("*").alias("turns"),
            count(turn_passed()).alias("judged_turns"),
            count_if(turn_passed()).alias("passed_turns"),
        )
    )
    hashed_words = transform(
        "words", lambda word: pmod(F.hash(word), lit(NUM_FEATURES))
    )
    features_df = questions_df.withColumn("features", hashed_words)
    model = fit_topics(
        materialize(features_df.select("features")), n_topics, iterations, seed
    )
    assigned_df = materialize(assign_topics(features_df, model))
    totals = (F.sum(name).alias(name) for name in questions_df.columns[1:])
    volumes_df = assigned_df.groupBy("topic").agg(
        count("*").alias("questions"), *totals
    )
    return (
        null_safe_join(
            volumes_df, typical_words(assigned_df, shown_words), ["topic"], "left"
        )
        .select("topic", "typical_words", *volumes_df.columns[1:])
        .withColumn("pass_pct", percent("passed_turns", "judged_turns"))
    )


def typical_words(assigned_df: DataFrame, limit: int) -> DataFrame:
    """Return the most distinctive ``words`` for each ``topic``, relative to all questions."""
    words_df = assigned_df.select("topic", explode("words").alias("word"))
    sizes_df = words_df.groupBy("topic").agg(count("*").alias("size"))
    topic_freq = col("count") / col("size")
    overall_freq = (
        F.sum("count").over(Window.partitionBy("word"))
        / sizes_df.agg(F.sum("size")).scalar()
    )
    rank_window = Window.partitionBy("topic").orderBy(desc("lift"), "word")
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        words_df.groupBy("topic", "word")
        .count()
        .join(broadcast(sizes_df), "topic")
        .withColumn("lift", topic_freq * ln(topic_freq / overall_freq))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= limit)
        .groupBy("topic")
        .agg(array_join(ranked_words, ", ").alias("typical_words"))
    )


def fit_topics(
    questions_df: DataFrame, n_topics: int, iterations: int, seed: int
) -> TopicModel:
    """Fit the mixture model on all rows of a DataFrame with a single ``features`` column."""
    vocabulary_df = questions_df.select(explode("features").alias("feature")).distinct()
    vocabulary = vocabulary_df.toArrow()["feature"].combine_chunks().sort()
    # Start with nearly identical topics so that the data separates them, not the random noise.
    initial_counts = np.random.default_rng(seed).gamma(
        1000.0, size=(len(vocabulary) + 1, n_topics)
    )
    model = TopicModel(vocabulary, initial_counts)
    for _ in range(iterations if len(vocabulary) else 0):
        model = TopicModel(vocabulary, _compute_expected_counts(questions_df, model))
    return model


def _compute_expected_counts(questions_df: DataFrame, model: TopicModel) -> np.ndarray:
    score, shape = model.scorer(), model.counts.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            probs, parent_idx, vocab_idx = score(batch["features"])
            for topic, topic_probs in enumerate(probs.T):
                counts[:, topic] += np.bincount(
                    vocab_idx, topic_probs[parent_idx], len(counts)
                )
            counts[-1] += probs.sum(axis=0)
        flat_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_idx, "count": counts.flat[flat_idx]})

    partial_counts_df = questions_df.mapInArrow(
        aggregate_partition, "cell long, count double"
    )
    flat_idx, sums = partial_counts_df.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros(shape)
    counts.flat[flat_idx.to_numpy()] = sums.to_numpy()
    return counts


def assign_topics(questions_df: DataFrame, model: TopicModel) -> DataFrame:
    """Replace the ``features`` column with each question's most likely ``topic``."""
    score = model.scorer()

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probs, parent_idx, _ = score(batch["features"])
            no_known_features = np.bincount(parent_idx, minlength=len(batch)) == 0
            topic = pa.array(probs.argmax(axis=1), pa.int32(), mask=no_known_features)
            yield batch.drop_columns("features").append_column("topic", topic)

    schema = (
        questions_df.drop("features").withColumn("topic", lit(None).cast("int")).schema
    )
    return questions_df.mapInArrow(predict_partition, schema)
