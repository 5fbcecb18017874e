"""Classify document quality with gradient-boosted trees over byte, word and line statistics."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from turnmart.llm.batches import (
    EncodedWords,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    map_text_column,
    sum_segments,
)
from turnmart.llm.boosting import GradientBoostingTrainer, TreeEnsemble
from turnmart.llm.corpus import sample_labelled_documents, text_or_empty

MAX_TRAINING_ROWS = 50_000

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": string.whitespace,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "brackets": "()[]{}<>",
    "symbols": "#$%&*+=@\\^_`|~/",
}


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named features over each full text. All are finite, and zero for null or empty text."""
    texts = texts.fill_null("")
    words = EncodedWords.of(texts)
    lines = EncodedWords.of_lists(pc.split_pattern(texts, "\n"))
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    word_lengths = pc.utf8_length(words.vocabulary)
    word_counts, word_offsets = _frequencies(words.codes, words.offsets)
    previous_codes = np.roll(words.codes, 1).astype(np.int64)
    previous_codes[words.offsets[:-1][n_words > 0]] = len(words.vocabulary)
    bigrams = previous_codes * len(words.vocabulary) + words.codes
    return {
        **_byte_class_ratios(texts),
        "words": n_words,
        "word_length": _mean_per_text(word_lengths, words),
        "short_words": _mean_per_text(pc.less_equal(word_lengths, 3), words),
        "long_words": _mean_per_text(pc.greater(word_lengths, 20), words),
        "plain_words": _mean_per_text(pc.utf8_is_alpha(words.vocabulary), words),
        "shouted_words": _mean_per_text(pc.utf8_is_upper(words.vocabulary), words),
        "distinct_words": _safe_ratio(np.diff(word_offsets), n_words),
        "distinct_word_pairs": _safe_ratio(
            np.diff(_frequencies(bigrams, words.offsets)[1]), n_words
        ),
        "doubled_words": _safe_ratio(
            sum_segments(previous_codes == words.codes, words.offsets), n_words
        ),
        "word_concentration": _safe_ratio(
            sum_segments(word_counts * (word_counts - 1), word_offsets),
            n_words * (n_words - 1),
        ),
        "words_per_line": _safe_ratio(n_words, n_lines),
        "distinct_lines": _safe_ratio(
            np.diff(_frequencies(lines.codes, lines.offsets)[1]), n_lines
        ),
        "finished_lines": _mean_per_text(pc.ends_with(lines.vocabulary, "."), lines),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _mean_per_text(vocabulary_values: pa.Array, words: EncodedWords) -> np.ndarray:
    values = vocabulary_values.to_numpy(zero_copy_only=False)[words.codes]
    return _safe_ratio(sum_segments(values, words.offsets), np.diff(words.offsets))


def _frequencies(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count of each distinct code per text, and the texts' offsets into those counts."""
    n_codes = int(codes.max(initial=0)) + 1
    keys, counts = np.unique(
        offsets_to_segment_ids(offsets) * n_codes + codes, return_counts=True
    )
    return counts, np.searchsorted(keys, np.arange(len(offsets)) * n_codes)


def _byte_class_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_lengths = pc.binary_length(texts).to_numpy()
    lookup_table = bytearray(256)
    for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1):
        for char in chars:
            lookup_table[ord(char)] = class_id
    content = b"".join(texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
    class_ids = np.frombuffer(content.translate(lookup_table), np.uint8)
    offsets = lengths_to_offsets(byte_lengths)
    return {
        name: _safe_ratio(sum_segments(class_ids == class_id, offsets), byte_lengths)
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(statistics(texts).values()))


def _feature_lists(texts: pa.Array) -> pa.Array:
    features = _extract_features(texts)
    return to_list_array(
        features.ravel(), np.arange(len(features) + 1) * features.shape[1]
    )


class QualityModel(NamedTuple):
    """A fitted quality classifier that uses only the document text."""

    forest: TreeEnsemble

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is high quality, treating null as empty."""
        forest = self.forest
        return map_text_column(
            lambda texts: pa.array(forest.predict(_extract_features(texts))),
            text_or_empty(),
            "double",
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: GradientBoostingTrainer = GradientBoostingTrainer(),
) -> QualityModel:
    """Fit a classifier for ``labels.quality`` on at most ``max_training_rows`` sampled documents.

    Features are computed in Spark and collected to the driver without the texts. If there are no
    labelled documents, the model scores every text as 0.5.
    """
    sample = sample_labelled_documents(documents, labels, "quality", max_training_rows)
    features = map_text_column(_feature_lists, col("text"), "array<double>").alias(
        "features"
    )
    table = sample.select("doc_id", "label", features).toArrow().sort_by("doc_id")
    n_features = _extract_features(pa.array([""])).shape[1]
    feature_matrix = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, n_features)
    )
    return QualityModel(boosting.fit(feature_matrix, table["label"].to_numpy()))
