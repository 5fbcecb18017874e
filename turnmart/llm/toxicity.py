"""Document-level toxicity scoring based on clauses matched by the abuse grammar.

Training learns additional insults (words or stems in any language) and the weights that map a
document's clause scores to a probability. The grammar itself is fixed.
"""

from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    posexplode,
    struct,
    xxhash64,
)

from turnmart.llm.abuse_grammar import (
    GRAMMAR,
    LINE_BREAK,
    HOMOGLYPHS,
    TRIGGER_SYMBOLS,
    WORD_CLASSES,
    Symbol,
)
from turnmart.llm.batches import (
    EncodedWords,
    to_list_array,
    map_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    map_text_column,
)
from turnmart.llm.boosting import sigmoid
from turnmart.llm.corpus import sample_labelled_documents, text_or_empty
from turnmart.runtime import materialize

MAX_TRAINING_ROWS = 20_000
STEM_LENGTHS = (7, 5, 4)
MAX_CLAUSE_SCORE = 6.0
# Untrained, a targeted insult or explicit threat makes a short text toxic; a lone word doesn't.
DEFAULT_WEIGHTS = (-5.0, 2.5, 6.0)
CLAUSE_SCHEMA = "doc_id long, first_word long, words array<string>, score double"

_WORD_TO_CLASS = {
    word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()
}
_PUNCTUATION = "".join(word for word in _WORD_TO_CLASS if not word[0].isalpha())
_OBFUSCATABLE_CLASSES = (Symbol.INSULT, Symbol.VIOLENCE, Symbol.DEATH)
_MIN_GAIN = 2.0
_CLEAN_USE_PENALTY = 0.5
_NEWTON_STEPS = 100
_PRIOR_STRENGTH = 0.3


class ToxicityModel(NamedTuple):
    """Toxicity classifier. ``insults`` maps a word or ``stem*`` to its strength from 0 to 1."""

    insults: Mapping[str, float] = {}
    weights: tuple[float, ...] = DEFAULT_WEIGHTS

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic. Null is scored as having no matches."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid((self.evidence(texts) * self.weights).sum(axis=1)))

        return map_text_column(score_batch, text_or_empty(), "double")

    def clauses(self, documents: DataFrame) -> DataFrame:
        """Explain the scores with one row per matched clause, with its ``doc_id`` and ``score``.

        ``words`` holds the clause's lowercase words and punctuation, and ``first_word`` is its
        0-based token offset. Null or empty text has no clauses. Input rows are not deduplicated.
        """

        def extract_clauses(batch: pa.RecordBatch) -> pa.RecordBatch:
            tokens = _tokenize(batch["text"])
            starts, ends, scores = self._matched_clauses(tokens)
            doc_indices = np.searchsorted(tokens.offsets, starts, side="right") - 1
            offsets = lengths_to_offsets(ends - starts)
            positions = (
                np.arange(offsets[-1])
                + (starts - offsets[:-1])[offsets_to_segment_ids(offsets)]
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "first_word": starts - tokens.offsets[doc_indices],
                "words": to_list_array(
                    tokens.vocabulary.take(tokens.codes[positions]), offsets
                ),
                "score": scores,
            }
            return pa.record_batch(columns)

        texts = documents.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        return map_slices(texts, extract_clauses, CLAUSE_SCHEMA)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return features per text: intercept, log1p(total clause score), sqrt(score density)."""
        tokens = _tokenize(texts)
        starts, _, scores = self._matched_clauses(tokens)
        doc_indices = np.searchsorted(tokens.offsets, starts, side="right") - 1
        total = np.bincount(doc_indices, scores, len(texts))
        density = total / (np.diff(tokens.offsets) + 30)
        return np.column_stack([np.ones(len(texts)), np.log1p(total), np.sqrt(density)])

    def _matched_clauses(
        self, tokens: EncodedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and score of each clause that the grammar matches.

        A quotation may span clauses but not lines. An unpaired quote is treated as a pause.
        """
        symbols, strengths = (
            column[tokens.codes] for column in self._classify(tokens.vocabulary)
        )
        line_offsets = np.union1d(
            tokens.offsets, np.flatnonzero(symbols == Symbol.LINE) + 1
        )
        clause_offsets = np.union1d(
            line_offsets, np.flatnonzero(symbols == Symbol.END) + 1
        )
        quotes, unpaired = _pair_delimiters(
            np.flatnonzero(symbols == Symbol.QUOTE), line_offsets
        )
        symbols[unpaired] = Symbol.PAUSE
        trigger_positions = np.flatnonzero(np.isin(symbols, TRIGGER_SYMBOLS))
        end_indices = np.unique(
            np.searchsorted(clause_offsets, trigger_positions, side="right")
        )
        starts = clause_offsets[end_indices - 1]
        ends = clause_offsets[end_indices]
        start_symbols = np.where(
            np.searchsorted(quotes, starts) % 2, Symbol.QUOTE, Symbol.PAUSE
        )
        scores = GRAMMAR.score(symbols, strengths, starts, ends, start_symbols)
        matched = scores > 0
        return (
            starts[matched],
            ends[matched],
            np.minimum(scores[matched], MAX_CLAUSE_SCORE),
        )

    def _classify(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        symbols = _look_up(words, _WORD_TO_CLASS).astype(np.int8)
        for symbol in _OBFUSCATABLE_CLASSES:
            is_match = pc.match_substring_regex(
                words, _build_obfuscation_pattern(WORD_CLASSES[symbol])
            )
            symbols[is_match.to_numpy(zero_copy_only=False)] = symbol
        strengths = np.max(
            [_look_up(terms, self.insults) for terms in _extract_terms(words)], axis=0
        )
        is_learned = (symbols == Symbol.WORD) & (strengths > 0)
        symbols[is_learned] = Symbol.INSULT
        return symbols, np.where(is_learned, strengths, 1.0)


def _build_obfuscation_pattern(words: str) -> str:
    """Build a regex for ``words`` that allows homoglyphs and letters repeated 3 or more times."""

    def letter_pattern(letter: str, length: int) -> str:
        char_class = f"[{letter}{HOMOGLYPHS.get(letter, '')}]"
        return f"(?:{char_class}{{{length}}}|{char_class}{{3,}})"

    def word_pattern(word: str) -> str:
        return "".join(
            letter_pattern(letter, len(list(group))) for letter, group in groupby(word)
        )

    return f"^(?:{'|'.join(map(word_pattern, words.split()))})$"


def _pair_delimiters(
    positions: np.ndarray, line_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split delimiter positions into those paired within a line and trailing unpaired ones."""
    cumulative_counts = np.searchsorted(positions, line_offsets)
    unpaired_indices = cumulative_counts[1:][np.diff(cumulative_counts) % 2 == 1] - 1
    return np.delete(positions, unpaired_indices), positions[unpaired_indices]


def _look_up(keys: pa.Array, mapping: Mapping[str, float]) -> np.ndarray:
    """Return the value for each key, defaulting to 0."""
    indices = pc.index_in(keys, value_set=pa.array(list(mapping), keys.type))
    return np.array([*mapping.values(), 0])[indices.fill_null(-1).to_numpy()]


def _tokenize(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase words and the punctuation used by the grammar.

    A line break ends a clause. Invisible characters, such as soft hyphens, do not split a word.
    """
    raw_tokens = EncodedWords.of(pc.replace_substring(texts, "\n", f" {LINE_BREAK} "))
    visible = pc.replace_substring_regex(raw_tokens.vocabulary, r"\p{Cf}", "")
    normalized = pc.replace_substring(pc.utf8_lower(visible), "’", "'")
    normalized = pc.replace_substring_regex(
        normalized, rf"[^\pL\pM\pN'{_PUNCTUATION}]+", " "
    )
    parts = pc.ascii_split_whitespace(
        pc.replace_substring_regex(normalized, f"[{_PUNCTUATION}]", r" \0 ")
    )
    subtokens = EncodedWords.of_lists(
        pa.ListArray.from_arrays(parts.offsets, pc.ascii_trim(parts.values, "'"))
    )
    return EncodedWords(
        subtokens.vocabulary,
        *raw_tokens.spell_out(to_list_array(subtokens.codes, subtokens.offsets)),
    )


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the words, then their stems of each length (null where a word is too short)."""

    def extract_stems(length: int) -> pa.Array:
        prefixes = pc.utf8_slice_codeunits(words, 0, length)
        stems = pc.utf8_rpad(prefixes, length + 1, "*")
        return pc.if_else(pc.equal(pc.utf8_length(prefixes), length), stems, None)

    return [words, *map(extract_stems, STEM_LENGTHS)]


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model to ``labels.toxic`` on a labelled sample of at most ``max_training_rows`` rows.

    If there are no labelled documents, returns the default model, which supports English only.
    """
    sample = materialize(
        sample_labelled_documents(documents, labels, "toxic", max_training_rows)
    )
    model = ToxicityModel(_select_toxic_terms(_find_candidate_terms(sample).toArrow()))
    n_features = len(DEFAULT_WEIGHTS)

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            model.evidence(texts).ravel(), np.arange(len(texts) + 1) * n_features
        )

    features = map_text_column(extract_features, col("text"), "array<double>").alias(
        "evidence"
    )
    table = sample.select("doc_id", "label", features).toArrow().sort_by("doc_id")
    feature_matrix = (
        pc.list_flatten(table["evidence"]).to_numpy().reshape(-1, n_features)
    )
    return model._replace(weights=_calibrate(feature_matrix, table["label"].to_numpy()))


def _find_candidate_terms(sample: DataFrame) -> DataFrame:
    """Find terms that occur mostly in toxic documents.

    Returns each term's ``toxic`` occurrences and its count of ``clean`` ones. An occurrence is a
    distinct (document, word) pair, so a stem may have several in one document.
    """

    def extract_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _tokenize(batch["text"])
        vocab_size = len(tokens.vocabulary)
        terms = _extract_terms(tokens.vocabulary)
        doc_indices, word_indices = np.divmod(
            np.unique(
                offsets_to_segment_ids(tokens.offsets) * vocab_size + tokens.codes
            ),
            vocab_size,
        )
        doc_labels = batch.select(["doc_id", "label"]).take(doc_indices)
        return pa.record_batch(
            [*doc_labels.columns, *(t.take(word_indices) for t in terms)], columns
        )

    term_columns = ["word", *(f"stem_{length}" for length in STEM_LENGTHS)]
    columns = ["doc_id", "label", *term_columns]
    schema = ", ".join(
        ["doc_id long", "label int", *(f"{name} string" for name in term_columns)]
    )
    term_key = ["breadth", "term"]

    def explode_terms(df: DataFrame) -> DataFrame:
        occurrences = map_slices(df, extract_occurrences, schema)
        return occurrences.select(
            "*", posexplode(array(*term_columns)).alias(*term_key)
        ).dropna(subset="term")

    is_toxic = col("label") == 1
    occurrence = struct("doc_id", xxhash64("doc_id", "word").alias("use"))
    counts = (
        count_if(condition).alias(name)
        for name, condition in (("uses", is_toxic), ("clean", ~is_toxic))
    )
    term_counts = explode_terms(sample).groupBy(*term_key).agg(*counts)
    candidates = materialize(
        term_counts.filter(col("uses") > _MIN_GAIN + 2 * col("clean"))
    )
    toxic_occurrences = explode_terms(sample.filter(is_toxic)).join(
        candidates, term_key
    )
    return toxic_occurrences.groupBy(*term_key, "clean").agg(
        collect_list(occurrence).alias("toxic")
    )


def _select_toxic_terms(candidates: pa.Table) -> dict[str, float]:
    """Greedily select the terms with the highest marginal gain in coverage of toxic documents.

    A document's coverage is logarithmic in its number of selected insults, and each occurrence in
    a clean document is penalized. Words that merely co-occur with real insults therefore add little
    gain. Ties go to the most specific term.
    """
    candidates = candidates.sort_by([("breadth", "ascending"), ("term", "ascending")])
    occurrences = candidates["toxic"].combine_chunks()
    term_indices = pc.list_parent_indices(occurrences).to_numpy()
    doc_indices, occurrence_indices = (
        np.unique(field.to_numpy(), return_inverse=True)[1]
        for field in occurrences.flatten().flatten()
    )
    pairs, pair_indices = np.unique(
        np.stack([term_indices, doc_indices]), axis=1, return_inverse=True
    )
    n_toxic = occurrences.value_lengths().to_numpy()
    n_clean = candidates["clean"].to_numpy()
    n_covered = np.zeros(len(occurrence_indices))
    is_uncovered = np.ones(len(occurrence_indices))
    selected = {}
    while len(selected) < len(candidates):
        n_added = np.bincount(pair_indices, is_uncovered[occurrence_indices])
        gains = (
            np.bincount(pairs[0], np.log1p(n_added / (1 + n_covered[pairs[1]])))
            - _CLEAN_USE_PENALTY * n_clean
        )
        best = int(gains.argmax())
        if gains[best] < _MIN_GAIN:
            break
        selected[candidates["term"][best].as_py()] = float(
            n_toxic[best] / (n_toxic + n_clean + 1)[best]
        )
        n_covered[pairs[1, pairs[0] == best]] += n_added[pairs[0] == best]
        is_uncovered[occurrence_indices[term_indices == best]] = 0
    return selected


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, regularized towards ``DEFAULT_WEIGHTS``."""
    weights = np.array(DEFAULT_WEIGHTS)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (labels - probs) - _PRIOR_STRENGTH * (
            weights - DEFAULT_WEIGHTS
        )
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(weights)), gradient
        )
        weights += step / max(1.0, np.abs(step).max())
    return tuple(weights.tolist())
