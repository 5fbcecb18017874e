"""Detect license text in documents by n-gram diagonal voting, using only built-in Spark functions.

Each ``k``-word n-gram of a document is hashed and joined to the template n-grams on that hash.
Each match votes for a diagonal: its position in the document minus its position in the template.
An exact copy puts all its votes on one diagonal, while inserted or deleted words shift the later
votes to a nearby one. Nearby diagonals are therefore merged before the span is verified.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from turnmart.llm.corpus import IDENTITY_COLUMNS, identity, text_or_empty
from turnmart.llm.license_notices import TEMPLATES, LicenseTemplate
from turnmart.llm.shingles import (
    ascii_lower,
    find_all_matches,
    shingle_starts,
    shingle_words,
)

NGRAM_SIZE = 3
MAX_DRIFT = 5
MIN_SCORE = 0.7
# Lowercase letters, non-ASCII characters and digits. The most frequent ranges are tested first.
WORD = "[a-z\x80-\U0010ffff0-9]+"

_DOCUMENT_COLUMNS = [*IDENTITY_COLUMNS, "n_words"]
_TEMPLATE_COLUMNS = ["template", "label", "verbatim", "template_words"]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = NGRAM_SIZE,
    max_drift: int = MAX_DRIFT,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and sorted ``spans`` that match a template.

    A span holds ``first_word`` and ``last_word`` (zero-based), the ``template`` index, its
    ``label`` and a ``score``: the number of words matched in order, divided by the longer of the
    template and the span. Verbatim templates require a score of 1. Others require ``min_score``
    and tolerate up to ``max_drift`` inserted or deleted words at a time. Spans may overlap. ASCII
    case and punctuation are ignored. Duplicate rows count as one document, and a null text has no
    words and no spans.
    """
    if not templates or any(
        len(re.findall(WORD, t.text.lower())) < k for t in templates
    ):
        raise ValueError(f"Give at least one template, each of {k} words or more")
    document_ngrams = _hash_ngrams(documents.select(*identity(), "text"), k)
    # Safe to broadcast: the templates are a parameter and do not grow with the corpus.
    template_ngrams = broadcast(
        _hash_template_ngrams(documents.sparkSession, templates, k)
    )
    # Keep each document's first n-gram even if unmatched, to avoid a second scan of the texts.
    hits = document_ngrams.join(template_ngrams, "hash", "left").filter(
        col("place").isNotNull() | (col("at") == 0)
    )
    words_match = array(*shingle_words("words", col("at"), k)) == col("gram")
    diagonals = (
        hits.select(
            *_DOCUMENT_COLUMNS,
            *_TEMPLATE_COLUMNS,
            "at",
            "place",
            words_match.alias("agree"),
        )
        .groupBy(
            *_DOCUMENT_COLUMNS,
            *_TEMPLATE_COLUMNS,
            (col("at") - col("place")).alias("diagonal"),
        )
        .agg(collect_set(struct("at", "place", "agree")).alias("votes"))
    )
    spans = _merge_nearby_diagonals(diagonals, max_drift).withColumn(
        "span", _verified_span(k)
    )
    meets_threshold = col("span.score") >= when(col("verbatim"), 1.0).otherwise(
        min_score
    )
    matched_spans = sort_array(collect_list(when(meets_threshold, col("span")))).alias(
        "spans"
    )
    return spans.groupBy(*_DOCUMENT_COLUMNS).agg(matched_spans).drop("text_hash")


def _hash_ngrams(texts: DataFrame, k: int) -> DataFrame:
    """Explode texts into one row per ``k``-word n-gram, with its position ``at`` and ``hash``."""
    return (
        texts.withColumn("words", find_all_matches(ascii_lower(text_or_empty()), WORD))
        .withColumn("n_words", size("words").cast("long"))
        .withColumn("at", explode(shingle_starts("words", k)))
        .withColumn("hash", xxhash64(*shingle_words("words", col("at"), k)))
        .drop("text")
    )


def _hash_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    rows = (
        struct(*map(lit, (index, *template)))
        for index, template in enumerate(templates)
    )
    templates_df = spark.range(1, numPartitions=1).select(inline(array(*rows)))
    return _hash_ngrams(
        templates_df.toDF("template", *LicenseTemplate._fields), k
    ).select(
        "hash",
        *_TEMPLATE_COLUMNS[:-1],
        col("n_words").alias("template_words"),
        col("at").alias("place"),
        F.slice("words", col("at") + 1, k).alias("gram"),
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge diagonals at most ``max_drift`` apart into bands, with ``votes`` in document order."""
    diagonal_window = Window.partitionBy(*IDENTITY_COLUMNS, "template").orderBy(
        "diagonal"
    )
    drift = col("diagonal") - lag("diagonal").over(diagonal_window)
    return (
        diagonals.repartition(*IDENTITY_COLUMNS)
        .withColumn("opens", col("verbatim") | (drift > max_drift))
        .withColumn("band", count_if("opens").over(diagonal_window))
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verified_span(k: int) -> Column:
    """Build a scored span from votes whose words match and that advance in both text and template."""

    def build_state(
        first_word: Column,
        doc_position: Column,
        template_position: Column,
        n_matched: Column,
    ) -> Column:
        fields = {
            "first": first_word,
            "at": doc_position,
            "place": template_position,
            "matched": n_matched,
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def merge_vote(acc: Column, vote: Column) -> Column:
        n_new_words = least(
            lit(k), vote["at"] - acc["at"], vote["place"] - acc["place"]
        )
        first_word = coalesce(acc["first"], vote["at"])
        next_state = build_state(
            first_word, vote["at"], vote["place"], acc["matched"] + n_new_words
        )
        return when(vote["agree"] & (n_new_words > 0), next_state).otherwise(acc)

    def build_span(acc: Column) -> Column:
        length = greatest("template_words", acc["at"] + k - acc["first"])
        return struct(
            acc["first"].alias("first_word"),
            (acc["at"] + k - 1).alias("last_word"),
            "template",
            "label",
            (acc["matched"] / length).alias("score"),
        )

    return aggregate(
        "votes", build_state(*map(lit, (None, -k, -k, 0))), merge_vote, build_span
    )
