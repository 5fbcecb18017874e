"""Queries that run each operator on a data directory's tables with production parameters.

The SQL constants are unoptimized DuckDB reference queries for the parts of each result that can
be expressed in SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    size,
    sort_array,
    zeroifnull,
)

from turnmart.llm import corpus
from turnmart.llm.chat_readback import compute_digests
from turnmart.llm.chat_trees import build_prefix_trees
from turnmart.llm.decontamination import flag_leaks
from turnmart.llm.language_model import score_documents
from turnmart.llm.license_notices import BASE_PHRASES, TEMPLATES
from turnmart.llm.licenses import scan_licenses
from turnmart.llm.merkle import fingerprint_documents
from turnmart.llm.near_dedup import group_near_duplicates
from turnmart.llm.packing import assign_sequence_offsets
from turnmart.llm.quality import QualityModel, fit_quality
from turnmart.llm.sharding import write_shards
from turnmart.llm.tokens import tokenize_documents
from turnmart.llm.toxicity import ToxicityModel, fit_toxicity
from turnmart.runtime import create_scratch_dir

SEQUENCE_TOKENS = 4096
DOCUMENT_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
THRESHOLD = 0.3
# (held-out fold, number of folds) for each model.
QUALITY_FOLD = (0, 5)
TOXICITY_FOLD = (2, 4)
LANGUAGE_FOLD = (2, 7)

ADD_ONE_UNIGRAM_SQL = r"""
WITH RECURSIVE checksums(doc_id, step, crc) AS (
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, step + 1, xor(crc >> 1, 3988292384
        * (xor(crc, ascii(substr(doc_id::VARCHAR, step // 8 + 1, 1)) >> (step % 8)) & 1))
    FROM checksums WHERE step < 8 * length(doc_id::VARCHAR)
), tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') || [' end']) AS token
    FROM documents JOIN checksums USING (doc_id) WHERE step = 8 * length(doc_id::VARCHAR)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token),
    (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
GROUP BY doc_id, held_out, n
"""

TURN_DIGESTS_SQL = """
WITH said AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS turns,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS loss
    FROM said GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(turns) AS turns_sha256, length(loss) AS loss_chars,
    sha256(loss) AS loss_sha256
FROM joined
"""

BASE_PHRASE_PLACES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, list_filter(list_transform(words, lambda word, n: {
        'start': n - 1,
        'label': CASE
            WHEN word = 'under' AND words[n + 1:n + 3] = ['the', 'mit', 'license'] THEN 'mit'
            WHEN word = 'apache' AND words[n + 1:n + 3] = ['license', 'version', '2']
                THEN 'apache-2'
            WHEN word = 'cc' AND words[n + 1:n + 2] = ['by', 'nc'] THEN 'cc-by-nc'
        END}), lambda place: place.label IS NOT NULL) AS found
    FROM texts
)
SELECT doc_id, n_words, len(found) AS n_base, found[1].start AS first_word,
    found[-1].start AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([p.label FOR p IN found])), ','), '')
        AS base_labels
FROM places
"""


def document_shards(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write documents to shards of at most 64 MiB of text and return the shard assignments."""
    documents = corpus.documents(spark, data_dir)
    shards = write_shards(documents, path or f"{create_scratch_dir(spark)}/shards")
    n_bytes = octet_length(corpus.text_or_empty()).cast("long").alias("n_bytes")
    return shards.select("doc_id", n_bytes, "shard_id", "shard_depth", "shard_bytes")


def token_pieces_with_checksums(documents: DataFrame) -> DataFrame:
    """Tokenize ``documents`` into pieces and add a checksum of each piece's token ids."""
    tokenizer_path = corpus.get_tokenizer_path(DOCUMENT_TOKENIZER)
    pieces = tokenize_documents(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's position."""
    pieces = token_pieces_with_checksums(corpus.documents(spark, data_dir))
    return assign_sequence_offsets(pieces.drop("ids"), SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return flag_leaks(
        corpus.documents(spark, data_dir), corpus.benchmark(spark, data_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = group_near_duplicates(corpus.documents(spark, data_dir))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier, excluding its held-out fold."""
    labels = corpus.labels(spark, data_dir).filter(~corpus.in_fold(*QUALITY_FOLD))
    return fit_quality(corpus.documents(spark, data_dir), labels)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model, excluding its held-out fold."""
    labels = corpus.labels(spark, data_dir).filter(~corpus.in_fold(*TOXICITY_FOLD))
    return fit_toxicity(corpus.documents(spark, data_dir), labels)


def _predict_labels(
    documents: DataFrame, score: Column, fold: tuple[int, int]
) -> DataFrame:
    held_out = corpus.in_fold(*fold).alias("held_out")
    scored = documents.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    score = quality_model(spark, data_dir).score()
    return _predict_labels(corpus.documents(spark, data_dir), score, QUALITY_FOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    score = toxicity_model(spark, data_dir).score()
    return _predict_labels(corpus.documents(spark, data_dir), score, TOXICITY_FOLD)


def abusive_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clauses that contribute to the toxicity scores, for manual review."""
    return toxicity_model(spark, data_dir).clauses(corpus.documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an interpolated n-gram model of the corpus."""
    return score_documents(
        corpus.documents(spark, data_dir), corpus.in_fold(*LANGUAGE_FOLD)
    )


def document_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle tree for each document."""
    return fingerprint_documents(corpus.documents(spark, data_dir))


def chat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all conversations as token prefix trees with positions, loss mask and attention."""
    turns = corpus.conversations(spark, data_dir)
    return build_prefix_trees(turns, corpus.get_tokenizer_path(CHAT_TOKENIZER))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through prefix trees and return digests of the decoded output."""
    tokenizer_path = corpus.get_tokenizer_path(CHAT_TOKENIZER)
    return compute_digests(build_prefix_trees(turns, tokenizer_path), tokenizer_path)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, detected licenses and highest span score."""

    def join_distinct_labels(labels: str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_spans = F.filter(
        "spans", lambda span: span["template"].isin(base_template_ids)
    )
    return (
        scan_licenses(corpus.documents(spark, data_dir))
        .withColumn("base", base_spans)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.first_word").alias("first_word"),
            array_max("base.first_word").alias("last_word"),
            join_distinct_labels("base.label").alias("base_labels"),
            join_distinct_labels("spans.label").alias("labels"),
            zeroifnull(array_max("spans.score")).alias("score"),
        )
    )
