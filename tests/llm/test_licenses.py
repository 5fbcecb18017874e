"""Test diagonal voting against a brute-force word search. Edited license notices are synthetic."""

import random

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    connect_corpus_duckdb,
    documents,
    reference_tokenize,
    generate_text,
)
from turnmart.llm import queries
from turnmart.llm.license_notices import LICENSE_NOTICES, TEMPLATES, LicenseTemplate
from turnmart.llm.licenses import scan_licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_verbatim_templates_match_at_exact_offsets(spark):
    rng = random.Random(7)
    templates = [
        *(t for t in TEMPLATES if t.verbatim),
        LicenseTemplate("echo", "la la la la"),
    ]
    fragments = [
        "CC",
        "by",
        "nc",
        "cc-by",
        "la la",
        "under the MIT",
        "license",
        "licensé",
        "x",
        "4.0",
    ]
    rows = [(n, " ".join(rng.choices(fragments, k=300))) for n in range(10, 30)]
    rows += [
        *EDGE_CASE_ROWS,
        (5, "cc by nc cc by nc"),
        (None, generate_text(1, 30_000) + " CC_BY_NC"),
        rows[0],
    ]
    expected = []
    for doc_id, text in set(rows):
        words, spans = reference_tokenize(text, WORD), []
        for template_index, template in enumerate(templates):
            template_words = reference_tokenize(template.text, WORD)
            starts = (
                n
                for n in range(len(words))
                if words[n : n + len(template_words)] == template_words
            )
            spans += [
                (n, n + len(template_words) - 1, template_index, template.label, 1.0)
                for n in starts
            ]
        expected.append((doc_id, len(words), sorted(spans)))
    scanned_rows = scan_licenses(documents(spark, rows), templates).collect()
    assert_rows_equal(
        [(n, n_words, list(map(tuple, spans))) for n, n_words, spans in scanned_rows],
        expected,
    )


def test_edited_notice_matches_as_one_span_and_fragments_do_not_match(spark):
    (words,) = (
        reference_tokenize(notice.text, WORD)
        for notice in LICENSE_NOTICES
        if notice.label == "mit"
    )
    n_words, filler = len(words), ["filler"]
    variants = [
        filler * 9 + words[:15] + filler * 2 + words[15:30] + words[31:] + filler,
        words + words,
        words[: n_words // 2],
        words[: n_words // 2] + filler * 40 + words[n_words // 2 :],
        [
            word
            for start in range(n_words - 5, -1, -5)
            for word in words[start : start + 5]
        ],
    ]
    scanned_df = scan_licenses(documents(spark, enumerate(map(" ".join, variants))))
    assert_rows_equal(
        scanned_df.selectExpr("doc_id", "inline(spans)").drop("template"),
        [
            (0, 9, 9 + n_words, "mit", (n_words - 1) / (n_words + 1)),
            (1, 0, n_words - 1, "mit", 1.0),
            (1, n_words, 2 * n_words - 1, "mit", 1.0),
        ],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert_rows_equal(scan_licenses(documents(spark, [])), [])


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT license")])


def test_sample_baseline_matches_sql_and_scan_finds_additional_labels(spark, sample):
    mentions_df = queries.license_mentions(spark, sample)
    baseline = mentions_df.drop("labels", "score").toArrow()
    assert_matches_sql(
        baseline, queries.BASE_PHRASE_PLACES_SQL, connect_corpus_duckdb(sample)
    )
    rows = mentions_df.collect()
    assert all(
        row.base_labels in row.labels and row.score == bool(row.labels) for row in rows
    )
    assert {"gpl-3", "all-rights-reserved"} <= {row.labels for row in rows}
