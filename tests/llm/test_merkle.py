"""Compare Merkle trees with a Python reference implementation, using synthetic edits."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, table
from turnmart.llm.merkle import (
    fingerprint_documents,
    first_edit,
    likeness,
    locate_edits,
    build_merkle_tree,
)


def reference_digest(level, content):
    return hashlib.sha256(f"{level}:{''.join(content)}".encode()).hexdigest()


def split_paragraphs(text):
    return [part for part in re.split(r"(?<=\n)(?!\n)", text or "") if part]


def split_sections(text):
    sections = []
    for paragraph in split_paragraphs(text):
        if (
            not sections
            or paragraph[0] == "#"
            or reference_digest("paragraph", sections[-1][-1])[0] in "01"
        ):
            sections.append([])
        sections[-1].append(paragraph)
    return sections


def root(text):
    digests = (
        reference_digest("section", (reference_digest("paragraph", p) for p in section))
        for section in split_sections(text)
    )
    return reference_digest("document", digests)


@pytest.mark.parametrize("rows", [[*EDGE_CASE_ROWS, (7, "\n\na\r\n# b\n\n\nc\n")], []])
def test_root_hashes_match_reference(spark, rows):
    trees_df = fingerprint_documents(documents(spark, rows))
    assert_rows_equal(
        trees_df.select("doc_id", "tree.root"),
        [(doc_id, root(text)) for doc_id, text in rows],
    )


def compare_tree_pairs(spark, pairs, compare_fn):
    rows = ((n, *pair) for n, pair in enumerate(pairs))
    texts_df = table(spark, rows, n="int64", a="string", b="string")
    trees_df = texts_df.select(
        "n", *(build_merkle_tree(col(name)).alias(name) for name in "ab")
    )
    return [
        value
        for _, value in sorted(
            trees_df.select("n", compare_fn(trees_df.a, trees_df.b)).collect()
        )
    ]


def test_first_edit_returns_offset_of_first_differing_paragraph(spark):
    rng = random.Random(8)
    text = generate_text(1, 1500)
    offsets = [rng.randrange(len(text)) for _ in range(40)]
    pairs = [
        (text, text[:n] + rng.choice(["X", "\n#", "\n\n"]) + text[n:]) for n in offsets
    ]
    pairs += [(text, "".join(split_paragraphs(text)[:n])) for n in range(20)] + [
        ("", text)
    ]

    def reference_first_edit(left, right):
        matches = [
            a == b for a, b in zip(split_paragraphs(left), split_paragraphs(right))
        ]
        return len("".join(split_paragraphs(left)[: [*matches, False].index(False)]))

    expected = [*(reference_first_edit(*pair) for pair in pairs), None, None]
    assert (
        compare_tree_pairs(spark, [*pairs, (text, text), (None, "")], first_edit)
        == expected
    )


def test_similarity_decreases_with_edit_size(spark):
    text = generate_text(1, 2000)
    other = generate_text(2, 2000)
    prefix_lengths = [int(len(text) * fraction) for fraction in (0.99, 0.75, 0.25)]
    pairs = [
        (text, text),
        *((text, text[:n] + other[: len(text) - n]) for n in prefix_lengths),
        (text, ""),
    ]
    assert compare_tree_pairs(spark, pairs, likeness) == pytest.approx(
        [1, 0.99, 0.75, 0.25, 0], abs=0.06
    )
    swapped, one_line, empty = compare_tree_pairs(
        spark,
        [("a\nb\n", "b\na\n"), ("One. Two. Three.", "One. Two. Four."), ("", None)],
        likeness,
    )
    assert 0 < swapped < 1 and 0 < one_line < 1 and empty == 1


def test_locate_edits_returns_only_changed_paragraphs(spark):
    text = generate_text(3, 1500)
    paragraphs = split_paragraphs(text)
    edited = "".join(
        [
            *paragraphs[:3],
            "inserted\n",
            *paragraphs[3:30],
            "reworded\n",
            *paragraphs[31:],
        ]
    )
    old_rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, "gone"),
        (None, "no id"),
        (4, None),
    ]
    new_rows = [(1, edited), (2, text), (4, "")]

    def locate_paragraph(doc_text, paragraph):
        indexed_sections = enumerate(split_sections(doc_text))
        (position,) = (
            (n, section.index(paragraph))
            for n, section in indexed_sections
            if paragraph in section
        )
        return *position, len(paragraph)

    assert_rows_equal(
        locate_edits(
            *(
                fingerprint_documents(documents(spark, rows))
                for rows in (old_rows, new_rows)
            )
        ),
        [
            (1, "added", *locate_paragraph(edited, "inserted\n")),
            (1, "added", *locate_paragraph(edited, "reworded\n")),
            (1, "removed", *locate_paragraph(text, paragraphs[30])),
            (3, "removed", 0, 0, 4),
        ],
    )
