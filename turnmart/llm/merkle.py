"""Build and compare Merkle trees of documents, using only built-in Spark functions.

A paragraph is a line plus its trailing newlines, so concatenating the paragraphs restores the text.
Sections group consecutive paragraphs, and the root covers the sections; all three levels use
SHA-256. A section starts at a Markdown heading or after a paragraph selected by its digest (one in
eight on average). Boundaries are thus content-defined, and an edit never shifts them elsewhere.

Equal roots imply equal texts. Otherwise, only the sections that differ need to be compared.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from turnmart.llm.corpus import text_or_empty
from turnmart.llm.shingles import find_all_matches
from turnmart.operators.joins import union_by_name

_PARAGRAPH_PATTERN = r"[^\n]+\n*|\n+"
_SENTENCE_PATTERN = r"[^.!?\s][^.!?\n]*"


def _digest(level: str, content: Column) -> Column:
    return sha2(concat(lit(f"{level}:"), content), 256)


def _parent_digest(level: str, children: Column) -> Column:
    return _digest(level, concat_ws("", children["digest"]))


def _build_paragraph_node(text: Column) -> Column:
    return struct(
        _digest("paragraph", text).alias("digest"),
        length(text).alias("n_chars"),
        text.startswith("#").alias("heading"),
        transform(
            find_all_matches(text, _SENTENCE_PATTERN),
            lambda sentence: xxhash64(sentence),
        ).alias("sentences"),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_boundary(index: Column) -> Column:
        is_hash_boundary = get(paragraphs, index - 1)["digest"] < "2"
        return (
            index.isin(0, size(paragraphs))
            | is_hash_boundary
            | get(paragraphs, index)["heading"]
        )

    def split_at_boundaries(boundaries: Column) -> Column:
        starts, ends = (
            F.slice(boundaries, first, size(boundaries) - 1) for first in (1, 2)
        )
        return zip_with(
            starts, ends, lambda start, end: F.slice(paragraphs, start + 1, end - start)
        )

    def build_section(children: Column) -> Column:
        digest = _parent_digest("section", children).alias("digest")
        n_chars = aggregate(children["n_chars"], lit(0), lambda acc, x: acc + x)
        return struct(digest, n_chars.alias("n_chars"), children.alias("paragraphs"))

    boundaries = F.filter(sequence(lit(0), size(paragraphs)), is_boundary)
    return transform(_evaluate_once(boundaries, split_at_boundaries), build_section)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of ``text`` as a struct of its ``root`` digest and ``sections``.

    Each section has a ``digest``, ``n_chars`` and ``paragraphs``. A null text is treated as empty
    and has no sections. Each paragraph also stores 64-bit hashes of its ``sentences``, used to
    measure how much of an edited paragraph is unchanged.
    """

    def build_root_node(sections: Column) -> Column:
        root = _parent_digest("document", sections)
        return struct(root.alias("root"), sections.alias("sections"))

    paragraphs = transform(
        find_all_matches(coalesce(text, lit("")), _PARAGRAPH_PATTERN),
        _build_paragraph_node,
    )
    return _evaluate_once(
        _evaluate_once(paragraphs, _build_section_nodes), build_root_node
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and Merkle ``tree`` of every row, including duplicates."""
    return documents.select("doc_id", build_merkle_tree(text_or_empty()).alias("tree"))


def likeness(tree: Column, other: Column) -> Column:
    """Return the Dice similarity of two trees' distinct nodes, which is 1 only for equal texts."""

    def collect_node_hashes(merkle_tree: Column) -> Column:
        paragraphs = flatten(merkle_tree["sections"]["paragraphs"])
        digests = concat(
            array(merkle_tree["root"]),
            merkle_tree["sections"]["digest"],
            paragraphs["digest"],
        )
        hashes = transform(digests, lambda digest: xxhash64(digest))
        return array_distinct(concat(hashes, flatten(paragraphs["sentences"])))

    def compute_dice_coefficient(pair: Column) -> Column:
        return (
            2
            * size(array_intersect(pair[0], pair[1]))
            / (size(pair[0]) + size(pair[1]))
        )

    similarity = _evaluate_once(
        array(collect_node_hashes(tree), collect_node_hashes(other)),
        compute_dice_coefficient,
    )
    return when(tree["root"] == other["root"], 1.0).otherwise(similarity)


def first_edit(tree: Column, other: Column) -> Column:
    """Return the zero-based code point offset of the first differing paragraph, or null if equal."""

    def common_prefix_length(nodes: Column, other_nodes: Column) -> Column:
        matches = zip_with(
            nodes["digest"], other_nodes["digest"], lambda a, b: a.eqNullSafe(b)
        )
        return (array_position(array_append(matches, False), False) - 1).cast("int")

    def count_prefix_chars(nodes: Column, n_nodes: Column) -> Column:
        sizes = F.slice(nodes["n_chars"], 1, n_nodes)
        return zeroifnull(aggregate(sizes, lit(0), lambda acc, x: acc + x))

    def find_edit_offset(section_index: Column) -> Column:
        left, right = (
            get(side["sections"], section_index)["paragraphs"] for side in (tree, other)
        )
        return count_prefix_chars(tree["sections"], section_index) + count_prefix_chars(
            left, common_prefix_length(left, right)
        )

    offset = _evaluate_once(
        common_prefix_length(tree["sections"], other["sections"]), find_edit_offset
    )
    return when(tree["root"] != other["root"], offset.cast("long"))


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two ``fingerprint_documents`` results by ``doc_id`` at the paragraph level.

    Returns one row per paragraph present in only one version, with its ``change`` (``removed`` or
    ``added``), its zero-based ``section`` and ``paragraph`` indices in that version and its
    ``n_chars``. Subtrees shared by both versions are pruned at each level, so moving or duplicating
    a paragraph is not reported, although it changes the root. Rows with a null ID cannot be matched
    to another version and are ignored.
    """

    def filter_unmatched(nodes: DataFrame, digest_column: str) -> DataFrame:
        digest_window = Window.partitionBy("doc_id", digest_column)
        is_unmatched = F.min("change").over(digest_window) == F.max("change").over(
            digest_window
        )
        return nodes.withColumn("alone", is_unmatched).filter("alone")

    versions = union_by_name(
        df.select("doc_id", lit(change).alias("change"), "tree")
        for change, df in (("removed", old), ("added", new))
    )
    trees = versions.dropna(subset="doc_id").distinct().repartition("doc_id")
    sections = filter_unmatched(trees, "tree.root").select(
        "doc_id", "change", posexplode("tree.sections").alias("section", "node")
    )
    paragraphs = filter_unmatched(sections, "node.digest").select(
        "doc_id",
        "change",
        "section",
        posexplode("node.paragraphs").alias("paragraph", "node"),
    )
    return filter_unmatched(paragraphs, "node.digest").select(
        *paragraphs.columns[:-1], "node.n_chars"
    )
