"""Reports on knowledge base documents and sections, derived from retrieval results."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lag,
    lit,
    posexplode_outer,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from turnmart.functions.dates import SECONDS_PER_HOUR, time_bucket
from turnmart.functions.ratios import percent
from turnmart.functions.turns import turn_passed
from turnmart.operators.cooccurrence import frequent_pairs
from turnmart.operators.graph import connected_components
from turnmart.operators.hierarchy import roll_up
from turnmart.operators.joins import semi_join, salted_join, union_by_name
from turnmart.operators.ordered import with_preceding_aggregate
from turnmart.operators.unnest import documents
from turnmart.runtime import materialize

DOCUMENT_IDS = "retrieved_docs.metadata.id"

# A document is a hot key if its retrieval count exceeds both this threshold and
# 1 / MAX_HOT_DOCUMENTS of all retrievals, which bounds the number of hot documents.
HOT_DOCUMENT_THRESHOLD = 1_000
MAX_HOT_DOCUMENTS = 100_000


def document_scorecard(staging: DataFrame) -> DataFrame:
    """Compute retrieval counts, mean score and answer faithfulness for each document."""
    ids = col(DOCUMENT_IDS).alias("id")
    scores = col("retrieved_docs.score").alias("score")
    turns = staging.select(
        "timestamp_start",
        turn_passed("faithfulness").alias("faithful"),
        sort_array(arrays_zip(ids, scores)).alias("held"),
    )
    retrieved = turns.select("*", posexplode_outer("held").alias("index", "document"))
    # Count each turn once per document, at the document's first occurrence in the sorted array.
    is_first_occurrence = ~get("held", col("index") - 1)["id"].eqNullSafe(col("doc_id"))
    return (
        retrieved.withColumn("doc_id", col("document.id"))
        .dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(
            count("*").alias("retrievals"),
            avg("document.score").alias("mean_score"),
            count_if(is_first_occurrence).alias("turns"),
            F.max("timestamp_start").alias("last_retrieved"),
            count_if(is_first_occurrence & col("faithful").isNotNull()).alias(
                "judged_turns"
            ),
            count_if(is_first_occurrence & ~col("faithful")).alias("unfaithful_turns"),
        )
        .withColumn("unfaithful_pct", percent("unfaithful_turns", "judged_turns"))
    )


def document_pairs(staging: DataFrame, min_turns: int = 2) -> DataFrame:
    """Find document pairs that co-occur in at least ``min_turns`` turns, with their overlap."""
    pairs = frequent_pairs(staging.select(DOCUMENT_IDS), min_turns)
    return pairs.toDF(
        "doc_a", "doc_b", "turns_together", "turns_a", "turns_b", "overlap"
    )


def document_groups(
    staging: DataFrame, min_turns: int = 2, min_overlap: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group documents by connected component of the retrieval co-occurrence graph."""
    edges = frequent_pairs(staging.select(DOCUMENT_IDS), min_turns, min_overlap)
    components = connected_components(edges.select("item_a", "item_b"))
    sizes = components.groupBy("component").agg(count("*").alias("size"))
    grouped = salted_join(components, sizes, ["component"]).withColumnRenamed(
        "node", "doc_id"
    )
    all_doc_ids = documents(staging, doc_id="metadata.id").dropna().distinct()
    return all_doc_ids.join(grouped, "doc_id", "left").select(
        "doc_id",
        coalesce("component", "doc_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def content_history(
    docs: DataFrame, popular_above: int = HOT_DOCUMENT_THRESHOLD
) -> DataFrame:
    """Build an SCD Type 2 history of each document's content.

    Each revision is valid from its first retrieval until the next revision's. To avoid sorting a
    hot document in a single task, its snapshots are collapsed into runs of unchanged content per
    hour, and only those runs are merged and numbered. Content hashes replace the text throughout;
    the text is joined back once per revision at the end.
    """
    window_args = {
        "order": "valid_from",
        "block": time_bucket("valid_from", SECONDS_PER_HOUR),
        "keys": ["doc_id"],
    }
    retrieved = documents(
        docs, ["timestamp_start"], doc_id="metadata.id", doc_content="content"
    )
    content_runs = materialize(
        _unchanged_content_runs(_content_snapshots(retrieved.dropna()), popular_above)
    )
    timestamped_digest = struct("valid_from", "digest")
    compared = with_preceding_aggregate(
        content_runs, "previous", F.max, timestamped_digest, **window_args
    )
    change_flag = (~col("previous.digest").eqNullSafe(col("digest"))).cast("long")
    compared = materialize(compared.withColumn("changed", change_flag).drop("previous"))
    numbered = with_preceding_aggregate(
        compared, "earlier", F.sum, col("changed"), **window_args
    )

    revision_runs = numbered.withColumn(
        "revision", zeroifnull("earlier") + col("changed")
    )
    revision_ends = numbered.filter(
        (col("changed") == 1) & col("earlier").isNotNull()
    ).select(
        "doc_id", col("earlier").alias("revision"), col("valid_from").alias("valid_to")
    )
    revisions = materialize(
        union_by_name([revision_runs, revision_ends])
        .groupBy("doc_id", "revision")
        .agg(
            F.max("digest").alias("digest"),
            F.sum("sightings").alias("sightings"),
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
        )
    )
    content_lookup = (
        retrieved.select("doc_content")
        .distinct()
        .withColumn("digest", _digest("doc_content"))
    )
    return salted_join(revisions, content_lookup, ["digest"]).select(
        "doc_id", "revision", "doc_content", "sightings", "valid_from", "valid_to"
    )


def _digest(content: Column | str) -> Column:
    return unhex(sha2(content, 256))


def _content_snapshots(retrieved: DataFrame) -> DataFrame:
    """Return one ``digest`` per document and timestamp, comparing text only to resolve conflicts."""
    snapshot_key = ["doc_id", "timestamp_start"]
    digest = col("digest")
    digests = materialize(
        retrieved.select(*snapshot_key, _digest("doc_content").alias("digest"))
        .groupBy(*snapshot_key)
        .agg(
            F.max(digest).alias("digest"),
            (F.min(digest) != F.max(digest)).alias("disputed"),
        )
    )
    conflicts = semi_join(retrieved, digests.filter("disputed").select(*snapshot_key))
    resolved = conflicts.groupBy(*snapshot_key).agg(
        _digest(F.max("doc_content")).alias("digest")
    )
    return digests.filter("NOT disputed").drop("disputed").union(materialize(resolved))


def _unchanged_content_runs(snapshots: DataFrame, popular_above: int) -> DataFrame:
    """Collapse consecutive snapshots of equal content into runs, split hourly for hot documents."""
    retrieval_counts = materialize(snapshots.groupBy("doc_id").count())
    relative_threshold = retrieval_counts.agg(
        F.sum("count") / MAX_HOT_DOCUMENTS
    ).scalar()
    hot_docs = retrieval_counts.filter(
        col("count") > greatest(relative_threshold, lit(popular_above))
    )
    doc_window = Window.partitionBy("doc_id", "hour").orderBy("timestamp_start")
    return (
        snapshots.join(broadcast(hot_docs), "doc_id", "left")
        .withColumn(
            "hour",
            when(
                col("count").isNotNull(),
                time_bucket("timestamp_start", SECONDS_PER_HOUR),
            ),
        )
        .withColumn("changed", lag("digest").over(doc_window) != col("digest"))
        .withColumn("stretch", count_if("changed").over(doc_window))
        .groupBy("doc_id", "hour", "stretch", "digest")
        .agg(
            count("*").alias("sightings"), F.min("timestamp_start").alias("valid_from")
        )
        .drop("hour", "stretch")
    )


def section_rollup(docs: DataFrame) -> DataFrame:
    """Count each section's direct retrievals and roll up those of all its descendants.

    Sections may have multiple parents and edges may form cycles; each descendant is counted once.
    """
    retrieved = documents(
        docs,
        doc_source="metadata.source",
        section_title="metadata.section_title",
        parent="metadata.parent_section",
    ).dropna(subset=["doc_source", "section_title"])
    counts = materialize(retrieved.groupBy(*retrieved.columns).count())
    section = struct("doc_source", "section_title")
    parent = struct("doc_source", col("parent").alias("section_title"))
    edges = counts.dropna(subset="parent").select(
        section.alias("node"), parent.alias("parent")
    )
    node_counts = counts.select(section.alias("node"), "count").union(
        edges.select("parent", lit(0))
    )
    weights = node_counts.groupBy("node").agg(F.sum("count").alias("weight"))
    return roll_up(edges, weights).select(
        "node.*",
        col("weight").alias("own_retrievals"),
        "descendants",
        col("total").alias("total_retrievals"),
    )
