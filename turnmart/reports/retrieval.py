"""Retrieval and reranking quality reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_size,
    arrays_zip,
    avg,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    first,
    getbit,
    length,
    lit,
    log,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    zip_with,
)

from turnmart.functions.dates import trailing_days_window, start_day, week_start
from turnmart.functions.ratios import pass_percent, percent, pooled_pass_percent
from turnmart.functions.turns import (
    NUM_SCORE_BUCKETS,
    document_count,
    score_bucket,
    top_score,
)
from turnmart.operators.unnest import documents
from turnmart.schema import TURN_KEY

QUALITY_FLAGS = {
    "faithfulness_pct": "faithfulness",
    "document_relevance_pct": "document_relevance",
    "key_info_pct": "includes_key_info",
}


def daily_quality(docs: DataFrame) -> DataFrame:
    """Compute volume, scores and mean reranking gain per day, version and document source."""
    retrieved = documents(
        docs,
        keep=[start_day(), "graph_version", *TURN_KEY],
        score="score",
        doc_source="metadata.source",
        before="metadata.original_score",
        after="metadata.rerank_score",
    )
    # Remove floating-point noise first so ties round the same way regardless of summation order.
    mean_gain = F.round(avg(col("after") - col("before")), 14)
    return retrieved.groupBy("day", "graph_version", "doc_source").agg(
        count("*").alias("documents"),
        count_distinct(struct(*TURN_KEY)).alias("turns"),
        F.min("score").alias("min_score"),
        avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        F.round(mean_gain, 9).alias("mean_rerank_gain"),
    )


def index_comparison(docs: DataFrame) -> DataFrame:
    """Compare usage, scores and reranker promotion rate by index, namespace and language.

    A low promotion rate suggests that an index's original scores overstate relevance.
    """
    key = ("index_source", "namespace", "language")
    score_cols = ("original_score", "rerank_score", "score_by_source")
    retrieved = documents(
        docs, **{name: f"metadata.{name}" for name in (*key, "id", *score_cols)}
    )
    return (
        retrieved.withColumn("promoted", col("rerank_score") > col("original_score"))
        .groupBy(*key)
        .agg(
            count("*").alias("retrievals"),
            count_distinct("id").alias("documents"),
            *(avg(name).alias(f"mean_{name}") for name in score_cols),
            pass_percent("promoted").alias("promoted_pct"),
        )
    )


def quality_by_retrieval_score(staging: DataFrame) -> DataFrame:
    """Compute faithfulness, relevance and completeness rates by version and top score bucket."""
    rates = (
        pooled_pass_percent(f"evaluations.{flag}").alias(name)
        for name, flag in QUALITY_FLAGS.items()
    )
    return (
        staging.filter(document_count() > 0)
        .groupBy("graph_version", score_bucket(top_score()).alias("score_band"))
        .agg(count("*").alias("turns"), *rates)
    )


def rerank_impact(staging: DataFrame) -> DataFrame:
    """Measure how often reranking changes the top document and reorders pairs, per version.

    With a turn's documents sorted by original score and then rerank score, a reordered pair is an
    inversion in the rerank scores. Inversions are counted within each row without exploding pairs.
    """
    scores = arrays_zip(
        col("retrieved_docs.metadata.original_score").alias("before"),
        col("retrieved_docs.metadata.rerank_score").alias("after"),
    )
    non_null = F.filter(
        scores, lambda doc: doc["before"].isNotNull() & doc["after"].isNotNull()
    )
    turns = staging.select(
        "graph_version", sort_array(non_null)["after"].alias("after")
    )
    rerank_scores = col("after")
    num_docs = array_size("after").cast("long")
    return (
        turns.filter(num_docs > 1)
        .groupBy("graph_version")
        .agg(
            count("*").alias("turns"),
            count_if(element_at(rerank_scores, -1) < array_max(rerank_scores)).alias(
                "top_changed"
            ),
            F.sum(shiftright(num_docs * (num_docs - 1), 1)).alias("pairs"),
            F.sum(_count_inversions(rerank_scores)).alias("flipped_pairs"),
        )
        .withColumn("flipped_pct", percent("flipped_pairs", "pairs"))
    )


def _count_inversions(values: Column) -> Column:
    """Count pairs in which the earlier value is greater, using merge sort inversion counting.

    When the two sorted halves of a block are merged, each value in the right half moves left by
    the number of greater values in the left half.
    """

    def count_at_level(level: Column) -> Column:
        def build_sort_key(value: Column, i: Column) -> Column:
            block = call_function("shiftright", i, level + 1)
            return struct(
                block.alias("block"), value.alias("value"), get_half(i).alias("half")
            )

        def get_half(i: Column) -> Column:
            return getbit(i, level)

        merged = sort_array(transform(values, build_sort_key))["half"]
        return _array_sum(
            transform(merged, lambda src_half, i: i * (get_half(i) - src_half)), "long"
        )

    levels = sequence(lit(0), length(F.bin(array_size(values) - 1)) - 1)
    return _array_sum(transform(levels, count_at_level), "long")


def _array_sum(values: Column, data_type: str) -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def score_drift(docs: DataFrame) -> DataFrame:
    """Compute the week-over-week population stability index (PSI) of scores per retrieval index.

    Bucket counts use add-one smoothing so the PSI stays finite when a bucket is empty.
    """
    retrieved = documents(
        docs,
        keep=[week_start(start_day()).alias("week_start")],
        score="score",
        index_source="metadata.index_source",
    )
    bucket_shares = (
        (count_if(col("band") == bucket) + 1) / (count("*") + NUM_SCORE_BUCKETS)
        for bucket in range(NUM_SCORE_BUCKETS)
    )
    weekly_stats = (
        retrieved.dropna(subset=["week_start", "score"])
        .withColumn("band", score_bucket(col("score")))
        .groupBy("week_start", "index_source")
        .agg(
            count("*").alias("documents"),
            avg("score").alias("mean_score"),
            array(*bucket_shares).alias("shares"),
        )
    )
    prev_shares = first("shares").over(
        trailing_days_window(["index_source"], "week_start", 7, 7)
    )
    psi_terms = zip_with(
        "shares", "earlier", lambda cur, prev: (cur - prev) * log(cur / prev)
    )
    return (
        weekly_stats.withColumn("earlier", prev_shares)
        .withColumn("stability_index", _array_sum(psi_terms, "double"))
        .drop("shares", "earlier")
    )
