"""Combine the three fact tables on the turn key for turn-level reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from turnmart.functions.ratios import percent
from turnmart.functions.turns import PATH_BY_NODE, score_bucket
from turnmart.models.pricing import cost, with_turn_prices
from turnmart.operators.joins import null_safe_join, salted_join, union_by_name
from turnmart.reports.retrieval import QUALITY_FLAGS
from turnmart.runtime import materialize
from turnmart.schema import TURN_KEY

# Fact tables do not preserve array order, so sort by these columns instead, with nulls last.
EVALUATION_ORDER = ("timestamp", "evaluator_name", "classification", "routing_correct")


def with_zero_based_turn_index(turns: DataFrame) -> DataFrame:
    """Convert the turn fact table's ``turn_index`` back to zero-based to match staging."""
    return turns.withColumn("turn_index", col("turn_index") - 1)


def join_turn_evaluations(turns: DataFrame, evals: DataFrame) -> DataFrame:
    """Join each turn row to its aggregated evaluations, nested as in staging.

    The evaluations for a turn key are aggregated into one per execution path. That entry fails if
    any of them fails, and takes ``classification`` and ``routing_correct`` from the first in
    ``EVALUATION_ORDER``. Use it for reports on outcomes and paths, not for counting evaluations.
    """
    sort_key = struct(*(expr for c in EVALUATION_ORDER for expr in (isnull(c), col(c))))
    node = when(col("node_name").isin(list(PATH_BY_NODE)), col("node_name"))

    def aggregate_path(node_name: str | None) -> Column:
        on_path = node.eqNullSafe(node_name)
        first_eval = F.min(when(on_path, sort_key))
        evaluation = struct(
            lit(node_name).cast("string").alias("node_name"),
            F.min(when(on_path, col("overall_success"))).alias("overall_success"),
            *(
                first_eval[field].alias(field)
                for field in ("classification", "routing_correct")
            ),
        )
        return when(first_eval.isNotNull(), evaluation)

    path_evals = array_compact(array(*map(aggregate_path, [*PATH_BY_NODE, None])))
    turn_evals = materialize(
        evals.groupBy(*TURN_KEY).agg(path_evals.alias("evaluations"))
    )
    return with_zero_based_turn_index(
        salted_join(turns, turn_evals, TURN_KEY, salt_by=["timestamp_start"])
    )


def score_against_quality(
    turns: DataFrame, docs: DataFrame, evals: DataFrame
) -> DataFrame:
    """Compute pass rates by version and top retrieval score bucket.

    Each turn row is matched to all documents and evaluations that share its key.
    """
    aggs = {
        f"{flag}_{metric}": agg_fn(flag)
        for flag in QUALITY_FLAGS.values()
        for metric, agg_fn in (("passed", count_if), ("assessed", count))
    }
    eval_counts = evals.groupBy(*TURN_KEY).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    scores = docs.groupBy(*TURN_KEY).agg(
        score_bucket(F.max("doc_score")).alias("score_band")
    )

    def weighted_sum(col_name: str) -> Column:
        return F.sum(col("count") * col(col_name))

    rates = (
        percent(weighted_sum(f"{flag}_passed"), weighted_sum(f"{flag}_assessed")).alias(
            name
        )
        for name, flag in QUALITY_FLAGS.items()
    )
    joined = null_safe_join(
        turns.groupBy(*TURN_KEY, "graph_version").count(), scores, TURN_KEY
    )
    return (
        null_safe_join(joined, eval_counts, TURN_KEY, "left")
        .groupBy("graph_version", "score_band")
        .agg(F.sum("count").alias("turns"), *rates)
    )


def turn_scorecard(
    turns: DataFrame, docs: DataFrame, evals: DataFrame, prices: DataFrame | None
) -> DataFrame:
    """Build one row of cost, document and evaluation metrics per turn key in any fact table."""
    failed = ~col("overall_success")
    fields = ("timestamp", "node_name")
    failure = when(
        failed & isnotnull(fields[0]) & isnotnull(fields[1]), struct(*fields)
    )
    marker = lit(1)
    fact_dfs = [
        with_turn_prices(turns, prices).select(
            *TURN_KEY, marker.alias("turn"), "timestamp_start", cost().alias("cost")
        ),
        docs.select(*TURN_KEY, marker.alias("document"), "doc_score"),
        evals.select(
            *TURN_KEY,
            marker.alias("verdict"),
            "overall_success",
            failure.alias("failure"),
        ),
    ]
    return (
        union_by_name(fact_dfs)
        .groupBy(*TURN_KEY)
        .agg(
            count("turn").alias("deliveries"),
            F.min("timestamp_start").alias("first_start"),
            F.sum("cost").alias("total_cost"),
            count("document").alias("documents"),
            F.max("doc_score").alias("top_doc_score"),
            count("verdict").alias("evaluations"),
            count_if(failed).alias("failed_evaluations"),
            F.min("failure")["node_name"].alias("first_failed_node"),
        )
    )
