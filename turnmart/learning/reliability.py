"""Estimate how accurately each evaluator identifies good and bad steps, without ground truth.

Uses the expectation-maximisation (EM) method of Dawid and Skene (1979). Items with identical votes
are interchangeable, so the logs are read once and all iterations run on counts per vote pattern.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_size,
    col,
    exp,
    explode,
    from_json,
    lit,
    when,
)

from turnmart.reports.evaluators import ballots
from turnmart.runtime import materialize

EM_ITERATIONS = 20


def estimate_reliability(
    evals: DataFrame, iterations: int = EM_ITERATIONS
) -> DataFrame:
    """Estimate each evaluator's sensitivity and specificity, and the proportion of good items.

    Only the model parameters, one row per evaluator, are collected between iterations.
    """
    ballot_counts_df = materialize(ballots(evals))
    estimates = []
    for _ in range(iterations - 1):
        estimates = _run_em_step(ballot_counts_df, estimates).collect()
    return _run_em_step(ballot_counts_df, estimates)


def _posterior_good_probability(estimates: Sequence[Row]) -> Column:
    """Return P(good | votes) under ``estimates``, or the share of pass votes if it is empty."""
    if not estimates:
        return 1 - array_size("against") / array_size("voters")

    def build_log_ratio_map(likelihood_ratios: Sequence[float]) -> Column:
        names = (row.evaluator_name for row in estimates)
        map_json = json.dumps(dict(zip(names, np.log(likelihood_ratios), strict=True)))
        return from_json(lit(map_json), "map<string, double>")

    pass_weights = build_log_ratio_map(
        [row.sensitivity / (1 - row.specificity) for row in estimates]
    )
    fail_weights = build_log_ratio_map(
        [(1 - row.sensitivity) / row.specificity for row in estimates]
    )

    def add_vote(acc: Column, voter: Column) -> Column:
        voted_fail = array_contains("against", voter)
        return acc + when(voted_fail, fail_weights[voter]).otherwise(
            pass_weights[voter]
        )

    prior = estimates[0].good_share
    return prior / (prior + (1 - prior) * exp(-aggregate("voters", lit(0.0), add_vote)))


def _run_em_step(ballot_counts_df: DataFrame, estimates: Sequence[Row]) -> DataFrame:
    """Run one EM iteration. Rates use Laplace smoothing, adding one pass and one failure."""
    weighted_df = ballot_counts_df.withColumn(
        "good", col("items") * _posterior_good_probability(estimates)
    )
    voted_fail = array_contains("against", col("evaluator_name"))

    def smoothed_rate(weight: Column, condition: Column) -> Column:
        return (1 + F.sum(weight * condition.cast("int"))) / (2 + F.sum(weight))

    return (
        weighted_df.withColumn("evaluator_name", explode("voters"))
        .groupBy("evaluator_name")
        .agg(
            F.sum("items").alias("judged_items"),
            smoothed_rate(col("good"), ~voted_fail).alias("sensitivity"),
            smoothed_rate(col("items") - col("good"), voted_fail).alias("specificity"),
        )
        .withColumn(
            "good_share", weighted_df.agg(F.sum("good") / F.sum("items")).scalar()
        )
    )
