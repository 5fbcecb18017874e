"""Inter-rater agreement between evaluators on the same node of the same turn."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    collect_set,
    count,
    explode,
    sort_array,
    try_divide,
    when,
)

from turnmart.functions.ratios import exact_product, percent
from turnmart.operators.unnest import evaluations
from turnmart.schema import NODE_KEY, TURN_KEY


def ballots(evals: DataFrame) -> DataFrame:
    """Count the (turn, node) items with each pass/fail pattern across two or more evaluators.

    Each row holds the sorted evaluators (``voters``), those that reported at least one failure for
    the item (``against``), and the number of ``items`` with that pattern. The output size depends
    on the number of evaluators, not on traffic volume.
    """
    eval_rows = evaluations(
        evals, "node_name", "evaluator_name", "overall_success", keep=TURN_KEY
    )
    evaluator_if_failed = when(~col("overall_success"), col("evaluator_name"))
    return (
        eval_rows.dropna()
        .groupBy(*NODE_KEY)
        .agg(
            sort_array(collect_set("evaluator_name")).alias("voters"),
            sort_array(collect_set(evaluator_if_failed)).alias("against"),
        )
        .filter(array_size("voters") > 1)
        .groupBy("voters", "against")
        .agg(count("*").alias("items"))
    )


def agreement(evals: DataFrame) -> DataFrame:
    """Compute the contingency table and Cohen's kappa for each evaluator pair's shared items."""
    pairs = (
        ballots(evals)
        .withColumn("evaluator_a", explode("voters"))
        .withColumn("evaluator_b", explode("voters"))
        .filter(col("evaluator_a") < col("evaluator_b"))
    )
    a_passed, b_passed = (
        ~array_contains("against", col(name)) for name in ("evaluator_a", "evaluator_b")
    )
    outcomes = {
        "both_pass": a_passed & b_passed,
        "only_a_pass": a_passed & ~b_passed,
        "only_b_pass": ~a_passed & b_passed,
        "both_fail": ~a_passed & ~b_passed,
    }
    contingency_table = pairs.groupBy("evaluator_a", "evaluator_b").agg(
        *(
            F.sum(col("items") * condition.cast("int")).alias(name)
            for name, condition in outcomes.items()
        )
    )
    both, only_a, only_b, neither = (col(name) for name in outcomes)
    determinant = exact_product(both, neither) - exact_product(only_a, only_b)
    kappa_denominator = exact_product(both + only_a, only_a + neither) + exact_product(
        both + only_b, only_b + neither
    )
    return contingency_table.withColumns(
        {
            "agreement_pct": percent(both + neither, both + only_a + only_b + neither),
            "kappa": try_divide(
                2 * determinant.cast("double"), kappa_denominator.cast("double")
            ),
        }
    )
