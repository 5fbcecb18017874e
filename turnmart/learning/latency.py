"""Estimate the response latency added by each token and each retrieved document."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, when

from turnmart.functions.turns import document_count

TARGET = "graph_latency_ms"
COEFFICIENT_NAMES = {
    "graph_total_prompt_tokens": "ms_per_prompt_token",
    "graph_total_completion_tokens": "ms_per_completion_token",
    "documents": "ms_per_document",
}

# Features are numerically collinear if the determinant of their correlation matrix is below this.
COLLINEARITY_TOLERANCE = 1e-12


def fit_latency_regression(staging: DataFrame, min_turns: int = 100) -> DataFrame:
    """Return least-squares coefficients and RMSE per version, or nulls if the fit is not unique.

    A single aggregation computes each version's means and covariances, avoiding the catastrophic
    cancellation of raw sums of squares. The normal equations are then solved in each version's row.
    """
    features = list(COEFFICIENT_NAMES)
    variables = [*features, TARGET]

    def covariance(a: str, b: str) -> Column:
        return col("_by_".join(sorted((a, b))))

    moments_df = (
        staging.withColumn("documents", document_count())
        .dropna(subset=variables)
        .groupBy("graph_version")
        .agg(
            count("*").alias("turns"),
            *(avg(name).alias(name) for name in variables),
            *(
                covar_pop(a, b).alias(f"{a}_by_{b}")
                for a, b in combinations_with_replacement(sorted(variables), 2)
            ),
        )
        .filter(col("turns") >= min_turns)
    )

    def determinant(columns: Sequence[str]) -> Column:
        return _determinant(
            [[covariance(row, column) for column in columns] for row in features]
        )

    variance_product = math.prod(covariance(name, name) for name in features)
    det = col("determinant")
    divisor = when(
        (variance_product > 0) & (det > variance_product * COLLINEARITY_TOLERANCE), det
    )
    slopes = {
        slope: determinant([TARGET if name == feature else name for name in features])
        / divisor
        for feature, slope in COEFFICIENT_NAMES.items()
    }
    mean_contribution = sum(
        col(slope) * col(feature) for feature, slope in COEFFICIENT_NAMES.items()
    )
    explained_variance = sum(
        col(slope) * covariance(feature, TARGET)
        for feature, slope in COEFFICIENT_NAMES.items()
    )
    return (
        moments_df.withColumn("determinant", determinant(features))
        .withColumns(slopes)
        .select(
            "graph_version",
            "turns",
            (col(TARGET) - mean_contribution).alias("intercept_ms"),
            *slopes,
            sqrt(F.abs(covariance(TARGET, TARGET) - explained_variance)).alias(
                "rmse_ms"
            ),
        )
    )


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
