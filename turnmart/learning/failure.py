"""Predict which turns will fail evaluation, using features available before evaluation runs."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    when,
)

from turnmart.functions.turns import document_count, top_score, turn_number, turn_passed
from turnmart.runtime import cached
from turnmart.schema import CONVERSATION_KEY

VERSION_HASH_BUCKETS = 128

# Regularization strength as an equivalent number of turns, so it only matters for small datasets.
PRIOR_TURNS = 5.0


def _build_features() -> dict[str, Column]:
    """Build feature expressions, bounded or log-scaled so that outliers cannot dominate.

    No feature depends on the evaluation, which avoids label leakage.
    """

    def log_scale(value: Column) -> Column:
        return log1p(greatest(value, lit(0)))

    score = when(top_score().between(0, 1), top_score())
    features = {
        "has_score": score.isNotNull().cast("double"),
        "score": coalesce(score - 0.5, lit(0.0)),
        "documents": log_scale(document_count()),
        "depth": log_scale(col("turn_index")),
    }
    for name in (
        "graph_latency_ms",
        "graph_total_prompt_tokens",
        "graph_total_completion_tokens",
    ):
        features[f"log_{name}"] = log_scale(col(name))
        features[f"has_{name}"] = (col(name) > 0).eqNullSafe(True).cast("double")
    return features


def fit_failure_model(history_df: DataFrame) -> PipelineModel:
    """Fit a persistable logistic regression pipeline on the evaluated turns in ``history_df``.

    Training uses iteratively reweighted least squares (IRLS), which needs only a few passes with
    this small feature set. If the data does not contain both passed and failed turns, the model
    predicts the smoothed failure rate for every turn.
    """
    features = _build_features()
    feature_stages = [
        FeatureHasher(
            inputCols=["graph_version"],
            outputCol="version",
            numFeatures=VERSION_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*features, "version"], outputCol="features"),
    ]
    labelled_df = history_df.withColumns(
        {**features, "label": (~turn_passed()).cast("double")}
    )
    training_df = PipelineModel(feature_stages).transform(
        labelled_df.dropna(subset="label")
    )
    training_df = training_df.select("label", "features")
    with cached(training_df):
        num_evaluated, num_failed = training_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if num_failed in (0, num_evaluated):
            rate_expr = (
                f"({num_failed} + 1) / ({num_evaluated} + 2) AS failure_probability"
            )
            return PipelineModel(
                [SQLTransformer(statement=f"SELECT *, {rate_expr} FROM __THIS__")]
            )
        regression = GeneralizedLinearRegression(
            family="binomial",
            regParam=PRIOR_TURNS / num_evaluated,
            predictionCol="failure_probability",
        )
        return PipelineModel([*feature_stages, regression.fit(training_df)])


def predict_failures(model: PipelineModel, turns_df: DataFrame) -> DataFrame:
    """Return each turn's predicted failure probability and its actual outcome, if evaluated."""
    predictions_df = model.transform(
        turns_df.withColumns({**_build_features(), "failed": ~turn_passed()})
    )
    return predictions_df.select(
        *CONVERSATION_KEY,
        turn_number(),
        "timestamp_start",
        "failed",
        "failure_probability",
    )
