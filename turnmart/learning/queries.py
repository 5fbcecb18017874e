"""Entry points that fit each model on a data directory with default settings."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from turnmart.functions.dates import utc_midnight
from turnmart.learning import topics
from turnmart.learning.calibration import calibrate_scores
from turnmart.learning.failure import fit_failure_model, predict_failures
from turnmart.learning.forecast import forecast_week
from turnmart.learning.latency import fit_latency_regression
from turnmart.learning.reliability import estimate_reliability
from turnmart.learning.routing import fit_router, predict_routes, save_router
from turnmart.runtime import get_checkpoint_dir
from turnmart.sources.datasets import daily_load

# Predictive models are trained on turns before this date and score turns on or after it.
HOLDOUT_START = date(2025, 3, 24)


def _split_by_date(staging: DataFrame, day: date) -> tuple[DataFrame, DataFrame]:
    is_train = col("timestamp_start") < utc_midnight(lit(day))
    return staging.filter(is_train), staging.filter(~is_train)


def evaluator_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each evaluator's sensitivity and specificity from inter-evaluator disagreement."""
    return estimate_reliability(daily_load(spark, data_dir))


def latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latency in milliseconds added per token and per document, by version."""
    return fit_latency_regression(daily_load(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of relevant documents by top retrieval score, to set a threshold."""
    return calibrate_scores(daily_load(spark, data_dir))


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of user questions, with the volume and pass rate of each."""
    return topics.summarize_topics(daily_load(spark, data_dir))


def turn_failure_model(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability of failing evaluation for each turn on or after ``first_day``."""
    train_df, holdout_df = _split_by_date(daily_load(spark, data_dir), first_day)
    return predict_failures(fit_failure_model(train_df), holdout_df)


def route_model(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HOLDOUT_START,
    folder: str | None = None,
) -> DataFrame:
    """Fit and save a routing model, then classify each turn on or after ``first_day``.

    The model is saved in ``folder``, by default ``route_model`` under ``spark.checkpoint.dir``.
    """
    train_df, holdout_df = _split_by_date(daily_load(spark, data_dir), first_day)
    path = save_router(
        spark,
        fit_router(train_df),
        folder or f"{get_checkpoint_dir(spark)}/route_model",
    )
    return predict_routes(PipelineModel.load(path), holdout_df)


def token_forecast(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START
) -> DataFrame:
    """Return forecast and actual daily token usage for the week starting on ``first_day``."""
    return forecast_week(daily_load(spark, data_dir), first_day)
