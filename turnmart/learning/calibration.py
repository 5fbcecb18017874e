"""Calibrate a turn's top retrieval score to the probability that its documents are relevant."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from turnmart.functions.turns import top_score, turn_passed
from turnmart.runtime import materialize


def calibrate_scores(staging_df: DataFrame) -> DataFrame:
    """Return total and relevant turn counts and the isotonic relevance fit for each top score.

    Turns are pre-aggregated by score. Spark then pools adjacent scores within each range
    partition, so only the pooled points are collected for the final pass.
    """
    is_relevant = turn_passed("document_relevance")
    score_counts_df = materialize(
        staging_df.select(top_score().alias("top_score"), is_relevant.alias("relevant"))
        .dropna()
        .groupBy("top_score")
        .agg(count("*").alias("turns"), count_if("relevant").alias("relevant_turns"))
    )
    model = IsotonicRegression(
        featuresCol="top_score",
        labelCol="share",
        weightCol="turns",
        predictionCol="relevance_probability",
    ).fit(score_counts_df.withColumn("share", col("relevant_turns") / col("turns")))
    return model.transform(score_counts_df)
