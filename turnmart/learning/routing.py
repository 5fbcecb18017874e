"""A lightweight surrogate model for the router, trained on question text only."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_size, get, lit, when, zip_with

from turnmart.functions.text import tokenize_casefolded
from turnmart.functions.turns import ROUTER_NODE, turn_number
from turnmart.runtime import materialize
from turnmart.schema import CONVERSATION_KEY
from turnmart.sources.files import FileStore

NUM_FEATURES = 1 << 18
SMOOTHING = 0.05


def router_class() -> Column:
    """Return the router's first classification for a turn, or null if there is none."""
    classes = zip_with(
        "evaluations.node_name",
        "evaluations.classification",
        lambda node, classification: when(node == ROUTER_NODE, classification),
    )
    return get(array_compact(classes), 0).alias("router_class")


def _words() -> Column:
    """Tokenize the question. If it has no words, emit an empty token so it can still be learned."""
    tokens = tokenize_casefolded("query")
    return when(array_size(tokens) > 0, tokens).otherwise(lit([""])).alias("words")


def fit_router(train_df: DataFrame) -> PipelineModel:
    """Fit a persistable multinomial naive Bayes pipeline that predicts the router's class.

    Feature hashing retains every word, fixes the model size and avoids a shuffle during scoring.
    If there are no labelled turns to train on, the model predicts null.
    """
    labelled_df = materialize(
        train_df.select(router_class(), _words()).dropna(subset="router_class")
    )
    if labelled_df.isEmpty():
        fallback_sql = "SELECT *, CAST(NULL AS STRING) AS predicted_class FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=fallback_sql)])
    indexer = StringIndexer(inputCol="router_class", outputCol="label").fit(labelled_df)
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="predicted_class", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(labelled_df))


def save_router(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Save the model as a new version in ``folder``, keeping older ones, and return its path."""
    version = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%fZ")
    model.save(f"{folder}/{version}.draft")
    FileStore(spark, folder).move(f"{folder}/{version}.draft", f"{folder}/{version}")
    return f"{folder}/{version}"


def load_router(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model version that ``save_router`` finished writing to ``folder``."""
    versions = [
        name for name in FileStore(spark, folder).names(folder) if name.endswith("Z")
    ]
    if not versions:
        raise FileNotFoundError(f"There is no model in {folder}")
    return PipelineModel.load(f"{folder}/{max(versions)}")


def predict_routes(model: PipelineModel, turns: DataFrame) -> DataFrame:
    """Return the predicted class and the router's actual class for each turn."""
    output_cols = [*CONVERSATION_KEY, turn_number(), "timestamp_start", router_class()]
    input_df = turns.select(*output_cols, _words())
    return model.transform(input_df).select(
        *input_df.drop("words").columns, "predicted_class"
    )
