"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. ``sf_dir`` supplies the
training and reference data: labelled documents and the benchmark. Every stage except the last
returns a subset of its input rows with the columns unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from turnmart.llm import corpus
from turnmart.llm.decontamination import drop_leaks
from turnmart.llm.near_dedup import drop_near_duplicates
from turnmart.llm.packing import assemble_sequences, assign_sequence_offsets
from turnmart.llm.queries import (
    SEQUENCE_TOKENS,
    THRESHOLD,
    token_pieces_with_checksums,
    quality_model,
    toxicity_model,
)
from turnmart.runtime import materialize
from turnmart.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Null text is scored as empty; duplicates get the same score."""
    return docs.filter(quality_model(spark, sf_dir).score() >= THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null text is scored as empty; duplicates get the same score."""
    return docs.filter(toxicity_model(spark, sf_dir).score() < THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, corpus.benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token pieces with ids and offsets. Null text yields only the end token."""
    pieces_df = assign_sequence_offsets(
        token_pieces_with_checksums(docs), SEQUENCE_TOKENS
    )
    return pieces_df.select(*pieces_df.drop("ids").columns, "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = corpus.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the sequences"
    )
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.data)).write.parquet(options.output)
