"""Decode training samples back into conversations to verify that formatting is lossless."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get
from pyspark.sql.pandas.types import from_arrow_schema

from turnmart.llm.batches import prepare_workers
from turnmart.llm.chat_template import (
    ChatTemplate,
    load_template,
    parse_conversation,
    unescape,
)
from turnmart.llm.chat_trees import get_path_spans
from turnmart.operators.joins import union_by_name

TRANSCRIPT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)

_ROWS_PER_BATCH = 64


def decode_transcripts(samples: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each conversation, or ``part`` of one, from the tokens its last turn attends to.

    Rows follow ``TRANSCRIPT_SCHEMA``: the ``formatted`` text, the unescaped ``turns``, and the
    unescaped ``loss_text`` selected by the loss mask.
    """
    return _decode_samples(samples, ranks_path, iter, TRANSCRIPT_SCHEMA)


def compute_digests(samples: DataFrame, ranks_path: str) -> DataFrame:
    """Return one ``DIGEST_SCHEMA`` row per conversation, with transcript sizes and SHA-256 hashes.

    Each turn is hashed as its role and text, each followed by a newline. SHA-256 digests cannot be
    merged, so the parts of a split conversation are streamed through a single task in order.
    """
    is_unsplit = col("part").isNull()
    conv_id = get("conversations", 0)["conv_id"]
    parts_df = (
        samples.where(~is_unsplit)
        .repartition(conv_id)
        .sortWithinPartitions(conv_id, "part")
    )
    dfs = (samples.where(is_unsplit), parts_df)
    return union_by_name(
        _decode_samples(df, ranks_path, _iter_digests, DIGEST_SCHEMA) for df in dfs
    )


def _decode_samples(
    samples: DataFrame,
    ranks_path: str,
    postprocess: Callable[[Iterable[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = postprocess(_iter_transcripts(batches, load_template(ranks_path)))
        return (
            pa.RecordBatch.from_pylist(chunk, schema)
            for chunk in batched(rows, _ROWS_PER_BATCH)
        )

    prepare_workers(samples.sparkSession)
    input_df = samples.select(
        "input_ids", "loss_mask", "turns", "conversations", "part"
    )
    return input_df.mapInArrow(decode_partition, from_arrow_schema(schema))


def _iter_transcripts(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate
) -> Iterator[dict]:
    for sample in (row for batch in batches for row in batch.to_struct_array()):
        ids = sample["input_ids"].values.to_numpy()
        mask = sample["loss_mask"].values.to_numpy(zero_copy_only=False)
        for conversation in sample["conversations"].as_py():
            spans = get_path_spans(sample["turns"][conversation["last_turn"]].as_py())
            slices = [slice(span["start"], span["end"]) for span in spans]
            formatted = "".join(template.decode(ids[span].tolist()) for span in slices)
            loss_text = "".join(
                template.decode(ids[span][mask[span]].tolist()) for span in slices
            )
            yield {
                "conv_id": conversation["conv_id"],
                "part": sample["part"].as_py(),
                "formatted": formatted,
                "turns": parse_conversation(formatted),
                "loss_text": unescape(loss_text),
            }


def _iter_digests(rows: Iterable[dict]) -> Iterator[dict]:
    def get_group_key(row: dict) -> object:
        # Each unsplit conversation forms its own group, even if its ID is null.
        return object() if row["part"] is None else row["conv_id"]

    for _, parts in groupby(rows, get_group_key):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in parts:
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in part["turns"]).encode()
            )
            loss_hash.update(part["loss_text"].encode())
            totals["conv_id"] = part["conv_id"]
            totals["n_turns"] += len(part["turns"])
            totals["loss_chars"] += len(part["loss_text"])
            totals["formatted_chars"] += len(part["formatted"])
        yield {
            **totals,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
