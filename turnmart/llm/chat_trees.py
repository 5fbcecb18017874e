"""Pack conversations into training samples with shared prefixes deduplicated.

Conversations with the same first turn form a prefix tree. A sample stores a tree's tokens in
depth-first order. Position ids are relative to each token's own conversation, and each turn lists
the spans of its ancestors within the sample. A token attends to those spans and, causally, to its
own turn, so the model sees every conversation exactly as it would without packing.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from turnmart.llm.batches import iter_rows, prepare_workers
from turnmart.llm.chat_template import ASSISTANT, ChatTemplate, load_template
from turnmart.llm.corpus import text_or_empty
from turnmart.operators.joins import (
    broadcast_if_small,
    split_by_bloom_filter,
    union_by_name,
)
from turnmart.operators.ordered import BLOCK_BITS, with_preceding_aggregate
from turnmart.runtime import materialize

MAX_TREE_TOKENS = 32_768
# About half a million tokens.
PART_BYTES = 2 << 20
# Skew threshold: a tree whose first turn occurs more often than this is spread across tasks.
COMMON_TURN = 256

_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_NODE_FIELDS = {
    **_SPAN_FIELDS,
    "ancestors": pa.list_(pa.struct(_SPAN_FIELDS)),
    "n_conversations": pa.int32(),
}
SAMPLE_SCHEMA = pa.schema(
    {
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "turns": pa.list_(pa.struct(_NODE_FIELDS)),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "last_turn": pa.int32()})
        ),
    }
)

_BATCH_TOKENS = 1 << 16
# Assumed size of a turn beyond its role and text, so that empty turns count toward size limits.
_TURN_OVERHEAD_BYTES = 32


@dataclass
class _PrefixTree:
    """A sample built by adding conversations in sorted (depth-first) order."""

    input_ids: list[int] = field(default_factory=list)
    position_ids: list[int] = field(default_factory=list)
    loss_mask: list[bool] = field(default_factory=list)
    turns: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[tuple[dict, int]] = field(default_factory=list)

    def shared(self, turns: list[dict]) -> int:
        """Return the length of the common prefix of ``turns`` and the last conversation added."""
        matches = [
            turn == path_turn
            for turn, (path_turn, _) in zip(turns, self.path, strict=False)
        ]
        return [*matches, False].index(False)

    def add(
        self,
        conv_id: int,
        prefix_len: int,
        suffix: list[tuple[dict, list[int]]],
        train_on_eos: bool,
    ) -> None:
        """Add a conversation's encoded ``suffix`` as a branch after ``prefix_len`` shared turns."""
        del self.path[prefix_len:]
        for turn, ids in suffix:
            ancestors = (
                get_path_spans(self.turns[self.path[-1][1]]) if self.path else []
            )
            start = len(self.input_ids)
            position = sum(a["end"] - a["start"] for a in ancestors)
            is_assistant = turn["role"] == ASSISTANT
            self.input_ids += ids
            self.position_ids += range(position, position + len(ids))
            self.loss_mask += [
                False,
                *[is_assistant] * (len(ids) - 2),
                is_assistant and train_on_eos,
            ]
            self.path.append((turn, len(self.turns)))
            span = {"start": start, "end": start + len(ids)}
            self.turns.append({**span, "ancestors": ancestors, "n_conversations": 0})
        for _, node_index in self.path:
            self.turns[node_index]["n_conversations"] += 1
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})


def get_path_spans(node: dict) -> list[dict]:
    """Return the token spans of a turn and its ancestors, merging adjacent spans."""
    spans = node["ancestors"]
    if spans and spans[-1]["end"] == node["start"]:
        return [*spans[:-1], {"start": spans[-1]["start"], "end": node["end"]}]
    return [*spans, {"start": node["start"], "end": node["end"]}]


def _iter_trees(
    conversations: Iterable[dict],
    template: ChatTemplate,
    max_tokens: int,
    train_on_eos: bool,
) -> Iterator[dict]:
    def encode_turns(turns: list[dict]) -> list[tuple[dict, list[int]]]:
        return [(turn, template.encode(turn["role"], turn["text"])) for turn in turns]

    tree = _PrefixTree()
    for conversation in conversations:
        prefix_len = tree.shared(conversation["turns"])
        suffix = encode_turns(conversation["turns"][prefix_len:])
        too_long = (
            suffix
            and len(tree.input_ids) + sum(len(ids) for _, ids in suffix) > max_tokens
        )
        if tree.path and (
            not prefix_len or too_long or len(tree.conversations) >= max_tokens
        ):
            yield vars(tree)
            tree, prefix_len, suffix = (
                _PrefixTree(),
                0,
                encode_turns(conversation["turns"][:prefix_len]) + suffix,
            )
        tree.add(conversation["conv_id"], prefix_len, suffix, train_on_eos)
    if tree.path:
        yield vars(tree)


def _batch_samples(samples: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, n_tokens = [], 0
    for sample in samples:
        buffer.append(sample)
        n_tokens += len(sample["input_ids"]) + len(sample["conversations"])
        if n_tokens >= _BATCH_TOKENS:
            yield pa.RecordBatch.from_pylist(buffer, SAMPLE_SCHEMA)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, SAMPLE_SCHEMA)


def build_prefix_trees(
    turns_df: DataFrame,
    ranks_path: str,
    max_tokens: int = MAX_TREE_TOKENS,
    train_on_eos: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Build training samples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The output has the ``SAMPLE_SCHEMA`` columns plus ``part``. The loss mask covers assistant text
    and, with ``train_on_eos``, its closing delimiter. A turn's ``n_conversations`` is its loss
    weight. A tree that spans several tasks, or has more than ``max_tokens`` tokens or
    conversations, is split into multiple samples, each repeating the prefix turns it needs.

    Only conversations larger than ``part_bytes`` are split, at turn boundaries, into parts of about
    that size. Each part is a separate sample, with position ids starting at 0 and a ``part`` number
    that increases from 0. In all other samples ``part`` is null.

    Turns are sorted by number (nulls last), then role and text. Duplicate rows are kept. A null
    role or text is treated as empty, and a row with a null ``conv_id`` is a single-turn
    conversation. Other columns are ignored.
    """

    def pack_conversations(conversations: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        template = load_template(ranks_path)
        return _batch_samples(
            _iter_trees(conversations, template, max_tokens, train_on_eos)
        )

    def format_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_conversations(iter_rows(batches))

    def format_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            (sample,) = pack_conversations([row])
            yield sample.append_column("part", pa.array([row["part"]]))

    prepare_workers(turns_df.sparkSession)
    sortable_turn = struct(
        col("turn").isNull(), "turn", _message_struct().alias("said")
    )
    df = turns_df.select(col("conv_id").cast("long"), sortable_turn.alias("place"))
    sizes_df = (
        df.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(F.sum(_turn_size_bytes()).alias("bytes"))
    )
    oversized_df = materialize(
        sizes_df.where(col("bytes") > part_bytes).select("conv_id")
    )
    part_sample_dfs = []
    if not oversized_df.isEmpty():
        oversized_df = broadcast_if_small(oversized_df)
        parts_df = _split_conversations(
            df.join(oversized_df, "conv_id", "semi"), part_bytes
        )
        part_sample_dfs.append(
            parts_df.mapInArrow(
                format_parts, from_arrow_schema(SAMPLE_SCHEMA).add("part", "long")
            )
        )
        df = df.join(oversized_df, "conv_id", "anti")
    tree_dfs = (
        subset_df.mapInArrow(format_trees, from_arrow_schema(SAMPLE_SCHEMA))
        for subset_df in _sort_depth_first(df)
    )
    return union_by_name(
        [
            union_by_name(tree_dfs).withColumn("part", lit(None).cast("long")),
            *part_sample_dfs,
        ]
    )


def _message_struct() -> Column:
    return struct(
        coalesce("role", lit("")).alias("role"), text_or_empty().alias("text")
    )


def _turn_size_bytes() -> Column:
    return (
        octet_length("place.said.role")
        + octet_length("place.said.text")
        + _TURN_OVERHEAD_BYTES
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list("place"))["said"].alias("turns")


def _split_conversations(df: DataFrame, part_bytes: int) -> DataFrame:
    """Group each conversation's turns into parts of about ``part_bytes`` by start byte offset."""
    partitioned_df = df.repartitionByRange("conv_id", asc_nulls_last("place.turn"))
    sorted_df = partitioned_df.sortWithinPartitions("conv_id", "place")
    numbered_df = materialize(
        sorted_df.withColumn("serial", monotonically_increasing_id())
    )
    block = shiftright("serial", BLOCK_BITS)
    offsets_df = with_preceding_aggregate(
        numbered_df,
        "start",
        F.sum,
        _turn_size_bytes(),
        order="serial",
        block=block,
        keys=["conv_id"],
        levels=2,
    )
    part = call_function("div", zeroifnull("start"), lit(part_bytes))
    return offsets_df.groupBy("conv_id", part.alias("part")).agg(
        _collect_sorted_turns()
    )


def _group_conversations(df: DataFrame) -> DataFrame:
    grouped = df.where(col("conv_id").isNotNull()).groupBy("conv_id")
    null_id_df = df.where(col("conv_id").isNull()).select(
        "conv_id", array("place.said")
    )
    return grouped.agg(_collect_sorted_turns()).union(null_id_df)


def _sort_depth_first(df: DataFrame) -> list[DataFrame]:
    """Return the conversations as two DataFrames, with each tree contiguous in depth-first order.

    The second DataFrame needs no further shuffle because its first turns are unique.
    """
    counts_df = df.groupBy(xxhash64("place.said").alias("root")).count()
    duplicates_df = materialize(counts_df.where(col("count") > 1))
    hot_keys_df = broadcast_if_small(duplicates_df.where(col("count") > COMMON_TURN))
    conversations_df = _group_conversations(df).withColumn(
        "root", xxhash64(get("turns", 0))
    )
    maybe_shared_df, unique_root_df = split_by_bloom_filter(
        conversations_df, duplicates_df.select("root")
    )
    branch_key = when(col("count").isNotNull(), struct("path", "conv_id"))
    sorted_df = (
        maybe_shared_df.join(hot_keys_df, "root", "left")
        .withColumn("path", transform("turns", lambda turn: xxhash64(turn)))
        .repartitionByRange("root", branch_key)
        .sortWithinPartitions("root", "path", "conv_id")
    )
    return [
        subset_df.select("conv_id", "turns")
        for subset_df in (sorted_df, unique_root_df)
    ]
