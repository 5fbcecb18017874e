"""Field names and types of a logged turn."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TURN_KEY = ("run_id", "thread_id", "turn_index")
NODE_KEY = (*TURN_KEY, "node_name")
CONVERSATION_KEY = ("run_id", "thread_id")

LATENCIES = (
    "total_latency_ms",
    "graph_latency_ms",
    "time_to_first_token_ms",
    "evaluation_latency_ms",
)

# Maps each of the four billable token types to its count column.
TOKEN_COUNTS = {
    "graph_prompt": "graph_total_prompt_tokens",
    "graph_completion": "graph_total_completion_tokens",
    "eval_prompt": "eval_total_prompt_tokens",
    "eval_completion": "eval_total_completion_tokens",
}

# Rows that match on these columns are duplicate deliveries of one turn attempt, billed only once.
ATTEMPT_COLUMNS = (
    *TURN_KEY,
    "graph_version",
    "timestamp_start",
    *TOKEN_COUNTS.values(),
)

# Capabilities that an evaluator may assess and that are stored in the evaluation fact table.
STORED_FLAGS = (
    "faithfulness",
    "answer_relevance",
    "handles_irrelevance",
    "includes_key_info",
    "routing_correct",
    "response_appropriateness",
    "history_relevance",
    "document_relevance",
    "is_safe",
    "is_clear",
)
CAPABILITY_FLAGS = (
    *STORED_FLAGS,
    "persona_adherence",
    "follows_rules",
    "format_valid",
    "context_relevance",
)


def _struct_type(fields: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


METADATA_SCHEMA = _struct_type(
    {
        "id": StringType(),
        "section_title": StringType(),
        "parent_section": StringType(),
        "source": StringType(),
        "language": StringType(),
        "original_score": DoubleType(),
        "rerank_score": DoubleType(),
        "score_by_source": DoubleType(),
        "index_source": StringType(),
        "namespace": StringType(),
    }
)

DOCUMENT_SCHEMA = _struct_type(
    {"content": StringType(), "score": DoubleType(), "metadata": METADATA_SCHEMA}
)

# Maps each document field path to its column in the document fact table.
DOCUMENT_COLUMNS = {
    path: "doc_" + path.replace(".", "_")
    for path in (
        "content",
        "score",
        *(f"metadata.{name}" for name in METADATA_SCHEMA.names),
    )
}

EVALUATION_SCHEMA = _struct_type(
    {
        "node_name": StringType(),
        "evaluator_name": StringType(),
        "timestamp": TimestampType(),
        "overall_success": BooleanType(),
        "prompt_tokens": LongType(),
        "completion_tokens": LongType(),
        "classification": StringType(),
        **dict.fromkeys(CAPABILITY_FLAGS, BooleanType()),
    }
)

# Schema of one log line.
LOGGED_TURN_SCHEMA = _struct_type(
    {
        "run_id": StringType(),
        "thread_id": StringType(),
        "turn_index": LongType(),
        "graph_version": StringType(),
        "timestamp_start": TimestampType(),
        "timestamp_end": TimestampType(),
        "query": StringType(),
        "response": StringType(),
        **dict.fromkeys(LATENCIES, DoubleType()),
        **dict.fromkeys(TOKEN_COUNTS.values(), LongType()),
        "retrieved_docs": ArrayType(DOCUMENT_SCHEMA),
        "evaluations": ArrayType(EVALUATION_SCHEMA),
    }
)

# Schema of the staging table: a logged turn plus its load timestamp.
STAGED_TURN_SCHEMA = StructType(
    [*LOGGED_TURN_SCHEMA, StructField("loaded_at", TimestampType())]
)
