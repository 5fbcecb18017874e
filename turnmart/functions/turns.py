"""Column expressions for a staged turn's number, execution path, evaluation result and latency.

Each expression selects individual fields of the nested arrays, so nested schema pruning can skip
the document text during scans.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    create_map,
    floor,
    lit,
    try_divide,
    try_element_at,
    when,
)

# Node names in the chatbot's graph and their execution path labels in reports.
RAG_NODE = "generate_answer_with_rag"
SIMPLE_NODE = "generate_simple_response"
ROUTER_NODE = "router"
PATH_BY_NODE = {
    RAG_NODE: "RAG Path",
    SIMPLE_NODE: "Simple Response Path",
    ROUTER_NODE: "Router",
}
OTHER_PATH = "Other"

# A response or first token is slow if its latency is strictly greater than the threshold.
SLOW_RESPONSE_MS = 30_000
SLOW_FIRST_TOKEN_MS = 5_000

# Quality is tracked for versions with this prefix, and versions are compared with the baseline.
TRACKED_VERSION_PREFIX = "i1"
BASELINE_VERSION = "i1.0.0"

NUM_SCORE_BUCKETS = 10


def turn_number() -> Column:
    """Convert the 0-based ``turn_index`` in logs to the 1-based index used in facts and reports."""
    return (col("turn_index") + 1).alias("turn_index")


def execution_path(node: Column | str = "node_name") -> Column:
    """Map a node name to its execution path."""
    path_map = create_map(
        *(lit(text) for entry in PATH_BY_NODE.items() for text in entry)
    )
    return coalesce(try_element_at(path_map, node), lit(OTHER_PATH))


def visited_node(node: str) -> Column:
    """Return whether the turn has an evaluation for ``node``; never null."""
    return array_contains("evaluations.node_name", node).eqNullSafe(True)


def answer_path(
    used_rag: Column | None = None, used_simple: Column | None = None
) -> Column:
    """Return the path that produced the answer. RAG takes precedence if both answer nodes ran."""
    used_rag = visited_node(RAG_NODE) if used_rag is None else used_rag
    used_simple = visited_node(SIMPLE_NODE) if used_simple is None else used_simple
    return (
        when(used_rag, PATH_BY_NODE[RAG_NODE])
        .when(used_simple, PATH_BY_NODE[SIMPLE_NODE])
        .otherwise(OTHER_PATH)
    )


def turn_passed(flag: str = "overall_success") -> Column:
    """Return whether ``flag`` is true in every evaluation that sets it, or null if none does."""
    return array_min(f"evaluations.{flag}")


def document_count() -> Column:
    """Count the documents retrieved for the turn; return 0 for a null array."""
    return coalesce(array_size("retrieved_docs.score"), lit(0)).cast("long")


def evaluation_count() -> Column:
    """Count the turn's evaluations; return 0 for a null array."""
    return coalesce(array_size("evaluations.overall_success"), lit(0)).cast("long")


def top_score() -> Column:
    """Return the highest retrieval score among the turn's documents."""
    return array_max("retrieved_docs.score")


def score_bucket(score: Column) -> Column:
    """Bin ``score`` into ten equal-width buckets over [0, 1], clamping out-of-range values."""
    scaled = score * NUM_SCORE_BUCKETS
    clamped_bucket = when(scaled < 0, 0).when(
        scaled >= NUM_SCORE_BUCKETS, NUM_SCORE_BUCKETS - 1
    )
    return clamped_bucket.otherwise(floor(scaled)).cast("int")


def ms_to_seconds(milliseconds: Column | str) -> Column:
    """Convert milliseconds to seconds."""
    return try_divide(milliseconds, lit(1000.0))


def is_slow(threshold_ms: float = SLOW_RESPONSE_MS) -> Column:
    """Return whether the turn's total latency, including evaluation, exceeds ``threshold_ms``."""
    return col("total_latency_ms") > threshold_ms


def is_slow_first_token(threshold_ms: float = SLOW_FIRST_TOKEN_MS) -> Column:
    """Return whether the time to first token exceeds ``threshold_ms``."""
    return col("time_to_first_token_ms") > threshold_ms


def is_tracked_version(prefix: str = TRACKED_VERSION_PREFIX) -> Column:
    """Return whether quality is tracked for the turn's graph version."""
    return col("graph_version").startswith(prefix)
