"""Flatten the nested staging table into fact tables, without cleaning or deduplication.

Each fact table selects an explicit list of fields; use ``extra_columns`` to include more.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from turnmart.functions.turns import turn_number
from turnmart.models.pricing import cost, with_turn_prices
from turnmart.schema import (
    CONVERSATION_KEY,
    DOCUMENT_COLUMNS,
    LATENCIES,
    STORED_FLAGS,
    TOKEN_COUNTS,
    TURN_KEY,
)


def conversation_turns(
    staging: DataFrame, extra_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per staged turn, with its query, response, latencies and token counts."""
    return staging.select(
        *CONVERSATION_KEY,
        turn_number(),
        "graph_version",
        "timestamp_start",
        "timestamp_end",
        "query",
        "response",
        *(col(name).cast("double") for name in LATENCIES),
        *TOKEN_COUNTS.values(),
        *extra_columns,
    )


def retrieved_docs(
    staging: DataFrame, extra_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per retrieved document, with its metadata flattened.

    ``extra_columns`` can reference the exploded struct as ``document``.
    """
    return staging.withColumn("document", explode("retrieved_docs")).select(
        *CONVERSATION_KEY,
        turn_number(),
        "graph_version",
        "timestamp_start",
        *(
            col(f"document.{path}").alias(name)
            for path, name in DOCUMENT_COLUMNS.items()
        ),
        *extra_columns,
    )


def node_evals(
    staging: DataFrame, extra_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per node evaluation, with its result, token counts and flags.

    ``extra_columns`` can reference the exploded struct as ``evaluation``.
    """
    fields = (
        "node_name",
        "evaluator_name",
        "timestamp",
        "overall_success",
        "prompt_tokens",
        "completion_tokens",
        "classification",
        *STORED_FLAGS,
    )
    return staging.withColumn("evaluation", explode("evaluations")).select(
        *CONVERSATION_KEY,
        turn_number(),
        "timestamp_start",
        "graph_version",
        *(f"evaluation.{name}" for name in fields),
        *extra_columns,
    )


def turn_costs(turns: DataFrame, prices: DataFrame | None = None) -> DataFrame:
    """Compute the cost of each row in the turn fact table."""
    return with_turn_prices(turns, prices).select(
        *TURN_KEY,
        "graph_version",
        "timestamp_start",
        cost().alias("cost_per_query_total"),
    )


def create_turn_cost_view(
    turns: DataFrame, prices: DataFrame | None = None, name: str = "turn_costs"
) -> DataFrame:
    """Register ``turn_costs`` as a non-materialized temporary view and return it."""
    turn_costs(turns, prices).createOrReplaceTempView(name)
    return turns.sparkSession.table(name)
