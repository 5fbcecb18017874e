"""Test the six fact and mart models against hand-computed results for a few synthetic turns."""

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tests.rows import (
    january_timestamp,
    document,
    january_date,
    create_staging_df,
    turn,
    make_evaluation,
)
from turnmart.models import facts, marts
from turnmart.models.pricing import Prices, create_price_table

RAG = "generate_answer_with_rag"


@pytest.fixture
def staging(spark):
    def make_latency_fields(total_ms, graph_ms, first_token_ms):
        columns = ("total_latency_ms", "graph_latency_ms", "time_to_first_token_ms")
        return dict(zip(columns, (total_ms, graph_ms, first_token_ms)))

    return create_staging_df(
        spark,
        turn(
            "on the limits",
            january_timestamp(10, "00:00"),
            **make_latency_fields(30_000, 1000, 5000),
            retrieved_docs=[document("a"), {"content": "no metadata"}, None],
            evaluations=[
                make_evaluation("router", january_timestamp(10), routing_correct=True)
            ],
        ),
        turn(
            "on the limits",
            january_timestamp(10),
            turn_index=1,
            **make_latency_fields(30_001, 2000, 5001),
            eval_total_prompt_tokens=None,
            retrieved_docs=[],
            evaluations=[
                make_evaluation(
                    "router", january_timestamp(10), False, routing_correct=False
                )
            ],
        ),
        turn(
            None,
            january_timestamp(10),
            **make_latency_fields(None, 4000, None),
            evaluations=[make_evaluation("router", january_timestamp(10))],
        ),
        turn(
            "judged after midnight",
            january_timestamp(10, "23:59:58"),
            graph_version="i1.0.1",
            graph_total_completion_tokens=2_000_000,
            evaluations=[
                make_evaluation(RAG, january_timestamp(11, "00:00:03"), False)
            ],
        ),
        turn(
            "unpriced", january_timestamp(11), graph_version="i10.0", evaluations=[None]
        ),
        turn(
            "untracked",
            None,
            graph_version=None,
            evaluations=[make_evaluation("router", january_timestamp(11))],
        ),
    )


def test_retrieved_docs_keeps_null_elements_and_uses_one_based_turn_index(staging):
    assert_rows_equal(
        facts.retrieved_docs(staging).select(
            "turn_index", "doc_content", "doc_metadata_id"
        ),
        [(1, "text of a", "a"), (1, "no metadata", None), (1, None, None)],
    )


def test_fact_includes_extra_fields_only_when_requested(staging):
    assert "format_valid" not in facts.node_evals(staging).columns
    extended_df = facts.node_evals(
        staging, ["client_region", "evaluation.format_valid"]
    )
    assert extended_df.columns[-2:] == ["client_region", "format_valid"]


def test_latency_mart(staging):
    null_percentiles = (None,) * 6
    assert_rows_equal(
        marts.conversation_performance_daily(facts.conversation_turns(staging)),
        [
            (january_date(10), "i1.0.0", 3, 1, 2.0, 4.0, 4.0, 5.0, 5.001, 5.001, 1, 1),
            (january_date(10), "i1.0.1", 1, 1, *null_percentiles, 0, 0),
            (january_date(11), "i10.0", 1, 1, *null_percentiles, 0, 0),
            (None, None, 1, 1, *null_percentiles, 0, 0),
        ],
    )


def test_large_group_percentiles_are_within_rank_error_tolerance(spark):
    row_count = 200_003
    numbered_df = create_staging_df(
        spark, turn("busy", january_timestamp(1))
    ).selectExpr("*", f"explode(sequence(1, {row_count})) n")
    permuted_latency = col("n") * 7919 % row_count * 1000.0
    turns_df = numbered_df.repartition(8).withColumn(
        "graph_latency_ms", permuted_latency
    )
    (row,) = marts.conversation_performance_daily(turns_df).collect()
    for percentile in marts.PERCENTILES:
        assert (
            abs(row[f"graph_latency_p{percentile}"] + 1 - row_count * percentile / 100)
            <= row_count / 1000
        )


def test_cost_mart_counts_unpriced_turns(staging):
    assert_rows_equal(
        marts.costs_per_query(facts.conversation_turns(staging)),
        [
            (january_date(10), "i1.0.0", 4.0, 8.0, 3),
            (january_date(10), "i1.0.1", 1.54, 1.54, 1),
            (january_date(11), "i10.0", None, None, 1),
            (None, None, None, None, 1),
        ],
    )


def test_cost_view_supports_custom_prices_and_sql_queries(spark, staging):
    prices_df = create_price_table(spark, {"i10.0": Prices(1, 2, 3, 4)})
    facts.create_turn_cost_view(facts.conversation_turns(staging), prices_df, "priced")
    costs_df = spark.sql("SELECT thread_id, cost_per_query_total FROM priced").dropna()
    assert_rows_equal(costs_df, [("unpriced", 10.0)])


def test_quality_mart_excludes_null_flags_from_rates_and_groups_by_evaluation_date(
    staging,
):
    mart_df = marts.evaluation_success_daily(facts.node_evals(staging))
    assert_rows_equal(
        mart_df.select(
            *mart_df.columns[:6], "routing_success_pct", "overall_success_pct"
        ),
        [
            (january_date(10), "i1.0.0", "Router", "first", 3, 1, 50.0, 66.67),
            (january_date(11), "i1.0.1", "RAG Path", "first", 1, 0, None, 0.0),
            (None, "i10.0", "Other", None, 1, 0, None, None),
        ],
    )
