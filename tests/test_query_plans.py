"""Tests for physical plan properties that affect performance on a cluster."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.rows import january_timestamp, create_staging_df, turn, make_evaluation
from turnmart import runtime
from turnmart.models.catalog import (
    ALL_MODELS,
    COSTS,
    EVALUATIONS,
    SUCCESS,
    TURNS,
    get_facts,
)
from turnmart.operators.deduplicate import deduplicate_staged_turns
from turnmart.operators.joins import (
    null_safe_join,
    semi_join,
    salted_join,
    split_by_bloom_filter,
)
from turnmart.plans.backfill import is_on_days
from turnmart.plans.transform import fact_rows_since, run_transform
from turnmart.reports import queries
from turnmart.runtime import materialize, create_scratch_dir
from turnmart.sources.datasets import daily_load, log_lines
from turnmart.sources.jsonl import validate_lines, get_valid_turns
from turnmart.sources.tables import day_number
from turnmart.sources.warehouse import Warehouse

# Expected shuffle count for each report that builds a single lazy plan.
EXPECTED_SHUFFLES = {
    queries.eval_token_reconciliation: 0,
    queries.capability_funnel: 1,
    queries.capability_pass_rates: 1,
    queries.document_scorecard: 1,
    queries.evaluator_spend: 1,
    queries.latency_by_path: 1,
    queries.quality_by_turn_depth: 1,
    queries.rerank_impact: 1,
    queries.retrieval_score_vs_quality: 1,
    queries.routing_outcomes: 1,
    queries.turn_scorecard: 1,
    queries.version_question_regressions: 1,
    queries.flag_failure_pairs: 2,
    queries.retrieval_quality_daily: 2,
    queries.slowest_turns_daily: 2,
    queries.thread_summary: 2,
    queries.evaluation_coverage: 3,
    queries.evaluator_agreement: 3,
    queries.failure_streaks: 3,
    queries.path_transitions: 3,
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def get_plan_details(plan, label):
    return " ".join(re.findall(rf"^{label}: (.*)", plan, re.MULTILINE))


@pytest.mark.parametrize("report", EXPECTED_SHUFFLES)
def test_reports_run_in_jvm_and_prune_unused_columns(spark, folders, plan_of, report):
    plan = plan_of(report(spark, folders["sample"]))
    assert count_plan_nodes(plan, "Exchange") == EXPECTED_SHUFFLES[report]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert not re.search(
        r"\b(content|response|loaded_at):", get_plan_details(plan, "ReadSchema")
    )


def test_data_quality_checks_prune_document_content(spark, folders, plan_of):
    plan = plan_of(queries.data_quality_checks(spark, folders["sample"]))
    assert "content:" not in get_plan_details(plan, "ReadSchema")


def test_facts_build_without_shuffle(spark, folders, plan_of):
    for fact in get_facts(ALL_MODELS):
        assert not count_plan_nodes(
            plan_of(fact.build(daily_load(spark, folders["sample"]))), "Exchange"
        )


def test_slowest_turns_applies_window_group_limit_before_shuffle(
    spark, folders, plan_of
):
    plan = plan_of(queries.slowest_turns_daily(spark, folders["sample"]))
    assert count_plan_nodes(plan, "WindowGroupLimit") == 2


def test_json_lines_are_parsed_once(spark, folders, plan_of):
    plan = plan_of(get_valid_turns(validate_lines(log_lines(spark, folders["sample"]))))
    assert plan.count("from_json(") == 1


def test_lookback_filter_is_pushed_down_to_scan(spark, warehouse, plan_of):
    evaluated_turns = (
        turn(
            "a",
            january_timestamp(day),
            evaluations=[make_evaluation("router", january_timestamp(day))],
        )
        for day in (4, 5)
    )
    run_transform(
        warehouse, create_staging_df(spark, *evaluated_turns), [TURNS, EVALUATIONS]
    )
    first_day = day_number("2025-01-05")
    (file,) = fact_rows_since(warehouse, COSTS, first_day).inputFiles()
    assert "start_day=2025-01-05" in file
    evaluations_plan = plan_of(fact_rows_since(warehouse, SUCCESS, first_day))
    assert "GreaterThanOrEqual(timestamp," in get_plan_details(
        evaluations_plan, "PushedFilters"
    )


def test_null_safe_join_to_own_aggregate_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 = 0, id, 0) AS key"
    )
    joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


@pytest.fixture
def plain_session(spark):
    """Return a session with Spark's defaults for the settings that ``build_session`` overrides."""
    session = spark.newSession()
    for config_key in runtime.WRITE_SETTINGS:
        session.conf.unset(config_key)
    return session


def test_default_session_writes_timestamp_statistics_and_restores_config(
    plain_session, tmp_path
):
    staging_df = create_staging_df(plain_session, turn("a", january_timestamp(1)))
    run_transform(Warehouse(plain_session, str(tmp_path)), staging_df, [TURNS])
    (file,) = map(pq.ParquetFile, tmp_path.rglob("*.parquet"))
    column_metadata = file.metadata.row_group(0).column(
        file.schema.names.index("timestamp_start")
    )
    assert column_metadata.statistics.min == january_timestamp(1)
    assert plain_session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_salted_join_distributes_skewed_key_without_aqe(plain_session):
    plain_session.conf.set("spark.sql.adaptive.enabled", "false")
    plain_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = plain_session.range(50_000).selectExpr(
        "id", "if(id % 9 = 0, id, NULL) AS key"
    )
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).dropna(subset="count")
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) < 25_000


def test_large_semi_join_applies_bloom_filter_before_shuffle(spark, plan_of):
    history_df = spark.range(100_000).selectExpr(
        "nullif(id, 0) AS key", "id AS payload"
    )
    keys_df = spark.range(0, 100_000, 100).selectExpr("int(nullif(id, 0)) AS key")
    matched_df = semi_join(history_df, keys_df, max_bytes=0)
    assert re.search(
        r"Exchange \(\d+\)\n.*BroadcastHashJoin LeftSemi", plan_of(matched_df)
    )
    candidate_count, excluded_count = (
        df.count() for df in split_by_bloom_filter(history_df, keys_df)
    )
    assert (
        matched_df.count() == 1000 <= candidate_count < 1010
        and candidate_count + excluded_count == 100_000
    )


def count_exchanges_with_column(plan, column):
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    return sum(column in input_columns for input_columns in exchange_inputs)


def test_deduplication_shuffles_only_keys_and_duplicate_payloads(
    spark, folders, plan_of
):
    plan = plan_of(deduplicate_staged_turns(daily_load(spark, folders["sample"])))
    assert count_exchanges_with_column(
        plan, "max#"
    ) == 1 and not count_exchanges_with_column(plan, "response")
    assert re.search(r"Exchange .*\n(.*Sort.*\n){2}.*BroadcastHashJoin LeftSemi", plan)
    assert re.search(r"\n   \+- Project .*\n.*BroadcastHashJoin LeftAnti", plan)


def test_content_history_shuffles_hashes_and_distinct_content(
    spark, folders, plan_of, monkeypatch
):
    intermediate_plans = []

    def capture_plan_and_write(session, df, path, write=runtime.written):
        intermediate_plans.append(plan_of(df))
        return write(session, df, path)

    monkeypatch.setattr(runtime, "written", capture_plan_and_write)
    final_plan = plan_of(queries.document_content_history(spark, folders["awkward"]))
    assert intermediate_plans and not any(
        count_exchanges_with_column(plan, "doc_content") for plan in intermediate_plans
    )
    assert re.search(r"Keys \[1\]: \[doc_content#\d+\]\nFunctions: \[\]", final_plan)
    assert not count_exchanges_with_column(final_plan, "timestamp_start")


def test_backfill_date_filter_is_pushed_down_as_ranges(spark, warehouse, plan_of):
    evaluations = [
        make_evaluation("router", timestamp)
        for timestamp in (None, *(january_timestamp(day) for day in range(1, 9)))
    ]
    run_transform(
        warehouse,
        create_staging_df(
            spark, turn("a", january_timestamp(1), evaluations=evaluations)
        ),
        [EVALUATIONS],
    )
    dates = ["1970-01-01", "2025-01-02", "2025-01-03", "2025-01-07", None]
    filtered_df = warehouse.read(EVALUATIONS.table).filter(
        is_on_days("timestamp", dates)
    )
    assert filtered_df.count() == 4
    assert (
        get_plan_details(plan_of(filtered_df), "PushedFilters").count(
            "LessThan(timestamp,"
        )
        == 3
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    file, *_ = materialize(session.range(1)).inputFiles()
    assert file.startswith(tmp_path.as_uri())


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
