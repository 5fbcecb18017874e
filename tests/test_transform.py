"""Tests for the transform, backfill, catch-up, erasure and retention jobs on stored tables."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, assert_tables_match, to_sorted_rows
from tests.rows import (
    january_timestamp,
    snapshot_data_files,
    document,
    january_date,
    create_staging_df,
    turn,
    make_evaluation,
)
from tests.stopping import Stopped, make_failing_warehouse
from turnmart.models.catalog import (
    ALL_MODELS,
    COSTS,
    DOCUMENTS,
    EVALUATIONS,
    SUCCESS,
    SUMMARIES,
    TURNS,
)
from turnmart.plans.backfill import backfill
from turnmart.plans.catch_up import catch_up
from turnmart.plans.erase import erase
from turnmart.plans.staging import STAGING, expire
from turnmart.plans.transform import run_transform
from turnmart.reports import audits
from turnmart.reports.summaries import trends


def make_complete_turn(thread_id, start, **overrides):
    """Build a turn with one document and one evaluation by default."""
    defaults = {
        "retrieved_docs": [document("a")],
        "evaluations": [make_evaluation("router", start)],
    }
    return turn(thread_id, start, **{**defaults, **overrides})


def read_thread_ids(warehouse, model):
    return sorted(
        thread_id
        for (thread_id,) in warehouse.read(model.table).select("thread_id").collect()
    )


def test_each_fact_uses_its_own_exclusive_watermark(spark, warehouse):
    facts = [TURNS, DOCUMENTS, EVALUATIONS]
    first_batch = [
        make_complete_turn("first", january_timestamp(1), evaluations=None),
        turn("bare", january_timestamp(5)),
    ]
    run_transform(warehouse, create_staging_df(spark, *first_batch), facts)
    second_batch = [
        make_complete_turn("late", january_timestamp(3)),
        turn("tied", january_timestamp(5)),
        turn("just", january_timestamp(5, "12:00:00.000001")),
    ]
    run_transform(
        warehouse,
        create_staging_df(spark, *second_batch, make_complete_turn("undated", None)),
        facts,
    )

    assert read_thread_ids(warehouse, TURNS) == ["bare", "first", "just"]
    assert read_thread_ids(warehouse, DOCUMENTS) == ["first", "late"]
    assert read_thread_ids(warehouse, EVALUATIONS) == ["late", "undated"]
    checks_df = audits.fact_checks(*(warehouse.read(fact.table) for fact in facts))
    violations_df = checks_df.filter("violations > 0")
    assert_rows_equal(
        violations_df, [("orphan_document", 1, 2), ("orphan_evaluation", 2, 2)]
    )


def test_lookback_window_is_relative_to_latest_mart_date(spark, warehouse):
    days = range(7, 12)
    models = [TURNS, EVALUATIONS, COSTS, SUCCESS]
    staging_df = create_staging_df(
        spark,
        *(
            make_complete_turn(str(day), january_timestamp(day, "00:00"))
            for day in days
        ),
    )
    run_transform(warehouse, staging_df, models)
    files_before = snapshot_data_files(warehouse.path(COSTS.table))
    run_transform(
        warehouse, staging_df.union(staging_df), models[:2], full_refresh=True
    )
    run_transform(warehouse, staging_df, models[2:])

    costs_df = warehouse.read(COSTS.table).select("date", "query_count")
    assert_rows_equal(
        costs_df, [(january_date(day), 2 if day >= 8 else 1) for day in days]
    )
    success_df = warehouse.read(SUCCESS.table).select(
        "evaluation_date", "total_evaluations"
    )
    assert_rows_equal(
        success_df, [(january_date(day), 2 if day >= 10 else 1) for day in days]
    )
    (unchanged_file,) = files_before & snapshot_data_files(warehouse.path(COSTS.table))
    assert unchanged_file.startswith("date=2025-01-07/")


def test_group_without_source_rows_stays_stale_until_full_refresh(spark, warehouse):
    def get_stale_groups():
        return audits.stale_groups(
            warehouse.read(TURNS.table), warehouse.read(COSTS.table)
        )

    updated_df = create_staging_df(spark, turn("moves", january_timestamp(2)))
    run_transform(
        warehouse,
        create_staging_df(spark, turn("moves", january_timestamp(1))),
        [TURNS, COSTS],
    )
    run_transform(warehouse, updated_df, [TURNS, COSTS])
    assert_rows_equal(
        get_stale_groups(), [(january_date(1), "i1.0.0", 1, 0, "emptied")]
    )
    run_transform(warehouse, updated_df, [COSTS], full_refresh=True)
    assert_rows_equal(get_stale_groups(), [])


def test_in_order_incremental_runs_match_full_build_after_failure_and_rerun(
    spark, warehouse
):
    first_batch = [
        make_complete_turn("a", january_timestamp(1)),
        make_complete_turn("b", january_timestamp(9, "10:00"), graph_version=None),
    ]
    second_batch = [
        make_complete_turn("c", january_timestamp(9), graph_version=None),
        make_complete_turn("d", january_timestamp(10)),
        make_complete_turn("e", january_timestamp(19)),
    ]
    all_turns_df = create_staging_df(spark, *first_batch, *second_batch)
    run_transform(warehouse, create_staging_df(spark, *first_batch))
    with pytest.raises(Stopped):
        run_transform(make_failing_warehouse(warehouse, 4), all_turns_df)
    for _ in range(2):
        run_transform(warehouse, all_turns_df)
        assert_tables_match(warehouse, all_turns_df, ALL_MODELS)


def test_backfill_matches_full_build_for_all_tables(spark, warehouse):
    unchanged_turn = make_complete_turn(
        "untouched",
        january_timestamp(9),
        evaluations=[make_evaluation("router", january_timestamp(15)), None],
    )
    late_evaluated_turn = make_complete_turn(
        "loses its children",
        january_timestamp(2),
        evaluations=[make_evaluation("other", january_timestamp(15)), None],
    )
    run_transform(
        warehouse,
        create_staging_df(
            spark,
            unchanged_turn,
            late_evaluated_turn,
            make_complete_turn("moves", january_timestamp(3)),
        ),
    )
    files_before = snapshot_data_files(warehouse.path(COSTS.table))

    updated_turn = make_complete_turn("moves", None)
    latest_turns = [
        turn("loses its children", january_timestamp(2)),
        updated_turn,
        updated_turn,
        make_complete_turn("late", january_timestamp(1)),
    ]
    backfill_df = create_staging_df(
        spark,
        make_complete_turn(
            "moves", january_timestamp(4), loaded_at=january_timestamp(19)
        ),
        *latest_turns,
    )
    for _ in range(2):
        backfill(warehouse, backfill_df)
        assert_tables_match(
            warehouse,
            create_staging_df(spark, unchanged_turn, *latest_turns),
            ALL_MODELS,
        )
    (unchanged_file,) = files_before & snapshot_data_files(warehouse.path(COSTS.table))
    assert unchanged_file.startswith("date=2025-01-09/")


def test_summaries_refresh_changed_fact_partitions_regardless_of_age(spark, warehouse):
    models = [TURNS, SUMMARIES]
    unchanged_turns = [
        turn(None, january_timestamp(9)),
        turn("stays", january_timestamp(10), graph_latency_ms=2000),
    ]
    initial_df = create_staging_df(
        spark,
        turn("moves", january_timestamp(1)),
        turn("undated", None),
        *unchanged_turns,
    )
    run_transform(warehouse, initial_df, models)
    files_before = snapshot_data_files(warehouse.path(SUMMARIES.table))
    updated_df = create_staging_df(
        spark, turn("moves", january_timestamp(16), graph_latency_ms=4000)
    )
    run_transform(warehouse, updated_df, models)
    files_after = snapshot_data_files(warehouse.path(SUMMARIES.table))
    run_transform(warehouse, updated_df, models)

    assert (
        len(files_before & files_after) == 2
        and snapshot_data_files(warehouse.path(SUMMARIES.table)) == files_after
    )
    assert_rows_equal(
        trends(warehouse.read(SUMMARIES.table)).drop("graph_version"),
        [
            (january_date(9), 1, 0, 0, 0, None, None, None),
            (january_date(10), 1, 1, 1, 1, 2.0, 2.0, 2.0),
            (january_date(16), 1, 1, 2, 2, 2.0, 4.0, 4.0),
        ],
    )


def test_erase_purges_thread_without_rewriting_unaffected_partitions(spark, warehouse):
    retained_turns = [
        make_complete_turn("Secret", january_timestamp(1)),
        make_complete_turn(None, january_timestamp(1)),
        make_complete_turn("far", january_timestamp(9), loaded_at=january_timestamp(9)),
    ]
    late_evaluated_turn = make_complete_turn(
        "secret",
        january_timestamp(2),
        run_id="other",
        evaluations=[make_evaluation("router", january_timestamp(15))],
    )
    staging_df = create_staging_df(
        spark,
        *retained_turns,
        make_complete_turn("secret", january_timestamp(1)),
        make_complete_turn("secret", None),
        late_evaluated_turn,
    )
    warehouse.write(STAGING, staging_df)
    run_transform(warehouse, staging_df)
    unaffected_files = {
        file for file in snapshot_data_files(warehouse.root) if "2025-01-09" in file
    }
    requests_df = create_staging_df(
        spark, *(turn(thread_id, None) for thread_id in ("secret", "unknown", None))
    )
    erase(warehouse, requests_df)
    files_after = snapshot_data_files(warehouse.root)
    erase(warehouse, requests_df)

    assert len(
        unaffected_files
    ) == 7 and unaffected_files < files_after == snapshot_data_files(warehouse.root)
    assert_rows_equal(
        warehouse.read(STAGING), create_staging_df(spark, *retained_turns)
    )
    assert_tables_match(
        warehouse, create_staging_df(spark, *retained_turns), ALL_MODELS
    )
    arrow_tables = (
        pq.ParquetFile(path).read() for path in Path(warehouse.root).rglob("*.parquet")
    )
    assert not any("secret" in str(table.to_pylist()) for table in arrow_tables)


def test_catch_up_applies_each_load_exactly_once_after_failure(spark, warehouse):
    loads_df = create_staging_df(
        spark,
        *[turn("a", january_timestamp(1), loaded_at=january_timestamp(2))] * 2,
        turn("a", january_timestamp(3), loaded_at=january_timestamp(4)),
        turn("late", january_timestamp(1), loaded_at=january_timestamp(4)),
    )
    with pytest.raises(Stopped):
        catch_up(make_failing_warehouse(warehouse, 3), loads_df)
    for _ in range(2):
        log_df = catch_up(warehouse, loads_df)
        assert_rows_equal(
            log_df,
            [
                (january_timestamp(2), None, 2, 2, 0, 2),
                (january_timestamp(4), january_timestamp(1), 2, 1, 2, 1),
            ],
        )
    assert read_thread_ids(warehouse, TURNS) == ["a"]


def test_load_without_new_rows_is_logged_and_leaves_fact_and_watermark_unchanged(
    spark, warehouse
):
    initial_turn = turn("a", january_timestamp(3), loaded_at=january_timestamp(4))
    stale_turns = [
        turn("a", start, loaded_at=january_timestamp(5))
        for start in (january_timestamp(1), None)
    ]
    catch_up(warehouse, create_staging_df(spark, initial_turn))
    files_before = snapshot_data_files(warehouse.path(TURNS.table))
    log_df = catch_up(
        warehouse,
        create_staging_df(
            spark,
            initial_turn,
            *stale_turns,
            turn("b", january_timestamp(2), loaded_at=january_timestamp(6)),
        ),
    )

    noop_log_rows = [
        (january_timestamp(5), january_timestamp(3), 2, 0, 0, 1),
        (january_timestamp(6), january_timestamp(3), 1, 0, 0, 1),
    ]
    assert_rows_equal(
        log_df, [(january_timestamp(4), None, 1, 1, 0, 1), *noop_log_rows]
    )
    assert snapshot_data_files(warehouse.path(TURNS.table)) == files_before


def test_expire_uses_inclusive_three_day_cutoff_without_rewriting_newer_partitions(
    spark, warehouse
):
    expired_turns = [
        make_complete_turn("old", january_timestamp(9), loaded_at=january_timestamp(1)),
        make_complete_turn(
            "on the limit", january_timestamp(9), loaded_at=january_timestamp(6)
        ),
    ]
    retained_turns = [
        make_complete_turn(
            "in time", None, loaded_at=january_timestamp(6, "12:00:00.000001")
        ),
        turn("new", january_timestamp(1)),
    ]
    retained_turns[-1]["loaded_at"] = january_timestamp(9)
    warehouse.write(STAGING, create_staging_df(spark, *expired_turns, *retained_turns))
    files_before = snapshot_data_files(warehouse.path(STAGING))
    expire(warehouse)
    files_after = snapshot_data_files(warehouse.path(STAGING))

    assert_rows_equal(
        warehouse.read(STAGING), create_staging_df(spark, *retained_turns)
    )
    assert [path.partition("/")[0] for path in files_before & files_after] == [
        "load_day=2025-01-09"
    ]
    expire(warehouse)
    assert snapshot_data_files(warehouse.path(STAGING)) == files_after
    expire(warehouse, timedelta(hours=1), now=january_timestamp(10))
    assert to_sorted_rows(warehouse.read(STAGING)) == []
