"""Tests that streaming output is independent of arrival order, batching, restarts and replays."""

import os
import random
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException

from tests import plain_json
from tests.compare import assert_rows_equal, assert_tables_match
from tests.rows import (
    as_line,
    january_timestamp,
    snapshot_data_files,
    document,
    january_date,
    read_rows,
    create_staging_df,
    turn,
    make_evaluation,
    write_table,
)
from tests.stopping import make_failing_warehouse
from turnmart.models.catalog import ALL_MODELS, COSTS, TURNS
from turnmart.plans.staging import QUARANTINE
from turnmart.schema import STAGED_TURN_SCHEMA, TURN_KEY
from turnmart.sources.datasets import LOG_LINE_SCHEMA
from turnmart.sources.warehouse import Warehouse
from turnmart.streaming import monitors, sink
from turnmart.streaming.ingest import ingest_files, ingest_lines
from turnmart.streaming.sessions import SESSIONS, thread_sessions


class StreamHarness:
    """Writes batches to a source directory and restarts the streaming job for each one."""

    def __init__(self, warehouse, job, table="daily_load", schema=STAGED_TURN_SCHEMA):
        self.warehouse = warehouse
        self.job = job
        self.table = table
        self.schema = schema
        self.folder = Path(warehouse.root).parent / "inbox"
        self.batches = 0

    def deliver(self, *rows, stop_once=False):
        self.batches += 1
        write_table(self.folder / f"{self.batches}.parquet", self.table, rows)
        stream_df = self.warehouse.spark.readStream.schema(self.schema).parquet(
            str(self.folder)
        )
        if stop_once:
            with pytest.raises(StreamingQueryException, match="Stopped"):
                self.job(
                    stream_df, make_failing_warehouse(self.warehouse, 1)
                ).awaitTermination()
        self.job(stream_df, self.warehouse).awaitTermination()


def test_daily_costs_include_late_data_and_count_replayed_batch_once(warehouse):
    harness = StreamHarness(warehouse, monitors.daily_costs)
    harness.deliver(
        turn("a", january_timestamp(1)),
        turn("b", january_timestamp(19)),
        turn("c", None, graph_version=None),
    )
    harness.deliver(
        turn("a", january_timestamp(1)),
        turn("d", None, graph_version=None),
        stop_once=True,
    )
    assert_rows_equal(
        warehouse.read(COSTS.table),
        [
            (january_date(1), "i1.0.0", 4.0, 8.0, 2),
            (january_date(19), "i1.0.0", 4.0, 4.0, 1),
            (None, None, None, None, 2),
        ],
    )


def test_new_stream_rejects_preexisting_target_table(spark, warehouse):
    warehouse.write(
        COSTS.table,
        COSTS.build(create_staging_df(spark, turn("a", january_timestamp(1)))),
    )
    with pytest.raises(ValueError, match="costs_per_query"):
        StreamHarness(warehouse, monitors.daily_costs).deliver(
            turn("b", january_timestamp(1))
        )


def test_monitors_run_concurrently_on_same_warehouse(spark, warehouse, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    staging_df = spark.readStream.schema(STAGED_TURN_SCHEMA).parquet(str(source_dir))
    jobs = (monitors.daily_costs, monitors.token_usage)
    active_queries = [
        job(staging_df, warehouse, every="200 milliseconds") for job in jobs
    ]
    try:
        for batch_index in range(2):
            write_table(
                tmp_path / "upload", "daily_load", [turn("a", january_timestamp(1))]
            )
            (tmp_path / "upload").rename(source_dir / f"{batch_index}.parquet")
            for query in active_queries:
                query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert_rows_equal(warehouse.read(COSTS.table).select("query_count"), [(2,)])
    assert_rows_equal(warehouse.read(monitors.TOKEN_USAGE).select("attempts"), [(1,)])


def test_token_usage_counts_retries_and_deduplicates_redeliveries(warehouse):
    attempt = turn(None, january_timestamp(1, "10:59"), eval_total_prompt_tokens=None)
    retry = {**attempt, "graph_total_prompt_tokens": -1}
    harness = StreamHarness(warehouse, monitors.token_usage)
    harness.deliver(attempt, attempt, turn("undated", None))
    harness.deliver({**attempt, "response": "reworded"}, retry, stop_once=True)
    harness.deliver(retry, attempt)
    usage_df = warehouse.read(monitors.TOKEN_USAGE)
    assert_rows_equal(
        usage_df, [(january_timestamp(1, "10:00"), "i1.0.0", 2, 999_999, 4_000_000)]
    )


def test_success_rates_group_by_evaluation_hour(warehouse):
    def make_evaluated_turn(passed, **overrides):
        return turn(
            "a",
            january_timestamp(9),
            evaluations=[make_evaluation("router", january_timestamp(1), passed), None],
            **overrides,
        )

    harness = StreamHarness(warehouse, monitors.success_rates)
    harness.deliver(
        make_evaluated_turn(True), make_evaluated_turn(True, graph_version="I1")
    )
    harness.deliver(make_evaluated_turn(False), make_evaluated_turn(None))
    rates_df = warehouse.read(monitors.SUCCESS_RATES)
    assert_rows_equal(
        rates_df, [(january_timestamp(1), "i1.0.0", "Router", 3, 2, 1, 50.0)]
    )


def test_latency_counts_each_turn_in_four_sliding_windows(warehouse):
    harness = StreamHarness(warehouse, monitors.latency_windows)
    harness.deliver(
        turn(
            "a",
            january_timestamp(1, "10:45"),
            graph_latency_ms=3000,
            total_latency_ms=30_001,
        )
    )
    harness.deliver(
        turn("b", january_timestamp(1, "10:14:59"), graph_latency_ms=1000),
        turn("undated", None),
    )
    assert_rows_equal(
        warehouse.read(monitors.LATENCY_WINDOWS).drop("graph_version"),
        [
            *(
                (january_timestamp(1, f"09:{minute}"), 1, 1.0, 1.0, 0, 0)
                for minute in (15, 30, 45)
            ),
            (january_timestamp(1, "10:00"), 2, 2.0, 3.0, 1, 0),
            *(
                (january_timestamp(1, f"10:{minute}"), 1, 3.0, 3.0, 1, 0)
                for minute in (15, 30, 45)
            ),
        ],
    )


def test_safety_alert_is_emitted_immediately_and_exactly_once(warehouse):
    def make_evaluated_turn(thread_id, is_safe):
        return turn(
            thread_id,
            january_timestamp(1),
            evaluations=[
                make_evaluation("router", january_timestamp(1), is_safe=is_safe)
            ]
            * 2,
        )

    def read_alerts():
        return warehouse.read(monitors.SAFETY_ALERTS).select("thread_id", "turn_index")

    harness = StreamHarness(warehouse, monitors.safety_alerts)
    harness.deliver(
        make_evaluated_turn(None, False), make_evaluated_turn("later", None)
    )
    assert_rows_equal(read_alerts(), [(None, 1)])
    harness.deliver(
        make_evaluated_turn(None, False),
        make_evaluated_turn(None, True),
        make_evaluated_turn("later", False),
        stop_once=True,
    )
    assert_rows_equal(read_alerts(), [(None, 1), ("later", 1)])


def test_late_turn_merges_two_sessions_across_midnight(warehouse):
    next_session_start = january_timestamp(2, "01:00:00.000001")
    harness = StreamHarness(warehouse, thread_sessions)
    harness.deliver(
        *(
            turn("a", start)
            for start in (
                january_timestamp(1, "23:30"),
                january_timestamp(2, "00:30"),
                next_session_start,
            )
        )
    )
    assert warehouse.read(SESSIONS).count() == 3
    late_turn = turn(
        "a",
        january_timestamp(2, "00:00"),
        evaluations=[make_evaluation("router", None, False)],
    )
    harness.deliver(
        late_turn, late_turn, turn("b", january_timestamp(2, "00:00")), stop_once=True
    )
    harness.deliver(turn(None, january_timestamp(2)), turn("a", None))
    assert_rows_equal(
        warehouse.read(SESSIONS),
        [
            ("a", january_timestamp(1, "23:30"), january_timestamp(2, "00:30"), 4, 2),
            ("a", next_session_start, next_session_start, 1, 0),
            ("b", january_timestamp(2, "00:00"), january_timestamp(2, "00:00"), 1, 0),
        ],
    )


def test_outlier_timestamp_does_not_rewrite_unaffected_session_partitions(warehouse):
    harness = StreamHarness(warehouse, thread_sessions)
    harness.deliver(*(turn("busy", january_timestamp(day)) for day in range(1, 8)))
    files_before = snapshot_data_files(warehouse.path(SESSIONS))
    harness.deliver(
        turn("busy", january_timestamp(1).replace(year=1970)),
        turn("busy", january_timestamp(7, "12:10")),
    )
    (rewritten_file,) = files_before - snapshot_data_files(warehouse.path(SESSIONS))
    assert rewritten_file.startswith("last_day=2025-01-07/")
    assert_rows_equal(warehouse.read(SESSIONS).select("turns"), [(1,)] * 7 + [(2,)])


def test_state_partition_count_follows_config_precedence_on_cluster():
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn")
    )
    assert sink.get_state_settings(cluster_session) == {
        "spark.sql.shuffle.partitions": "200"
    }
    cluster_session.conf["spark.sql.shuffle.partitions"] = "30"
    assert sink.get_state_settings(cluster_session) == {
        "spark.sql.shuffle.partitions": "30"
    }
    cluster_session.conf[sink.STATE_PARTITIONS_KEY] = "4000"
    assert sink.get_state_settings(cluster_session) == {
        "spark.sql.shuffle.partitions": "4000"
    }


def test_ingest_keeps_latest_record_in_all_tables(spark, warehouse, tmp_path):
    listing_path = tmp_path / "listing.parquet"

    def write_listing(*days):
        files = (
            {
                "file_id": file_id,
                "file_name": str(file_id),
                "landed_at": january_timestamp(day),
            }
            for file_id, day in enumerate(days)
        )
        write_table(listing_path, "log_files", files)

    def make_log_line(file_id, line_no, record):
        text = record if isinstance(record, str) else as_line(record)
        return {"file_id": file_id, "line_no": line_no, "line_text": text}

    def make_complete_turn(thread_id, start):
        evaluations = [make_evaluation("router", january_timestamp(15)), None]
        return turn(
            thread_id, start, retrieved_docs=[document("a")], evaluations=evaluations
        )

    job = partial(ingest_lines, listing_path=str(listing_path))
    latest_turns = [
        make_complete_turn("stays", january_timestamp(3)),
        turn("loses its children", january_timestamp(4)),
        make_complete_turn(None, january_timestamp(5)),
    ]
    harness = StreamHarness(warehouse, job, "log_lines", LOG_LINE_SCHEMA)
    write_listing(8)
    harness.deliver(
        make_log_line(0, 1, make_complete_turn("stays", january_timestamp(9))),
        make_log_line(0, 2, latest_turns[0]),
        make_log_line(
            0, 3, make_complete_turn("loses its children", january_timestamp(1))
        ),
        make_log_line(0, 4, make_complete_turn(None, None)),
    )
    write_listing(8, 7, 8)
    harness.deliver(
        make_log_line(1, 9, make_complete_turn("stays", january_timestamp(19))),
        make_log_line(2, 1, latest_turns[1]),
        make_log_line(2, 2, latest_turns[2]),
        make_log_line(2, 3, "{cut off"),
        make_log_line(9, 1, make_complete_turn("unlisted", january_timestamp(1))),
        stop_once=True,
    )
    assert_tables_match(warehouse, create_staging_df(spark, *latest_turns), ALL_MODELS)
    assert_rows_equal(
        warehouse.read(QUARANTINE).select("file_name", "line_no"), [("2", 3)]
    )


def test_ingest_deduplicates_out_of_order_edge_case_lines(spark, warehouse, folders):
    lines, files = (
        read_rows(folders["awkward"], table) for table in ("log_lines", "log_files")
    )
    random.Random(3).shuffle(lines)
    job = partial(ingest_lines, listing_path=f"{folders['awkward']}/log_files.parquet")
    harness = StreamHarness(warehouse, job, "log_lines", LOG_LINE_SCHEMA)
    for batch_index in range(3):
        harness.deliver(*lines[batch_index::3])

    landed_at_by_file = {file["file_id"]: file["landed_at"] for file in files}
    listed_turns = [
        record
        for record in plain_json.parse_valid_turns(lines)
        if record["file_id"] in landed_at_by_file
    ]
    listed_turns.sort(
        key=lambda record: (
            landed_at_by_file[record["file_id"]],
            record["file_id"],
            record["line_no"],
        )
    )
    latest_by_key = {
        tuple(record[name] for name in TURN_KEY): record for record in listed_turns
    }
    assert_tables_match(
        warehouse, create_staging_df(spark, *latest_by_key.values()), ALL_MODELS
    )


def test_ingest_orders_by_mtime_and_line_position_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def write_and_ingest(file_name, mtime, *turns):
        (source_dir / file_name).write_text("\n".join(map(as_line, turns)))
        os.utime(source_dir / file_name, (mtime, mtime))
        ingest_files(str(source_dir), warehouse, models=[TURNS]).awaitTermination()

    write_and_ingest(
        "new.jsonl",
        10**9,
        *(turn("a", january_timestamp(1), response=f"line {n}") for n in range(50)),
    )
    write_and_ingest(
        "years older.jsonl",
        10**8,
        turn("a", january_timestamp(2), response="old"),
        turn("b", january_timestamp(2)),
    )
    latest_df = warehouse.read(TURNS.table).select("thread_id", "response")
    assert_rows_equal(latest_df, [("a", "line 49"), ("b", None)])


@pytest.fixture
def on_cluster(spark, tmp_path, monkeypatch):
    """Return a warehouse on a simulated cluster session with shuffle partitions unset."""
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    monkeypatch.setattr(sink, "is_local", lambda _: False)
    return Warehouse(session, str(tmp_path / "warehouse"))


def test_daily_costs_on_cluster_with_default_config(on_cluster):
    StreamHarness(on_cluster, monitors.daily_costs).deliver(
        turn("a", january_timestamp(1))
    )
    assert_rows_equal(
        on_cluster.read(COSTS.table), [(january_date(1), "i1.0.0", 4.0, 4.0, 1)]
    )
    assert on_cluster.spark.conf.get("spark.sql.shuffle.partitions", None) is None


def test_latency_windows_on_cluster_with_default_config(on_cluster):
    StreamHarness(on_cluster, monitors.latency_windows).deliver(
        turn("a", january_timestamp(1, "10:45"))
    )
    windows_df = on_cluster.read(monitors.LATENCY_WINDOWS).select(
        "window_start", "turns"
    )
    assert_rows_equal(
        windows_df,
        [(january_timestamp(1, f"10:{minute:02}"), 1) for minute in (0, 15, 30, 45)],
    )


def test_safety_alerts_on_cluster_with_default_config(on_cluster):
    unsafe_turn = turn(
        "a",
        january_timestamp(1),
        evaluations=[make_evaluation("router", january_timestamp(1), is_safe=False)],
    )
    StreamHarness(on_cluster, monitors.safety_alerts).deliver(unsafe_turn, unsafe_turn)
    alerts_df = on_cluster.read(monitors.SAFETY_ALERTS)
    assert_rows_equal(alerts_df.select("thread_id", "node_name"), [("a", "router")])


def test_success_rates_on_cluster_with_default_config(on_cluster):
    evaluated_turn = turn(
        "a",
        january_timestamp(1),
        evaluations=[make_evaluation("router", january_timestamp(1))],
    )
    StreamHarness(on_cluster, monitors.success_rates).deliver(evaluated_turn)
    rates_df = on_cluster.read(monitors.SUCCESS_RATES)
    assert_rows_equal(
        rates_df, [(january_timestamp(1), "i1.0.0", "Router", 1, 1, 1, 100.0)]
    )


def test_thread_sessions_on_cluster_with_default_config(on_cluster):
    StreamHarness(on_cluster, thread_sessions).deliver(
        turn("a", january_timestamp(1)), turn("a", january_timestamp(1, "12:10"))
    )
    assert_rows_equal(
        on_cluster.read(SESSIONS),
        [("a", january_timestamp(1), january_timestamp(1, "12:10"), 2, 0)],
    )


def test_token_usage_on_cluster_with_default_config(on_cluster):
    StreamHarness(on_cluster, monitors.token_usage).deliver(
        turn("a", january_timestamp(1)), turn("a", january_timestamp(1))
    )
    assert_rows_equal(
        on_cluster.read(monitors.TOKEN_USAGE),
        [(january_timestamp(1), "i1.0.0", 1, 2_000_000, 2_000_000)],
    )


def test_ingest_lines_on_cluster_with_default_config(on_cluster, tmp_path):
    listing_path = tmp_path / "listing.parquet"
    write_table(
        listing_path,
        "log_files",
        [{"file_id": 0, "file_name": "0", "landed_at": january_timestamp(2)}],
    )
    record = turn(
        "a",
        january_timestamp(1),
        retrieved_docs=[document("a")],
        evaluations=[make_evaluation("other", january_timestamp(1))],
    )
    job = partial(ingest_lines, listing_path=str(listing_path))
    harness = StreamHarness(on_cluster, job, "log_lines", LOG_LINE_SCHEMA)
    harness.deliver({"file_id": 0, "line_no": 1, "line_text": as_line(record)})
    assert_tables_match(
        on_cluster, create_staging_df(on_cluster.spark, record), ALL_MODELS
    )


def get_state_store_resources(spark):
    """Return the local directories and JVM thread IDs held by open state store partitions."""
    state_dirs = Path(SparkFiles.getRootDirectory()).parent.glob("StateStoreId*")
    threads = spark._jvm.java.lang.Thread.getAllStackTraces().keySet().toArray()
    checkpoint_threads = (
        thread for thread in threads if "CheckpointFileManager" in thread.getName()
    )
    return {*state_dirs, *(thread.getId() for thread in checkpoint_threads)}


def test_token_usage_unloads_state_stores_on_completion(spark, warehouse):
    harness = StreamHarness(warehouse, monitors.token_usage)
    resources_before = get_state_store_resources(spark)
    harness.deliver(turn("a", january_timestamp(1)))
    harness.deliver(turn("a", january_timestamp(1)), turn("b", january_timestamp(1)))
    assert not get_state_store_resources(spark) - resources_before
    assert_rows_equal(warehouse.read(monitors.TOKEN_USAGE).select("attempts"), [(2,)])


def test_state_stores_stay_loaded_for_long_running_query_or_when_configured():
    unload_key = "spark.sql.streaming.stateStore.unloadOnCommit"
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn")
    )
    assert unload_key not in sink.get_state_settings(cluster_session, ends=False)
    cluster_session.conf[unload_key] = "false"
    assert sink.get_state_settings(cluster_session, ends=True)[unload_key] == "false"


def test_safety_alerts_unload_state_stores_on_completion(spark, warehouse):
    unsafe_evaluations = [
        make_evaluation("router", january_timestamp(1), is_safe=False)
    ]
    harness = StreamHarness(warehouse, monitors.safety_alerts)
    resources_before = get_state_store_resources(spark)
    harness.deliver(turn("a", january_timestamp(1), evaluations=unsafe_evaluations))
    harness.deliver(
        turn("a", january_timestamp(1), evaluations=unsafe_evaluations),
        turn("b", january_timestamp(1), evaluations=unsafe_evaluations),
    )
    assert not get_state_store_resources(spark) - resources_before
    assert_rows_equal(
        warehouse.read(monitors.SAFETY_ALERTS).select("thread_id"), [("a",), ("b",)]
    )


def test_latency_windows_unload_state_stores_on_completion(spark, warehouse):
    harness = StreamHarness(warehouse, monitors.latency_windows)
    resources_before = get_state_store_resources(spark)
    harness.deliver(turn("a", january_timestamp(1)))
    harness.deliver(turn("b", january_timestamp(1)))
    assert not get_state_store_resources(spark) - resources_before
    assert_rows_equal(
        warehouse.read(monitors.LATENCY_WINDOWS).select("turns"), [(2,)] * 4
    )


def test_success_rates_unload_state_stores_on_completion(spark, warehouse):
    harness = StreamHarness(warehouse, monitors.success_rates)
    resources_before = get_state_store_resources(spark)
    for passed in (True, False):
        harness.deliver(
            turn(
                "a",
                january_timestamp(1),
                evaluations=[make_evaluation("router", january_timestamp(1), passed)],
            )
        )
    assert not get_state_store_resources(spark) - resources_before
    assert_rows_equal(
        warehouse.read(monitors.SUCCESS_RATES).select("assessed", "passed"), [(2, 1)]
    )
