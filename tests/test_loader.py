"""End-to-end tests from the landing zone to the marts, using synthetic log files."""

import os
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal, assert_tables_match
from tests.rows import (
    as_line,
    january_timestamp,
    snapshot_data_files,
    document,
    create_staging_df,
    turn,
    make_evaluation,
)
from tests.stopping import Stopped, make_failing_warehouse
from turnmart.models.catalog import ALL_MODELS, DOCUMENTS, TURNS
from turnmart.plans.loader import LEDGER, ingest, run_from_files, find_new_uploads
from turnmart.plans.staging import QUARANTINE, STAGING
from turnmart.sources.datasets import LOG_FILE_SCHEMA
from turnmart.sources.landing import LandingZone


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing zone"))


def write_landing_file(landing, name, *lines, second=1):
    path = Path(landing.waiting, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{as_line(x) if isinstance(x, dict) else x}\n" for x in lines)
    )
    os.utime(path, (second, second))


def read_load_history(warehouse):
    return warehouse.read(LEDGER).drop("file_id", "loaded_at")


def test_ingest_loads_each_file_name_once_and_archives_all_uploads(warehouse, landing):
    write_landing_file(
        landing,
        "a b+c.jsonl",
        turn("a", january_timestamp(1)),
        turn("a", january_timestamp(1)),
        "",
        "{cut off",
    )
    write_landing_file(landing, "empty.jsonl")
    write_landing_file(landing, "parts/1.jsonl", turn("b", january_timestamp(1)))
    write_landing_file(landing, ".in progress", turn("never", january_timestamp(1)))
    ingest(warehouse, landing)
    write_landing_file(
        landing, "a b+c.jsonl", turn("again", january_timestamp(2)), second=2
    )
    ingest(warehouse, landing)

    assert_rows_equal(
        read_load_history(warehouse),
        [
            ("a b+c.jsonl", "loaded", 2, 1),
            ("a b+c.jsonl", "already_archived", 0, 0),
            ("empty.jsonl", "loaded", 0, 0),
            ("parts", "loaded", 1, 0),
        ],
    )
    assert_rows_equal(
        warehouse.read(STAGING).select("thread_id"), [("a",), ("a",), ("b",)]
    )
    quarantine_df = warehouse.read(QUARANTINE).select("file_name", "line_text")
    assert_rows_equal(quarantine_df, [("a b+c.jsonl", "{cut off")])
    assert os.listdir(landing.waiting) == [".in progress"]
    assert len(os.listdir(landing.archived)) == 4
    assert "cut off" in Path(landing.archived, "a b+c.jsonl").read_text()


def test_find_new_uploads_handles_duplicate_file_names(spark):
    uploads = [
        (3, "a", "raw", january_timestamp(1)),
        (2, "a", "raw", january_timestamp(1)),
        (1, "a", "raw", january_timestamp(2)),
    ]
    uploads += [
        (4, "b", "archive", january_timestamp(9)),
        (5, "b", "raw", january_timestamp(1)),
        (6, "c", "elsewhere", january_timestamp(1)),
    ]
    listing_df = spark.createDataFrame(uploads, LOG_FILE_SCHEMA).selectExpr(
        "*", "file_name AS entry"
    )
    assert_rows_equal(
        find_new_uploads(listing_df, None).select("file_id", "status"),
        [
            (1, "repeat_upload"),
            (2, "loaded"),
            (3, "repeat_upload"),
            (5, "already_archived"),
        ],
    )


@pytest.mark.parametrize("moves", [0, 2])
def test_interrupted_ingest_archives_nothing_and_retry_is_idempotent(
    warehouse, landing, moves
):
    write_landing_file(landing, "a.jsonl", turn("a", january_timestamp(1)))
    with pytest.raises(Stopped):
        ingest(make_failing_warehouse(warehouse, moves), landing)
    assert os.listdir(landing.waiting) == ["a.jsonl"]
    ingest(warehouse, landing)
    assert_rows_equal(read_load_history(warehouse), [("a.jsonl", "loaded", 1, 0)])
    assert warehouse.read(STAGING).count() == 1
    assert os.listdir(landing.archived) == ["a.jsonl"]


def test_run_from_files_handles_initial_incremental_and_noop_runs(
    spark, warehouse, landing
):
    nested_fields = {
        "retrieved_docs": [document("a")],
        "evaluations": [make_evaluation("router", january_timestamp(2))],
    }
    turns = [
        turn("a", january_timestamp(1), **nested_fields),
        turn("b", january_timestamp(2), **nested_fields),
    ]
    for index, record in enumerate(turns):
        write_landing_file(landing, f"{index}.jsonl", record)
        run_from_files(warehouse, landing)
    assert_tables_match(warehouse, create_staging_df(spark, *turns), ALL_MODELS)
    files_before = snapshot_data_files(warehouse.root)
    run_from_files(warehouse, landing)
    assert snapshot_data_files(warehouse.root) == files_before


def test_each_table_processes_pending_loads_independently(warehouse, landing):
    run_from_files(warehouse, landing, [TURNS, DOCUMENTS])
    write_landing_file(
        landing,
        "a.jsonl",
        turn("a", january_timestamp(1), retrieved_docs=[document("a")]),
    )
    ingest(warehouse, landing)
    for fact in (TURNS, DOCUMENTS):
        assert warehouse.read(fact.table).isEmpty()
        run_from_files(warehouse, landing, [fact])
        assert_rows_equal(warehouse.read(fact.table).select("thread_id"), [("a",)])
