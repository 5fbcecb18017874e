"""Tests for warehouse writes, upserts, compaction and crash recovery."""

from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.compare import assert_rows_equal
from tests.rows import (
    january_timestamp,
    snapshot_data_files,
    january_date,
    create_staging_df,
    turn,
)
from tests.stopping import Stopped, make_failing_warehouse
from turnmart.models.catalog import start_day_partitioned_table
from turnmart.operators.joins import MAX_BROADCAST_BYTES
from turnmart.plans.compact import compact
from turnmart.plans.merge import upsert
from turnmart.sources.tables import Table
from turnmart.sources.warehouse import Warehouse

THREADS_TABLE = start_day_partitioned_table("threads", ("thread_id",))
EXISTING_ROWS = [
    ("stays", january_timestamp(1)),
    ("moves", january_timestamp(2)),
    ("beside it", january_timestamp(2)),
    (None, january_timestamp(3)),
    ("lost", None),
]
BATCH_ROWS = [
    ("moves", january_timestamp(5)),
    ("moves", january_timestamp(5)),
    (None, january_timestamp(2)),
    ("new", january_timestamp(1)),
    ("lost", january_timestamp(6)),
]
EXPECTED_MERGED_ROWS = [
    ("stays", january_timestamp(1)),
    ("beside it", january_timestamp(2)),
    *BATCH_ROWS,
]


def threads(spark, rows, *extra_columns):
    turns = (
        turn(thread_id, start_time, client_region="north")
        for thread_id, start_time in rows
    )
    return create_staging_df(spark, *turns).select(
        "thread_id", "timestamp_start", *extra_columns
    )


def upsert_batch(warehouse, batch_df, table=THREADS_TABLE, **options):
    with warehouse.change([THREADS_TABLE]) as change:
        return upsert(change, table, batch_df, **options)


def read_high_water_mark(warehouse):
    return warehouse.spark.range(1).select(warehouse.high_water_mark(THREADS_TABLE))


@pytest.mark.parametrize("limit", [MAX_BROADCAST_BYTES, 0])
def test_upsert_replaces_matching_keys_across_partitions(spark, warehouse, limit):
    warehouse.write(THREADS_TABLE, threads(spark, EXISTING_ROWS))
    files_before = snapshot_data_files(warehouse.path(THREADS_TABLE))
    result = upsert_batch(
        warehouse, threads(spark, BATCH_ROWS), max_broadcast_bytes=limit
    )

    assert_rows_equal(warehouse.read(THREADS_TABLE), EXPECTED_MERGED_ROWS)
    assert result.rows_replaced == 3
    (unchanged_file,) = files_before & snapshot_data_files(
        warehouse.path(THREADS_TABLE)
    )
    assert unchanged_file.startswith("start_day=2025-01-01/")
    assert not snapshot_data_files(f"{warehouse.root}/_changes")


@pytest.fixture
def one_row_per_file(spark):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    yield
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")


@pytest.mark.usefixtures("one_row_per_file")
@pytest.mark.parametrize("moves", range(11))
def test_upsert_is_atomic_when_interrupted_at_any_step(spark, warehouse, moves):
    warehouse.write(THREADS_TABLE, threads(spark, EXISTING_ROWS))
    with pytest.raises(Stopped):
        upsert_batch(
            make_failing_warehouse(warehouse, moves), threads(spark, BATCH_ROWS)
        )
    with suppress(Stopped):
        make_failing_warehouse(warehouse, 1).recover([THREADS_TABLE])
    warehouse.recover([THREADS_TABLE])
    assert_rows_equal(
        warehouse.read(THREADS_TABLE), EXPECTED_MERGED_ROWS if moves else EXISTING_ROWS
    )


@pytest.mark.usefixtures("one_row_per_file")
@pytest.mark.parametrize("limit", [MAX_BROADCAST_BYTES, 0])
def test_upsert_rewrites_only_affected_file_once(spark, warehouse, limit):
    existing_rows = [(thread_id, january_timestamp(1)) for thread_id in "abcdef"]
    warehouse.write(THREADS_TABLE, threads(spark, existing_rows))
    files_before = snapshot_data_files(warehouse.path(THREADS_TABLE))
    with warehouse.change([THREADS_TABLE]) as change:
        upsert(
            change,
            THREADS_TABLE,
            threads(spark, [("a", january_timestamp(1, "13:00"))]),
            max_broadcast_bytes=limit,
        )
        (staged_file,) = snapshot_data_files(
            f"{warehouse.root}/{change.folder}/{THREADS_TABLE.name}"
        )

    files_after = snapshot_data_files(warehouse.path(THREADS_TABLE))
    (published_file,) = files_after - files_before
    assert (
        len(files_before & files_after) == 5
        and published_file.split()[1] == staged_file.split()[1]
    )
    assert_rows_equal(
        warehouse.read(THREADS_TABLE),
        [("a", january_timestamp(1, "13:00")), *existing_rows[1:]],
    )


def test_upsert_supports_non_local_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.merging.link./tables", tmp_path.as_uri())
    warehouse = Warehouse(session, "viewfs://merging/tables/warehouse")
    warehouse.write(THREADS_TABLE, threads(session, EXISTING_ROWS))
    upsert_batch(warehouse, threads(session, BATCH_ROWS))
    assert_rows_equal(warehouse.read(THREADS_TABLE), EXPECTED_MERGED_ROWS)


def test_interrupted_change_is_not_replayed_after_overwrite(spark, warehouse):
    warehouse.write(THREADS_TABLE, threads(spark, EXISTING_ROWS))
    with pytest.raises(Stopped):
        upsert_batch(make_failing_warehouse(warehouse, 1), threads(spark, BATCH_ROWS))
    warehouse.write(THREADS_TABLE, threads(spark, [("only", january_timestamp(9))]))
    warehouse.recover([THREADS_TABLE])
    assert_rows_equal(warehouse.read(THREADS_TABLE), [("only", january_timestamp(9))])


def test_change_rolls_back_on_error(spark, warehouse):
    warehouse.write(THREADS_TABLE, threads(spark, EXISTING_ROWS))
    with pytest.raises(Stopped), warehouse.change([THREADS_TABLE]) as change:
        upsert(change, THREADS_TABLE, threads(spark, BATCH_ROWS))
        assert_rows_equal(change.preview(THREADS_TABLE), EXPECTED_MERGED_ROWS)
        raise Stopped
    warehouse.recover([THREADS_TABLE])
    assert_rows_equal(warehouse.read(THREADS_TABLE), EXISTING_ROWS)


def test_failed_overwrite_preserves_existing_table(spark, warehouse):
    warehouse.write(THREADS_TABLE, threads(spark, EXISTING_ROWS))
    failing_df = warehouse.read(THREADS_TABLE).withColumn(
        "doomed", raise_error("bad").cast("int")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.write(THREADS_TABLE, failing_df)
    assert_rows_equal(warehouse.read(THREADS_TABLE), EXISTING_ROWS)


@pytest.mark.parametrize("table", [THREADS_TABLE, Table("unpartitioned")])
def test_overwrite_replaces_data_and_schema(spark, warehouse, table):
    warehouse.write(table, threads(spark, EXISTING_ROWS, "client_region"))
    for rows in (BATCH_ROWS, []):
        warehouse.write(table, threads(spark, rows))
        assert_rows_equal(warehouse.read(table), rows)


def test_write_ignores_pending_changes_to_other_tables(spark, warehouse):
    with pytest.raises(Stopped):
        make_failing_warehouse(warehouse, 1).write(
            THREADS_TABLE, threads(spark, EXISTING_ROWS)
        )
    warehouse.write(Table("other"), threads(spark, BATCH_ROWS))
    assert not warehouse.exists(THREADS_TABLE)
    warehouse.recover([THREADS_TABLE])
    assert_rows_equal(warehouse.read(THREADS_TABLE), EXISTING_ROWS)


def test_high_water_mark_skips_empty_partitions(spark, warehouse):
    warehouse.write(
        THREADS_TABLE,
        threads(spark, [("a", january_timestamp(1)), ("b", january_timestamp(10))]),
    )
    upsert_batch(warehouse, threads(spark, [("b", None)]))
    assert_rows_equal(read_high_water_mark(warehouse), [(january_timestamp(1),)])
    upsert_batch(warehouse, threads(spark, [("a", None)]))
    assert_rows_equal(read_high_water_mark(warehouse), [(None,)])


def test_schema_evolution_adds_and_retains_new_column(spark, warehouse):
    warehouse.write(THREADS_TABLE, threads(spark, [("old", january_timestamp(1))]))
    upsert_batch(
        warehouse, threads(spark, [("wide", january_timestamp(2))], "client_region")
    )
    upsert_batch(warehouse, threads(spark, [("narrow", january_timestamp(2))]))
    regions_df = warehouse.read(THREADS_TABLE).drop("timestamp_start")
    assert_rows_equal(regions_df, [("old", None), ("wide", "north"), ("narrow", None)])


def test_fixed_schema_table_ignores_new_column(spark, warehouse):
    fixed_table = replace(THREADS_TABLE, gains_columns=False)
    warehouse.write(fixed_table, threads(spark, []))
    upsert_batch(
        warehouse,
        threads(spark, [("wide", january_timestamp(2))], "client_region"),
        fixed_table,
    )
    assert_rows_equal(warehouse.read(fixed_table), [("wide", january_timestamp(2))])


def test_tables_are_plain_parquet_clustered_within_files(spark, warehouse):
    clustered_table = replace(
        THREADS_TABLE, cluster_by=("thread_id",), arrangement="daily"
    )
    warehouse.write(
        clustered_table,
        threads(
            spark, [(thread_id, january_timestamp(1, "00:00")) for thread_id in "cabed"]
        ),
    )
    actual = pq.read_table(warehouse.path(clustered_table)).to_pydict()
    assert actual["thread_id"] == list("abcde")
    assert set(actual["start_day"]) == {str(january_date(1))}


@pytest.mark.parametrize("table", [THREADS_TABLE, Table("unpartitioned")])
def test_compaction_merges_small_files_and_preserves_rows(spark, warehouse, table):
    rows = [(thread_id, january_timestamp(1)) for thread_id in "abc"]
    for row in rows:
        with warehouse.change([table]) as change:
            change.add(table, threads(spark, [row]))
    assert not compact(warehouse, table, min_files=4)
    assert compact(warehouse, table, min_files=3)
    assert len(snapshot_data_files(warehouse.path(table))) == 1
    assert_rows_equal(warehouse.read(table), rows)


@pytest.mark.usefixtures("one_row_per_file")
def test_compaction_terminates_with_max_records_per_file_limit(spark, warehouse):
    warehouse.write(THREADS_TABLE, threads(spark, EXISTING_ROWS))
    assert compact(warehouse, THREADS_TABLE) == ["2025-01-02"]
    assert_rows_equal(warehouse.read(THREADS_TABLE), EXISTING_ROWS)


@pytest.mark.parametrize("moves", range(2))
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, warehouse, moves
):
    for rows in (EXISTING_ROWS, BATCH_ROWS):
        with warehouse.change([THREADS_TABLE]) as change:
            change.add(THREADS_TABLE, threads(spark, rows))
    files_before = snapshot_data_files(warehouse.path(THREADS_TABLE))
    with pytest.raises(Stopped):
        compact(make_failing_warehouse(warehouse, moves), THREADS_TABLE)
    compact(warehouse, THREADS_TABLE)
    files_after = snapshot_data_files(warehouse.path(THREADS_TABLE))

    assert_rows_equal(warehouse.read(THREADS_TABLE), EXISTING_ROWS + BATCH_ROWS)
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        8,
        6,
        4,
    )
    assert (
        not compact(warehouse, THREADS_TABLE)
        and snapshot_data_files(warehouse.path(THREADS_TABLE)) == files_after
    )


def test_compaction_writes_each_partition_once_in_separate_task_without_shuffle(
    spark, warehouse, monkeypatch, capsys
):
    def writer_with_explain(table, df, original_writer=Table.writer):
        df.explain()
        return original_writer(table, df)

    for _ in range(2):
        with warehouse.change([THREADS_TABLE]) as change:
            change.add(THREADS_TABLE, threads(spark, EXISTING_ROWS))
    monkeypatch.setattr(Table, "writer", writer_with_explain)
    with pytest.raises(Stopped):
        compact(make_failing_warehouse(warehouse, 1), THREADS_TABLE)
    plan = capsys.readouterr().out
    staged_files = snapshot_data_files(f"{warehouse.root}/_changes")
    warehouse.recover([THREADS_TABLE])

    assert "Coalesce" in plan and "Exchange" not in plan
    assert len({file.split("/part-")[1][:5] for file in staged_files}) == 4
    published_files = snapshot_data_files(warehouse.path(THREADS_TABLE))
    assert sorted(f.split()[1] for f in published_files) == sorted(
        f.split()[1] for f in staged_files
    )
    assert_rows_equal(warehouse.read(THREADS_TABLE), EXISTING_ROWS * 2)


@pytest.mark.usefixtures("one_row_per_file")
@pytest.mark.parametrize("table", [THREADS_TABLE, Table("unpartitioned")])
@pytest.mark.parametrize("moves", range(1, 4))
def test_recovers_interrupted_overwrite_of_multi_file_partition(
    spark, warehouse, table, moves
):
    rows = [(thread_id, january_timestamp(1)) for thread_id in "abcde"]
    warehouse.write(table, threads(spark, rows[:3]))
    with pytest.raises(Stopped):
        make_failing_warehouse(warehouse, moves).write(table, threads(spark, rows[3:]))
    warehouse.recover([table])
    assert len(snapshot_data_files(warehouse.path(table))) == 2
    assert_rows_equal(warehouse.read(table), rows[3:])


@pytest.mark.parametrize("name", ["notes.txt", "start_day=2025-01-01/part-0.parquet"])
def test_write_rejects_directory_with_unmanaged_files(spark, warehouse, name):
    unmanaged_file = Path(warehouse.path(THREADS_TABLE), name)
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        warehouse.write(THREADS_TABLE, threads(spark, EXISTING_ROWS))
    assert unmanaged_file.read_text() == "keep"
