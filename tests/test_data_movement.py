"""Check that fact table builds and report refreshes avoid unnecessary shuffles and I/O."""

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.rows import (
    january_timestamp,
    snapshot_data_files,
    create_staging_df,
    turn,
    make_evaluation,
    write_table,
)
from turnmart.models.catalog import DOCUMENTS, EVALUATIONS, TURNS
from turnmart.plans.transform import run_transform
from turnmart.reports.stored import (
    EVALUATED_TURN_REPORTS,
    refresh_dashboard,
    run_report,
    report_table,
)
from turnmart.runtime import run_concurrently, use_write_settings
from turnmart.sources.datasets import daily_load
from turnmart.sources.tables import FULL_FILE_ROWS, Table
from turnmart.sources.warehouse import Warehouse


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame passed to each table's writer, keyed by table name."""
    dfs_by_table = {}

    def capture_write(table, df, original_writer=Table.writer):
        dfs_by_table[table.name] = df
        return original_writer(table, df)

    monkeypatch.setattr(Table, "writer", capture_write)
    return dfs_by_table


@pytest.mark.parametrize("in_order", [True, False])
def test_initial_build_shuffles_only_when_staging_is_not_clustered_by_day(
    spark, warehouse, tmp_path, written, capsys, in_order
):
    expected = []
    for load_id in (1, 2):
        rows = [
            (f"{load_id}-{n}", january_timestamp(load_id if in_order else 1 + n % 9))
            for n in range(FULL_FILE_ROWS)
        ]
        rows.append((f"{load_id}-late", january_timestamp(9) if load_id == 1 else None))
        file = tmp_path / "daily_load.parquet" / f"{load_id}.parquet"
        write_table(file, "daily_load", (turn(*row) for row in rows))
        expected += rows
    run_transform(warehouse, daily_load(spark, str(tmp_path)), [TURNS])

    written[TURNS.table.name].explain()
    assert ("Exchange" not in capsys.readouterr().out) == in_order
    assert len(snapshot_data_files(warehouse.path(TURNS.table))) == len(
        {start for _, start in expected}
    )
    assert_rows_equal(
        warehouse.read(TURNS.table).select("thread_id", "timestamp_start"), expected
    )


def test_evaluated_turn_reports_share_one_join(spark, warehouse, written):
    evaluations = [
        make_evaluation("router", january_timestamp(1), False, classification="faq"),
        make_evaluation("other", None),
        None,
    ]
    turns_df = create_staging_df(
        spark,
        turn("a", january_timestamp(1), query="why", evaluations=evaluations),
        turn(None, None),
    )
    run_transform(warehouse, turns_df, [TURNS, DOCUMENTS, EVALUATIONS])
    refresh_dashboard(warehouse, names=list(EVALUATED_TURN_REPORTS))

    def assert_report_reuses_join(name):
        input_files = written[report_table(name).name].inputFiles()
        assert not any(f"/{TURNS.table.name}/" in file for file in input_files)
        assert_rows_equal(
            warehouse.read(report_table(name)), run_report(warehouse, name).toArrow()
        )

    run_concurrently(spark, assert_report_reuses_join, EVALUATED_TURN_REPORTS)


@pytest.mark.parametrize("chosen, codec", [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, tmp_path, chosen, codec
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    run_transform(
        Warehouse(session, str(tmp_path)),
        create_staging_df(session, turn("a", january_timestamp(1))),
        [TURNS],
    )
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec
    assert session.conf.get("spark.sql.parquet.compression.codec", None) == chosen


def test_max_partition_bytes_is_lowered_only_during_writes(spark):
    with use_write_settings(spark):
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
