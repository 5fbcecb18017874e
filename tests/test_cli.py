"""End-to-end CLI tests, from ingesting synthetic log files to auditing the warehouse."""

import pytest

from tests.compare import assert_rows_equal
from tests.rows import (
    as_line,
    january_timestamp,
    document,
    turn,
    make_evaluation,
    write_table,
)
from turnmart import cli
from turnmart.models.catalog import COSTS, DOCUMENTS, EVALUATIONS, TURNS
from turnmart.plans.loader import ingest
from turnmart.plans.staging import STAGING
from turnmart.reports.quality import capability_funnel
from turnmart.reports.stored import report_table
from turnmart.sources.landing import LandingZone


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def run_cli(*args):
    return cli.main([str(arg) for arg in args])


def test_daily_workflow_end_to_end(warehouse, tmp_path, capsys):
    warehouse_args = ("--warehouse", warehouse.root)
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.jsonl").write_text(
        as_line(turn("a", january_timestamp(9), region="north"))
    )
    (tmp_path / "late.jsonl").write_text(
        as_line(turn("late", january_timestamp(1), graph_version="unpriced"))
    )

    region_args = ("--declare", "region string", "--turn-column", "region")
    assert run_cli("run", "--landing", tmp_path, *warehouse_args, *region_args) == 0
    assert_rows_equal(warehouse.read(TURNS.table).select("region"), [("north",)])
    assert run_cli("audit", *warehouse_args) == 0
    run_cli("load", tmp_path / "late.jsonl", *warehouse_args)
    run_cli(
        "backfill", *warehouse_args, "--select", "conversation_turns", "costs_per_query"
    )
    run_cli("compact", *warehouse_args)
    run_cli("report", "token_usage_daily", *warehouse_args)
    assert "unpriced" in capsys.readouterr().out
    assert run_cli("audit", *warehouse_args) == 1
    findings = dict(line.split() for line in capsys.readouterr().out.splitlines())
    assert [check for check, count in findings.items() if count != "0"] == [
        "unpriced_turn"
    ]
    run_cli("expire", *warehouse_args, "--days", 1e-9)
    assert_rows_equal(warehouse.read(STAGING).select("thread_id"), [("late",)])


def test_schema_autodetect_runs_populate_funnel_trends_and_dashboard(
    spark, warehouse, tmp_path
):
    warehouse_args = ("--warehouse", warehouse.root)
    extra_column_args = (
        "--document-column",
        "metadata.page",
        "--evaluation-column",
        "tone",
    )
    (tmp_path / "raw").mkdir()
    for day, latency in ((1, 12), (2, 0.5)):
        evaluation = make_evaluation(
            "router", january_timestamp(day), follows_rules=day == 1, tone="dry"
        )
        doc = document("a", metadata={"page": day})
        nested_fields = {"retrieved_docs": [doc], "evaluations": [evaluation]}
        line = as_line(
            turn(
                f"t{day}",
                january_timestamp(day),
                graph_latency_ms=latency,
                unnamed=1,
                **nested_fields,
            )
        )
        (tmp_path / "raw" / f"{day}.jsonl").write_text(line)
        run_cli(
            "run",
            "--landing",
            tmp_path,
            "--autodetect",
            *warehouse_args,
            *extra_column_args[: 4 * (day - 1)],
        )

    def run_and_read_output(*command):
        run_cli(*command, *warehouse_args, "--output", tmp_path / command[0])
        return spark.read.parquet(str(tmp_path / command[0]))

    funnel_df = run_and_read_output("report", "capability_funnel")
    assert_rows_equal(funnel_df, capability_funnel(warehouse.read(STAGING)))
    assert_rows_equal(
        funnel_df.filter("stage = 2").select("assessed", "survived"), [(2, 1)]
    )
    assert_rows_equal(
        warehouse.read(DOCUMENTS.table).select("doc_metadata_page"), [(None,), (2,)]
    )
    assert_rows_equal(
        warehouse.read(EVALUATIONS.table).select("tone"), [(None,), ("dry",)]
    )
    assert "unnamed" not in warehouse.read(TURNS.table).columns

    (tmp_path / "requests.txt").write_text("t2\n")
    run_cli("erase", tmp_path / "requests.txt", *warehouse_args)
    run_cli("dashboard", *warehouse_args, "--reports", "thread_summary")
    assert_rows_equal(
        run_and_read_output("trends").select("threads_28d", "p99_7d_s"), [(1, 0.012)]
    )
    assert_rows_equal(
        warehouse.read(report_table("thread_summary")).select("thread_id"), [("t1",)]
    )


def test_saved_router_model_classifies_new_turns(warehouse, tmp_path, capsys):
    evaluation = make_evaluation("router", None, classification="billing")
    write_table(
        tmp_path / "load.parquet",
        "daily_load",
        [turn("a", january_timestamp(1), evaluations=[evaluation])],
    )
    write_table(
        tmp_path / "later.parquet", "daily_load", [turn("b", january_timestamp(2))]
    )
    for command, staging_file in (
        ("fit-router", "load.parquet"),
        ("route", "later.parquet"),
    ):
        options = ("--staging", tmp_path / staging_file, "--model", tmp_path / "model")
        run_cli(command, "--warehouse", warehouse.root, *options)
    assert "billing" in capsys.readouterr().out


def test_expire_fails_when_ingested_data_is_not_transformed(spark, warehouse, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.jsonl").write_text("{}")
    ingest(warehouse, LandingZone(spark, str(tmp_path)))
    with pytest.raises(SystemExit, match="not been transformed"):
        run_cli("expire", "--warehouse", warehouse.root)


def test_transform_with_custom_prices_extra_column_and_deduplication(
    warehouse, tmp_path, folders
):
    staging_dir = tmp_path / "staging"
    prices_path = f"{folders['awkward']}/token_prices.parquet"
    duplicate_turn = turn(
        "a", january_timestamp(1), graph_version="free", client_region="north"
    )
    write_table(staging_dir / "load.parquet", "next_load", [duplicate_turn] * 2)
    options = [
        "--deduplicate",
        "--turn-column",
        "client_region",
        "--prices",
        prices_path,
    ]
    run_cli(
        "transform", "--warehouse", warehouse.root, "--staging", staging_dir, *options
    )
    assert_rows_equal(warehouse.read(TURNS.table).select("client_region"), [("north",)])
    assert_rows_equal(warehouse.read(COSTS.table).select("total_daily_cost"), [(0.0,)])


def test_monitor_processes_available_data_and_exits(warehouse, tmp_path):
    write_table(
        tmp_path / "inbox" / "load.parquet",
        "daily_load",
        [turn("a", january_timestamp(1))],
    )
    run_cli(
        "monitor",
        "daily_costs",
        "--source",
        tmp_path / "inbox",
        "--warehouse",
        warehouse.root,
    )
    assert_rows_equal(warehouse.read(COSTS.table).select("total_daily_cost"), [(4.0,)])


def test_lists_queries_and_writes_query_results(spark, folders, tmp_path, capsys):
    run_cli("list")
    assert "token_usage_daily" in capsys.readouterr().out
    run_cli(
        "query",
        "token_usage_daily",
        "--data",
        folders["awkward"],
        "--output",
        tmp_path / "out",
    )
    expected_df = cli.QUERIES["token_usage_daily"](spark, folders["awkward"])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), expected_df)
