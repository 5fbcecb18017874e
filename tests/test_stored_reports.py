"""Tests that reports on the stored fact tables match the same reports on staging."""

from collections import defaultdict
from datetime import timedelta

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.rows import january_timestamp, read_rows, write_dataset
from turnmart.cli import QUERIES
from turnmart.models.catalog import DOCUMENTS, EVALUATIONS, EXTRA_FLAGS, TURNS
from turnmart.models.pricing import create_price_table
from turnmart.plans.staging import STAGING, expire
from turnmart.plans.transform import run_transform
from turnmart.reports.quality import capability_funnel
from turnmart.reports.rejoined import EVALUATION_ORDER
from turnmart.reports.stored import (
    DASHBOARD_REPORTS,
    EVALUATED_TURN_REPORTS,
    REPORTS,
    refresh_dashboard,
    run_report,
    report_table,
)
from turnmart.runtime import run_concurrently
from turnmart.schema import TURN_KEY
from turnmart.sources.datasets import daily_load, token_prices
from turnmart.sources.warehouse import Warehouse
from turnmart.statements import get_sql_statement


@pytest.fixture(scope="module")
def stored(spark, folders):
    """Return a warehouse with populated fact tables and all staging rows expired."""
    facts = [TURNS, DOCUMENTS, EVALUATIONS.configured(extra_columns=EXTRA_FLAGS)]
    warehouse = Warehouse.temporary(spark)
    warehouse.write(STAGING, daily_load(spark, folders["awkward"]))
    run_transform(warehouse, warehouse.read(STAGING), facts)
    expire(warehouse, now=january_timestamp(1) + timedelta(days=400))
    assert warehouse.read(STAGING).isEmpty()
    return warehouse


@pytest.fixture(scope="module")
def expected(folders, tmp_path_factory):
    """Return a function that looks up a report's reference SQL and DuckDB connection.

    In the fact tables, a turn joins to every document and evaluation with the same turn key.
    """
    rows = read_rows(folders["awkward"], "daily_load")
    children_by_key = defaultdict(list)
    for row in rows:
        for array_column in ("retrieved_docs", "evaluations"):
            children = children_by_key[array_column, *(row[name] for name in TURN_KEY)]
            children += [element or {} for element in row[array_column] or ()]
            children.sort(
                key=lambda child: [
                    (child.get(field) is None, child.get(field))
                    for field in EVALUATION_ORDER
                ]
            )
            row[array_column] = children
    prices = read_rows(folders["awkward"], "token_prices")
    merged_dir = write_dataset(
        tmp_path_factory.mktemp("pooled"), daily_load=rows, token_prices=prices
    )

    def get_reference(name):
        joins_on_turn_key = name in (
            *EVALUATED_TURN_REPORTS,
            "retrieval_score_vs_quality",
        )
        return get_sql_statement(QUERIES[name]), connect_duckdb(
            merged_dir if joins_on_turn_key else folders["awkward"]
        )

    return get_reference


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_facts_matches_reference_sql(spark, folders, stored, expected, name):
    def collect_report(prices_df):
        return run_report(stored, name, prices_df).toArrow()

    price_tables = [
        token_prices(spark, folders["awkward"]),
        None,
        create_price_table(spark),
    ]
    custom_result, implicit_default_result, explicit_default_result = run_concurrently(
        spark, collect_report, price_tables
    )
    assert_matches_sql(custom_result, *expected(name))
    assert_rows_equal(implicit_default_result, explicit_default_result)


def test_refresh_dashboard_writes_all_reports(spark, folders, stored, expected):
    for prices_df in (None, token_prices(spark, folders["awkward"])):
        refresh_dashboard(stored, prices_df)
    for name in DASHBOARD_REPORTS:
        assert_matches_sql(stored.read(report_table(name)).toArrow(), *expected(name))


def test_funnel_treats_missing_flag_columns_as_unassessed(spark, folders):
    funnel_df = capability_funnel(
        EVALUATIONS.build(daily_load(spark, folders["awkward"]))
    )
    second_stage = funnel_df.filter("stage = 2").collect()
    assert second_stage
    assert all(
        row.assessed == 0 and row.survived == row.entered for row in second_stage
    )
