"""Load chatbot logs, keep their fact tables and daily marts current, and report on them."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from turnmart.learning import queries as learning_queries
from turnmart.learning.routing import (
    fit_router,
    load_router,
    predict_routes,
    save_router,
)
from turnmart.models.catalog import (
    ALL_MODELS,
    COSTS,
    DOCUMENTS,
    EVALUATIONS,
    EXTRA_FLAGS,
    SUMMARIES,
    TURNS,
    Model,
    get_facts,
    bind_prices,
    get_tables,
)
from turnmart.operators.deduplicate import deduplicate_staged_turns
from turnmart.plans import queries as table_queries
from turnmart.plans.backfill import backfill
from turnmart.plans.catch_up import RUN_LOG, catch_up
from turnmart.plans.compact import compact_all
from turnmart.plans.erase import erase
from turnmart.plans.loader import (
    LEDGER,
    TRANSFORMED_LOADS,
    pending_loads,
    run_from_files,
)
from turnmart.plans.staging import QUARANTINE, RETENTION, STAGING, expire, load_lines
from turnmart.plans.transform import run_transform
from turnmart.reports import audits
from turnmart.reports import queries as report_queries
from turnmart.reports.stored import (
    DASHBOARD_REPORTS,
    REPORTS,
    refresh_dashboard,
    run_report,
)
from turnmart.reports.summaries import trends
from turnmart.runtime import materialize
from turnmart.schema import LOGGED_TURN_SCHEMA
from turnmart.session import build_session
from turnmart.sources.jsonl import read_lines
from turnmart.sources.landing import LandingZone
from turnmart.sources.warehouse import Warehouse
from turnmart.streaming import monitors
from turnmart.streaming.arrivals import read_staged_turns
from turnmart.streaming.ingest import LATEST_DELIVERIES, ingest_files
from turnmart.streaming.sessions import SESSIONS, thread_sessions

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (table_queries, report_queries, learning_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

MODELS = (*ALL_MODELS, SUMMARIES)

MONITORS = {
    "daily_costs": monitors.daily_costs,
    "latency_windows": monitors.latency_windows,
    "safety_alerts": monitors.safety_alerts,
    "success_rates": monitors.success_rates,
    "thread_sessions": thread_sessions,
    "token_usage": monitors.token_usage,
}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--staging": {
        "help": "nested Parquet table to read instead of the warehouse's staging"
    },
    "--prices": {
        "help": "Parquet table of token prices to use instead of the built-in ones"
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--output": {"help": "new Parquet folder for the result, which is otherwise shown"},
    "--autodetect": {"action": "store_true", "help": "keep undeclared fields too"},
    "--model": {"required": True, "help": "folder of the stored versions of the model"},
    "--select": {
        "nargs": "+",
        "choices": [model.table.name for model in MODELS],
        "metavar": "TABLE",
        "help": "work on these tables only",
    },
    **{
        f"--{entity}-column": {
            "action": "append",
            "default": [],
            "metavar": "NAME",
            "help": f"a further field of each {entity} to store in its fact",
        }
        for entity in ("turn", "document", "evaluation")
    },
}
_MODEL_OPTIONS = (
    "--warehouse",
    "--prices",
    "--select",
    "--turn-column",
    "--document-column",
    "--evaluation-column",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="turnmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *shared_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in shared_options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    run_parser = add_command("run", _run, "--autodetect", *_MODEL_OPTIONS)
    run_parser.add_argument(
        "--landing", required=True, help="folder that holds raw/ and archive/"
    )
    run_parser.add_argument(
        "--declare", help="further fields of a line, such as 'client_region string'"
    )

    load_parser = add_command("load", _load, "--warehouse", "--autodetect")
    load_parser.add_argument("paths", nargs="+", help="JSONL files or folders")

    transform_parser = add_command(
        "transform", _transform, "--staging", *_MODEL_OPTIONS
    )
    transform_parser.add_argument(
        "--full-refresh", action="store_true", help="rebuild from staging alone"
    )
    transform_parser.add_argument(
        "--deduplicate", action="store_true", help="keep one row per turn"
    )

    add_command("backfill", _backfill, "--staging", *_MODEL_OPTIONS)
    add_command("catch-up", _catch_up, "--warehouse", "--staging")
    add_command("compact", _compact, "--warehouse")
    add_command("audit", _audit, "--warehouse", "--prices")

    erase_parser = add_command("erase", _erase, "--warehouse", "--prices")
    erase_parser.add_argument(
        "threads", help="text file or folder with one thread id per line"
    )

    expire_parser = add_command("expire", _expire, "--warehouse")
    expire_parser.add_argument(
        "--days", type=float, default=RETENTION.days, help="age at which loads go"
    )

    monitor_parser = add_command(
        "monitor", _monitor, "--warehouse", "--prices", "--every"
    )
    monitor_parser.add_argument("name", choices=MONITORS)
    monitor_parser.add_argument(
        "--source", required=True, help="folder in which staging files arrive"
    )

    stream_parser = add_command("stream", _stream, "--every", *_MODEL_OPTIONS)
    stream_parser.add_argument(
        "--source", required=True, help="folder in which JSONL files arrive"
    )

    add_command("list", _list)
    query_parser = add_command("query", _query, "--output")
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )

    report_parser = add_command(
        "report", _report, "--warehouse", "--prices", "--output"
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of %(choices)s"
    )
    dashboard_parser = add_command("dashboard", _dashboard, "--warehouse", "--prices")
    dashboard_parser.add_argument(
        "--reports",
        nargs="+",
        choices=REPORTS,
        default=DASHBOARD_REPORTS,
        metavar="NAME",
    )
    add_command("trends", _trends, "--warehouse", "--output")

    add_command("fit-router", _fit_router, "--warehouse", "--staging", "--model")
    add_command("route", _route, "--warehouse", "--staging", "--model", "--output")
    return parser


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _read_staging(options: argparse.Namespace) -> DataFrame:
    if options.staging:
        return build_session().read.parquet(options.staging)
    warehouse = _open_warehouse(options)
    warehouse.recover([STAGING])
    return warehouse.read(STAGING)


def _read_prices(options: argparse.Namespace) -> DataFrame | None:
    return build_session().read.parquet(options.prices) if options.prices else None


def _select_models(options: argparse.Namespace) -> list[Model]:
    evaluation_fields = (f"evaluation.{name}" for name in options.evaluation_column)
    extra_columns = {
        TURNS: options.turn_column,
        DOCUMENTS: [
            col(f"document.{path}").alias(f"doc_{path.replace('.', '_')}")
            for path in options.document_column
        ],
        EVALUATIONS: list(dict.fromkeys([*EXTRA_FLAGS, *evaluation_fields])),
    }
    selected_tables = set(options.select or (model.table.name for model in MODELS))
    # The summaries have no lookback window to catch up later, so update them with the turn fact.
    if TURNS.table.name in selected_tables and _open_warehouse(options).exists(
        SUMMARIES.table
    ):
        selected_tables.add(SUMMARIES.table.name)
    return [
        (
            model.configured(extra_columns=extra_columns[model])
            if model in extra_columns
            else model
        )
        for model in bind_prices(_read_prices(options), MODELS)
        if model.table.name in selected_tables
    ]


def _run(options: argparse.Namespace) -> None:
    """Load and archive pending files, then update the facts and marts."""
    landing_zone = LandingZone(build_session(), options.landing)
    extra_fields = StructType.fromDDL(options.declare) if options.declare else []
    schema = StructType([*LOGGED_TURN_SCHEMA, *extra_fields])
    run_from_files(
        _open_warehouse(options),
        landing_zone,
        _select_models(options),
        schema,
        options.autodetect,
    )


def _load(options: argparse.Namespace) -> None:
    """Append JSONL files to staging without archiving them."""
    lines_df = read_lines(build_session(), options.paths)
    load_lines(_open_warehouse(options), lines_df, autodetect=options.autodetect)


def _transform(options: argparse.Namespace) -> None:
    """Build or update the facts and marts from staging."""
    staging_df = _read_staging(options)
    if options.deduplicate:
        staging_df = materialize(deduplicate_staged_turns(staging_df))
    run_transform(
        _open_warehouse(options),
        staging_df,
        _select_models(options),
        options.full_refresh,
    )


def _backfill(options: argparse.Namespace) -> None:
    """Merge late-arriving and corrected turns, and recompute the affected mart dates."""
    backfill(_open_warehouse(options), _read_staging(options), _select_models(options))


def _catch_up(options: argparse.Namespace) -> None:
    """Apply missed loads to the turn fact table sequentially, and show the latest runs."""
    catch_up(_open_warehouse(options), _read_staging(options)).orderBy(
        "loaded_at", ascending=False
    ).show()


def _expire(options: argparse.Namespace) -> None:
    """Delete loads older than the retention period from staging."""
    warehouse = _open_warehouse(options)
    active_models = [
        model for model in ALL_MODELS if warehouse.exists(model.table)
    ] or ALL_MODELS
    if (
        warehouse.exists(LEDGER)
        and not pending_loads(warehouse, active_models).isEmpty()
    ):
        raise SystemExit("Some loads have not been transformed; complete a run first")
    expire(warehouse, timedelta(days=options.days))


def _compact(options: argparse.Namespace) -> None:
    """Compact the small files created by frequent loads in the fact, staging and log tables."""
    warehouse = _open_warehouse(options)
    log_tables = (
        QUARANTINE,
        LEDGER,
        TRANSFORMED_LOADS,
        RUN_LOG,
        monitors.SAFETY_ALERTS,
    )
    tables = (
        *get_tables(get_facts(ALL_MODELS)),
        STAGING,
        LATEST_DELIVERIES,
        SESSIONS,
        *log_tables,
    )
    for name, partitions in compact_all(warehouse, tables).items():
        print(f"{name}: {len(partitions)} partitions rewritten")


def _erase(options: argparse.Namespace) -> None:
    """Delete threads from staging and the facts, and update the marts."""
    threads_df = (
        read_lines(build_session(), [options.threads])
        .select("line_text")
        .toDF("thread_id")
    )
    erase(
        _open_warehouse(options), threads_df, bind_prices(_read_prices(options), MODELS)
    )


def _audit(options: argparse.Namespace) -> int:
    """Run data quality checks on the facts and the cost mart; exit with 1 on any violation."""
    warehouse = _open_warehouse(options)
    fact_dfs = [warehouse.read(fact.table) for fact in get_facts(ALL_MODELS)]
    violation_counts = dict(
        audits.fact_checks(*fact_dfs, _read_prices(options))
        .drop("rows_checked")
        .collect()
    )
    stale_df = audits.stale_groups(
        warehouse.read(TURNS.table), warehouse.read(COSTS.table)
    )
    violation_counts["stale_mart_group"] = stale_df.count()
    for check, violations in violation_counts.items():
        print(f"{check:20}{violations:12}")
    return int(any(violation_counts.values()))


def _monitor(options: argparse.Namespace) -> None:
    """Stream staged turns into a live table."""
    staging_df = read_staged_turns(build_session(), options.source)
    start_monitor = MONITORS[options.name]
    if start_monitor is monitors.daily_costs:
        start_monitor = partial(start_monitor, prices=_read_prices(options))
    start_monitor(
        staging_df, _open_warehouse(options), options.every
    ).awaitTermination()


def _stream(options: argparse.Namespace) -> None:
    """Stream JSONL files into the facts and marts."""
    query = ingest_files(
        options.source, _open_warehouse(options), options.every, _select_models(options)
    )
    query.awaitTermination()


def _list(_options: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in sorted(QUERIES.items()):
        print(f"{name:38}{query.__doc__.splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a query on a data folder."""
    _write_or_show(QUERIES[options.name](build_session(), options.data), options)


def _report(options: argparse.Namespace) -> None:
    """Run a report on the stored facts."""
    _write_or_show(
        run_report(_open_warehouse(options), options.name, _read_prices(options)),
        options,
    )


def _dashboard(options: argparse.Namespace) -> None:
    """Refresh the dashboard reports from the stored facts."""
    refresh_dashboard(_open_warehouse(options), _read_prices(options), options.reports)


def _trends(options: argparse.Namespace) -> None:
    """Report active threads and rolling latencies from the stored daily summaries."""
    _write_or_show(trends(_open_warehouse(options).read(SUMMARIES.table)), options)


def _fit_router(options: argparse.Namespace) -> None:
    """Train the routing classifier on staging data and save it as a new model version."""
    print(
        save_router(build_session(), fit_router(_read_staging(options)), options.model)
    )


def _route(options: argparse.Namespace) -> None:
    """Classify the staged questions with the latest saved model."""
    _write_or_show(
        predict_routes(
            load_router(build_session(), options.model), _read_staging(options)
        ),
        options,
    )


def _write_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
