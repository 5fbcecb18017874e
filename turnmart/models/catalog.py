"""Model catalog: the transformation, key, storage layout and refresh policy of each model."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame

from turnmart.models import facts, marts, summaries
from turnmart.schema import CAPABILITY_FLAGS, NODE_KEY, STORED_FLAGS, TURN_KEY
from turnmart.sources.tables import Table


@dataclass(frozen=True)
class Model:
    """A stored table and the function that computes its rows."""

    table: Table
    build: Callable[[DataFrame], DataFrame]

    def configured(self, **options: Any) -> Self:
        """Return a copy with keyword arguments, such as ``prices``, bound to ``build``."""
        return replace(self, build=partial(self.build, **options))


@dataclass(frozen=True)
class Fact(Model):
    """A model built from staged turns."""


@dataclass(frozen=True)
class Mart(Model):
    """A model built from the fact table ``source``, with ``dated_by`` as its event-time column.

    A run recomputes everything from ``lookback_days`` before the mart's latest date onwards.
    Without a lookback, a run recomputes exactly the days that it changes in the fact table.
    """

    source: Table
    dated_by: str
    lookback_days: int | None


def start_day_partitioned_table(name: str, key: tuple[str, ...]) -> Table:
    """Define a table partitioned by turn start date."""
    return Table(name, key, partition_by="start_day", day_of="timestamp_start")


def _mart_table(
    name: str, date_column: str, cluster_by: tuple[str, ...], *extra_keys: str
) -> Table:
    key = (date_column, *cluster_by, *extra_keys)
    return Table(
        name,
        key,
        date_column,
        cluster_by=cluster_by,
        arrangement="daily",
        gains_columns=False,
    )


TURNS = Fact(
    start_day_partitioned_table("conversation_turns", TURN_KEY),
    facts.conversation_turns,
)
DOCUMENTS = Fact(
    start_day_partitioned_table("retrieved_docs", TURN_KEY), facts.retrieved_docs
)
EVALUATIONS = Fact(
    start_day_partitioned_table("node_evals", NODE_KEY), facts.node_evals
)

PERFORMANCE = Mart(
    _mart_table(
        "conversation_performance_daily", "conversation_date", ("graph_version",)
    ),
    marts.conversation_performance_daily,
    source=TURNS.table,
    dated_by="timestamp_start",
    lookback_days=3,
)
COSTS = Mart(
    _mart_table("costs_per_query", "date", ("graph_version",)),
    marts.costs_per_query,
    source=TURNS.table,
    dated_by="timestamp_start",
    lookback_days=3,
)
SUCCESS = Mart(
    _mart_table(
        "evaluation_success_daily",
        "evaluation_date",
        ("graph_version", "execution_path"),
        "evaluator_name",
    ),
    marts.evaluation_success_daily,
    source=EVALUATIONS.table,
    dated_by="timestamp",
    lookback_days=1,
)

ALL_MODELS = (TURNS, DOCUMENTS, EVALUATIONS, PERFORMANCE, COSTS, SUCCESS)

SUMMARIES = Mart(
    _mart_table("turn_summaries_daily", "day", ("graph_version",)),
    summaries.turn_summaries,
    source=TURNS.table,
    dated_by="timestamp_start",
    lookback_days=None,
)

# Pass these as ``extra_columns`` of the evaluation fact table to complete the capability funnel.
EXTRA_FLAGS = tuple(
    f"evaluation.{flag}" for flag in CAPABILITY_FLAGS if flag not in STORED_FLAGS
)


def bind_prices(
    prices: DataFrame | None, models: Iterable[Model] = ALL_MODELS
) -> list[Model]:
    """Return ``models`` with the cost mart configured to use ``prices``."""
    return [
        model.configured(prices=prices) if model is COSTS else model for model in models
    ]


def get_tables(models: Iterable[Model]) -> list[Table]:
    """Return the table of each model."""
    return [model.table for model in models]


def get_facts(models: Iterable[Model]) -> list[Fact]:
    """Return the fact models in ``models``."""
    return [model for model in models if isinstance(model, Fact)]


def get_marts(models: Iterable[Model]) -> list[Mart]:
    """Return the mart models in ``models``."""
    return [model for model in models if isinstance(model, Mart)]
