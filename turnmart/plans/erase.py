"""Delete threads on request. The fact tables otherwise retain questions and answers indefinitely."""

from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from turnmart.models.catalog import ALL_MODELS, Model, get_tables
from turnmart.plans.backfill import restate
from turnmart.plans.merge import upsert
from turnmart.plans.staging import STAGING
from turnmart.runtime import run_concurrently
from turnmart.sources.tables import Table
from turnmart.sources.warehouse import Warehouse


def erase(
    warehouse: Warehouse, threads: DataFrame, models: Sequence[Model] = ALL_MODELS
) -> None:
    """Delete all rows for each ``thread_id`` in ``threads`` from staging and the fact tables.

    ``threads`` can be any size, and null IDs are ignored. Only files with matching rows are
    rewritten, and no copy of them is kept. Every affected mart date is recomputed, regardless of
    age. The operation is idempotent. Quarantined lines have no known thread and are not deleted.
    """

    def read_empty(table: Table) -> DataFrame:
        return warehouse.read(table, days=[])

    with warehouse.change([STAGING, *get_tables(models)]) as change:
        thread_ids = change.hold(threads.select("thread_id").dropna().distinct())
        existing_models = [model for model in models if warehouse.exists(model.table)]
        steps = [
            partial(
                restate,
                change,
                lambda fact: read_empty(fact.table),
                thread_ids,
                existing_models,
            )
        ]
        if warehouse.exists(STAGING):
            steps.append(
                partial(upsert, change, STAGING, read_empty(STAGING), thread_ids)
            )
        run_concurrently(warehouse.spark, call, steps)
