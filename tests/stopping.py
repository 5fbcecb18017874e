"""Fault injection for simulating a crash at a chosen point in a warehouse commit."""

import itertools
from collections.abc import Callable
from functools import partial

from turnmart.sources.warehouse import Warehouse


class Stopped(Exception):
    """Raised to simulate a process crash."""


def make_failing_warehouse(warehouse: Warehouse, fail_after_moves: int) -> Warehouse:
    """Return a warehouse over the same tables that fails after the given number of file moves.

    Every commit step begins or ends with a file move. The first move publishes the commit plan.
    """
    failing_warehouse = Warehouse(warehouse.spark, warehouse.root)
    move_counter = itertools.count()

    def move_or_fail(move: Callable, *paths: str) -> bool | None:
        if next(move_counter) >= fail_after_moves:
            raise Stopped
        return move(*paths)

    failing_warehouse.files.move_if_free = partial(
        move_or_fail, failing_warehouse.files.move_if_free
    )
    failing_warehouse.files.update = partial(
        move_or_fail, failing_warehouse.files.update
    )
    return failing_warehouse
