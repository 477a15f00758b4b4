"""Helpers for running small jobs concurrently, since planning and scheduling dominate their runtime."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

THREADS = 6


@contextmanager
def started(
    work: Callable, cases: Iterable[Hashable]
) -> Iterator[dict[Hashable, Future]]:
    """Submit ``work(case)`` for each case and yield the futures by case. Tasks still queued on exit are cancelled."""
    pool = ThreadPoolExecutor(THREADS)
    try:
        yield {case: pool.submit(work, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_params(request, *param_names: str) -> list[tuple]:
    """Return the distinct value tuples for ``param_names`` from the module's selected tests that use the requesting fixture."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    param_sets = (
        item.callspec.params
        for item in module_items
        if request.fixturename in item.fixturenames
    )
    return list(
        dict.fromkeys(
            tuple(params[name] for name in param_names) for params in param_sets
        )
    )
