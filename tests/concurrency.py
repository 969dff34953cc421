"""Run small test workloads concurrently, since a single one leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_WORKERS = 4


def submit_for_selected_tests(
    request: pytest.FixtureRequest, task: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``task`` for each selected test's ``name`` parameter and yield the futures by name.

    Intended as the body of a module-scoped fixture.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(_MAX_WORKERS)
    yield {name: pool.submit(task, name) for name in names}
    pool.shutdown(cancel_futures=True)
