"""Submit independent Spark jobs at the same time.

Writing six small tables one after another leaves most cores idle between
jobs; submitting them from a few driver threads lets the scheduler run
their tasks side by side.  Each callable runs one or more Spark actions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")

MAX_CONCURRENT_JOBS = 6


def run_all(tasks: Iterable[Callable[[], R]], max_jobs: int = MAX_CONCURRENT_JOBS) -> list[R]:
    """Run the callables concurrently and return their results in order; the first error is raised."""
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
