"""Submit independent Spark jobs concurrently so that small tables do not leave the cluster idle."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Submit the actions to a thread pool in order and return their results in the same order.

    If an action fails, pending actions are skipped and the error is raised once running ones finish.
    """
    failed = threading.Event()

    def run_action(action: Callable[[], Result]) -> Result | None:
        if failed.is_set():
            return None
        try:
            return action()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_action), action
            )
            for action in actions
        ]
    return [future.result() for future in futures]


def for_each(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply `action` to each item using `run_concurrently`."""
    return run_concurrently(spark, [partial(action, item) for item in items], at_once)
