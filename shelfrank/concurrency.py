"""Submit independent Spark actions concurrently so that short jobs don't leave cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

A = TypeVar("A")
B = TypeVar("B")

DEFAULT_THREADS = 6


def map_concurrently(
    spark: SparkSession,
    action: Callable[[A], B],
    items: Iterable[A],
    max_workers: int = DEFAULT_THREADS,
) -> list[B]:
    """Apply `action` to each item concurrently and return the results in input order.

    Worker threads inherit the caller's scratch scope, scheduler pool and job group, so cancelling
    the caller's jobs also cancels theirs.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
