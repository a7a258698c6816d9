"""Concurrent execution of independent Spark actions, so that small writes do not block each other."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions in the caller's job group, wait for all, and return their results or raise the first error."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
