"""Concurrent execution of independent job steps."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps as concurrent Spark jobs to use cores that would otherwise be idle."""
    inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, inheritable(step)) for step in steps]
        return [future.result() for future in futures]
