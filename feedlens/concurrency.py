"""Submit independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    Spark jobs inherit the caller's job group and tags.
    """

    def run_in_session(item: Item) -> Result:
        # A new thread has no active session, so it would match cached plans using default settings.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Create one wrapper per item because each thread needs its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), item)
            for item in items
        ]
        return [future.result() for future in futures]
