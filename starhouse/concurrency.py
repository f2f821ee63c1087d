"""Submit independent Spark jobs concurrently, so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the jobs concurrently and return their results in submission order.

    The threads inherit the caller's job group and scheduler pool. If a job fails, its exception is
    raised after the others have finished.
    """
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``job`` on all items concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(
            items,
            run_concurrently(spark, *(partial(job, item) for item in items)),
            strict=True,
        )
    )
