"""Materialize an operator's intermediate results and clean up their files afterwards."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starhouse.sources.scratch import Store, temporary_tables

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame in shared scratch storage until the context exits.

    A step's shuffle files are not read again once it is materialized, so immediate shuffle file cleanup
    is enabled inside the context rather than waiting for garbage collection.
    """
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        with temporary_tables(spark) as store:
            yield store
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP, False)
