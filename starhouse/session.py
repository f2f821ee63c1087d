"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``.

    Joins rely on adaptive query execution to handle skew, so it is enabled regardless of cluster defaults.
    """
    builder = SparkSession.builder.appName("starhouse").config(
        map={
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # A refresh or streaming batch generates more classes than the default codegen cache size of 100.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Capturing the Python call site of every column expression slows down plan construction.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def compilable_code(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen methods to the size that the JVM will JIT-compile.

    A stage that parses all columns of a wide feed would otherwise be interpreted.
    """
    previous_limit = spark.conf.get(_METHOD_LIMIT)
    spark.conf.set(_METHOD_LIMIT, "8000")
    try:
        yield
    finally:
        if previous_limit != "8000":
            spark.conf.set(_METHOD_LIMIT, previous_limit)
