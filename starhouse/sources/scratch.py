"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starhouse.sources import files

SCRATCH_DIR_CONF = "spark.checkpoint.dir"

# Materializes a DataFrame to a scratch table and returns that table.
Store = Callable[[DataFrame], DataFrame]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the application ends.

    A single-process session without that setting uses the machine's temporary folder.
    """
    folder = _new_path(spark, label)
    files.create_session_folder(spark, folder)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the context exits."""
    folder = _new_path(spark, label)
    cleanup = files.create_session_folder(spark, folder)
    try:
        yield folder
    finally:
        cleanup()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to a scratch table and return that table.

    Unlike caching, this truncates the lineage, survives executor loss, and gives the optimiser
    accurate size statistics.
    """
    return _store(create_scratch_folder(rows.sparkSession, "rows"), rows)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with temporary_folder(spark, "steps") as folder:
        yield partial(_store, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame until the context exits. Lineage is kept to recover from executor loss."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _new_path(spark: SparkSession, label: str) -> str:
    shared_dir = (
        spark.conf.get(SCRATCH_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONF} to a folder that all executors can reach"
        )
    return files.join(
        shared_dir or f"file://{tempfile.gettempdir()}",
        f"starhouse-{label}-{uuid.uuid4().hex}",
    )


def _store(folder: str, rows: DataFrame) -> DataFrame:
    path = files.join(folder, f"table-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
