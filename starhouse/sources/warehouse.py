"""Warehouse storage: one Parquet folder per table, under a common root.

The root also contains ``quarantine/`` for rejected rows, ``feeds/`` for landed CSV feeds, ``streams/`` for
streaming job tables and checkpoints, ``_loads/`` for the ID of each table's latest full load, and
``_journal/`` for the deliveries applied since that load.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starhouse.concurrency import map_concurrently
from starhouse.model.star import StarSchema
from starhouse.model.tables import DIM_DATES, TABLES, Table
from starhouse.sources import files
from starhouse.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

# Distributes rows across write tasks, and therefore across output files.
Partitioner = Callable[[DataFrame], DataFrame]


class UnfinishedChange(Exception):
    """A previous load or update did not complete and must be rerun before any other write."""


def load_time(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` as a UTC literal for audit columns, defaulting to the current time."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def stamp(df: DataFrame, table: Table, loaded_at: Column) -> DataFrame:
    """Set all of the table's audit columns to ``loaded_at``."""
    return df.withColumns({name: loaded_at for name in table.audit})


def partition_values(df: DataFrame, column: str) -> set[str]:
    """Return a partition column's distinct non-null values, formatted as in partition folder names."""
    values = df.select(column).dropna().distinct()
    return {value for (value,) in values.select(col(column).cast("string")).collect()}


class Warehouse(StarSchema):
    """Parquet tables under one root folder. Only one job may write to a table at a time.

    Args:
        partitioned: Whether to partition tables by their declared partition columns. Disabling this
            saves a shuffle for a warehouse that is read once and never updated.
    """

    def __init__(self, spark: SparkSession, root: str, partitioned: bool = True):
        if not str(root):
            raise ValueError("A warehouse needs a root folder")
        self.spark = spark
        self.root = str(root)
        self.partitioned = partitioned

    @classmethod
    def temporary(cls, spark: SparkSession, partitioned: bool = True) -> "Warehouse":
        """Create an empty warehouse in scratch storage that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse"), partitioned)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at ``root``, or a temporary warehouse if ``root`` is None."""
        return cls.temporary(spark) if root is None else cls(spark, root)

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return files.join(self.root, *parts)

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in storage."""
        return files.exists(self.spark, self.path(table.name))

    def read(self, table: Table) -> DataFrame:
        """Read the table, including its audit and partition columns."""
        df = self.spark.read.schema(table.stored_schema).parquet(self.path(table.name))
        return df.selectExpr(*(attribute.name for attribute in table.stored_attributes))

    def read_partitions(self, table: Table, partitions: set[str]) -> DataFrame:
        """Read the given partitions, in ``partition_values`` format, of a table with one partition column."""
        return self.read(table).filter(
            col(*table.partition_by).cast("string").isin(partitions)
        )

    def table(self, table: Table) -> DataFrame:
        return self.read(table).selectExpr(*table.columns)

    def register_views(self) -> None:
        """Register the nine tables, as currently stored, as temporary views for ``spark.sql``."""
        for table in TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    def row_counts(self, tables: Sequence[Table] = TABLES) -> dict[str, int]:
        """Log and return each table's row count. Only Parquet footers are read."""
        counts = map_concurrently(
            self.spark, tables, lambda table: self.read(table).count()
        )
        for table, count in counts.items():
            log.info("%s: %d rows", table.name, count)
        return {table.name: count for table, count in counts.items()}

    def load(self, table: Table, df: DataFrame) -> None:
        """Replace the table with a full load that has no deliveries applied yet.

        The load ID is written only on completion. After a failure, the table's rows and applied deliveries
        are unknown, so it rejects updates until it is reloaded.
        """
        marker_path = self.path("_loads", table.name)
        files.write_text(self.spark, marker_path)
        self.overwrite(table, df)
        files.write_text(self.spark, marker_path, uuid.uuid4().hex)
        if table == DIM_DATES:
            vars(self).pop("calendar", None)

    def load_id(self, table: Table) -> str:
        """Return the ID of the table's latest full load."""
        marker_path = self.path("_loads", table.name)
        if not files.exists(self.spark, marker_path):
            raise FileNotFoundError(
                f"{table.name} has not been loaded into {self.root}"
            )
        if not (load_id := files.read_text(self.spark, marker_path)):
            raise UnfinishedChange(
                f"Load {table.name} again first; its last load did not end"
            )
        return load_id

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Replace all rows of the table."""
        self._write(table, df, "overwrite", partitionOverwriteMode="static")

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table."""
        self._write(table, df, "append", **files.append_options())

    def overwrite_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: set[str],
        partitioner: Partitioner | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving all other partitions untouched."""
        if not self.partitioned:
            raise ValueError(f"{table.name} is not stored in partitions")
        (partition_col,) = table.partition_by
        self._write(
            table, df, "overwrite", partitioner, partitionOverwriteMode="dynamic"
        )
        # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        stored_df = _cast_to_table_schema(df, table)
        for value in partitions - partition_values(stored_df, partition_col):
            partition_path = self.path(table.name, f"{partition_col}={value}")
            stored_df.drop(partition_col).filter("false").write.parquet(
                partition_path, mode="overwrite"
            )

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named quarantine table with rejected rows and return the stored table."""
        path = self.path("quarantine", name)
        log.info("quarantine/%s: writing", name)
        # Rebalance to avoid small files: each task of a large scan rejects only a few rows.
        df.hint("rebalance").write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def quarantined(self, name: str) -> DataFrame:
        """Read the named quarantine table."""
        return self.spark.read.parquet(self.path("quarantine", name))

    def _write(
        self,
        table: Table,
        df: DataFrame,
        mode: str,
        partitioner: Partitioner | None = None,
        **options: str,
    ) -> None:
        log.info("%s: writing (%s)", table.name, mode)
        df = _cast_to_table_schema(df, table)
        partition_cols = list(table.partition_by) if self.partitioned else []
        if partition_cols:
            # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
            df = (
                partitioner(df)
                if partitioner
                else df.hint("rebalance", *partition_cols)
            )
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        df.write.options(**options).parquet(
            self.path(table.name), mode=mode, partitionBy=partition_cols or None
        )


def _cast_to_table_schema(df: DataFrame, table: Table) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({attribute.formula or attribute.name} AS {attribute.spark_type}) AS {attribute.name}"
            for attribute in table.stored_attributes
        )
    )
