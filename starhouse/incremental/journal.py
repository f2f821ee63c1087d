"""A write-ahead journal for applying a change to a Parquet table exactly once.

Parquet directories are not transactional, so a job persists its planned changes first and then modifies
the table using only those records. After an interruption, it reads them back and retries the last step.
Once that step has completed, reapplying the change is a no-op.
The records also serve as an audit trail of what each delivery changed.
"""

import logging
import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from starhouse.model.tables import Table
from starhouse.operators.keys import find_new_rows
from starhouse.sources import files
from starhouse.sources.warehouse import (
    Partitioner,
    UnfinishedChange,
    Warehouse,
    partition_values,
)

log = logging.getLogger(__name__)

# Marker files. _STARTED and _APPLIED are per change; _LATEST is in the parent directory and names the latest change.
_STARTED = "_STARTED"
_APPLIED = "_APPLIED"
_LATEST = "_LATEST"


class Journal:
    """The write-ahead records for one named change to one table. Reloading the table starts a new history.

    Call either ``insert``, or ``plan`` followed by ``add``, ``replace_keys`` or ``rewrite``.
    """

    def __init__(self, warehouse: Warehouse, table: Table, name: str):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
            raise ValueError(f"{name!r} is not usable as a folder name")
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._table = table
        self._name = name
        self._history = _history_folder(warehouse, table)
        self._folder = files.join(self._history, name)

    @property
    def is_applied(self) -> bool:
        """Whether the change has been fully applied."""
        return self._has(_APPLIED)

    def plan(
        self, operation: str, compute_changes: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the change set, computing and persisting it only if it has not been recorded yet.

        Args:
            operation: The operation type, so that a different operation with the same name is not treated as a retry.
        """
        if files.is_committed(
            self._spark, files.join(self._folder, "changes")
        ) and not self._has(f"_{operation}"):
            raise ValueError(
                f"{self._name} already names another kind of change to {self._table.name}"
            )
        if self.is_applied:
            log.warning(
                "%s: %s has been applied before, so nothing changes",
                self._table.name,
                self._name,
            )
        else:
            require_no_pending_changes(self._warehouse, self._table, unless=self._name)
            files.write_text(
                self._spark, files.join(self._history, _LATEST), self._name
            )
        self._mark(f"_{operation}")
        return self.record("changes", compute_changes)

    def insert(self, compute_rows: Callable[[], DataFrame]) -> DataFrame:
        """Plan and apply an insert, and return the inserted rows. All keys must be new."""
        planned_rows = self.plan("insert", compute_rows)
        self.add(planned_rows)
        return planned_rows

    def add(self, planned_rows: DataFrame) -> None:
        """Append the planned rows, whose keys must all be new. On retry, skip rows already written."""
        if not self.is_applied:
            if self._has(_STARTED):
                planned_rows = find_new_rows(
                    planned_rows, self._warehouse.read(self._table), self._table.key
                )
            self._mark(_STARTED)
            self._warehouse.append(self._table, planned_rows)
            self._mark(_APPLIED)

    def replace_keys(
        self, planned_rows: DataFrame, partitions: DataFrame | None = None
    ) -> None:
        """Upsert the planned rows, replacing all existing rows with matching keys."""

        def upsert(existing: DataFrame) -> DataFrame:
            unchanged = existing.join(
                planned_rows.select(self._table.key), self._table.key, "left_anti"
            )
            return unchanged.unionByName(planned_rows.select(existing.columns))

        self.rewrite(upsert, partitions)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: DataFrame | None = None,
        partitioner: Partitioner | None = None,
    ) -> None:
        """Overwrite the existing rows with the result of applying ``transform`` to them.

        Args:
            partitions: A DataFrame containing the table's single partition column. If given, only the
                partitions it lists are read and rewritten.
            partitioner: Distributes the rows of those partitions across output files.
        """
        if self.is_applied:
            return
        warehouse, table = self._warehouse, self._table
        if partitions is None:
            warehouse.overwrite(
                table, self.record("rows", lambda: transform(warehouse.read(table)))
            )
        elif affected_partitions := partition_values(partitions, *table.partition_by):
            staged_rows = self.record(
                "rows",
                lambda: transform(
                    warehouse.read_partitions(table, affected_partitions)
                ),
            )
            warehouse.overwrite_partitions(
                table, staged_rows, affected_partitions, partitioner
            )
        self._mark(_APPLIED)

    def record(self, step: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a step's checkpointed result, computing and persisting it if it is not yet committed."""
        path = files.join(self._folder, step)
        if files.is_committed(self._spark, path):
            return self._spark.read.parquet(path)
        df = compute()
        files.commit_rows(df, path)
        return self._spark.read.schema(df.schema).parquet(path)

    def _has(self, marker: str) -> bool:
        return files.exists(self._spark, files.join(self._folder, marker))

    def _mark(self, marker: str) -> None:
        files.write_text(self._spark, files.join(self._folder, marker))


def require_no_pending_changes(
    warehouse: Warehouse, table: Table, unless: str | None = None
) -> None:
    """Raise if a change other than ``unless`` is planned but not applied, as resuming it would undo later writes."""
    spark = warehouse.spark
    history_dir = _history_folder(warehouse, table)
    pointer_path = files.join(history_dir, _LATEST)
    latest_name = (
        files.read_text(spark, pointer_path)
        if files.exists(spark, pointer_path)
        else None
    )
    if (
        not latest_name
        or latest_name == unless
        or files.exists(spark, files.join(history_dir, latest_name, _APPLIED))
    ):
        return
    if files.is_committed(spark, files.join(history_dir, latest_name, "changes")):
        raise UnfinishedChange(
            f"Apply {latest_name} to {table.name} again first; it did not end"
        )


def inherit_changes(warehouse: Warehouse, table: Table, source: Table) -> None:
    """Mark every change applied to ``source`` as also applied to a table just built from it."""
    spark = warehouse.spark
    history_dir = _history_folder(warehouse, source)
    for name in files.list_names(spark, history_dir):
        if name != _LATEST and files.exists(
            spark, files.join(history_dir, name, _APPLIED)
        ):
            files.write_text(
                spark, files.join(_history_folder(warehouse, table), name, _APPLIED)
            )


def _history_folder(warehouse: Warehouse, table: Table) -> str:
    return warehouse.path("_journal", table.name, warehouse.load_id(table))
