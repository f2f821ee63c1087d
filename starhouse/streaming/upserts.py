"""A keyed Parquet table that a streaming job upserts into on each micro-batch."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starhouse.operators.frames import join_null_safe, empty_df, union_all
from starhouse.operators.keys import last_per_key, filter_by_key_ranges
from starhouse.sources import files

# Number of batches between full snapshots, which is also the maximum number of folders a read opens.
SNAPSHOT_EVERY = 20

_FOLDER_NAME = re.compile(r"(?P<batch_id>\d+)\.(?P<kind>changes|snapshot)")


class UpsertTable:
    """A merge-on-read table: each batch writes its changes to its own folder, and reads take the latest row per key.

    Writes are idempotent, because a batch reads only earlier folders and overwrites its own.
    A folder is not visible until its write is committed. Folders older than the last two snapshots
    are never read again and can be expired by a storage retention policy.

    Args:
        key: The DDL schema of the key columns, which are nullable.
        values: The DDL schema of the value columns.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, values: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(
            f"{key}, {values}, _deleted boolean, _batch_id bigint"
        )
        self._key = StructType.fromDDL(key).names
        self._values = StructType.fromDDL(values).names

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the state prior to batch ``before``, semi-joined to ``matching`` if given."""
        folders = self._folders(before)
        reader = self._spark.read.schema(self._schema)
        df = (
            reader.parquet(*folders) if folders else empty_df(self._spark, self._schema)
        )
        if matching is not None:
            df = join_null_safe(
                filter_by_key_ranges(df, matching),
                matching,
                matching.columns,
                "left_semi",
            )
        if len(folders) > 1:
            df = last_per_key(df, self._key, "_batch_id")
        return df.filter("NOT _deleted").drop("_deleted", "_batch_id")

    def upsert(
        self, batch_id: int, updates: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``updates`` and delete the keys in ``removed``. Keys must be unique across both inputs."""
        changes = [updates.withColumn("_deleted", lit(False))]
        if removed is not None:
            changes.append(removed.select(*self._key, lit(True).alias("_deleted")))
        output_df, kind = union_all(changes), "changes"
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            unchanged = join_null_safe(
                self.read(before=batch_id),
                output_df.select(self._key),
                self._key,
                "left_anti",
            )
            output_df = union_all([unchanged, updates]).withColumn(
                "_deleted", lit(False)
            )
            kind = "snapshot"
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self._schema
        ]
        folder = files.join(self._path, f"{batch_id:012d}.{kind}")
        output_df = output_df.withColumn("_batch_id", lit(batch_id)).selectExpr(
            *cast_exprs
        )
        # Sort files by key, and range-partition snapshots, to enable data skipping on key lookups.
        output_df = (
            output_df.repartitionByRange(*self._key)
            if kind == "snapshot"
            else output_df
        )
        files.commit_rows(output_df.sortWithinPartitions(self._key), folder)

    def add(self, batch_id: int, deltas: DataFrame) -> None:
        """Increment each key's stored values by ``deltas``, which may contain duplicate keys."""
        deltas = self.add_up(deltas)
        existing = self.read(before=batch_id, matching=deltas.select(self._key))
        self.upsert(batch_id, self.add_up(existing.unionByName(deltas)))

    def add_up(self, df: DataFrame) -> DataFrame:
        """Sum the value columns per key."""
        return df.groupBy(self._key).agg(
            *(F.sum(name).alias(name) for name in self._values)
        )

    def _folders(self, before: int | None) -> list[str]:
        """List the committed folders, newest first, back to and including the latest snapshot."""
        folders = []
        for match in filter(
            None,
            map(
                _FOLDER_NAME.fullmatch,
                reversed(files.list_names(self._spark, self._path)),
            ),
        ):
            folder = files.join(self._path, match[0])
            if (
                before is None or int(match["batch_id"]) < before
            ) and files.is_committed(self._spark, folder):
                folders.append(folder)
                if match["kind"] == "snapshot":
                    break
        return folders
