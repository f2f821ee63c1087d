"""Shared streaming job infrastructure: inbox sources, checkpoint recovery and feed replay.

An inbox is a folder with one subfolder per feed, where Parquet files arrive in feed order.
Rows can arrive weeks late and must still be processed, so no job uses a watermark. State is one small
row per key, stored in RocksDB rather than on the heap unless the session configures another provider.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, min_by, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from starhouse.concurrency import map_concurrently
from starhouse.model.feeds import POSITION, Feed
from starhouse.sources import files
from starhouse.sources.feeds import FeedReader
from starhouse.sources.scratch import is_local_mode, create_scratch_folder
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming.upserts import UpsertTable

_STATE_STORE = "spark.sql.streaming.stateStore"
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming query and its output tables, stored under ``streams/<name>`` in a warehouse.

    On restart, Spark passes the unfinished micro-batch to ``store`` again with the same rows and
    batch ID, so ``store`` must be idempotent.
    """

    name: str
    feeds: tuple[Feed, ...]
    stateful = True

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan that transforms the raw ``feeds`` into the rows passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``changes`` to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored results."""

    def start(
        self, inbox: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start or resume the job.

        Args:
            every: Trigger interval, such as "1 minute". If omitted, the job processes all available
                files and stops.
            max_files: Maximum number of files per feed in each micro-batch, oldest first.
        """
        streams = [
            self.spark.readStream.schema(feed.schema)
            .options(**({"maxFilesPerTrigger": max_files} if max_files else {}))
            .parquet(files.join(inbox, feed.name))
            for feed in self.feeds
        ]
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                self.warehouse.path("streams", self.name, "_checkpoint"),
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._receive)
        )
        with _state_defaults(self.spark):
            return writer.start()

    def _table(self, name: str, key: str, values: str) -> UpsertTable:
        return UpsertTable(
            self.spark, self.warehouse.path("streams", self.name, name), key, values
        )

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.stateful:
            # Materialize the batch. Otherwise every action on it would rerun the state update, and
            # without adaptive query execution, which is disabled for stateful queries.
            path = self.warehouse.path("streams", self.name, "_batch")
            batch_df.write.parquet(path, mode="overwrite")
            batch_df = self.spark.read.schema(batch_df.schema).parquet(path)
        self.store(batch_df, batch_id)


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit the first row for each key once, in the micro-batch where the key first appears.

    ``dropDuplicates`` would keep an arbitrary row of that batch and send all duplicates of a hot key to
    one task. An aggregation avoids both, but emits a row whenever its key is updated, so it also tracks
    the minimum and maximum batch timestamps. A key is new while the two are equal.
    """
    value_cols = [name for name in stream.columns if name not in (*key, POSITION)]
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(*key)
    first_rows = grouped.agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
        *(min_by(name, POSITION).alias(name) for name in value_cols),
    )
    return first_rows.filter("_is_new").drop("_is_new")


def replay(job: StreamJob, feed_reader: FeedReader, num_batches: int = 3) -> DataFrame:
    """Backfill a new job from archived feeds, split into consecutive batches, and return its result.

    The job restarts from its checkpoint for each batch, so it never reads a partially written batch.
    """
    spark = job.spark
    inbox = create_scratch_folder(job.spark, "inbox")
    slices = map_concurrently(
        spark,
        job.feeds,
        lambda feed: _consecutive_slices(feed_reader(feed), num_batches),
    )
    for _ in range(num_batches):
        map_concurrently(
            spark,
            job.feeds,
            lambda feed: write_to_inbox(next(slices[feed]), inbox, feed),
        )
        job.start(inbox).awaitTermination()
    return job.result()


def write_to_inbox(df: DataFrame, inbox: str, feed: Feed) -> None:
    """Append raw rows to the feed's inbox folder."""
    df.write.options(**files.append_options()).parquet(
        files.join(inbox, feed.name), mode="append"
    )


def _consecutive_slices(df: DataFrame, num_slices: int) -> Iterator[DataFrame]:
    percentiles = [i / num_slices for i in range(1, num_slices + 1)]
    upper_bounds = (
        df.agg(percentile_approx(POSITION, percentiles, 100)).first()[0]
        or [0] * num_slices
    )
    position = col(POSITION)
    cumulative_filters = [
        lit(False),
        *(position <= bound for bound in upper_bounds[:-1]),
        lit(True),
    ]
    return (
        df.filter(~previous & current)
        for previous, current in pairwise(cumulative_filters)
    )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a query picks them up at startup."""
    defaults = {
        f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": True,
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": False,
    }
    if is_local_mode(spark):
        # Each partition has a state store that commits every batch; the default 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    with _QUERY_START_LOCK:
        unset_configs = [
            name for name in defaults if spark.conf.get(name, None) is None
        ]
        for name in unset_configs:
            spark.conf.set(name, defaults[name])
        try:
            yield
        finally:
            for name in unset_configs:
                spark.conf.unset(name)
