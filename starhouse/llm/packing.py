"""Pack document chunks into training sequences with hierarchical best-fit bin packing.

Each task packs its own rows using best-fit decreasing. Nearly full bins are final, and their rows are
never shuffled. Underfull bins become items themselves, represented by an id and a size, and are merged
with those of other tasks in further rounds of best fit, as in a tree aggregation.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from starhouse.llm.token_ids import DocumentChunker
from starhouse.llm.workers import ship_library
from starhouse.sources.scratch import materialize

# Row limit and approximate byte limit for a single best-fit pass.
GROUP_ITEMS = 1 << 17
_GROUP_BYTES = 64 << 20

# Maximum unused fraction of a sequence that still counts as nearly full.
SLACK = 0.002

# Minimum factor by which the number of tasks shrinks from one round to the next.
FAN_IN = 8

# A bin id encodes the round, the partition id and a per-task counter.
_ROUND_SHIFT = 58
_TASK_SHIFT = 32


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, replacing columns of those names.

    Sequences hold at most ``capacity`` tokens and have no gaps; their ids are arbitrary. All other
    columns are passed through, and duplicate rows are packed like any others. A null length counts as 0,
    and a length that is negative or exceeds the capacity raises an error.

    Args:
        chunks: Rows with an integer ``length``.
    """
    ship_library(chunks.sparkSession)
    size = coalesce(col("length").cast("long"), lit(0))
    items = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("item"), size.alias("size")
    )
    return _pack_items(_pack_locally(items, capacity, level=0), capacity)


def pack_documents(documents: DataFrame, chunker: DocumentChunker) -> DataFrame:
    """Chunk and ``pack`` documents in the same task, so the chunks are transferred from Python only once."""

    def to_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(
                {"item": chunks.to_struct_array(), "size": chunks["length"]}
            )
            for chunks in chunker.cut(batches)
        )

    texts, schema = chunker.prepare(documents)
    packed = _pack_locally(
        texts, chunker.max_length, 0, to_items, StructType.fromDDL(schema)
    )
    return _pack_items(packed, chunker.max_length)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(chunks.alias("pieces"))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    columns = {
        "ids": ids,
        "doc_ids": col("pieces.doc_id"),
        "offsets": col("pieces.offset"),
    }
    return sequences.withColumns(columns).drop("pieces")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset using best-fit decreasing: largest first, into the fullest bin that fits."""
    if len(sizes) and not 0 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(
            f"Lengths must lie between 0 and {capacity}, not {sizes.min()} and {sizes.max()}"
        )
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        best_idx = bisect_left(free_spaces, size)
        if best_idx == len(free_spaces):
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[best_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_idx]
        bins[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets


def _pack_items(packed: DataFrame, capacity: int) -> DataFrame:
    merged = _merge_underfull(packed, capacity, level=0, tasks=None)
    return merged.select("item.*", col("bin").alias("sequence_id"), "offset")


def _merge_underfull(
    packed: DataFrame, capacity: int, level: int, tasks: int | None
) -> DataFrame:
    """Recursively merge underfull bins and return the final ``bin`` and ``offset`` of each ``item``.

    ``tasks`` is the number of tasks that packed this round. Bin assignments depend on which rows each
    task receives, so every round is materialized before it is used.
    """
    packed = materialize(packed)
    if tasks == 1:
        return packed.select("item", "bin", "offset")

    # A bin is also final if it cannot be merged with even the least-filled bin.
    fill_counts = dict(packed.filter("opens_bin").groupBy("fill").count().collect())
    max_open_fill = min(
        ceil(capacity * (1 - SLACK)) - 1, capacity - min(fill_counts, default=0)
    )
    num_open_bins = sum(
        count for fill, count in fill_counts.items() if fill <= max_open_fill
    )
    if num_open_bins < 2:
        return packed.select("item", "bin", "offset")

    is_open = col("fill") <= max_open_fill
    num_tasks = ceil(num_open_bins / GROUP_ITEMS)
    open_bins = packed.filter(is_open & col("opens_bin")).selectExpr(
        "bin AS item", "fill AS size"
    )
    open_bins = open_bins.repartition(num_tasks, "item").sortWithinPartitions(
        xxhash64("item")
    )
    # If the task count no longer shrinks by the fan-in, run one final round with as many tasks as needed.
    is_last = tasks is not None and num_tasks > ceil(tasks / FAN_IN)
    merged = _pack_locally(open_bins, capacity, level + 1)
    bin_map = _merge_underfull(
        merged, capacity, level + 1, 1 if is_last else num_tasks
    ).toDF("bin", "new_bin", "shift")
    moved = (
        packed.filter(is_open)
        .join(bin_map, "bin")
        .selectExpr("item", "new_bin AS bin", "offset + shift AS offset")
    )
    return packed.filter(~is_open).select("item", "bin", "offset").union(moved)


def _pack_locally(
    df: DataFrame,
    capacity: int,
    level: int,
    to_items: Callable = iter,
    item_type: DataType | None = None,
) -> DataFrame:
    """Pack each partition independently.

    Args:
        to_items: Converts input batches to batches of ``item`` and ``size``, if they do not already have that schema.

    Returns:
        Each ``item`` with its ``bin``, its ``offset``, the bin's ``fill``, and ``opens_bin``, true once per bin.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_bin_id = (level << _ROUND_SHIFT) + (
            TaskContext.get().partitionId() << _TASK_SHIFT
        )
        for group in _group_batches(to_items(batches)):
            sizes = group["size"].to_numpy()
            bins, offsets = best_fit(sizes, capacity)
            fills = np.bincount(bins, sizes).astype(np.int64)
            opens_bin = np.zeros(len(bins), bool)
            opens_bin[np.unique(bins, return_index=True)[1]] = True
            bin_columns = {
                "bin": bins + next_bin_id,
                "offset": offsets,
                "fill": fills[bins],
                "opens_bin": opens_bin,
            }
            yield from pa.table({**bin_columns, "item": group["item"]}).to_batches()
            next_bin_id += len(fills)

    bin_schema = StructType.fromDDL(
        "bin long, offset long, fill long, opens_bin boolean"
    )
    return df.mapInArrow(
        pack_partition, bin_schema.add("item", item_type or df.schema["item"].dataType)
    )


def _group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_rows = num_rows + batch.num_rows
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= GROUP_ITEMS or num_bytes >= _GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
