"""Compact the small files that deliveries and streaming writes leave in the order fact table."""

import logging
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)

from starhouse.incremental.journal import Journal
from starhouse.model.tables import FACT_ORDERS
from starhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


def compact_orders(
    warehouse: Warehouse, run_name: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each monthly partition that has more files than needed at ``target_bytes`` per file.

    Row contents are unchanged. The partitions are staged in the journal and verified by checksum before any
    original file is deleted. As with a delivery, rerun under the same name to resume an interrupted run.

    Returns:
        Each compacted ``order_month`` with its original ``files`` and ``bytes``, and its target file count
        (``allowance``).
    """
    journal = Journal(warehouse, FACT_ORDERS, run_name)
    target_file_count = ceil(col("bytes") / target_bytes)
    compaction_plan = journal.plan(
        "compaction",
        lambda: get_partition_file_stats(warehouse)
        .withColumn("allowance", target_file_count)
        .filter("files > allowance"),
    )
    partitions = compaction_plan.withColumn(
        "order_month", col("order_month").cast("string")
    ).collect()
    if not partitions or journal.is_applied:
        return compaction_plan
    months = [row.order_month for row in partitions]
    file_counts = [row.allowance for row in partitions]

    def repartition_orders(orders: DataFrame) -> DataFrame:
        month_index = (
            array_position(lit(months), col("order_month").cast("string")).cast("int")
            - 1
        )
        partition_id = lit([0, *accumulate(file_counts)])[month_index] + pmod(
            F.hash("order_id"), lit(file_counts)[month_index]
        )
        return orders.repartitionById(sum(file_counts), partition_id)

    def read_source_partitions() -> DataFrame:
        return warehouse.read_partitions(FACT_ORDERS, set(months))

    expected_checksums = journal.record(
        "checksums", lambda: _compute_partition_checksums(read_source_partitions())
    )
    if not expected_checksums.exceptAll(
        _compute_partition_checksums(journal.record("rows", read_source_partitions))
    ).isEmpty():
        raise RuntimeError(
            f"The copy that {run_name} made differs from the order fact; nothing was replaced"
        )
    journal.rewrite(lambda orders: orders, compaction_plan, repartition_orders)
    for stats in (
        compaction_plan.drop("allowance")
        .join(get_partition_file_stats(warehouse), "order_month")
        .collect()
    ):
        log.info("%s: %d files of %d bytes became %d of %d", *stats)
    return compaction_plan


def get_partition_file_stats(warehouse: Warehouse) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) per ``order_month`` of the order fact table."""
    data_files = warehouse.spark.read.format("binaryFile").load(
        warehouse.path(FACT_ORDERS.name)
    )
    month = (
        regexp_extract("path", r"/order_month=([^/]+)/[^/]+\z", 1)
        .try_cast("date")
        .alias("order_month")
    )
    return (
        data_files.groupBy(month)
        .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
        .dropna()
    )


def _compute_partition_checksums(orders: DataFrame) -> DataFrame:
    row_hash = xxhash64(*orders.columns).cast("decimal(38)")
    return orders.groupBy("order_month").agg(
        count("*").alias("orders"), F.sum(row_hash).alias("digest")
    )
