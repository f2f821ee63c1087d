"""A strict reader for CSV files from multiple sources, each with its own header.

Spark's CSV reader applies one header to all files and tolerates malformed quoting. Sign-up files
have different columns, and malformed lines must be reported, so the files are read as lines and
split with a regex. Multiline fields are not supported, which keeps large files splittable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    expr,
    lit,
    regexp_replace,
    replace,
    sha2,
    url_decode,
    when,
)

from starhouse.functions.csv_text import split_record
from starhouse.functions.parsing import parse_text
from starhouse.model.feeds import POSITION, Feed
from starhouse.operators.keys import first_per_key
from starhouse.operators.running import number_rows
from starhouse.sources.landing import FILE_PATH, land_with_positions, list_files

_FILE_PARTITION_COLUMN = "file_name"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``feed_pos``, ``file_name`` and ``line_text`` for every line of the files in a folder.

    A file may also be stored as ordered part files in a ``file_name=<name>`` partition folder.
    """
    scan_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    encoded_name = regexp_replace(
        FILE_PATH,
        rf"\A.*?/(?:{_FILE_PARTITION_COLUMN}=([^/]+)/[^/]+|([^/]+))\z",
        "$1$2",
    )
    decoded_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    listing = list_files(spark, folder, recursiveFileLookup=True)
    return land_with_positions(
        scan_df,
        listing,
        [col("value").alias("line_text")],
        [decoded_name.alias("file_name")],
    )


def write_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write archived lines back out as part files, so multiple tasks can write one large source file.

    Returns:
        The ``stored_name`` for each ``file_name``. Anything but a simple ``*.csv`` name becomes its SHA-256 hash.
    """
    file_name = col("file_name")
    stored_name = when(file_name.rlike(r"\A[\w.-]{1,100}\.csv\z"), file_name).otherwise(
        sha2(file_name, 256)
    )
    sorted_df = lines.withColumn(_FILE_PARTITION_COLUMN, stored_name).orderBy(
        _FILE_PARTITION_COLUMN, POSITION
    )
    # Spark's reader strips a byte-order mark at the start of a part file. Prepend an empty line to preserve it.
    line_text = regexp_replace("line_text", "\\A\ufeff", "\n$0").alias("line_text")
    sorted_df.select(_FILE_PARTITION_COLUMN, line_text).write.partitionBy(
        _FILE_PARTITION_COLUMN
    ).text(folder)
    return lines.select("file_name").distinct().withColumn("stored_name", stored_name)


def parse_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each non-empty data line into a row, mapping the feed's fields by its file's header.

    Returns:
        ``file_name``; ``record_no``, 1-based per file; ``malformed``, true if the line or its header
        has invalid quoting or the line has extra fields; the fields as strings, null if the value or
        column is missing or the line is malformed; and the original ``line_text``.
    """
    text = regexp_replace("line_text", "\\A\ufeff|\\r\\z", "")
    non_empty_lines = lines.withColumn("text", text).filter("text <> ''")
    header_lines = first_per_key(
        non_empty_lines.select("file_name", POSITION, "text"), ["file_name"]
    )
    column_positions = header_lines.withColumn(
        "names", split_record(col("text"))
    ).select(
        "file_name",
        array_size("names").alias("width"),
        *(
            array_position("names", field.header).cast("int").alias(field.name)
            for field in feed.fields
        ),
    )
    records = (
        number_rows(non_empty_lines, "line_no", POSITION, by=["file_name"])
        .filter("line_no > 1")
        .join(column_positions, "file_name")
        .withColumn("fields", split_record(col("text")))
        .withColumn("malformed", expr("coalesce(array_size(fields) > width, true)"))
        .withColumns(
            {
                name: expr(f"IF(malformed, NULL, get(fields, {name} - 1))")
                for name in feed.columns
            }
        )
    )
    return records.select(
        "file_name",
        expr("line_no - 1 AS record_no"),
        "malformed",
        *(parse_text(name).alias(name) for name in feed.columns),
        "line_text",
    )
