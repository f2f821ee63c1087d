"""File utilities that work on any file system Spark can write to."""

from collections.abc import Callable
from secrets import randbits

from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *parts: str) -> str:
    """Append path components to ``folder``, which may be a path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def commit_rows(df: DataFrame, folder: str) -> None:
    """Overwrite the folder with ``df`` and write a ``_SUCCESS`` marker, even if the cluster disables markers."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        folder, mode="overwrite"
    )


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``commit_rows`` completed for the folder."""
    return exists(spark, join(folder, "_SUCCESS"))


def append_options() -> dict[str, str]:
    """Return writer options that give an append its own staging folder.

    By default all jobs share a staging folder, so one job's commit would also publish any files
    left behind by a killed job.
    """
    return {"mapreduce.job.application.attempt.id": str(randbits(31))}


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file, creating parent folders as needed."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent folders as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def create_session_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a folder that is deleted when the application exits. The path must not already exist.

    Returns a cleanup function that deletes the folder early.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
