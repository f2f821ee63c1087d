"""Shared utilities for operators that run Python code on the executors."""

import io
import zipfile
from collections.abc import Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import starhouse
from starhouse.sources import files
from starhouse.sources.scratch import create_scratch_folder

_ARCHIVE = "starhouse-library.zip"
_SHIP_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors once per application, unless it was imported from an archive."""
    package_dir = Path(starhouse.__file__).parent
    with _SHIP_LOCK:
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            path = files.join(create_scratch_folder(spark, "library"), _ARCHIVE)
            files.write_bytes(spark, path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(path)


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each, so that working memory is independent of the batch size."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = min(
            len(texts),
            int(
                np.searchsorted(
                    end_offsets, (end_offsets[start - 1] if start else 0) + target_bytes
                )
            )
            + 1,
        )
        yield slice(start, stop)
        start = stop


def split_into_sections(
    texts: pa.Array, target_chars: int
) -> Iterator[tuple[list[int], list[str]]]:
    """Yield the texts as sections of row indices and strings, each under ``2 * target_chars`` characters.

    A text longer than ``target_chars`` is split and continues at the start of the next section. Empty texts are skipped.
    """
    rows, parts, char_count = [], [], 0
    for row, value in enumerate(texts):
        text = value.as_py()
        for start in range(0, len(text), target_chars):
            rows.append(row)
            parts.append(text[start : start + target_chars])
            char_count += len(parts[-1])
            if char_count >= target_chars:
                yield rows, parts
                rows, parts, char_count = [], [], 0
    if rows:
        yield rows, parts


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of the text."""
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value to 64 bits using the SplitMix64 output function and its standard constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
