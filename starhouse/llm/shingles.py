"""Column expressions for character shingles, each represented by its 64-bit hash.

Text is first converted to a fixed-width encoding so a shingle can be extracted without scanning from the
start. Text shorter than the shingle length produces a single shingle containing the whole text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    encode,
    greatest,
    lit,
    sequence,
    substring,
    transform,
    xxhash64,
)

_CHAR_BYTES = 4


def to_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32, the format expected by ``shingle_offsets`` and ``shingle_at``."""
    return encode(text, "UTF-32")


def shingle_offsets(encoded: Column, length: int) -> Column:
    """Return an array of the 1-based byte offsets of all shingles of ``length`` code points."""
    last_offset = greatest(F.length(encoded) - _CHAR_BYTES * length + 1, lit(1))
    return sequence(lit(1), last_offset, lit(_CHAR_BYTES))


def shingle_at(encoded: Column, offset: Column, length: int) -> Column:
    """Return the hash of the shingle starting at an offset from ``shingle_offsets``."""
    return xxhash64(substring(encoded, offset, _CHAR_BYTES * length))


def all_shingles(text: Column, length: int) -> Column:
    """Return an array of the text's shingle hashes, including duplicates."""

    def hash_shingles(encoded: Column) -> Column:
        return transform(
            shingle_offsets(encoded, length),
            lambda offset: shingle_at(encoded, offset, length),
        )

    # Pass the encoded text as a lambda argument so Spark does not copy it for every shingle.
    return transform(array(to_fixed_width(text)), hash_shingles)[0]
