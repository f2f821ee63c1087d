"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from starhouse.llm.documents import text_or_empty
from starhouse.llm.workers import ship_library, slice_by_bytes

# Token ids are stored in a binary column as packed little-endian uint32 values.
ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 6 << 20
_REMEMBERED_WORDS = 1 << 20
_WORDS_PER_CALL = 4096


class DocumentChunker:
    """Tokenizes each document, appends ``end_id`` and splits the result into chunks of up to ``max_length`` ids.

    Each chunk has ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length``
    and ``ids`` (see ``ID_TYPE``). Null or empty text yields only ``end_id``. Each row is treated as a separate
    document, even if its id is null or duplicated. Other input columns are not read.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file on the driver.
        by_word: Tokenize each distinct word once, which is much faster. Only valid for tokenizers
            that split on whitespace and discard it.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str,
        max_length: int,
        end_id: int,
        by_word: bool = False,
    ):
        ship_library(spark)
        self.max_length = max_length
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._encoder = spark.sparkContext.broadcast(
            (_WordEncoder if by_word else _Encoder)(tokenizer_file)
        )

    def pieces(self, documents: DataFrame) -> DataFrame:
        """Return one row per token chunk of each document."""
        texts, schema = self.prepare(documents)
        return texts.mapInArrow(self.cut, schema)

    def prepare(self, documents: DataFrame) -> tuple[DataFrame, str]:
        """Return the input DataFrame and output schema for ``cut``."""
        texts = documents.select("doc_id", text_or_empty().alias("text"))
        return (
            texts,
            f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary",
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokenize and chunk the documents in one partition."""
        bytes_per_id = ID_TYPE.itemsize
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                rows, starts, chunks = [], [], []
                for row, ids in enumerate(
                    self._encoder.value.encode(batch["text"][row_slice]),
                    row_slice.start,
                ):
                    ids += self._end
                    for start in range(0, len(ids) // bytes_per_id, self.max_length):
                        rows.append(row)
                        starts.append(start)
                        chunks.append(
                            ids[
                                start
                                * bytes_per_id : (start + self.max_length)
                                * bytes_per_id
                            ]
                        )
                pa.default_memory_pool().release_unused()
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "piece": pa.array(
                            [start // self.max_length for start in starts], pa.int32()
                        ),
                        "start": starts,
                        "length": [len(chunk) // bytes_per_id for chunk in chunks],
                        "ids": chunks,
                    }
                )


class _Encoder:
    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


class _WordEncoder(_Encoder):
    """Keeps a bounded LRU cache of token ids by word for the lifetime of the Python worker."""

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file)
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        batch_words = word_lists.flatten().dictionary_encode()
        hit_indices = pc.index_in(self.words, batch_words.dictionary)
        is_hit = hit_indices.is_valid()

        cache_indices = np.full(len(batch_words.dictionary), -1)
        cache_indices[hit_indices.drop_null().to_numpy()] = np.arange(
            len(hit_indices) - hit_indices.null_count
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = np.arange(
            len(hit_indices) - hit_indices.null_count, len(cache_indices)
        )
        new_words = batch_words.dictionary.filter(is_new)

        # Move this batch's words to the front so that truncation evicts the least recently used.
        words, word_ids = (
            pa.concat_arrays(
                [cached.filter(is_hit), new, cached.filter(pc.invert(is_hit))]
            )
            for cached, new in (
                (self.words, new_words),
                (self.word_ids, self._encode_words(new_words)),
            )
        )
        self.words, self.word_ids = (
            words[:_REMEMBERED_WORDS],
            word_ids[:_REMEMBERED_WORDS],
        )
        ids_per_word = word_ids.take(cache_indices[batch_words.indices.to_numpy()])
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids_per_word), b""
        ).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded = []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL].to_pylist()
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * ID_TYPE.itemsize
            ).tolist()
            encoded += [ids[start:stop] for start, stop in zip(offsets, offsets[1:])]
        return pa.array(encoded, pa.binary())
