"""Compute exact token counts without materializing tokens, by running a transducer over text chunks in parallel.

Texts are split into fixed-size chunks, regardless of word boundaries. Processing is vectorized across a
task's chunks, and each chunk yields a state map from entry state to exit state and emitted token count.
A parallel scan then composes the state maps of each text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starhouse.llm.documents import text_or_empty
from starhouse.llm.transducer import PADDING, SPACE_MARK, START, Transducer
from starhouse.llm.workers import split_into_sections, ship_library

CHUNK_CHARS = 128
SECTION_CHARS = 1 << 21

# The transducer converges quickly from any state, so this many characters nearly always determine a chunk's entry state.
_WARMUP_CHARS = 16

# A state map key packs the chunk index into the high bits and the entry state into this many low bits.
_STATE_BITS = 32


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of the full ``text``, excluding BOS and EOS tokens.

    Null or empty text has zero tokens, and special strings such as ``<s>`` are treated as plain text. Rows
    are processed independently, without a shuffle. An existing ``n_tokens`` column is overwritten.

    Args:
        model_file: Path to a SentencePiece BPE model on the driver.
    """
    spark = documents.sparkSession
    ship_library(spark)
    # Python workers cache broadcast values, so compiled transitions are reused across tasks.
    transducer = spark.sparkContext.broadcast(Transducer(model_file))

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(count_batch_tokens(transducer.value, texts))

    return documents.withColumn(
        "n_tokens", count_tokens_udf.asNondeterministic()(text_or_empty())
    )


def count_batch_tokens(
    transducer: Transducer, texts: pa.Array, section_chars: int = SECTION_CHARS
) -> np.ndarray:
    """Return the token count of each text, carrying pending characters over when a text spans sections."""
    counts = np.zeros(len(texts), np.int64)
    last_row, last_pending, last_final_count = -1, "", 0
    for rows, parts in split_into_sections(texts, section_chars):
        transducer.make_room()
        if rows[0] == last_row:
            counts[last_row] -= last_final_count
        parts = [
            (last_pending if row == last_row else SPACE_MARK) + part
            for row, part in zip(rows, parts)
        ]
        states, emitted = _transduce(transducer, parts)
        final_counts = [transducer.final_count(state) for state in states.tolist()]
        counts[rows] += emitted + final_counts
        last_row, last_pending, last_final_count = (
            rows[-1],
            transducer.pending[states[-1]],
            final_counts[-1],
        )
    return counts


def _transduce(
    transducer: Transducer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final state and emitted token count of each non-empty text."""
    chunk_counts = np.array([-(-len(text) // CHUNK_CHARS) for text in texts])
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    symbols = np.full(chunk_counts.sum() * CHUNK_CHARS, PADDING, np.uint16)
    for start, text in zip((first_chunks * CHUNK_CHARS).tolist(), texts):
        symbols[start : start + len(text)] = transducer.symbols(text)
    columns = symbols.reshape(-1, CHUNK_CHARS).T.copy()
    # Append a sentinel so that the last chunk is also followed by a different text id.
    text_ids = np.append(np.repeat(np.arange(len(texts)), chunk_counts), -1)

    keys, exit_states, emitted = _build_state_maps(transducer, columns, text_ids)
    chunks = keys >> _STATE_BITS
    successors = np.searchsorted(keys, chunks + 1 << _STATE_BITS | exit_states)
    successors[text_ids[chunks + 1] != text_ids[chunks]] = -1
    _compose_state_maps(successors, exit_states, emitted)
    start_indices = np.searchsorted(keys, first_chunks << _STATE_BITS | START)
    return exit_states[start_indices], emitted[start_indices]


def _build_state_maps(
    transducer: Transducer, columns: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the keys, exit states and token counts of all chunks' state maps, sorted by key.

    Each map is seeded with the entry state predicted by a short warm-up, then extended until it covers
    every exit state of the previous chunk. Only periodic text, such as a run of dashes, needs more than
    one or two passes. For such text, each pass also tries a longer warm-up to find another phase of the period.
    """
    state_maps = np.empty((3, 0), np.int64)
    missing_keys = np.empty(0, np.int64)
    unresolved = np.arange(columns.shape[1])
    warmup_chars = _WARMUP_CHARS
    while len(unresolved):
        if warmup_chars <= CHUNK_CHARS:
            predicted = _run(
                transducer,
                columns[-warmup_chars:, unresolved - 1],
                np.full(len(unresolved), START),
            )[0]
            predicted[text_ids[unresolved - 1] != text_ids[unresolved]] = START
            missing_keys = np.setdiff1d(
                np.concatenate([missing_keys, unresolved << _STATE_BITS | predicted]),
                state_maps[0],
            )
        chunks, entry_states = np.divmod(missing_keys, 1 << _STATE_BITS)
        exit_states, emitted = _run(
            transducer, columns.take(chunks, axis=1), entry_states
        )
        state_maps = np.hstack([state_maps, [missing_keys, exit_states, emitted]])
        missing_keys = np.setdiff1d(
            (chunks + 1 << _STATE_BITS | exit_states)[
                text_ids[chunks + 1] == text_ids[chunks]
            ],
            state_maps[0],
        )
        unresolved = np.flatnonzero(
            np.isin(text_ids, text_ids[missing_keys >> _STATE_BITS])
        )
        warmup_chars = warmup_chars + 1
    return state_maps[:, np.argsort(state_maps[0])]


def _run(
    transducer: Transducer, columns: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    total = np.zeros(len(states), np.int64)
    for symbols in columns:
        states, emitted = transducer.step(states, symbols)
        total += emitted
    return states, total


def _compose_state_maps(
    successors: np.ndarray, exit_states: np.ndarray, emitted: np.ndarray
) -> None:
    """Run an in-place Hillis-Steele scan: after round r, each map spans 2**r chunks or reaches the end of its text."""
    while len(active := np.flatnonzero(successors >= 0)):
        next_indices = successors[active]
        emitted[active] += emitted[next_indices]
        exit_states[active] = exit_states[next_indices]
        successors[active] = successors[next_indices]
