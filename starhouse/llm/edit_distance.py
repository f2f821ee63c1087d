"""Exact edit distance threshold checks for single pairs of texts and for batches of pairs."""

from collections.abc import Sequence

import numpy as np

from starhouse.llm.workers import code_points

# Near duplicates differ by at most one edit per this many characters of the shorter text.
CHARS_PER_EDIT = 20

_WORD_BITS = 64
_PADDING = 0x110000


def is_near_duplicate(left: str, right: str) -> bool:
    """Check whether the edit distance is within the limit, using the diagonal transition algorithm (Ukkonen, 1985)."""
    limit = min(len(left), len(right)) // CHARS_PER_EDIT
    length_diff = len(right) - len(left)
    if abs(length_diff) > limit:
        return False
    # Terminate each text with a sentinel that never matches.
    left_codes = np.append(code_points(left), -1)
    right_codes = np.append(code_points(right), -2)
    wavefront = np.full(2 * limit + 3, -2)
    wavefront[limit + 1] = -1
    for edits in range(limit + 1):
        # Prune diagonals that cannot reach the target diagonal with the remaining edits.
        low = max(-edits, length_diff - limit + edits)
        high = min(edits, length_diff + limit - edits)
        offsets = np.arange(low, high + 1)
        previous = wavefront[limit + low : limit + high + 3]
        positions = np.maximum(
            np.maximum(previous[1:-1], previous[2:]) + 1, previous[:-2]
        )
        positions = np.minimum(positions, np.minimum(len(left), len(right) - offsets))
        # Random matches are short, so vectorize the first few steps across all diagonals.
        for _ in range(3):
            is_match = left_codes[positions] == right_codes[positions + offsets]
            positions += is_match
        for diagonal in np.flatnonzero(is_match).tolist():
            positions[diagonal] = _end_of_match(
                left, right, int(positions[diagonal]), low + diagonal
            )
        previous[1:-1] = positions
        if wavefront[limit + 1 + length_diff] == len(left):
            return True
    return False


def are_near_duplicates(
    texts: Sequence[str], left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Evaluate ``is_near_duplicate`` for pairs of indices into ``texts``, batching pairs of similar length."""
    lengths = np.array([len(text) for text in texts])
    limits = np.minimum(lengths[left_idx], lengths[right_idx]) // CHARS_PER_EDIT
    length_diffs = lengths[right_idx] - lengths[left_idx]
    is_match = np.abs(length_diffs) <= limits
    length_bins = np.log2(limits + 1).astype(int)
    for length_bin in np.unique(length_bins[is_match]):
        idx = np.flatnonzero(is_match & (length_bins == length_bin))
        if 4 * len(idx) < _WORD_BITS + limits[idx].max():
            is_match[idx] = [
                is_near_duplicate(texts[left_idx[pair]], texts[right_idx[pair]])
                for pair in idx
            ]
        else:
            is_match[idx] = _within_edit_limits(
                texts, left_idx[idx], right_idx[idx], length_diffs[idx], limits[idx]
            )
    return is_match


def _end_of_match(left: str, right: str, pos: int, offset: int) -> int:
    end = min(len(left), len(right) - offset)
    stride = 1
    while stride := min(stride, end - pos):
        is_equal = (
            left[pos : pos + stride] == right[pos + offset : pos + offset + stride]
        )
        pos, stride = (pos + stride, stride * 2) if is_equal else (pos, stride // 2)
    return pos


def _within_edit_limits(
    texts: Sequence[str],
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    length_diffs: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Check each pair against its edit limit by filling a banded distance matrix, 64 rows at a time.

    Equal padding preserves the distance, so all matrices have the same height. Distances never decrease
    along a diagonal, so a pair is pruned as soon as its target diagonal exceeds the limit.
    """
    (left_ids, left_idx), (right_ids, right_idx) = (
        np.unique(idx, return_inverse=True) for idx in (left_idx, right_idx)
    )
    low = (length_diffs - limits).min() // 2
    high = (length_diffs + limits).max() // 2
    height = (
        max(len(texts[text_id]) for text_id in left_ids) // _WORD_BITS + 1
    ) * _WORD_BITS
    rows = _padded_code_points(texts, left_ids, height)
    columns = _padded_code_points(texts, right_ids, height + high)
    alphabet = np.unique(rows)
    symbols = np.zeros(_PADDING + 1, np.int64)
    symbols[alphabet] = np.arange(1, len(alphabet) + 1) * len(left_ids)

    is_match = np.zeros(len(left_idx), bool)
    pairs = np.arange(len(left_idx))
    # The row above a block is stored as its distance at column ``start`` and the horizontal deltas from there.
    start = 0
    base_distances = np.zeros(len(pairs), np.int64)
    deltas = np.ones((high, len(pairs)), np.int8)
    for bottom in range(_WORD_BITS, height + 1, _WORD_BITS):
        eq_masks = np.zeros((len(alphabet) + 1) * len(left_ids), np.int64)
        bits = 1 << np.arange(_WORD_BITS)[:, None]
        np.bitwise_or.at(
            eq_masks,
            symbols[rows[bottom - _WORD_BITS : bottom]] + np.arange(len(left_ids)),
            bits,
        )
        deltas = np.concatenate([deltas, np.ones((_WORD_BITS, len(pairs)), np.int8)])
        _advance_myers_block(
            deltas,
            eq_masks,
            symbols[columns[start : bottom + high]],
            left_idx[pairs],
            right_idx[pairs],
        )

        base_distances += _WORD_BITS
        before_target = (
            np.arange(start, bottom + high)[:, None] < bottom + length_diffs[pairs]
        )
        within_limit = (
            base_distances + (deltas * before_target).sum(axis=0, dtype=np.int32)
            <= limits[pairs]
        )
        band_shift = max(0, bottom + low) - start
        base_distances += deltas[:band_shift].sum(axis=0, dtype=np.int32)
        pairs = pairs[within_limit]
        base_distances = base_distances[within_limit]
        start = start + band_shift
        deltas = deltas[band_shift:].compress(within_limit, axis=1)
        if not len(pairs):
            break
    is_match[pairs] = True
    return is_match


def _advance_myers_block(
    deltas: np.ndarray,
    eq_masks: np.ndarray,
    columns: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> None:
    """Propagate horizontal deltas through a block of rows in place, using one bit per row (Myers, 1999)."""
    vert_pos = np.full(len(left_idx), -1)
    vert_neg = np.zeros(len(left_idx), np.int64)
    for delta, column in zip(deltas, columns):
        carry_pos = delta > 0
        carry_neg = (delta < 0).astype(np.int64)
        equal = eq_masks.take(column.take(right_idx) + left_idx) | vert_neg | carry_neg
        diag_zero = (((equal & vert_pos) + vert_pos) ^ vert_pos) | equal
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        np.subtract(
            (horiz_pos < 0).view(np.int8), (horiz_neg < 0).view(np.int8), out=delta
        )
        horiz_pos = (horiz_pos + horiz_pos) | carry_pos
        horiz_neg = (horiz_neg + horiz_neg) | carry_neg
        vert_pos = horiz_neg | ~(diag_zero | horiz_pos)
        vert_neg = horiz_pos & diag_zero


def _padded_code_points(
    texts: Sequence[str], text_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return the padded code points of the selected texts, with shape (positions, texts)."""
    padded = np.full((len(text_ids), length), _PADDING, np.int32)
    for row, text_id in zip(padded, text_ids):
        row[: len(texts[text_id])] = code_points(texts[text_id])
    return padded.T.copy()
