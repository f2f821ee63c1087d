"""A byte-pair encoding (BPE) tokenizer compiled into a deterministic transducer that counts tokens.

A state is the text read since the last stable token boundary, meaning one that later input cannot change.
A transition consumes one character and emits the number of tokens it finalizes. The count is exact because
of two BPE properties. First, the text on each side of a boundary is encoded independently. Second, for any
continuation, the text read so far after its last boundary is a prefix of some vocabulary piece. A boundary
is therefore stable if it is shared by the encodings up to every such position.

The full state machine is too large to precompute. As in a regex engine's lazy DFA, transitions are
compiled on first use, and the cache is reset when it grows too large.
"""

from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

from starhouse.llm.workers import code_points

# SentencePiece's space marker, which it also prepends to every text.
SPACE_MARK = "▁"

START = 0

# Symbol 0 is padding (a no-op). Symbols 1 to 4 represent characters that never merge and encode to
# that many tokens. Each character that occurs in a multi-character piece has its own symbol.
PADDING = 0
_FIRST_MERGING_SYMBOL = 5
_SYMBOL_BITS = 16
_COUNT_BITS = 16

# The first code points that take 1, 2, 3 and 4 bytes in UTF-8, followed by the end of the Unicode range.
_UTF8_STEPS = (0, 0x80, 0x800, 0x10000, 0x110000)

_PROBE_TEXTS = (
    "The  quick brown fox's 1,234 ﬁne jumps ",
    " Ünï\tcode\n日本語 🦊",
    "<s>internationalisation</s>",
)
_NO_MERGE = float("-inf")
_EMPTY_SLOT = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Transducer:
    """Token-counting transducer for a SentencePiece model. Call ``make_room`` before each run of transitions.

    Args:
        model_file: Path to a BPE model with byte fallback and no input normalization.
        max_transitions: Maximum number of transitions to cache between runs.
    """

    def __init__(self, model_file: str, max_transitions: int = 600_000):
        model = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_pieces = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in reserved_checks)
        ]
        self._scores = {
            model.id_to_piece(piece): model.get_score(piece) for piece in normal_pieces
        }
        self._unfinished = {
            piece[:stop] for piece in self._scores for stop in range(1, len(piece))
        }
        self._alphabet = "".join(
            sorted({char for piece in self._scores if len(piece) > 1 for char in piece})
        )
        self._max_transitions = max_transitions
        self.pending: list[str] = []
        for probe in (*_PROBE_TEXTS, self._alphabet):
            tokens = self._merge(SPACE_MARK + probe.replace(" ", SPACE_MARK))
            known_mask = (
                token in self._scores or token in self._alphabet for token in tokens
            )
            count = sum(
                1 if is_known else len(token.encode())
                for token, is_known in zip(tokens, known_mask)
            )
            if count != len(model.encode(probe)):
                raise ValueError(
                    f"{model_file} is not a byte-pair model with byte fallback and no normalisation"
                )

    def make_room(self) -> None:
        """Initialize the caches, or reset them if they exceed the limit. A reset invalidates existing state ids."""
        if self.pending and self._transitions <= self._max_transitions:
            return
        self.pending, self._state_of, self._known_boundaries = (
            [""],
            {"": START},
            {"": 1},
        )
        self._transitions, self._table = 0, np.full((1 << 12, 2), _EMPTY_SLOT)
        self._symbol_of = np.repeat(
            np.arange(1, _FIRST_MERGING_SYMBOL, dtype=np.uint16), np.diff(_UTF8_STEPS)
        )
        self._symbol_of[[ord(piece) for piece in self._scores if len(piece) == 1]] = 1
        self._symbol_of[code_points(self._alphabet)] = (
            _FIRST_MERGING_SYMBOL + np.arange(len(self._alphabet))
        )
        self._symbol_of[ord(" ")] = self._symbol_of[ord(SPACE_MARK)]

    def symbols(self, text: str) -> np.ndarray:
        """Map each character of the text to its input symbol."""
        return self._symbol_of[code_points(text)]

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        keys = states << _SYMBOL_BITS | symbols
        entries = self._find(keys)[1]
        cache_misses = np.flatnonzero(entries == _EMPTY_SLOT)
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            compiled = np.array(
                [
                    self._compile(*divmod(key, 1 << _SYMBOL_BITS))
                    for key in new_keys.tolist()
                ]
            )
            entries[cache_misses] = compiled[inverse]
            self._insert(new_keys, compiled)
        return entries >> _COUNT_BITS, entries & ((1 << _COUNT_BITS) - 1)

    def final_count(self, state: int) -> int:
        """Return the number of tokens still to be emitted when a text ends in this state."""
        return self._boundaries(self.pending[state]).bit_count() - 1

    def _compile(self, state: int, symbol: int) -> int:
        if symbol == PADDING:
            return state << _COUNT_BITS
        if symbol < _FIRST_MERGING_SYMBOL:
            return START << _COUNT_BITS | self.final_count(state) + symbol
        text = self.pending[state] + self._alphabet[symbol - _FIRST_MERGING_SYMBOL]
        stable_boundaries = self._boundaries(text)
        for pos in range(len(text)):
            if text[pos:] in self._unfinished:
                stable_boundaries &= self._boundaries(text[:pos])
        suffix = text[stable_boundaries.bit_length() - 1 :]
        if suffix not in self._state_of:
            self._state_of[suffix] = len(self.pending)
            self.pending.append(suffix)
        return self._state_of[suffix] << _COUNT_BITS | stable_boundaries.bit_count() - 1

    def _boundaries(self, text: str) -> int:
        """Return a bitmask of the text's token boundaries, including its start and end."""
        if text not in self._known_boundaries:
            bitmask = 1
            for token in reversed(self._merge(text)):
                bitmask = bitmask << len(token) | 1
            self._known_boundaries[text] = bitmask
        return self._known_boundaries[text]

    def _merge(self, text: str) -> list[str]:
        """Apply BPE: merge the highest-scoring adjacent pair, leftmost on ties, until no merges remain."""
        tokens, get_score = list(text), self._scores.get
        pair_scores = [
            get_score(text[pos : pos + 2], _NO_MERGE) for pos in range(len(text) - 1)
        ]
        while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE:
            pos = pair_scores.index(best_score)
            tokens[pos] += tokens.pop(pos + 1)
            del pair_scores[pos]
            if pos > 0:
                pair_scores[pos - 1] = get_score(
                    tokens[pos - 1] + tokens[pos], _NO_MERGE
                )
            if pos < len(pair_scores):
                pair_scores[pos] = get_score(tokens[pos] + tokens[pos + 1], _NO_MERGE)
        return tokens

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each key's slot and entry by linear probing. A dense state-by-symbol matrix would be 99% empty."""
        capacity = len(self._table)
        slots = (
            keys.view(np.uint64) * _HASH_MULTIPLIER
            >> np.uint64(65 - capacity.bit_length())
        ).view(np.int64)
        found = self._table.take(slots, axis=0)
        probing = np.flatnonzero(found[:, 0] != keys)
        while len(
            probing := probing[
                (found[probing, 0] != keys[probing])
                & (found[probing, 0] != _EMPTY_SLOT)
            ]
        ):
            slots[probing] = (slots[probing] + 1) % capacity
            found[probing] = self._table[slots[probing]]
        return slots, found[:, 1]

    def _insert(self, keys: np.ndarray, entries: np.ndarray) -> None:
        rows = np.column_stack([keys, entries])
        self._transitions += len(rows)
        if 3 * self._transitions > len(self._table):
            rows = np.concatenate([self._table[self._table[:, 0] != _EMPTY_SLOT], rows])
            self._table = np.full(
                (1 << (3 * self._transitions).bit_length(), 2), _EMPTY_SLOT
            )
        while len(rows):
            slots, first_indices = np.unique(
                self._find(rows[:, 0].copy())[0], return_index=True
            )
            self._table[slots] = rows[first_indices]
            rows = np.delete(rows, first_indices, axis=0)
