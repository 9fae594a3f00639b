"""The forward pass of Viterbi segmentation over a SentencePiece vocabulary.

The best segmentation of a prefix is independent of what follows, so words with a common prefix can
share its forward scores. `counting` and `pieces` traverse tries to reuse them.

A unigram model selects the pieces with the highest total score. In a BPE model the scores rank
merges instead, and the highest-scoring path often differs from the BPE encoding. For BPE, the
lattice therefore allows two adjacent pieces only if encoding their concatenation yields the same
pair. Exactly one path satisfies this constraint, the model's own encoding, so both model types
produce the ids they were trained with. Ties are broken in favor of the longer last piece.
"""

import sys
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from graphtables.llm.common.words import (
    TokenizedTexts,
    split_at_boundaries,
    to_utf8_buffer,
)

# SentencePiece's whitespace symbol, which also marks the start of a word.
SPACE_MARKER = "▁"

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0

# Size of the text batches in which words are deduplicated, and entry limit of each per-task cache.
SLICE_BYTES = 10 * 2**20
_MAX_CACHE_ENTRIES = 250_000

# Longer words bypass prefix sharing and keep only a sliding window of forward scores.
MAX_SHARED_WORD_LENGTH = 256

# Viterbi state of a prefix: its best score, the token count and last piece of that segmentation,
# and its longest suffix that is a proper prefix of some piece.
ForwardState = tuple[float, int, str, str]
SCORE, COUNT, PIECE, OPEN = range(4)
EMPTY_PREFIX: ForwardState = (0.0, 0, "", "")


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model; `as_unigram` treats BPE scores as unigram scores."""

    serialised: bytes
    as_unigram: bool = False

    @classmethod
    def load(cls, path: str, as_unigram: bool = False) -> Self:
        """Load a unigram or BPE model file. The model must not have user-defined pieces."""
        return cls(Path(path).read_bytes(), as_unigram)

    def readings(self, with_unigram: bool) -> list[Self]:
        """Return this model, followed by its unigram-scored variant if `with_unigram` is set."""
        return [self, replace(self, as_unigram=True)] if with_unigram else [self]


class Lattice:
    """Per-task vocabulary lookup tables and caches for Viterbi segmentation."""

    def __init__(self, model: PieceModel) -> None:
        self.processor = processor = SentencePieceProcessor(
            model_proto=model.serialised
        )
        exclusions = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in exclusions)
        ]
        self._ids = {processor.id_to_piece(i): (i,) for i in normal_ids}
        self._scores = {
            piece: processor.get_score(i) for piece, (i,) in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._starts = {
            piece[:stop] for piece in self._ids for stop in range(len(piece))
        }
        self._longest = max(map(len, self._ids))
        self._joinable = _build_byte_pair_mask(self._ids)
        self._by_merges = not model.as_unigram and not _is_unigram(processor)
        self._endings: dict[str, tuple[str, list[tuple[str, int, float, int]]]] = {}
        self._standing: dict[tuple[str, str], bool] = {}

    def marked_words(self, texts: pa.Array) -> TokenizedTexts:
        """Normalize texts, which adds space markers, and split at boundaries no piece can span."""
        normalized = (
            self.processor.normalize(text.as_py() or "").encode() for text in texts
        )
        data, offsets = to_utf8_buffer(pa.array(normalized, pa.large_binary()))
        return split_at_boundaries(data, offsets, ~self._joinable[_byte_pairs(data)])

    def extend(self, path: Sequence[ForwardState], character: str) -> ForwardState:
        """Return the forward state after `character`, given the states of all shorter prefixes."""
        tail = path[-1][OPEN] + character
        open_suffix, candidates = self._endings.get(tail) or self._find_endings(tail)
        best = None
        for piece, length, score, n_tokens in candidates:
            prev_state = path[-length]
            score += prev_state[SCORE]
            if best is None or score > best[SCORE]:
                if self._by_merges:
                    pair = prev_state[PIECE], piece
                    is_valid = self._standing.get(pair)
                    if not (self._stands(pair) if is_valid is None else is_valid):
                        continue
                best = (score, prev_state[COUNT] + n_tokens, piece, open_suffix)
        return best

    def sweep(self, word: str) -> Iterator[ForwardState]:
        """Yield the forward state of each prefix, using memory independent of the word's length."""
        window = deque([EMPTY_PREFIX], maxlen=self._longest)
        for character in word:
            window.append(self.extend(window, character))
            yield window[-1]

    def ids_of(self, piece: str) -> tuple[int, ...]:
        """Return a piece's ids. Unknown characters use byte fallback, or else the unknown id."""
        if known_ids := self._ids.get(piece):
            return known_ids
        byte_ids = tuple(self._byte_ids[byte] for byte in piece.encode())
        return byte_ids[:1] if self.processor.is_unknown(byte_ids[0]) else byte_ids

    def _find_endings(self, tail: str) -> tuple[str, list[tuple[str, int, float, int]]]:
        suffixes = [tail[start:] for start in range(len(tail) + 1)]
        open_suffix = next(suffix for suffix in suffixes if suffix in self._starts)
        scores = {tail[-1]: self._unknown_score}
        scores |= {
            piece: self._scores[piece] for piece in suffixes if piece in self._scores
        }
        longest_first = (sys.intern(piece) for piece in suffixes if piece in scores)
        candidates = [
            (p, len(p), scores[p], len(self.ids_of(p))) for p in longest_first
        ]
        if len(self._endings) >= _MAX_CACHE_ENTRIES:
            self._endings.clear()
        self._endings[tail] = open_suffix, candidates
        return open_suffix, candidates

    def _stands(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE-encoding the concatenation of two pieces yields the same pair."""
        symbols = list(pair[0] + pair[1])
        get_score = self._scores.get
        while len(symbols) > 1:
            merge_scores = [
                get_score(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(merge_scores)) == -np.inf:
                break
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        if len(self._standing) >= _MAX_CACHE_ENTRIES:
            self._standing.clear()
        self._standing[pair] = is_valid = symbols == [piece for piece in pair if piece]
        return is_valid


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each byte and its predecessor into a uint16, treating the space marker as a space."""
    lead, middle, last = SPACE_MARKER.encode()
    markers = np.flatnonzero(
        (data[:-2] == lead) & (data[1:-1] == middle) & (data[2:] == last)
    )
    pairs = data.astype(np.uint16)
    pairs[markers] = ord(" ")
    pairs[1:] |= data[:-1].astype(np.uint16) << 8
    return pairs


def _build_byte_pair_mask(pieces: Iterable[str]) -> np.ndarray:
    """Build a mask of the `_byte_pairs` values that can occur within one piece or character."""
    data, offsets = to_utf8_buffer(pa.array(list(pieces)))
    mask = np.arange(2**16) & 0xC0 == 0x80
    mask[np.delete(_byte_pairs(data), offsets[:-1])] = True
    return mask
