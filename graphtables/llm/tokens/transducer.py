"""BPE encoding with a lazily determinized finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to
itself. A nondeterministic transducer can therefore guess token boundaries and validate each token
against its predecessor. A deterministic state is the set of remaining candidate segmentations, each
with its pending tokens. Their common prefix is emitted, which requires a lookahead bounded by the
vocabulary (Berglund and van der Merwe, 2023).
"""

import math
from collections.abc import Mapping
from itertools import pairwise

# Ids are emitted as little-endian unsigned integers of this many bytes.
ID_BYTES = 4

# The arc cache is cleared when it reaches this size, and arcs are then rebuilt on demand.
MAX_ARCS = 300_000

# Candidate segmentations, each a pair of pending ids and the bytes of the current partial token.
# The last candidate always ends on a token boundary.
State = tuple[tuple[bytes, bytes], ...]
START_STATE: State = ((b"", b""),)


class MergeTransducer:
    """Encodes bytes as BPE merging by `ranks` would: lowest rank first, leftmost on ties.

    State ids are multiples of 256, and `arcs` maps a state id plus an input byte to the next state
    id and the emitted token ids.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = MAX_ARCS) -> None:
        self._ranks, self._max_arcs = ranks, max_arcs
        self.ids = {
            token: rank.to_bytes(ID_BYTES, "little") for token, rank in ranks.items()
        }
        self._tokens = {b"": b""} | {
            packed: token for token, packed in self.ids.items()
        }
        prefixes = (token[:stop] for token in ranks for stop in range(1, len(token)))
        self._beginnings = {prefix: prefix for prefix in prefixes}
        self.arcs: dict[int, tuple[int, bytes]] = {}
        self._forget()

    def read(self, data: bytes) -> tuple[bytearray, bytes]:
        """Return the ids that no further input can change, and the remaining ids if input ends."""
        state_id = 0
        committed = bytearray()
        get_arc = self.arcs.get
        for byte in data:
            state_id, emitted = get_arc(state_id + byte) or self._add_arc(
                state_id, byte
            )
            committed += emitted
        return committed, self._states[state_id >> 8][-1][0]

    def _forget(self) -> None:
        self.arcs.clear()
        self._states, self._numbers = [START_STATE], {START_STATE: 0}
        self._standing: dict[bytes, bool] = {}

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states) << 8)
        if len(self._numbers) > len(self._states):
            self._states.append(state)
        return state_id

    def _add_arc(self, state_id: int, byte: int) -> tuple[int, bytes]:
        state = self._states[state_id >> 8]
        if len(self.arcs) >= self._max_arcs:
            self._forget()
            state_id = self._number(state)
        candidates, completed, symbol = [], None, byte.to_bytes()
        for pending, partial in state:
            partial += symbol
            if prefix := self._beginnings.get(partial):
                candidates.append((pending, prefix))
            if not completed and (token_id := self.ids.get(partial)):
                completed = (
                    self._stands(pending[-ID_BYTES:] + token_id) and pending + token_id
                )
        candidates.append((completed, b""))
        common_prefix = completed
        for pending, _ in candidates:
            while not pending.startswith(common_prefix):
                common_prefix = common_prefix[:-ID_BYTES]
        if common_prefix:
            candidates = [
                (pending[len(common_prefix) :], partial)
                for pending, partial in candidates
            ]
        self.arcs[state_id + byte] = arc = (
            self._number(tuple(candidates)),
            common_prefix,
        )
        return arc

    def _stands(self, ids: bytes) -> bool:
        """Check whether BPE-encoding the bytes of one or two tokens yields the same tokens."""
        if (is_valid := self._standing.get(ids)) is None:
            left = self._tokens[ids[:-ID_BYTES]]
            right = self._tokens[ids[-ID_BYTES:]]
            parts = [byte.to_bytes() for byte in left + right]
            get_rank = self._ranks.get
            while len(parts) > 1:
                merge_ranks = [get_rank(a + b, math.inf) for a, b in pairwise(parts)]
                if (min_rank := min(merge_ranks)) == math.inf:
                    break
                index = merge_ranks.index(min_rank)
                parts[index] += parts.pop(index + 1)
            is_valid = self._standing[ids] = parts == (
                [left, right] if left else [right]
            )
        return is_valid
