"""A multilevel minimal perfect hash function (BBHash; Limasset et al., 2017).

Each level hashes the remaining keys into a bit array and assigns those that do not collide. A
key's slot is its rank (the number of preceding set bits), so n keys map exactly to slots 0 to n - 1.
"""

import numpy as np

from graphtables.llm.common.arrays import mix64, lengths_to_offsets

NOT_FOUND = -1

# Bits allocated per remaining key. With 2, each level assigns about 60% of the remaining keys.
_SLOTS_PER_KEY = 2


class PerfectHash:
    """Maps 64-bit integer keys to consecutive slots from 0. `keys` stores them in slot order."""

    def __init__(self, keys: np.ndarray) -> None:
        remaining_keys = np.unique(keys).astype(np.int64)
        self._levels = []
        assigned_keys = [remaining_keys[:0]]
        while len(remaining_keys):
            num_bits = 64 * (_SLOTS_PER_KEY * len(remaining_keys) // 64 + 1)
            positions = _hash_to_slots(remaining_keys, len(self._levels), num_bits)
            has_single_key = np.bincount(positions, minlength=num_bits) == 1
            bitmap = np.packbits(has_single_key, bitorder="little").view("<u8")
            rank_offsets = lengths_to_offsets(np.bitwise_count(bitmap))[:-1] + sum(
                map(len, assigned_keys)
            )
            self._levels.append((bitmap, rank_offsets))
            is_assigned = has_single_key[positions]
            assigned_keys.append(
                remaining_keys[is_assigned][np.argsort(positions[is_assigned])]
            )
            remaining_keys = remaining_keys[~is_assigned]
        self.keys = np.concatenate(assigned_keys)

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, verified against the stored key, or `NOT_FOUND` if unknown."""
        slots = np.full(len(keys), NOT_FOUND)
        pending = np.arange(len(keys))
        for level, (bitmap, rank_offsets) in enumerate(self._levels):
            word_index, bit_index = np.divmod(
                _hash_to_slots(keys[pending], level, 64 * len(bitmap)), 64
            )
            prefix_bits = bitmap[word_index] << (63 - bit_index).astype(np.uint64)
            is_set = prefix_bits >= 2**63
            resolved = pending[is_set]
            pending = pending[~is_set]
            slot = (rank_offsets[word_index] + np.bitwise_count(prefix_bits) - 1)[
                is_set
            ]
            slots[resolved] = np.where(
                self.keys[slot] == keys[resolved], slot, NOT_FOUND
            )
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (
        mix64(mix64(keys.astype(np.uint64)) + np.uint64(level)) % np.uint64(num_bits)
    ).astype(np.int64)
