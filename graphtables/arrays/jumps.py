"""One iteration of pointer jumping. Vertices are hash-partitioned into blocks by id."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from graphtables.arrays.blocks import PAYLOAD_ROWS, Block, Messages, Parts
from graphtables.arrays.parcels import (
    from_byte_planes,
    serialize_table,
    to_byte_planes,
    unpack,
)

# About one vertex in this many is sampled as a landmark.
_LANDMARK_INTERVAL = 32


def start_pointers(block: Block) -> Parts:
    """Initialize each vertex's pointer and hop count from `id, parent, home` rows, in id order."""
    rows = unpack(block.rows).sort_by("id")
    ids, parents, block_ids = (
        column.to_numpy().astype(np.int64) for column in rows.columns
    )
    is_unresolved = (ids != parents).astype(np.int64)
    return _state(ids, np.array([parents, block_ids, is_unresolved, is_unresolved]))


def ask_ahead(block: Block, everyone: bool) -> Messages:
    """Request each distinct target's pointer from its owning block, delta-encoding the ids."""
    for block_id, _, target_ids, _ in _build_requests(block, everyone):
        yield block_id, to_byte_planes(np.diff(target_ids, prepend=0))


def tell_ahead(block: Block) -> Messages:
    """Respond to `ask_ahead` with the pointers of the requested vertices."""
    for requester, deltas in block.inbox.items():
        target_ids = np.cumsum(from_byte_planes([deltas], [np.int64])[0])
        yield requester, to_byte_planes(
            *block.pointers.take(np.searchsorted(block.own, target_ids), axis=1)
        )


def jump(block: Block, everyone: bool) -> Parts:
    """Replace pointers with those received from their targets and accumulate the hop counts."""
    pointers = block.pointers.copy()
    for block_id, slots, _, inverse_idx in _build_requests(block, everyone):
        received = np.array(from_byte_planes([block.inbox[block_id]], [np.int64] * 4))[
            :, inverse_idx
        ]
        received[2] += pointers[2, slots]
        pointers[:, slots] = received
    return _state(block.own, pointers)


def list_pointers(block: Block) -> Iterator[tuple[bytes]]:
    """Yield serialized batches of `id, root, depth` rows."""
    rows = pa.table(
        {"id": block.own, "root": block.pointers[0], "depth": block.pointers[2]}
    )
    for start in range(0, len(rows), PAYLOAD_ROWS):
        yield (serialize_table(rows.slice(start, PAYLOAD_ROWS), compression=None),)


def _state(ids: np.ndarray, pointers: np.ndarray) -> Parts:
    """Build the block state for the next iteration.

    The rows of `pointers` are the target, its block, the hop count, and a flag that is set while
    the target is not known to be a root.
    """
    is_waiting = _is_landmark(pointers[0]) & ~_is_landmark(ids)
    is_active = (pointers[3] > 0) & ~is_waiting
    report = int(is_active.sum()), int(pointers[3].sum())
    return {"own": ids, "pointers": pointers, "moving": is_active, "report": report}


def _is_landmark(ids: np.ndarray) -> np.ndarray:
    hashes = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ hashes >> 32) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes < 2**64 // _LANDMARK_INTERVAL


def _build_requests(block: Block, everyone: bool) -> Iterable[tuple]:
    """Yield (block id, requesting slots, distinct targets, inverse indices) per target block."""
    targets, block_ids, _, is_unresolved = block.pointers
    slots = np.flatnonzero(is_unresolved if everyone else block.moving)
    slots = slots[np.argsort(block_ids[slots], kind="stable")]
    blocks, group_starts = np.unique(block_ids[slots], return_index=True)
    for block_id, group_slots in zip(
        blocks.tolist(), np.split(slots, group_starts)[1:], strict=True
    ):
        yield block_id, group_slots, *np.unique(
            targets[group_slots], return_inverse=True
        )
