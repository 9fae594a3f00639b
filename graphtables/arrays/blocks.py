"""Array representation of the vertices and edges in a block (one graph partition).

A vertex is addressed by its slot, which is its index in the block's `ids`. Hubs are replicated in
the first slots of every block. A block's targets are the distinct destinations of its edges,
ordered with hubs first and the rest by block and slot.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from graphtables.arrays.parcels import (
    from_byte_planes,
    serialize_table,
    to_byte_planes,
    unpack,
)

# Task input: the block's `number` and the named parts assembled for it.
Block = SimpleNamespace
Parts = dict[str, Any]
# (destination block, payload) pairs.
Messages = Iterable[tuple[int, Any]]

PAYLOAD_ROWS = 2**16


def assemble_block(number: int, records: Iterable[tuple[int, Parts]]) -> Block:
    """Build a block from a partition's records."""
    return Block(
        number=number, **{k: v for _, parts in records for k, v in parts.items()}
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten half-open ranges, returning the range index and position of every element."""
    lengths = ends - starts
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return range_idx, np.arange(len(range_idx)) + (ends - np.cumsum(lengths))[range_idx]


def reduce_by_key(
    keys: np.ndarray, values: np.ndarray, merge: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the reduced values per key, in ascending key order."""
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return order[group_starts], merge.reduceat(
        values[..., order], group_starts, axis=-1
    )


def lookup_slots(ids: pa.Array | pa.ChunkedArray, block: Block) -> np.ndarray:
    """Return the slot of each id, or -1 if it is not in the block."""
    return np.array(pc.index_in(ids, value_set=block.ids).fill_null(-1), np.int64)


def split_by_block(values: np.ndarray, bounds: np.ndarray) -> Messages:
    """Split target-ordered values by destination block, broadcasting hub values to all blocks."""
    for receiver, (start, end) in enumerate(pairwise(bounds)):
        if bounds[0] or start < end:
            yield receiver, np.concatenate(
                [values[..., : bounds[0]], values[..., start:end]], -1
            )


def list_vertices(block: Block, hubs: Sequence) -> Parts:
    """Build the block's `ids`, sorting local ids so that slots are stable on recomputation."""
    local_ids = unpack(block.rows)["id"].unique().sort()
    return {"ids": pa.concat_arrays([pa.array(hubs, local_ids.type), local_ids])}


def place_rows(block: Block) -> Parts:
    """Return the block's `size` and, as `placed`, the slots and values of rows with known ids."""
    ids, *columns = unpack(block.rows).columns
    slots = lookup_slots(ids, block)
    arrays = [slots, *(column.to_numpy() for column in columns)]
    return {"size": len(block.ids), "placed": [column[slots >= 0] for column in arrays]}


def list_edges(block: Block, lanes: int) -> Parts:
    """Apply `index_edges` to the rows shuffled to this block."""
    return index_edges(unpack(block.rows), block, lanes)


def index_edges(rows: pa.Table, block: Block, lanes: int) -> Parts:
    """Index edges with a known source, encoding destinations against the sorted `wanted` ids."""
    sources = lookup_slots(rows["src"], block)
    _, dst, dst_block, lane, *weights = rows.filter(sources >= 0).columns
    encoded = dst.combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    block_ids = np.zeros(len(encoded.dictionary), np.int32)
    block_ids[codes] = dst_block.to_numpy()
    targets = pa.table({"home": block_ids, "id": encoded.dictionary})
    order = pc.sort_indices(
        targets, [("home", "ascending"), ("id", "ascending")]
    ).to_numpy()
    columns = [weight.to_numpy() for weight in weights]
    return {
        "wanted": targets.take(order),
        "sources": sources[sources >= 0] * lanes + lane.to_numpy(),
        "source_count": len(block.ids) * lanes,
        "ends": np.argsort(order).astype(np.int32)[codes],
        "weights": np.array(columns).reshape(len(columns), len(codes)),
    }


def ask_for_slots(block: Block, count: int) -> Messages:
    """Request the slot of each distinct destination id from the block that owns it."""
    bounds = np.searchsorted(block.wanted["home"].to_numpy(), np.arange(count + 1))
    for block_id, (start, end) in enumerate(pairwise(bounds)):
        if start < end:
            yield block_id, serialize_table(
                block.wanted.select(["id"]).take(np.arange(start, end))
            )


def find_slots(block: Block, hubs: int) -> Parts:
    """Resolve requested ids to slots, returned in `asked` keyed by requesting block."""
    requested_slots = {}
    if block.inbox:
        requests = [unpack([payload]) for payload in block.inbox.values()]
        slots = lookup_slots(pa.concat_tables(requests)["id"], block).astype(np.int32)
        ends = np.cumsum([len(request) for request in requests])
        requested_slots = dict(
            zip(block.inbox, np.split(slots, ends[:-1]), strict=True)
        )
    return {"asked": requested_slots, "size": len(block.ids), "hubs": hubs}


def tell_slots(block: Block) -> Messages:
    """Respond to `ask_for_slots` with 1-based slots."""
    return [
        (requester, to_byte_planes(slots + np.int64(1)))
        for requester, slots in block.asked.items()
    ]


def link_edges(block: Block, count: int, hubs: int, merge: np.ufunc) -> Parts:
    """Build `links` in CSR format, dropping orphan edges and merging parallel edges.

    `starts` holds each source's offset into `targets` and `weights`. `slots` holds each target's
    slot in its owning block, and `bounds` holds the offsets that split the targets by block.
    """
    slots = from_byte_planes(block.inbox.values(), [np.int64])[0] - 1
    is_non_hub = slots >= hubs
    targets = np.where(is_non_hub, hubs + np.cumsum(is_non_hub) - 1, slots)[block.ends]
    is_valid = targets >= 0
    sources = block.sources[is_valid]
    targets = targets[is_valid]
    unique_idx, weights = reduce_by_key(
        sources << 32 | targets, block.weights[:, is_valid], merge
    )
    block_ids = block.wanted["home"].to_numpy()[is_non_hub]
    links = SimpleNamespace(
        starts=np.searchsorted(
            sources[unique_idx], np.arange(block.source_count + 1)
        ).astype(np.int32),
        targets=targets[unique_idx].astype(np.int32),
        weights=np.ascontiguousarray(weights),
        slots=np.concatenate([np.arange(hubs), slots[is_non_hub]]).astype(np.int32),
        bounds=hubs + np.searchsorted(block_ids, np.arange(count + 1)),
    )
    return {"links": links}


def named_rows(
    block: Block, task: Callable[[Block], Sequence], hubs: int, schema: pa.Schema
) -> Iterator[tuple[bytes]]:
    """Serialize the task's output in batches, mapping the slots in its first column to ids.

    Only block 0 emits the hubs.
    """
    slots, *columns = task(block)
    rows = pa.table([block.ids.take(slots), *columns], schema.names).cast(schema)
    owned_idx = np.flatnonzero(slots >= (hubs if block.number else 0))
    for start in range(0, len(owned_idx), PAYLOAD_ROWS):
        yield (serialize_table(rows.take(owned_idx[start : start + PAYLOAD_ROWS])),)
