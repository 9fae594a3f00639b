"""Replication of vertex rows to the blocks whose edges reference them.

Positions in a block cover its local slots, followed by the ids it requested from any block
(`wanted`).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from graphtables.arrays.blocks import (
    PAYLOAD_ROWS,
    Block,
    Messages,
    Parts,
    index_edges,
    lookup_slots,
)
from graphtables.arrays.parcels import serialize_table, unpack


def keep_edges(block: Block, count: int) -> Parts:
    """Store edge `properties`, endpoint positions (`ends`) and per-block offsets (`first`)."""
    rows, size = unpack(block.rows), len(block.ids)
    rows = rows.filter(lookup_slots(rows["src"], block) >= 0)
    indexed = index_edges(rows.select(range(4)), block, lanes=1)
    order = np.argsort(indexed["sources"])
    targets = indexed["wanted"]
    return {
        "wanted": targets,
        "first": size
        + np.searchsorted(targets["home"].to_numpy(), np.arange(count + 1)),
        "ends": np.array(
            [indexed["sources"][order], size + indexed["ends"][order]], np.int32
        ),
        "properties": [column.take(order) for column in rows.columns[4:]],
    }


def send_copies(block: Block) -> Messages:
    """Send each requesting block a presence bitmap for its requested ids and the matching rows."""
    rows, slots = _get_local_rows(block)
    # The extra last entry is a sentinel for unknown ids, whose slot is -1.
    slot_to_row = np.full(len(block.ids) + 1, -1)
    slot_to_row[slots] = np.arange(len(slots))
    for requester, requested_slots in block.asked.items():
        row_idx = slot_to_row[requested_slots]
        if (has_row := row_idx >= 0).any():
            yield requester, (
                np.packbits(has_row),
                serialize_table(rows.take(row_idx[has_row])),
            )


def take_copies(block: Block, schema: pa.Schema, keep: bool) -> Parts:
    """Store incoming vertex rows in `held`, upserting into the existing rows if `keep` is set.

    `known` flags the positions that have a row, and `fresh` flags those just received.
    """
    incoming = [_get_local_rows(block)]
    for sender, (bitmap, payload) in block.inbox.items():
        positions = block.first[sender] + np.flatnonzero(np.unpackbits(bitmap))
        incoming.append((unpack([payload]), positions))
    existing = [(block.held, np.flatnonzero(block.known))] if keep else []
    tables, positions = zip(*existing, *incoming, strict=True)
    position_to_row = np.full(block.first[-1], -1)
    start = 0
    for table_positions in positions:
        position_to_row[table_positions] = np.arange(
            start, start := start + len(table_positions)
        )
    rows = pa.concat_tables(table.cast(schema, safe=False) for table in tables)
    has_row = position_to_row >= 0
    is_updated = position_to_row >= (len(block.held) if keep else 0)
    return {
        "held": rows.take(position_to_row[has_row]),
        "known": has_row,
        "fresh": is_updated,
    }


def list_own(block: Block) -> Sequence:
    """Return the local slots that have a row, followed by the columns of those rows."""
    slots = np.flatnonzero(block.known[: len(block.ids)])
    return slots, *block.held.slice(0, len(slots)).columns


def list_triplets(
    block: Block, woken: np.ndarray, schema: pa.Schema
) -> Iterator[tuple[bytes]]:
    """Yield serialized batches of triplets: source row, target row and edge properties.

    `woken` is a lookup table that selects the active edges, indexed by the `fresh` flags of the
    source and target.
    """
    ids = pa.chunked_array([block.ids, *block.wanted["id"].chunks]).combine_chunks()
    vertices = block.held.combine_chunks()
    position_to_row = np.cumsum(block.known) - 1
    is_active = woken[*block.fresh[block.ends].view(np.uint8)]
    active_edges = np.flatnonzero(is_active & block.known[block.ends].all(axis=0))
    for start in range(0, len(active_edges), PAYLOAD_ROWS):
        batch_edges, columns = active_edges[start : start + PAYLOAD_ROWS], []
        for positions in block.ends[:, batch_edges]:
            columns += [
                ids.take(positions),
                *vertices.take(position_to_row[positions]).columns,
            ]
        columns += [column.take(batch_edges) for column in block.properties]
        yield (
            serialize_table(
                pa.table(columns, schema.names).cast(schema), compression=None
            ),
        )


def _get_local_rows(block: Block) -> tuple[pa.Table, np.ndarray]:
    rows = unpack(block.rows)
    slots = lookup_slots(rows["id"], block)
    return (
        rows.drop_columns("id").filter(slots >= 0).combine_chunks(),
        slots[slots >= 0],
    )
