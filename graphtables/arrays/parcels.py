"""Columnar serialization that packs many rows into one record to reduce shuffle size."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

# Bytes of input that a task buffers before partitioning it into payloads.
_CHUNK_BYTES = 32 * 2**20


def serialize_table(table: pa.Table, compression: str | None = "zstd") -> bytes:
    """Serialize a table to an Arrow IPC payload. Only shuffled payloads need `compression`."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(payloads: Iterable[bytes]) -> pa.Table:
    """Deserialize one or more payloads into a single table."""
    return pa.concat_tables(
        pa.ipc.open_stream(payload).read_all() for payload in payloads
    )


def packed_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partition rows by the block id in their first column into `block, parcel` records."""
    for chunk in _chunks(batches):
        block_ids, rows = chunk[0].to_numpy(), chunk.remove_column(0).combine_chunks()
        order = np.argsort(block_ids, kind="stable")
        blocks, group_starts = np.unique(block_ids[order], return_index=True)
        payloads = [
            serialize_table(rows.take(row_idx))
            for row_idx in np.split(order, group_starts[1:])
        ]
        yield pa.record_batch({"block": blocks, "parcel": payloads})


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize a column of payloads into record batches."""
    for batch in batches:
        for payload in batch[0]:
            yield from pa.ipc.open_stream(payload.as_py())


def aggregate_table(rows: pa.Table, aggregates: Mapping[str, str]) -> pa.Table:
    """Apply the Arrow `aggregates` to their columns, grouping by all other columns."""
    keys = [name for name in rows.column_names if name not in aggregates]
    aggregated = rows.group_by(keys, use_threads=False).aggregate(
        list(aggregates.items())
    )
    renames = {f"{name}_{aggregate}": name for name, aggregate in aggregates.items()}
    return aggregated.rename_columns(renames).select(rows.column_names)


def merged_and_packed(
    batches: Iterable[pa.RecordBatch], aggregates: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to reduce skew from hot keys, then apply `packed_by_block`."""
    tables = (aggregate_table(pa.table(batch), aggregates) for batch in batches)
    return packed_by_block(batch for table in tables for batch in table.to_batches())


def aggregate_payloads(payloads: pa.Table, aggregates: Mapping[str, str]) -> pa.Table:
    """Deserialize the `parcel` column and aggregate its rows with `aggregate_table`."""
    return aggregate_table(unpack(payloads["parcel"].to_pylist()), aggregates)


def to_byte_planes(*columns: np.ndarray) -> np.ndarray:
    """Split 64-bit columns into one plane per byte position so that unused bytes compress well."""
    planes = np.empty((len(columns), 8, len(columns[0])), np.uint8)
    for i, column in enumerate(columns):
        planes[i] = column.view(np.uint8).reshape(-1, 8).T
    return planes


def from_byte_planes(
    chunks: Iterable[np.ndarray], dtypes: Sequence[np.dtype]
) -> list[np.ndarray]:
    """Concatenate zero or more `to_byte_planes` outputs and decode them into columns."""
    planes = np.concatenate([np.empty((len(dtypes), 8, 0), np.uint8), *chunks], axis=-1)
    return [
        column.T.flatten().view(dtype)
        for column, dtype in zip(planes, dtypes, strict=True)
    ]


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        if (size := size + batch.nbytes) >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
