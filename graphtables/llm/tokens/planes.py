"""Shard file format: token ids in fixed-size blocks, transposed into planes and compressed.

Plane `p` of a block holds byte or bit `p` of each id. High-order planes have low entropy and
compress far better separately; planes above a block's largest id are omitted. All integers are
little-endian.

    chunks       per block, one zstandard frame for each plane
    documents    a `DOCUMENT_DTYPE` record for each document, in order
    chunk index  a `CHUNK_DTYPE` record for each block, for random access to any range of ids
    footer       a `FOOTER_DTYPE` record
"""

import zlib
from typing import BinaryIO

import numpy as np
import zstandard

from graphtables.llm.common.arrays import lengths_to_offsets

MAGIC = b"IDPLANE1"
ID_DTYPE = np.dtype("<u4")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u8")])
CHUNK_DTYPE = np.dtype(
    [("offset", "<u8"), ("n_ids", "<u4"), ("crc32", "<u4"), ("planes", "<u4", 32)]
)
FOOTER_DTYPE = np.dtype(
    [
        ("documents", "<u8"),
        ("chunks", "<u8"),
        ("block_ids", "<u4"),
        ("plane_bits", "<u4"),
        ("tables_crc32", "<u4"),
        ("magic", "S8"),
    ]
)


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Split a block of ids into byte planes or bit planes, least significant first."""
    shifts = range(0, int(ids.max()).bit_length(), plane_bits)
    planes = [(ids >> shift & 2**plane_bits - 1).astype(np.uint8) for shift in shifts]
    return [
        (np.packbits(plane) if plane_bits == 1 else plane).tobytes() for plane in planes
    ]


def from_planes(planes: list[bytes], count: int, plane_bits: int) -> np.ndarray:
    """Reconstruct `count` ids from their planes. This is the inverse of `to_planes`."""
    ids = np.zeros(count, ID_DTYPE)
    for index, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        values = np.unpackbits(values, count=count) if plane_bits == 1 else values
        ids |= values.astype(ID_DTYPE) << index * plane_bits
    return ids


class ShardWriter:
    """Appends documents to a stream, buffering less than one block of ids."""

    def __init__(self, stream: BinaryIO, block_ids: int, plane_bits: int) -> None:
        self._stream = stream
        self._block_ids = block_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor()
        self._pending = np.zeros(0, ID_DTYPE)
        self._documents, self._chunks = [], []
        self.n_documents = self.n_ids = 0

    def append(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append `DOCUMENT_DTYPE` records and their concatenated token ids."""
        self._documents.append(documents.tobytes())
        self.n_documents += len(documents)
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids.astype(ID_DTYPE)])
        while len(self._pending) >= self._block_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush the final partial block, then write the metadata tables and footer."""
        if len(self._pending):
            self._write_chunk()
        tables = (
            b"".join(self._documents) + np.array(self._chunks, CHUNK_DTYPE).tobytes()
        )
        sizes = (self.n_documents, len(self._chunks), self._block_ids, self._plane_bits)
        self._stream.write(
            tables
            + np.array((*sizes, zlib.crc32(tables), MAGIC), FOOTER_DTYPE).tobytes()
        )

    def _write_chunk(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_ids])
        frames = [
            self._compressor.compress(plane)
            for plane in to_planes(block, self._plane_bits)
        ]
        frame_sizes = np.zeros(CHUNK_DTYPE["planes"].shape, ID_DTYPE)
        frame_sizes[: len(frames)] = [len(frame) for frame in frames]
        self._chunks.append(
            (self._stream.tell(), len(block), zlib.crc32(block), frame_sizes)
        )
        self._stream.write(b"".join(frames))


class ShardReader:
    """Random-access reader for a shard in a seekable stream; corrupt data raises `ValueError`."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        footer_offset = stream.seek(0, 2) - FOOTER_DTYPE.itemsize
        footer_bytes = self._bytes_at(max(footer_offset, 0), FOOTER_DTYPE.itemsize)
        if footer_offset < 0 or not footer_bytes.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        footer = np.frombuffer(footer_bytes, FOOTER_DTYPE)[0].item()
        n_documents, n_chunks, self._block_ids, self._plane_bits, checksum, _ = footer
        tables_size = (
            n_documents * DOCUMENT_DTYPE.itemsize + n_chunks * CHUNK_DTYPE.itemsize
        )
        tables = self._bytes_at(footer_offset - tables_size, tables_size)
        if zlib.crc32(tables) != checksum:
            raise ValueError("the shard's tables are damaged")
        self.documents = np.frombuffer(tables, DOCUMENT_DTYPE, n_documents)
        self.chunks = np.frombuffer(
            tables, CHUNK_DTYPE, n_chunks, self.documents.nbytes
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the ids at positions `[start, stop)`, fetching only the chunks that contain them."""
        first_chunk = start // self._block_ids
        last_chunk = (stop - 1) // self._block_ids
        blocks = [
            self._block(chunk) for chunk in self.chunks[first_chunk : last_chunk + 1]
        ]
        offset = first_chunk * self._block_ids
        return np.concatenate([np.zeros(0, ID_DTYPE), *blocks])[
            start - offset : stop - offset
        ]

    def _block(self, chunk: np.void) -> np.ndarray:
        offsets = lengths_to_offsets(np.trim_zeros(chunk["planes"], "b"))
        data = self._bytes_at(int(chunk["offset"]), int(offsets[-1]))
        try:
            planes = [
                zstandard.decompress(data[a:b]) for a, b in zip(offsets, offsets[1:])
            ]
        except zstandard.ZstdError as error:
            raise ValueError(
                f"the chunk at byte {chunk['offset']} is damaged"
            ) from error
        ids = from_planes(planes, int(chunk["n_ids"]), self._plane_bits)
        if zlib.crc32(ids) != chunk["crc32"]:
            raise ValueError(f"the chunk at byte {chunk['offset']} is damaged")
        return ids

    def _bytes_at(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
