"""Write and read a corpus as binary shards of token ids.

A store is a directory containing `shards/`, in the format defined by `planes`, and a Parquet
`manifest` that lists them. Each task attempt writes uniquely named files, and only files in the
manifest are read. A lost executor or speculative task can therefore leave orphaned files, but never
an incorrect or partial store.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from graphtables.llm.common.arrays import (
    chunk_by_size,
    from_list_array,
    lengths_to_offsets,
)
from graphtables.llm.common.batches import MEGABYTE, map_batches, map_text_batches
from graphtables.llm.tokens.byte_bpe import ByteBpe
from graphtables.llm.tokens.planes import (
    DOCUMENT_DTYPE,
    ID_DTYPE,
    ShardReader,
    ShardWriter,
)
from graphtables.plans.scratch import materialize
from graphtables.plans.skew import with_running_total
from graphtables.sources.folders import HadoopPath

_READ_BATCH_TOKENS = 2**20


@dataclass(frozen=True)
class ShardLayout:
    """Ids per block, bits per plane (8 or 1), and the id count that triggers shard rollover."""

    block_ids: int = 2**16
    plane_bits: int = 8
    shard_ids: int = 2**27

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or min(self.block_ids, self.shard_ids) < 1:
            raise ValueError(
                "planes have 1 or 8 bits, and blocks and shards at least one id"
            )


def write_token_store(
    docs: DataFrame,
    tokenizer: ByteBpe,
    store_dir: str,
    end_id: int,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Encode each full text, append `end_id`, and write the ids in ascending `doc_id` order.

    `store_dir` must be new, on a file system accessible to both Spark and PyArrow. Null text is
    treated as empty. Rows with a null `doc_id` sort first, and rows with a duplicate `doc_id` are
    all stored, ordered by text hash.
    """
    location = HadoopPath(docs.sparkSession, store_dir)
    if location.names():
        raise FileExistsError(f"{store_dir} is not empty")
    uri = location.uri()

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        offsets, ids = from_list_array(tokenizer.encode(batch["text"]))
        columns = [
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
            np.diff(offsets) + 1,
        ]
        return np.rec.fromarrays(columns, DOCUMENT_DTYPE), np.insert(
            ids.view(ID_DTYPE), offsets[1:], end_id
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        partition_id = TaskContext.get().partitionId()
        encoded_batches = map(encode_batch, batches)
        for shard_index, first_batch in enumerate(encoded_batches):
            filename = f"{partition_id:06}-{shard_index:03}-{uuid4().hex}.ids"
            writer = _write_shard(
                uri, filename, chain([first_batch], encoded_batches), layout
            )
            yield [partition_id], [shard_index], [filename], [writer.n_documents], [
                writer.n_ids
            ]

    sort_keys = ["doc_id", xxhash64("text")]
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "task int, number int, file string, n_documents long, n_ids long"
    # Materialize first, because range partitioning would otherwise run the write tasks twice.
    shards_df = materialize(
        map_text_batches(sorted_df, write_partition, schema, ["doc_id"], 10 * MEGABYTE)
    )
    manifest_df = with_running_total(
        shards_df, ["task", "number"], col("n_ids"), "stop"
    )
    start = (col("stop") - col("n_ids")).alias("start")
    manifest_df.select("file", start, "n_documents", "n_ids").write.parquet(
        f"{store_dir}/manifest"
    )


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read `doc_id, start, n_tokens, ids` for every document in the store's shard files.

    `start` is the document's global token offset. `ids` holds its token ids, including the
    end-of-document id, as little-endian unsigned 32-bit integers.
    """
    uri = HadoopPath(spark, store_dir).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, shard["file"], shard["start"])

    manifest_df = spark.read.parquet(f"{store_dir}/manifest")
    partitioned_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "start"
    )
    return map_batches(
        partitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shard(
    uri: str,
    filename: str,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    layout: ShardLayout,
) -> ShardWriter:
    """Write encoded batches to one shard until it is full or `batches` is exhausted."""
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(f"{root}/shards")
    with fs.open_output_stream(f"{root}/shards/{filename}") as stream:
        writer = ShardWriter(stream, layout.block_ids, layout.plane_bits)
        for documents, ids in batches:
            writer.append(documents, ids)
            if writer.n_ids >= layout.shard_ids:
                break
        writer.finish()
    return writer


def _read_shard(uri: str, filename: str, shard_offset: int) -> Iterator[Sequence]:
    fs, root = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{root}/shards/{filename}") as stream:
        reader = ShardReader(stream)
        lengths = reader.documents["n_tokens"].astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        for start, stop in chunk_by_size(lengths, _READ_BATCH_TOKENS):
            documents, bounds = reader.documents[start:stop], offsets[start : stop + 1]
            ids = np.split(reader.read(bounds[0], bounds[-1]), bounds[1:-1] - bounds[0])
            doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
            yield doc_ids, shard_offset + bounds[:-1], np.diff(bounds), [
                tokens.tobytes() for tokens in ids
            ]
