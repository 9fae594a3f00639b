"""Utilities for applying NumPy and Arrow functions to DataFrame text in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graphtables.llm.common.arrays import chunk_by_size

MEGABYTE = 2**20

# Per-task memory usage is a small multiple of this size or of the longest text, if that is larger.
SLICE_BYTES = 2 * MEGABYTE

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]]


def column(name: str) -> Column:
    """Return a reference to the named column, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def map_batches(
    rows: DataFrame, batch_fn: BatchFunction, schema: str | StructType
) -> DataFrame:
    """Wrap `mapInArrow` so that `batch_fn` can yield sequences of columns in `schema` order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in batch_fn(batch for batch in batches if batch.num_rows):
            arrays = [
                _to_arrow_array(*pair)
                for pair in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_text_batches(
    rows: DataFrame,
    batch_fn: BatchFunction,
    schema: str | StructType,
    keep: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Call `batch_fn` once per task on size-bounded row batches of the `keep` and `text` columns."""

    def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for start, stop in chunk_by_size(text_sizes, slice_bytes):
                yield batch.slice(start, stop - start)

    text_col = make_valid_utf8(col("text").cast("string")).alias("text")
    projected_df = rows.select(*keep, text_col)
    return map_batches(
        projected_df, lambda batches: batch_fn(slice_batches(batches)), schema
    )


def annotate(
    docs_df: DataFrame,
    annotate_fn: Callable[[pa.Array], Sequence],
    annotation_ddl: str,
    keep: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return one row per document with the `keep` columns followed by the annotation columns.

    `annotate_fn` maps an array of texts to one column per field in `annotation_ddl`. An annotation
    replaces any `keep` column with the same name. Does not trigger a shuffle.
    """
    return annotate_with_setup(
        docs_df,
        tuple,
        lambda _, texts: annotate_fn(texts),
        annotation_ddl,
        keep,
        slice_bytes,
    )


def annotate_with_setup(
    docs_df: DataFrame,
    setup_fn: Callable[[], Any],
    annotate_fn: Callable[[Any, pa.Array], Sequence],
    annotation_ddl: str,
    keep: Sequence[str],
    slice_bytes: int,
) -> DataFrame:
    """Like `annotate`, but also pass `annotate_fn` the result of `setup_fn`, cached per task."""
    annotation_schema = StructType.fromDDL(annotation_ddl)
    keep = [name for name in keep if name.lower() not in annotation_schema.names]
    schema = StructType(
        [*docs_df.select(*map(column, keep)).schema, *annotation_schema]
    ).toNullable()
    # Alias the passthrough columns because `mapInArrow` cannot quote column names.
    aliases = {name: f"kept_{i}" for i, name in enumerate(keep) if name != "text"}

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        cached_setup = cache(setup_fn)
        for batch in batches:
            passthrough_cols = [batch[aliases.get(name, name)] for name in keep]
            yield *passthrough_cols, *annotate_fn(cached_setup(), batch["text"])

    projected_df = docs_df.select(
        "text", *(column(name).alias(alias) for name, alias in aliases.items())
    )
    return map_text_batches(
        projected_df, annotate_batches, schema, list(aliases.values()), slice_bytes
    )


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
