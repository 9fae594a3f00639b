"""Shared streaming infrastructure: exactly-once processing with one snapshot per micro-batch."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from graphtables.plans.scratch import MaterializedTable, temporary_results
from graphtables.sources.snapshots import Snapshot, SnapshotStore

COMPACTION_INTERVAL = 8

# Number of subsequent batches for which an already opened result remains readable.
RETAINED_BATCHES = 16


class IncrementalTable:
    """A persisted table to which each batch appends its new rows as a separate part.

    `merge` combines rows with the same key on read, and must give the same result when some rows
    have already been merged. Once a generation reaches `compact_every` parts, the next batch
    compacts them into one. The part count and write amplification therefore grow logarithmically
    with the number of batches. The latest manifest lists all parts.
    """

    def __init__(
        self,
        store: SnapshotStore,
        name: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self._store = store
        self._name = name
        self._schema = schema
        self._merge = merge
        self._compact_every = compact_every

    def add(self, draft: Snapshot, rows: DataFrame) -> None:
        """Append a batch's rows to its draft snapshot, compacting older parts if needed."""
        parts, generation = draft.parts.get(self._name, {}), 0
        while list(parts.values()).count(generation) >= self._compact_every:
            generation += 1
        if parts_to_compact := [
            name for name, part_gen in parts.items() if part_gen < generation
        ]:
            rows = self._merge(self._read_parts(parts_to_compact).unionByName(rows))
        draft.write(self._name, rows)
        retained = {
            name: part_gen for name, part_gen in parts.items() if part_gen >= generation
        }
        draft.parts[self._name] = {**retained, draft.name: generation}

    def replace(self, draft: Snapshot, rows: DataFrame) -> None:
        """Overwrite the table with `rows` as of this batch."""
        draft.write(self._name, rows)
        draft.parts[self._name] = {draft.name: 0}

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the table as of `snapshot`, which may be a draft and defaults to the latest."""
        snapshot = snapshot or self._store.latest()
        return self._merge(
            self._read_parts(snapshot.parts.get(self._name) if snapshot else ())
        )

    def stored_rows(self, snapshot: Snapshot) -> int:
        """Count the rows in this table's parts as of `snapshot`, before merging."""
        return self._read_parts(snapshot.parts.get(self._name)).count()

    def _read_parts(self, part_names: Collection[str] | None) -> DataFrame:
        if not part_names:
            return self._store.spark.createDataFrame([], self._schema).limit(0)
        reader = self._store.spark.read.schema(self._schema)
        return reader.parquet(
            *(f"{self._store.folder}/{name}/{self._name}" for name in part_names)
        )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and results under `folder`.

    After a failure, Spark retries the last batch with the same batch id. All tables of batch n are
    published atomically as snapshot n, so a retry is detected and leaves the results unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.store = SnapshotStore(spark, f"{folder}/batches")
        self._folder = folder
        self._published: Snapshot | None = None

    def fixed(self, name: str, rows: DataFrame) -> MaterializedTable:
        """Return a static input, computed and persisted only by the first job on this folder."""
        store = SnapshotStore(self.spark, f"{self._folder}/fixed/{name}")
        if (snapshot := store.latest()) is None:
            with store.publish() as snapshot:
                snapshot.notes["rows"] = snapshot.write(name, rows).count
        return MaterializedTable(
            snapshot.folder(name), snapshot.read(name), snapshot.notes["rows"], {}
        )

    def close(self) -> None:
        """Release resources held between batches. Call this after stopping a started job."""
        self._published = None

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, including any stateful operators."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, draft: Snapshot) -> None:
        """Apply one batch to its draft snapshot. A stateful `batch` must be read only once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume processing `stream`. Keyword arguments configure Spark's trigger."""
        writer = self.prepare(stream).writeStream.foreachBatch(self._apply_once)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self._folder}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        with closing(self):
            self.start(stream, availableNow=True).awaitTermination()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        latest = self._published or self.store.latest()
        expected_id = latest.number + 1 if latest else 0
        if batch_id == expected_id:
            with temporary_results(), self.store.publish(latest) as draft:
                self.apply(batch, draft)
            self._published = draft
            self.store.drop_superseded(keep=RETAINED_BATCHES)
        elif batch_id == expected_id - 1:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"got batch {batch_id}, but {self.store.folder} needs {expected_id} next"
            )
