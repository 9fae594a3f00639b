"""Publish job output atomically as versioned snapshots.

Each run writes its tables to a new versioned subdirectory and commits by adding a manifest.
Readers use the highest committed version. A rerun therefore supersedes earlier output without
overwriting it, and partial output from an interrupted run is ignored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from graphtables.plans.scratch import MaterializedTable, write_table
from graphtables.sources.folders import HadoopPath

MANIFEST = "_manifest.json"
_SNAPSHOT_NAME_PATTERN = re.compile(r"\d{10}-[0-9a-f]{8}")


@dataclass
class Snapshot:
    """A set of tables written together, with JSON metadata in `notes`.

    `parts` maps each incrementally written table to the snapshots that hold its parts, along with
    the number of times each part has been compacted.
    """

    spark: SparkSession
    path: str
    number: int
    notes: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, Any] = field(default_factory=dict)
    parts: dict[str, dict[str, int]] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The snapshot's unique directory name."""
        return self.path.rpartition("/")[2]

    def folder(self, name: str) -> str:
        """Return the path of the table or text directory `name`."""
        return f"{self.path}/{name}"

    def schema(self, name: str) -> StructType:
        """Return the schema that table `name` was written with."""
        return StructType.fromJson(self.schemas[name])

    def read(self, name: str) -> DataFrame:
        """Read table `name` using its stored schema."""
        return self.spark.read.schema(self.schema(name)).parquet(self.folder(name))

    def write(
        self, name: str, rows: DataFrame, folders: Sequence[str] = (), **metrics: Column
    ) -> MaterializedTable:
        """Write a Parquet table, passing `folders` and `metrics` through to `write_table`."""
        self.schemas[name] = rows.schema.jsonValue()
        return write_table(self.spark, rows, self.folder(name), folders, **metrics)

    def write_text(self, name: str, lines: DataFrame) -> None:
        """Write a directory of text files, preserving sort order across the part files."""
        lines.write.text(self.folder(name))


class SnapshotStore:
    """A directory of snapshots. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._published_here: list[Snapshot] = []

    def latest(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None if there is none."""
        names = filter(
            _SNAPSHOT_NAME_PATTERN.fullmatch,
            HadoopPath(self.spark, self.folder).names(),
        )
        for name in sorted(names, reverse=True):
            path = f"{self.folder}/{name}"
            manifest = HadoopPath(self.spark, f"{path}/{MANIFEST}")
            if manifest.exists():
                return Snapshot(self.spark, path, **json.loads(manifest.read_text()))
        return None

    @contextmanager
    def publish(
        self, after: Snapshot | None = None, **notes: Any
    ) -> Iterator[Snapshot]:
        """Yield an empty snapshot and commit it as the latest if the block succeeds.

        Pass the latest snapshot as `after`, if known, to avoid looking it up.
        """
        after = after or self.latest()
        version, parts = (after.number + 1, dict(after.parts)) if after else (0, {})
        path = f"{self.folder}/{version:010}-{uuid4().hex[:8]}"
        staged = Snapshot(self.spark, path, version, notes, parts=parts)
        yield staged
        manifest = {
            name: getattr(staged, name)
            for name in ("number", "notes", "schemas", "parts")
        }
        HadoopPath(self.spark, f"{path}/{MANIFEST}").create_text(json.dumps(manifest))
        self._published_here.append(staged)

    def drop_superseded(self, keep: int = 1) -> None:
        """Delete superseded snapshots published by this instance.

        Retains its last `keep` snapshots and any snapshots they reference.
        """
        recent = self._published_here[-keep:]
        retained_names = {snapshot.name for snapshot in recent}
        retained_names.update(
            *(names for snapshot in recent for names in snapshot.parts.values())
        )
        for snapshot in [
            s for s in self._published_here if s.name not in retained_names
        ]:
            HadoopPath(self.spark, snapshot.path).remove()
            self._published_here.remove(snapshot)
