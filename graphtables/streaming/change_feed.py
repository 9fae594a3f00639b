"""Streaming jobs over a link change feed that may contain late or duplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from graphtables.operators.changes import (
    ACCEPTED,
    ADD,
    as_link_rows,
    get_latest_per_link,
    validate_changes,
    valid_changes,
)
from graphtables.operators.structure import get_endpoint_ids
from graphtables.plans.scratch import ScratchSpace
from graphtables.plans.skew import top_k, union_all
from graphtables.sources.snapshots import Snapshot
from graphtables.sources.tables import table_schema
from graphtables.streaming.job import IncrementalTable, StreamJob


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by `change_id`.

    No watermark is set because late events must not be dropped. The state store therefore retains
    every id seen, evenly partitioned by id; `build_session` configures it to keep state on disk.
    """
    return changes.dropDuplicates(["change_id"])


class LinkStateStream(StreamJob):
    """Maintains `src, dst, present, change_id, changes` for every link that has ever changed.

    A link's state comes from its latest change by event time, regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "src string, dst string, changed_at timestamp_ntz, change_id bigint, "
            "copies bigint, changes bigint"
        )
        self._links = IncrementalTable(self.store, "links", schema, self._merge)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_changes(as_link_rows(stream))

    def apply(self, batch: DataFrame, draft: Snapshot) -> None:
        self._links.add(draft, self._merge(batch.withColumn("changes", lit(1))))

    def result(self) -> DataFrame:
        is_present = (col("copies") > 0).alias("present")
        return self._links.read().select(
            "src", "dst", is_present, "change_id", "changes"
        )

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        return get_latest_per_link(rows, F.sum("changes").alias("changes"))


class DailyTopTargetsStream(StreamJob):
    """Maintains `change_date, position, dst, additions`: the daily top `k` targets by links added.

    Each batch re-ranks only the dates it affects, no matter how old they are.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 10) -> None:
        super().__init__(spark, folder)
        self._k = k
        self._counts = IncrementalTable(
            self.store,
            "additions",
            "change_date date, dst string, additions bigint",
            lambda df: df.groupBy("change_date", "dst").agg(
                F.sum("additions").alias("additions")
            ),
        )
        self._ranking = IncrementalTable(
            self.store,
            "ranking",
            "change_date date, position int, dst string, additions bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        additions = valid_changes(stream).filter(col("op") == ADD)
        change_date = col("changed_at").cast("date").alias("change_date")
        return deduplicate_changes(additions.select("change_id", change_date, "dst"))

    def apply(self, batch: DataFrame, draft: Snapshot) -> None:
        with ScratchSpace(self.spark) as scratch:
            aggregated = batch.groupBy("change_date", "dst").agg(
                count("*").alias("additions")
            )
            batch_counts = scratch.store(aggregated).rows
            affected_dates = scratch.store(
                batch_counts.select("change_date").distinct()
            ).rows
            self._counts.add(draft, batch_counts)
            counts = self._counts.read(draft).join(
                affected_dates, "change_date", "left_semi"
            )
            ranked = top_k(
                counts, [desc("additions"), "dst"], self._k, per=["change_date"]
            )
            unchanged = self._ranking.read(draft).join(
                affected_dates, "change_date", "left_anti"
            )
            self._ranking.replace(draft, union_all([unchanged, ranked]))

    def result(self) -> DataFrame:
        return self._ranking.read()


class ChangeValidationStream(StreamJob):
    """Appends deduplicated changes, with their `verdict`, to `accepted` or `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str, vertices: DataFrame) -> None:
        super().__init__(spark, folder)
        self._ids = self.fixed("ids", vertices.select("id").dropna().distinct()).rows
        schema = f"{table_schema('link_changes')}, verdict string, late boolean"
        self.accepted = IncrementalTable(self.store, "accepted", schema)
        self.quarantine = IncrementalTable(self.store, "quarantine", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_changes(stream)

    def apply(self, batch: DataFrame, draft: Snapshot) -> None:
        with ScratchSpace(self.spark) as scratch:
            # Adaptive query execution is disabled for stateful batches. Materialize the batch as
            # a regular table so that Spark can split joins skewed by a hot target.
            changes = scratch.store(batch).rows
            referenced_ids = self._ids.join(
                scratch.store(get_endpoint_ids(changes)).rows, "id", "left_semi"
            )
            validated = scratch.store(validate_changes(changes, referenced_ids)).rows
            self.accepted.add(draft, validated.filter(col("verdict") == ACCEPTED))
            self.quarantine.add(draft, validated.filter(col("verdict") != ACCEPTED))

    def result(self) -> DataFrame:
        return union_all([self.accepted.read(), self.quarantine.read()])
