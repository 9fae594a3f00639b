"""Jobs that build clean tables from raw records and quarantine invalid records."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from graphtables.datasets import read_cost_graph
from graphtables.operators.changes import invalid_changes
from graphtables.operators.history import build_validity_periods
from graphtables.operators.walks import REJECTED, repair_walks
from graphtables.sources.snapshots import Snapshot, SnapshotStore
from graphtables.sources.tables import read_table


def build_link_history(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Build each link's validity periods from the stored links and their change feed.

    Publishes the table `periods` and a `quarantine` of invalid changes.
    """
    links, changes = (
        read_table(spark, input_dir, name) for name in ("links", "link_changes")
    )
    with SnapshotStore(spark, output_dir).publish() as output:
        output.write("periods", build_validity_periods(links, changes))
        output.write("quarantine", invalid_changes(changes))
    return output


def repair_recorded_paths(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Repair recorded paths with missing or unknown stops by filling gaps with shortest paths.

    Publishes `paths` (path_id, status, route, inserted) and a `quarantine` (path_id, reason) of
    paths that cannot be repaired.
    """
    walks = repair_walks(
        read_cost_graph(spark, input_dir), read_table(spark, input_dir, "path_stops")
    )
    is_rejected = col("status") == REJECTED
    with SnapshotStore(spark, output_dir).publish() as output:
        output.write("paths", walks.filter(~is_rejected).drop("reason"))
        output.write(
            "quarantine", walks.filter(is_rejected).select("path_id", "reason")
        )
    return output
