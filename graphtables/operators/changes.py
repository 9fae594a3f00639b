"""Incremental updates to a stored link graph from change feeds and newer snapshots.

A feed has rows of `change_id, changed_at, received_at, op, src, dst`, which may arrive late or be
duplicated.

A *link table* has one row per `src, dst` with its number of `copies` and the `changed_at` and
`change_id` of its latest change. A removed link remains as a tombstone with zero copies, so that an
older, late-arriving addition cannot restore it.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from graphtables.operators.structure import flag_known_endpoints
from graphtables.plans.grouping import aggregate_packed
from graphtables.plans.skew import union_all

ADD, REMOVE = "add", "remove"
ACCEPTED = "accepted"
LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)


def rejection_reason() -> Column:
    """Return a change's rejection reason, "bad_op" or "null_end", or null if it is valid."""
    is_invalid_op = col("op").isNull() | ~col("op").isin(ADD, REMOVE)
    return when(is_invalid_op, "bad_op").when(
        col("src").isNull() | col("dst").isNull(), "null_end"
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that can be applied."""
    return changes.filter(rejection_reason().isNull())


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the deduplicated invalid changes with their rejection `reason`."""
    return (
        changes.filter(rejection_reason().isNotNull())
        .distinct()
        .withColumn("reason", rejection_reason())
    )


def validate_changes(changes: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add a `verdict` and a `late` flag to each change. Late arrival does not cause rejection.

    The verdict is the `rejection_reason`, else "unknown_src" or "unknown_dst", else "accepted".
    """
    endpoint_error = when(~col("src_known"), "unknown_src").when(
        ~col("dst_known"), "unknown_dst"
    )
    return flag_known_endpoints(changes, vertices).select(
        *changes.columns,
        coalesce(rejection_reason(), endpoint_error, lit(ACCEPTED)).alias("verdict"),
        (col("received_at") > col("changed_at") + lit(LATE_ARRIVAL_THRESHOLD)).alias(
            "late"
        ),
    )


def build_link_table(links: DataFrame) -> DataFrame:
    """Build an initial link table from raw edge rows, dropping those with a null endpoint."""
    return (
        links.dropna(subset=["src", "dst"])
        .groupBy("src", "dst")
        .agg(count("*").alias("copies"))
        .withColumn("changed_at", lit(None).cast("timestamp_ntz"))
        .withColumn("change_id", lit(None).cast("bigint"))
    )


def as_link_rows(changes: DataFrame) -> DataFrame:
    """Convert valid changes to link table rows: one copy for an addition, zero for a removal."""
    copies = (col("op") == ADD).cast("bigint").alias("copies")
    return valid_changes(changes).select(
        "src", "dst", copies, "changed_at", "change_id"
    )


def get_latest_per_link(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest row per link by `changed_at`, then `change_id`, plus any `extra_aggs`."""
    fields = ("changed_at", "change_id", "copies")
    latest = F.max(struct(*fields))
    return rows.groupBy("src", "dst").agg(
        *(latest[name].alias(name) for name in fields), *extra_aggs
    )


def apply_changes(link_table: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change feed into a link table. The merge is idempotent and order-independent."""
    updates = as_link_rows(changes)
    # Re-aggregate only the links in the feed, so a small feed avoids shuffling the table.
    changed_keys = updates.select("src", "dst").distinct()
    merged = get_latest_per_link(
        union_all([link_table.join(changed_keys, ["src", "dst"], "left_semi"), updates])
    )
    return union_all(
        [link_table.join(changed_keys, ["src", "dst"], "left_anti"), merged]
    )


def copies_before_and_after(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `src, dst, before, after`: copies per link in raw edge rows and after the feed."""
    before = links.select("src", "dst", lit(1).cast("bigint").alias("before")).dropna()
    latest_changes = get_latest_per_link(as_link_rows(changes)).select(
        "src", "dst", "copies"
    )
    row_count = links.count() + changes.count()
    return aggregate_packed(
        union_all([before, latest_changes]), row_count, before="sum", copies="max"
    ).select(
        "src",
        "dst",
        zeroifnull("before").alias("before"),
        coalesce("copies", "before").alias("after"),
    )


def get_active_links(link_table: DataFrame) -> DataFrame:
    """Return the rows of a link table, excluding tombstones."""
    return link_table.filter(col("copies") > 0)


def upsert_titles(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `line_id, id, title` rows into a table of unique `id, title`.

    For each id, the incoming row with the highest `line_id` is used. `action` records the outcome:
    "inserted", "updated", "unchanged" or "kept" (absent from `incoming`).
    """
    latest = incoming.groupBy("id").agg(max_by(struct("title"), "line_id").alias("new"))
    joined = existing.select("id", struct("title").alias("old")).join(
        latest, "id", "full"
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(col("old.title").eqNullSafe(col("new.title")), "unchanged")
        .otherwise("updated")
    )
    title = coalesce("new", "old")["title"]
    return joined.select("id", title.alias("title"), action.alias("action"))


def link_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return `src, added, removed, kept`: a diff of distinct targets for each source in `new`."""
    snapshots = [
        links.select("src", "dst", lit(is_new).alias("is_new")).dropna()
        for links, is_new in ((old, False), (new, True))
    ]
    in_old, in_new = col("was"), col("now")
    return (
        union_all(snapshots)
        .groupBy("src", "dst")
        .agg(bool_or(~col("is_new")).alias("was"), bool_or("is_new").alias("now"))
        .groupBy("src")
        .agg(
            count_if(~in_old).alias("added"),
            count_if(~in_new).alias("removed"),
            count_if(in_old & in_new).alias("kept"),
        )
        .filter(col("added") + col("kept") > 0)
    )
