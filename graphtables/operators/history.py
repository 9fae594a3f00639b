"""Build link validity periods (SCD Type 2) from a snapshot of links and a change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, max_by, when

from graphtables.operators.changes import ADD, valid_changes
from graphtables.plans.skew import union_all, with_lag, with_running_total

_LINK_KEYS = ["src", "dst"]


def build_validity_periods(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `src, dst, period_no, valid_from, valid_to, opened_by, closed_by` for each period.

    Valid changes are applied in `changed_at` order, keeping only the highest `change_id` per link
    and timestamp. Adding an existing link or removing a missing one is a no-op. Each link's periods
    are numbered from 1. The first has a null start if the link is in `links`, and the last has a
    null end if the link still exists. Timestamps are UTC.

    Only changed links are sorted. The sort is range-partitioned, so one link's changes do not have
    to fit in a single task.
    """
    latest_is_add = max_by(col("op") == ADD, "change_id").alias("present")
    deduped_changes = valid_changes(changes).groupBy(*_LINK_KEYS, "changed_at")
    deduped_changes = deduped_changes.agg(
        latest_is_add, F.max("change_id").alias("change_id")
    )
    snapshot = (
        links.select(*_LINK_KEYS).dropna().distinct().withColumn("present", lit(True))
    )
    changed_keys = deduped_changes.select(*_LINK_KEYS).distinct()

    events = union_all(
        [deduped_changes, snapshot.join(changed_keys, _LINK_KEYS, "left_semi")]
    )
    events = with_lag(events, ["changed_at"], "present", "was_present", per=_LINK_KEYS)
    is_present = col("present")
    transitions = events.filter(is_present != col("was_present").eqNullSafe(True))
    transitions = with_running_total(
        transitions, ["changed_at"], is_present.cast("int"), "period_no", per=_LINK_KEYS
    )
    periods = transitions.groupBy(
        *_LINK_KEYS, col("period_no").cast("int").alias("period_no")
    ).agg(
        _utc_to_timestamp(F.max(when(is_present, col("changed_at")))).alias(
            "valid_from"
        ),
        _utc_to_timestamp(F.max(when(~is_present, col("changed_at")))).alias(
            "valid_to"
        ),
        F.max(when(is_present, col("change_id"))).alias("opened_by"),
        F.max(when(~is_present, col("change_id"))).alias("closed_by"),
    )
    unchanged = snapshot.join(changed_keys, _LINK_KEYS, "left_anti").select(
        *_LINK_KEYS, lit(1).alias("period_no")
    )
    return union_all([periods, unchanged])


def _utc_to_timestamp(utc_time: Column) -> Column:
    """Convert a UTC time to a timestamp. A plain cast would use the session time zone."""
    return concat(utc_time.cast("string"), lit("Z")).cast("timestamp")
