"""End-to-end batch jobs. Each reads an input directory and publishes one output snapshot."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from graphtables.jobs import analysis, layouts, loading, records, resumable
from graphtables.plans.scratch import temporary_results
from graphtables.sources.snapshots import Snapshot

JOBS: dict[str, Callable[..., Snapshot | None]] = {
    "number_link_graph": loading.number_link_graph,
    "social_graph_listing": loading.store_social_graph,
    "social_subgraph": loading.store_friend_subgraph,
    "load_link_dump": loading.load_link_dump,
    "upsert_articles": loading.upsert_articles,
    "merge_link_changes": loading.merge_link_changes,
    "link_history": records.build_link_history,
    "shard_graph": layouts.shard_graph,
    "prepare_link_graph": layouts.prepare_link_graph,
    "prepare_cost_graph": layouts.prepare_cost_graph,
    "prepared_pagerank": layouts.rank_prepared,
    "prepared_routes": layouts.route_prepared,
    "pagerank": resumable.rank_articles,
    "shortest_costs": resumable.compute_costs,
}


def run_job(
    name: str | None,
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    **options: Any,
) -> Snapshot | None:
    """Run the named job and return its published snapshot, or None if told to stop early."""
    if name not in JOBS:
        message = f"unknown job {name!r}" if name else "no job name given"
        raise ValueError(f"{message}; choose one of {', '.join(JOBS)}")
    with temporary_results():
        return JOBS[name](spark, input_dir, output_dir, **options)
