"""Long-running iterative jobs that checkpoint their state and resume after an interruption.

Checkpoints are written to `<output_dir>/progress`; results are published to `output_dir` only on
completion. A run depends only on its input and that directory, so a different Spark application can
resume it. Checkpoints created with different inputs or settings are rejected, and rerunning a
completed job publishes nothing new.
`stop_after` ends a run early, for example to fit a maintenance window.
"""

import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, lit

from graphtables.datasets import read_cost_graph, read_link_graph
from graphtables.operators.flow import PageRankSolver
from graphtables.operators.paths import (
    build_cost_relaxation,
    resolve_source,
    build_seed_state,
    zero_cost,
)
from graphtables.operators.ranking import RESET_PROB, validate_pagerank_params
from graphtables.plans.loops import (
    ACTIVE_COLUMN,
    CONVERGENCE_CHECKPOINT_INTERVAL,
    chain_steps,
)
from graphtables.plans.scratch import ScratchSpace
from graphtables.sources.snapshots import Snapshot, SnapshotStore
from graphtables.sources.tables import fingerprint_tables


class CheckpointStore:
    """Checkpoints for one computation, all created with the same `inputs` and `settings`."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        inputs: Mapping[str, str],
        **settings: Any,
    ) -> None:
        self._store = SnapshotStore(spark, f"{output_dir}/progress")
        self._results = SnapshotStore(spark, output_dir)
        self._origin = {"inputs": dict(inputs), "settings": settings}
        self.last = self._store.latest()
        for name, expected in self._origin.items():
            if self.last and (actual := self.last.notes.get(name)) != expected:
                raise ValueError(
                    f"the save in {output_dir} was made with the {name} {actual}, not {expected}"
                )

    @property
    def iteration(self) -> int:
        """The last fully checkpointed iteration, or 0 if there is no checkpoint."""
        return self.last.notes["iteration"] if self.last else 0

    def state(self) -> DataFrame:
        """Read the vertex state from the latest checkpoint."""
        return self.last.read("state")

    def save(self, state: DataFrame, num_steps: int, **metrics: Column) -> None:
        """Checkpoint `state` after `num_steps` more iterations and add `metrics` to its notes."""
        with self._store.publish(
            iteration=self.iteration + num_steps, **self._origin
        ) as checkpoint:
            checkpoint.notes.update(checkpoint.write("state", state, **metrics).metrics)
        self.last = checkpoint
        self._store.drop_superseded()

    def publish(self, name: str, rows: DataFrame, **notes: Any) -> Snapshot:
        """Publish the result table for the latest checkpoint, unless it is already published."""
        output = self._results.latest()
        if output is None or output.notes.get("save") != self.last.name:
            with self._results.publish(save=self.last.name, **notes) as output:
                output.write(name, rows)
        return output


def rank_articles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    reset_prob: float = RESET_PROB,
    max_iter: int = 15,
    save_every: int = 5,
    stop_after: int | None = None,
) -> Snapshot | None:
    """Compute PageRank for all articles, resuming from the latest checkpoint if one exists.

    Publishes `ranks` (id, pagerank). The `resumed_after` note records the iteration that this run
    resumed from.
    """
    validate_pagerank_params([reset_prob], [max_iter])
    _validate_checkpoint_interval(save_every)
    fingerprints = fingerprint_tables(spark, input_dir, "articles", "links")
    checkpoints = CheckpointStore(
        spark, output_dir, fingerprints, reset_prob=reset_prob
    )
    resumed_after = checkpoints.iteration
    if resumed_after > max_iter:
        raise ValueError(
            f"the save in {output_dir} is already past iteration {max_iter}"
        )
    stop_iter = max_iter if stop_after is None else min(stop_after, max_iter)
    if checkpoints.iteration < stop_iter:
        with ScratchSpace(spark) as scratch:
            saved_state = checkpoints.state() if checkpoints.last else None
            solver = PageRankSolver(
                scratch, read_link_graph(spark, input_dir), start=saved_state
            )
            while checkpoints.iteration < stop_iter:
                num_steps = min(save_every, stop_iter - checkpoints.iteration)
                for _ in range(num_steps):
                    solver.step(reset_prob)
                checkpoints.save(solver.rows("rank"), num_steps, mean=avg("rank"))
    if checkpoints.iteration < max_iter:
        return None
    pagerank = col("rank") / lit(checkpoints.last.notes["mean"])
    ranks = checkpoints.state().select("id", pagerank.alias("pagerank"))
    return checkpoints.publish("ranks", ranks, resumed_after=resumed_after)


def compute_costs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    source: int | None = None,
    save_every: int = CONVERGENCE_CHECKPOINT_INTERVAL,
    stop_after: int | None = None,
) -> Snapshot | None:
    """Compute shortest-path costs from the source, resuming from a checkpoint if one exists.

    Publishes `costs` (id, cost) only after convergence. Shortcuts speed up traversal of long
    chains; iterations from earlier runs count towards the decision to compute them.
    """
    _validate_checkpoint_interval(save_every)
    graph = read_cost_graph(spark, input_dir)
    source = resolve_source(graph, source)
    fingerprints = fingerprint_tables(
        spark, input_dir, "valued_vertices", "weighted_edges"
    )
    checkpoints = CheckpointStore(spark, output_dir, fingerprints, source=source)
    stop_iter = math.inf if stop_after is None else stop_after

    def get_active_count() -> int:
        return checkpoints.last.notes["improved"] if checkpoints.last else 1

    if get_active_count():
        with ScratchSpace(spark) as scratch:
            relaxation = build_cost_relaxation(scratch, graph)
            initial_state, num_steps = (
                build_seed_state(graph, source, cost=zero_cost(graph)),
                checkpoints.iteration,
            )
            while get_active_count() and checkpoints.iteration < stop_iter:
                relaxation.after_steps(scratch, get_active_count(), num_steps)
                num_steps = min(save_every, stop_iter - checkpoints.iteration)
                state = chain_steps(
                    checkpoints.state() if checkpoints.last else initial_state,
                    relaxation.step,
                    num_steps,
                )
                checkpoints.save(state, num_steps, improved=count_if(ACTIVE_COLUMN))
    if get_active_count():
        return None
    reachable_costs = checkpoints.state().select("id", "cost")
    return checkpoints.publish(
        "costs", graph.ids().join(reachable_costs, "id", "left"), source=source
    )


def _validate_checkpoint_interval(save_every: int) -> None:
    if save_every < 1:
        raise ValueError(f"save_every must be at least 1, not {save_every}")
