"""Iterate a step function over vertex state, with periodic checkpoints.

A step must read its input only once. Several steps then chain into one plan of linear size and run
as one query, so the state is written to shared storage only at checkpoints.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if

from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import skew_join, union_all

Step = Callable[[DataFrame], DataFrame]

# State column that flags rows changed by the last step.
ACTIVE_COLUMN = "_active"

# Steps between convergence and the next checkpoint are wasted, so that interval is shorter.
FIXED_CHECKPOINT_INTERVAL = 10
CONVERGENCE_CHECKPOINT_INTERVAL = 6


def chain_steps(state: DataFrame, step: Step, num_steps: int) -> DataFrame:
    """Build a lazy plan that applies `step` to the state `num_steps` times."""
    for _ in range(num_steps):
        state = step(state)
    return state


def run_iterations(
    scratch: ScratchSpace,
    state: DataFrame,
    step: Step,
    num_steps: int,
    checkpoint_interval: int = FIXED_CHECKPOINT_INTERVAL,
    **metrics: Column,
) -> MaterializedTable:
    """Run exactly `num_steps` steps and return the final state with `metrics` computed on it."""
    checkpoint = None
    while checkpoint is None or num_steps > 0:
        checkpoint = scratch.store(
            chain_steps(state, step, min(checkpoint_interval, num_steps)),
            checkpoint,
            **metrics,
        )
        state = checkpoint.rows
        num_steps = num_steps - checkpoint_interval
    return checkpoint


def run_until_converged(
    scratch: ScratchSpace,
    state: DataFrame,
    step: Step,
    or_until: Callable[[MaterializedTable], bool | None] = lambda _: False,
    **metrics: Column,
) -> MaterializedTable:
    """Iterate, with no step limit, until the `active` metric (rows with `ACTIVE_COLUMN` set) is 0.

    `or_until` is called on each unconverged checkpoint. If it returns true, the loop stops there.
    """
    checkpoint = None
    while checkpoint is None or (
        checkpoint.metrics["active"] and not or_until(checkpoint)
    ):
        next_state = chain_steps(state, step, CONVERGENCE_CHECKPOINT_INTERVAL)
        checkpoint = scratch.store(
            next_state, checkpoint, active=count_if(ACTIVE_COLUMN), **metrics
        )
        state = checkpoint.rows
    return checkpoint


def run_until_groups_converged(
    scratch: ScratchSpace, state: DataFrame, step: Step, keys: Sequence[str]
) -> DataFrame:
    """Like `run_until_converged`, for many independent groups identified by `keys`.

    A group with no active rows is removed from the state at the next checkpoint, so slow groups do
    not force converged ones to be reprocessed. The result outlives `scratch`.
    """
    converged, checkpoint = [], None
    while True:
        checkpoint = scratch.store(
            chain_steps(state, step, CONVERGENCE_CHECKPOINT_INTERVAL),
            checkpoint,
            active=count_if(ACTIVE_COLUMN),
        )
        if not checkpoint.metrics["active"]:
            return union_all([*converged, scratch.keep(checkpoint)])
        active_keys = checkpoint.rows.filter(ACTIVE_COLUMN).select(*keys).distinct()
        converged.append(
            scratch.result(skew_join(checkpoint.rows, active_keys, keys, "left_anti"))
        )
        state = skew_join(checkpoint.rows, active_keys, keys, "left_semi")


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    """Apply `func` to independent items concurrently, so one job's stages use another's idle cores."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
