"""Utilities for selecting labelled rows and fitting linear models on a bounded sample."""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from graphtables.llm.common.arrays import chunk_by_size, segment_sums
from graphtables.plans.skew import skew_join

# Broadcast up to this many labels (an ID and an integer each) to avoid shuffling the text.
BROADCAST_LABELS = 1_000_000

_HISTORY = 40
_TOLERANCE = 1e-6
_SUFFICIENT_FALL = 1e-4

# A matrix-vector product uses memory for a small multiple of this many entries or the longest row.
_BLOCK_ENTRIES = 2**18

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SampleLimits:
    """Sampling stops once `rows` documents or `text_bytes` is reached. Texts are not truncated."""

    rows: int = 20_000
    text_bytes: int = 48 * 2**20


def deduplicate_labels(labels: DataFrame, name: str) -> DataFrame:
    """Return `doc_id, label` with the highest label for each document, dropping nulls."""
    non_null_df = labels.select("doc_id", col(name).cast("int").alias("label")).dropna()
    return non_null_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def join_labels(docs_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id, text, label` for all labelled documents."""
    texts_df = docs_df.select("doc_id", "text")
    if labels.count() <= BROADCAST_LABELS:
        return texts_df.join(broadcast(labels), "doc_id")
    return skew_join(texts_df, labels, "doc_id")


def sample_labelled_docs(labelled_df: DataFrame, limits: SampleLimits) -> DataFrame:
    """Sample the distinct `draw, text, label` rows with the lowest `draw` hashes, up to `limits`."""
    hashed_df = labelled_df.withColumn("draw", xxhash64("text", "label"))
    sizes_df = hashed_df.groupBy("draw").agg(
        F.max(zeroifnull(octet_length("text"))).alias("size")
    )
    preceding_bytes = F.sum("size").over(Window.orderBy("draw")) - col("size")
    candidates_df = (
        sizes_df.orderBy("draw")
        .limit(limits.rows)
        .withColumn("earlier", preceding_bytes)
    )
    max_hash = (
        candidates_df.filter(col("earlier") < limits.text_bytes)
        .agg(F.max("draw"))
        .first()[0]
    )
    return (
        hashed_df.filter(col("draw") <= lit(max_hash))
        .select("draw", "text", "label")
        .distinct()
    )


@dataclass(frozen=True)
class CsrMatrix:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product `X @ weights`."""
        terms = weights[self.columns]
        terms *= self.values
        return segment_sums(terms, self.offsets)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute the transposed matrix-vector product `X.T @ row_weights`."""
        terms = np.repeat(row_weights, np.diff(self.offsets))
        terms *= self.values
        return np.bincount(self.columns, terms, self.width)


@dataclass(frozen=True)
class ScaledBinaryMatrix:
    """A variant of `CsrMatrix` in which every stored entry of column `j` equals `scales[j]`.

    Per-entry values are not stored, and products are computed in blocks of rows.
    """

    offsets: np.ndarray
    columns: np.ndarray
    scales: np.ndarray

    @property
    def width(self) -> int:
        """The number of columns."""
        return len(self.scales)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product `X @ weights`."""
        scaled_weights = weights * self.scales
        sums = np.zeros(len(self.offsets) - 1)
        for row_slice, offsets, columns in self._blocks():
            sums[row_slice] = segment_sums(scaled_weights[columns], offsets)
        return sums

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute the transposed matrix-vector product `X.T @ row_weights`."""
        sums = np.zeros(self.width)
        for row_slice, offsets, columns in self._blocks():
            np.add.at(
                sums, columns, np.repeat(row_weights[row_slice], np.diff(offsets))
            )
        return sums * self.scales

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for start, stop in chunk_by_size(np.diff(self.offsets), _BLOCK_ENTRIES):
            offsets = self.offsets[start : stop + 1]
            yield slice(start, stop), offsets - offsets[0], self.columns[
                offsets[0] : offsets[-1]
            ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without numerical overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    rows: CsrMatrix | ScaledBinaryMatrix, labels: np.ndarray, l2: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression and return its weights and bias.

    A pseudocount of 0.5 per class keeps the bias finite.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = np.append(rows.times(weights) + bias, bias)
        targets = np.append(labels, 0.5)
        errors = sigmoid(logits) - targets
        loss = (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + l2 / 2 * weights @ weights
        )
        return loss, np.append(
            rows.transposed_times(errors[:-1]) + l2 * weights, errors.sum()
        )

    fitted_params = minimize(objective, np.zeros(rows.width + 1))
    return fitted_params[:-1], float(fitted_params[-1])


def minimize(
    objective: Objective, params: np.ndarray, hessian_diag: ArrayLike = 1.0
) -> np.ndarray:
    """Run L-BFGS from `params` until convergence. `objective` returns the loss and gradient.

    `hessian_diag` estimates the Hessian diagonal and is used only to speed up convergence.
    """
    loss, gradient = objective(params)
    history = deque(maxlen=_HISTORY)
    while np.any(gradient):
        if not np.isfinite(loss):
            raise ArithmeticError("the fit diverged")
        step = -_apply_inverse_hessian(gradient, history, hessian_diag)
        new_loss, new_gradient = objective(params + step)
        while not new_loss <= loss + _SUFFICIENT_FALL * (gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(params + step)
        if loss - new_loss <= _TOLERANCE * max(1.0, abs(new_loss)):
            return params + step
        grad_delta = new_gradient - gradient
        if (curvature := _dot(step, grad_delta)) > 0:
            history.append((step, grad_delta, curvature))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, hessian_diag: ArrayLike
) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / _dot(grad_delta / hessian_diag, grad_delta) / hessian_diag
    for (step, grad_delta, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        direction += step * (alpha - _dot(grad_delta, direction) / curvature)
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threading overhead dominates on a busy machine."""
    return np.einsum("i,i", a, b)
