"""Vectorised solver for many small ridge regressions within a single task."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_ridge(sums: np.ndarray, penalties: np.ndarray, rank: int) -> np.ndarray:
    """Solve one system of ridge normal equations per row of `sums`.

    Each row holds `rank` right-hand side values, then the lower triangle of the Gram matrix.
    """
    # Only ratings beyond 1e150 overflow the sums. Affected ids get zero factors, leaving the bias.
    sums = np.where(np.isfinite(sums).all(axis=1, keepdims=True), sums, 0)
    gram_matrices = np.zeros((len(sums), rank, rank))
    gram_matrices[:, *np.tril_indices(rank)] = sums[:, rank:]
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrices)
    eigenvalues = eigenvalues.clip(min=0) + penalties[:, None]
    eigenbasis_coeffs = (
        np.einsum("nij,ni->nj", eigenvectors, sums[:, :rank]) / eigenvalues
    )
    return np.einsum("nij,nj->ni", eigenvectors, eigenbasis_coeffs)


def with_own_solutions(
    batches: Iterator[pa.RecordBatch], regularization: float
) -> Iterator[pa.RecordBatch]:
    """Fit a ridge regression per group and attach the solution to each of the group's rows.

    Each group's rows must be contiguous. The columns are a group key, a passthrough tag, the target
    value and the factors. The solution replaces the factors, and the group key is dropped.
    """
    pending_group = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        group_keys = batch[0].to_numpy()
        last_group_start = int((group_keys == group_keys[-1]).argmax())
        if last_group_start:
            yield _solve_batch(batch[:last_group_start], regularization)
        pending_group = batch[last_group_start:]
    if pending_group is not None:
        yield _solve_batch(pending_group, regularization)


def _solve_batch(batch: pa.RecordBatch, regularization: float) -> pa.RecordBatch:
    group_keys, tags, targets, *factors = (
        column.to_numpy(False) for column in batch.columns
    )
    group_starts = np.flatnonzero(np.r_[True, group_keys[1:] != group_keys[:-1]])
    group_sizes = np.diff(group_starts, append=len(group_keys))
    rank = len(factors)
    with np.errstate(over="ignore", invalid="ignore"):
        terms = [factor * targets for factor in factors]
        terms += [
            factors[row] * factors[column]
            for row, column in zip(*np.tril_indices(rank))
        ]
        sums = np.add.reduceat(terms, group_starts, axis=1).T
    solutions = solve_ridge(sums, regularization * group_sizes, rank).T.repeat(
        group_sizes, axis=1
    )
    return pa.record_batch([tags, targets, *solutions], names=batch.schema.names[1:])
