"""Grouped least-squares regression computed from moments, for any number of groups.

A group's moments are its row count, column means and covariance matrix, with the target as the last column. Spark
computes them with partial aggregation before the shuffle, so a group's rows are never collected in one place. They
are sufficient statistics for both the fit and its error, and the moments of new rows can be merged into saved ones.
NumPy then only processes a small matrix per group, vectorised over each Arrow batch of groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

MOMENTS_TYPE = "struct<n: bigint, mean: array<double>, cov: array<double>>"

# Relative tolerance below which a standard deviation or eigenvalue is treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-13


def aggregate_moments(columns: Sequence[str]) -> Column:
    """Aggregate the moments of ``columns``, which must not contain nulls. The covariance matrix is row-major."""
    means = ", ".join(f"avg({name})" for name in columns)
    # Order each pair consistently so Spark computes the symmetric entries only once.
    covariances = ", ".join(
        f"covar_pop({min(left, right)}, {max(left, right)})"
        for left in columns
        for right in columns
    )
    return expr(
        f"named_struct('n', count(*), 'mean', array({means}), 'cov', array({covariances}))"
    )


def lists_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix. Null lists become rows of zeros."""
    matrix = np.zeros((len(list_array), width))
    matrix[np.asarray(list_array.is_valid())] = np.asarray(
        list_array.flatten()
    ).reshape(-1, width)
    return matrix


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


@dataclass(frozen=True)
class Moments:
    """Moments for a batch of groups along the first axis. Weights are one value per feature, then the intercept."""

    n: np.ndarray
    mean: np.ndarray
    cov: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array, size: int) -> Self:
        """Read a ``MOMENTS_TYPE`` array aggregated over ``size`` columns. Nulls are treated as empty groups."""
        n, mean, cov = column.flatten()
        return cls(
            np.asarray(n.fill_null(0)),
            lists_to_matrix(mean, size),
            lists_to_matrix(cov, size**2).reshape(-1, size, size),
        )

    def to_arrow(self) -> pa.Array:
        """Convert the moments to an Arrow array of ``MOMENTS_TYPE``."""
        cov = self.cov.reshape(-1, self.mean.shape[1] ** 2)
        return pa.StructArray.from_arrays(
            [self.n, matrix_to_lists(self.mean), matrix_to_lists(cov)],
            ["n", "mean", "cov"],
        )

    def merged(self, other: Self) -> Self:
        """Return the combined moments of ``self`` and ``other`` for each group."""
        n = self.n + other.n
        weight = (other.n / np.maximum(n, 1))[:, None, None]
        delta = other.mean - self.mean
        between_cov = weight * (1 - weight) * delta[:, :, None] * delta[:, None, :]
        return Moments(
            n,
            self.mean + weight[:, 0] * delta,
            (1 - weight) * self.cov + weight * other.cov + between_cov,
        )

    def standardised(self, center: np.ndarray, scale: np.ndarray) -> Self:
        """Return the moments after standardising each feature as ``(value - center) / scale``."""
        target_padding = ((0, 0), (0, 1))
        center = np.pad(center, target_padding)
        scale = np.pad(scale, target_padding, constant_values=1.0)
        return Moments(
            self.n,
            (self.mean - center) / scale,
            self.cov / scale[:, :, None] / scale[:, None, :],
        )

    def variances(self) -> np.ndarray:
        """Return each column's population variance, or exactly zero if it is within floating-point error."""
        variances = np.diagonal(self.cov, axis1=1, axis2=2)
        return np.where(
            np.sqrt(np.abs(variances)) > _ROUNDING_TOLERANCE * np.abs(self.mean),
            variances,
            0.0,
        )

    def fit(self, l2_penalty: float = 0.0) -> np.ndarray:
        """Return the weights that minimise the sum of squared errors plus ``l2_penalty`` times their squared norm.

        If the solution is not unique, the minimum-norm one is returned. Collinearity is detected on the correlation
        matrix, so that one high-variance column does not mask the others.
        """
        has_variance = (self.variances() > 0) & np.isfinite(self.variances())
        cov = np.where(
            has_variance[:, :, None] & has_variance[:, None, :] & np.isfinite(self.cov),
            self.cov,
            0.0,
        )
        penalty_matrix = np.multiply.outer(
            l2_penalty / np.maximum(self.n, 1), np.eye(self.mean.shape[1] - 1)
        )
        gram = cov[:, :-1, :-1] + penalty_matrix
        target_cov = cov[:, :-1, -1:]
        scale = np.where(
            has_variance[:, :-1], np.sqrt(np.diagonal(gram, axis1=1, axis2=2)), 1.0
        )[:, :, None]

        eigvals, eigvecs = np.linalg.eigh(gram / scale / scale.mT)
        is_nonzero = (eigvals > _ROUNDING_TOLERANCE)[:, None, :]
        eigvecs = eigvecs / scale
        weights = (eigvecs / np.where(is_nonzero, eigvals[:, None, :], np.inf)) @ (
            eigvecs.mT @ target_cov
        )
        # Eigenvalues are in ascending order, so Q's leading columns span the null space, which affects no prediction.
        null_basis = np.linalg.qr(eigvecs).Q * ~is_nonzero
        weights = (weights - null_basis @ (null_basis.mT @ weights))[:, :, 0]
        return np.column_stack(
            [weights, self.mean[:, -1] - np.vecdot(weights, self.mean[:, :-1])]
        )

    def mse(self, weights: np.ndarray) -> np.ndarray:
        """Return each group's mean squared error for the given weights."""
        residual_coefs = np.column_stack([weights[:, :-1], -np.ones(len(weights))])
        residual_variance = np.einsum(
            "gi,gij,gj->g", residual_coefs, self.cov, residual_coefs
        )
        return (
            np.maximum(residual_variance, 0.0)
            + (np.vecdot(residual_coefs, self.mean) + weights[:, -1]) ** 2
        )
