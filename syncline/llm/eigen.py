"""Compute the leading eigenvalues and eigenvectors of a small symmetric matrix.

The matrix is tridiagonalized with Householder reflections. Eigenvalues are then found by bisection on Sturm
counts, and eigenvectors by inverse iteration. See Golub and Van Loan, "Matrix Computations", chapter 8.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(np.float64).eps

# Inverse iteration needs reorthogonalization when eigenvalues are closer than this fraction of the norm.
_CLUSTER_GAP_THRESHOLD = 1e-3
# The initial interval is at most twice the norm, and each step halves it.
_BISECTION_STEPS = 64
# Shifts are accurate to rounding error, so each step gains nearly full precision.
_INVERSE_ITERATION_STEPS = 4


def compute_top_eigenpairs(
    matrix: np.ndarray, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``n_pairs`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace. Each eigenvector's
    largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max() or 1.0
    tridiagonal = Tridiagonal.of(matrix / scale)
    values = tridiagonal.largest_eigenvalues(min(n_pairs, len(matrix)))
    vectors = tridiagonal.reflect_back(tridiagonal.eigenvectors(values))
    return scale * values, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    )


@dataclass(frozen=True)
class Tridiagonal:
    """A symmetric tridiagonal matrix and the unit Householder vectors used to produce it."""

    diagonal: np.ndarray
    beside: np.ndarray
    normals: list[np.ndarray]

    @classmethod
    def of(cls, matrix: np.ndarray) -> Tridiagonal:
        """Tridiagonalize by zeroing each column below the subdiagonal. Entries should be scaled to at most about 1."""
        work = np.array(matrix, np.float64)
        reflectors = []
        for column in range(len(work) - 2):
            subcolumn = work[column + 1 :, column]
            submatrix = work[column + 1 :, column + 1 :]
            if np.abs(subcolumn[1:]).max() < EPSILON**2:
                continue
            signed_norm = np.copysign(np.linalg.norm(subcolumn), subcolumn[0])
            reflector = np.append(subcolumn[0] + signed_norm, subcolumn[1:])
            reflector /= np.linalg.norm(reflector)
            update = submatrix @ reflector
            update -= (reflector @ update) * reflector
            submatrix -= (
                2 * np.column_stack([reflector, update]) @ np.stack([update, reflector])
            )
            subcolumn[0] = -signed_norm
            reflectors.append(reflector)
        return cls(work.diagonal().copy(), work.diagonal(-1).copy(), reflectors)

    @property
    def norm(self) -> float:
        """An upper bound on the magnitude of every eigenvalue, or 1 for the zero matrix."""
        return (
            float(np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0))
            or 1.0
        )

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift from the negative pivots of the shifted matrix (Sturm count)."""
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        min_pivot = EPSILON**2 * self.norm
        for diag, off_diag in zip(
            self.diagonal, np.append(0, self.beside), strict=True
        ):
            pivots = diag - shifts - off_diag**2 / pivots
            pivots[np.abs(pivots) < min_pivot] = min_pivot
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, n_values: int) -> np.ndarray:
        """Find the ``n_values`` largest eigenvalues by vectorized bisection."""
        n_smaller = len(self.diagonal) - 1 - np.arange(n_values)
        low = np.full(n_values, -self.norm)
        high = np.full(n_values, self.norm)
        for _ in range(_BISECTION_STEPS):
            middle = (low + high) / 2
            is_too_high = self.count_below(middle) > n_smaller
            low = np.where(is_too_high, low, middle)
            high = np.where(is_too_high, middle, high)
        return (low + high) / 2

    def eigenvectors(self, values: np.ndarray) -> np.ndarray:
        """Compute eigenvectors for descending ``values`` by inverse iteration, reorthogonalizing within clusters."""
        vectors = np.random.default_rng(0).standard_normal(
            (len(self.diagonal), len(values))
        )
        cluster_start = 0
        for i, value in enumerate(values):
            if i and values[i - 1] - value > _CLUSTER_GAP_THRESHOLD * self.norm:
                cluster_start = i
            vector = vectors[:, i]
            cluster = vectors[:, cluster_start:i]
            for _ in range(_INVERSE_ITERATION_STEPS):
                # Perturb the shift just past rounding error so no eigenvector of a repeated eigenvalue dominates.
                vector = self._solve(value + 8 * EPSILON * self.norm, vector)
                # Run Gram-Schmidt twice to remove the rounding error left by the first pass.
                vector -= cluster @ (cluster.T @ vector)
                vector -= cluster @ (cluster.T @ vector)
                vector /= np.linalg.norm(vector)
            vectors[:, i] = vector
        return vectors

    def reflect_back(self, vectors: np.ndarray) -> np.ndarray:
        """Back-transform eigenvectors of the tridiagonal matrix into eigenvectors of the original matrix."""
        vectors = vectors.copy()
        for reflector in reversed(self.normals):
            trailing_rows = vectors[-len(reflector) :]
            trailing_rows -= 2 * np.outer(reflector, reflector @ trailing_rows)
        return vectors

    def _solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted system by Gaussian elimination with partial pivoting, clamping near-zero pivots."""
        size = len(self.diagonal)
        off_diag = np.append(self.beside, 0)
        # Each row stores three entries starting at the pivot column, followed by its right-hand side.
        rows = np.zeros((size, 4))
        rows[0] = self.diagonal[0] - shift, off_diag[0], 0, rhs[0]
        for i in range(1, size):
            upper = rows[i - 1].copy()
            lower = (off_diag[i - 1], self.diagonal[i] - shift, off_diag[i], rhs[i])
            if abs(lower[0]) > abs(upper[0]):
                upper, lower = np.array(lower), upper
            _, first, second, row_rhs = (
                lower - (lower[0] / upper[0] if upper[0] else 0) * upper
            )
            rows[i - 1], rows[i] = upper, (first, second, 0, row_rhs)
        solution = np.zeros(size + 2)
        min_pivot = EPSILON * self.norm
        for i in reversed(range(size)):
            pivot, first, second, row_rhs = rows[i]
            pivot = pivot if abs(pivot) > min_pivot else min_pivot
            solution[i] = (
                row_rhs - first * solution[i + 1] - second * solution[i + 2]
            ) / pivot
        return solution[:size]
