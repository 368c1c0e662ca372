"""Singular values and right singular vectors of a small square matrix, computed without forming the Gram matrix.

Householder reflections reduce the matrix to bidiagonal form. The differential qd algorithm with shifts, dqds (Fernando
and Parlett, 1994), computes even the smallest singular values of that form to full relative accuracy, and a twisted
factorisation (Dhillon and Parlett, 2004) computes each singular vector in linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPSILON = float(np.finfo(np.float64).eps)
# Singular values below this fraction of the largest are treated as rounding noise.
NEGLIGIBLE_TOLERANCE = 2.0**-42
# Squared singular values within this relative gap form a cluster, whose vectors need explicit orthogonalisation.
_CLUSTER_GAP = 1e-6
# Relative offset of the inverse iteration shift from a cluster, so that rounding favours no direction in its subspace.
_CLUSTER_OFFSET = 2.0**-44
_INVERSE_ITERATIONS = 4


def truncated_svd(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all singular values in descending order and the top ``k`` right singular vectors as columns.

    Vectors of negligible singular values are omitted. Repeated values get an arbitrary orthonormal basis of their
    subspace. Each vector's largest-magnitude component is positive.
    """
    scale = np.abs(matrix).max() or 1.0
    diagonal, superdiagonal, basis = bidiagonalise(matrix / scale)
    eigenvalues = squared_singular_values(diagonal, superdiagonal)
    vectors = np.zeros(
        (
            len(matrix),
            min(
                k,
                np.count_nonzero(
                    eigenvalues > eigenvalues[0] * NEGLIGIBLE_TOLERANCE**2
                ),
            ),
        )
    )
    for i, eigenvalue in enumerate(eigenvalues[: vectors.shape[1]]):
        if (
            np.count_nonzero(
                np.abs(eigenvalues - eigenvalue) < _CLUSTER_GAP * eigenvalue
            )
            == 1
        ):
            vectors[:, i] = TwistedFactorisation.factorise(
                diagonal, superdiagonal, eigenvalue
            ).null_vector()
        else:
            factorisation = TwistedFactorisation.factorise(
                diagonal, superdiagonal, eigenvalue * (1 + _CLUSTER_OFFSET)
            )
            vectors[:, i] = factorisation.vector_orthogonal_to(vectors[:, :i])
    vectors = basis @ vectors
    signs = np.sign(
        np.take_along_axis(
            vectors, np.abs(vectors).argmax(axis=0, keepdims=True), axis=0
        )
    )
    return np.sqrt(eigenvalues) * scale, vectors * signs


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor the matrix as U B V^T and return the diagonal and superdiagonal of B, and the orthogonal matrix V."""
    work, basis = matrix.copy(), np.eye(len(matrix))
    for step in range(len(work) - 1):
        reflector = _householder_vector(work[step:, step])
        work[step:, step:] -= np.outer(2 * reflector, reflector @ work[step:, step:])
        reflector = _householder_vector(work[step, step + 1 :])
        for columns in (work[step:, step + 1 :], basis[:, step + 1 :]):
            columns -= np.outer(columns @ reflector, 2 * reflector)
    return work.diagonal(), work.diagonal(1), basis


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that reflects ``vector`` onto the first axis, or zero if already aligned."""
    if not vector[1:].any():
        return np.zeros_like(vector)
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def squared_singular_values(
    diagonal: np.ndarray, superdiagonal: np.ndarray
) -> np.ndarray:
    """Run dqds on a bidiagonal matrix's squared entries q and e. Return the squared singular values, descending."""
    converged = []
    blocks = [(np.square(diagonal).tolist(), np.square(superdiagonal).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        pivots = _leading_pivots(q, e, total_shift)
        if len(q) == 1:
            converged.append(total_shift + q[0])
        elif (split := len(pivots)) < len(q):
            blocks += [
                (q[:split], e[: split - 1], total_shift),
                (q[split:], e[split:], total_shift),
            ]
        else:
            # The reciprocals of the pivots and of the eigenvalues have the same sum, so this is a Newton step
            # towards the smallest eigenvalue. It can only overshoot through rounding error.
            step = 1 / sum(1 / pivot for pivot in pivots) if min(pivots) > 0 else 0.0
            for shift in (step * (1 - 4 * len(q) * _EPSILON), step / 2, 0.0):
                if transformed := _dqds_sweep(q, e, shift):
                    blocks.append((*transformed, total_shift + shift))
                    break
    return np.sort(converged)[::-1]


def _leading_pivots(q: list[float], e: list[float], total_shift: float) -> list[float]:
    """Return the pivots of a zero-shift sweep, stopping at the first e too small to affect any eigenvalue."""
    pivots = [q[0]]
    for e_i, q_next in zip(e, q[1:]):
        if e_i <= _EPSILON**2 * max(pivots[-1], total_shift):
            break
        pivots.append(pivots[-1] / (pivots[-1] + e_i) * q_next)
    return pivots


def _dqds_sweep(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Apply one dqds transform, lowering every eigenvalue by ``shift``. Return None if any would become negative."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for e_i, q_next in zip(e, q[1:]):
        if pivot < 0:
            return None
        new_q.append(pivot + e_i)
        new_e.append(e_i / new_q[-1] * q_next)
        pivot = pivot / new_q[-1] * q_next - shift
    return None if pivot < 0 else ([*new_q, pivot], new_e)


@dataclass(frozen=True, eq=False)
class TwistedFactorisation:
    """Factorisation of B^T B - shift * I as N D N^T, eliminating from the top and bottom towards row ``twist``.

    ``pivots`` is the diagonal of D. ``multipliers[i]`` is the entry of N that couples rows i and i + 1.
    """

    twist: int
    pivots: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def factorise(
        cls, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float
    ) -> TwistedFactorisation:
        """Factorise with the twist at the smallest-magnitude pivot, where the singular vector has a large component."""
        q = np.square(diagonal)
        e = np.square(superdiagonal)
        tiny = _EPSILON**2 * shift
        forward = np.full(len(q), -shift)
        backward = np.full(len(q), q[-1] - shift)
        top_pivots, bottom_pivots = np.empty((2, len(e)))
        for row in range(len(e)):
            top_pivots[row] = q[row] + forward[row] or tiny
            forward[row + 1] = forward[row] / top_pivots[row] * e[row] - shift
        for row in reversed(range(len(e))):
            bottom_pivots[row] = e[row] + backward[row + 1] or tiny
            backward[row] = backward[row + 1] / bottom_pivots[row] * q[row] - shift
        gamma = forward + backward + shift
        twist = int(np.abs(gamma).argmin())
        outer = np.concatenate([top_pivots[:twist], bottom_pivots[twist:]])
        return cls(
            twist,
            np.insert(outer, twist, gamma[twist] or _EPSILON * shift),
            diagonal[:-1] * superdiagonal / outer,
        )

    def null_vector(self) -> np.ndarray:
        """Return an approximate unit null vector of the shifted matrix."""
        return self._outwards(
            (np.arange(len(self.pivots)) == self.twist).astype(np.float64)
        )

    def vector_orthogonal_to(self, basis: np.ndarray) -> np.ndarray:
        """Use inverse iteration to find an approximate unit null vector orthogonal to the columns of ``basis``."""
        vector = np.random.default_rng(basis.shape[1]).standard_normal(len(self.pivots))
        for _ in range(_INVERSE_ITERATIONS):
            vector -= basis @ (vector @ basis)
            vector = self._outwards(self._inwards(vector) / self.pivots)
            vector -= basis @ (vector @ basis)
        return vector / np.linalg.norm(vector)

    def _inwards(self, rhs: np.ndarray) -> np.ndarray:
        """Solve N x = rhs in place."""
        for row in range(self.twist):
            rhs[row + 1] -= self.multipliers[row] * rhs[row]
        for row in reversed(range(self.twist, len(self.multipliers))):
            rhs[row] -= self.multipliers[row] * rhs[row + 1]
        return rhs

    def _outwards(self, rhs: np.ndarray) -> np.ndarray:
        """Solve N^T x = rhs in place and return x normalised to unit length."""
        for row in reversed(range(self.twist)):
            rhs[row] -= self.multipliers[row] * rhs[row + 1]
        for row in range(self.twist, len(self.multipliers)):
            rhs[row + 1] -= self.multipliers[row] * rhs[row]
        return rhs / np.linalg.norm(rhs)
