"""Exact integer matrix products at the speed of floating-point BLAS.

A double represents every integer below 2 ** 53 exactly. Integers are split into limbs small enough that no sum of
limb products reaches that bound, so BLAS introduces no rounding error regardless of summation order. The partial
products are then recombined with bit shifts.
"""

from __future__ import annotations

import numpy as np

_EXACT_BITS = 53
# Sentinel for a squared distance that overflows int64.
DISTANCE_OVERFLOW = np.iinfo(np.int64).max


def split_limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split integers into float64 limbs of magnitude at most 2 ** ``bits``, lowest first. Only the last is signed."""
    magnitude = max(int(values.max(initial=0)), ~int(values.min(initial=0)))
    *lower_shifts, top_shift = range(0, max(magnitude.bit_length(), 1), bits)
    limbs = [values >> shift & 2**bits - 1 for shift in lower_shifts] + [
        values >> top_shift
    ]
    return [limb.astype(np.float64) for limb in limbs]


def exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise inner products of the rows of ``left`` and ``right``, exact modulo 2 ** 64."""
    bits = (_EXACT_BITS - left.shape[1].bit_length()) // 2
    products = np.zeros((len(left), len(right)), np.int64)
    right_limbs = split_limbs(right, bits)
    for limb_index, left_limb in enumerate(split_limbs(left, bits)):
        for shift, right_limb in zip(range(limb_index * bits, 64, bits), right_limbs):
            products += (left_limb @ right_limb.T).astype(np.int64) << shift
    return products


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact pairwise squared distances between the rows of ``left`` and ``right``.

    Distances that overflow int64 are set to ``DISTANCE_OVERFLOW``. Intermediate norms and products may wrap
    around, but this cancels out whenever the distance itself fits.
    """
    distances = exact_inner_products(left, -2 * right)
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    diff_bound = float(np.abs(left).max(initial=0)) + float(
        np.abs(right).max(initial=0)
    )
    if diff_bound**2 * left.shape[1] >= 2.0**62:
        for column, right_row in enumerate(right):
            # Halve the operands so the differences cannot wrap. Up to 2 ** 64, overflow shows as a negative distance.
            approx_distances = 4 * np.square(
                (left >> 1) - (right_row >> 1), dtype=np.float64
            ).sum(axis=1)
            distances[
                (approx_distances > 1.5 * 2.0**63) | (distances[:, column] < 0), column
            ] = DISTANCE_OVERFLOW
    return distances
