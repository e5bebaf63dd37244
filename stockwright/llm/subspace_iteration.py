"""Matrix-free computation of the leading eigenpairs of a covariance matrix.

Uses Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006). Each matrix
product is a full pass over the data, so the method trades extra arithmetic on a tall-skinny block
for fewer products.
"""

import math
from collections.abc import Callable

import numpy as np

Multiply = Callable[[np.ndarray], np.ndarray]

MAX_DEGREE = 16

# Limit a filter's relative amplification of any direction so that QR can still separate them.
_MAX_GAIN = 1e9
# A block still unconverged after this many filters splits an eigenvalue cluster and is widened.
_FILTERS_PER_WIDTH = 6
_MIN_GAP = 0.02


def compute_leading_eigenpairs(
    multiply: Multiply, dimension: int, k: int, tolerance: float = 1e-13, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues, descending, and their unit eigenvectors as columns.

    A pair (e, v) has converged when the norm of Vv - ev is at most ``tolerance`` times the largest
    eigenvalue. Iterates until all ``k`` pairs converge or the block spans the whole space.
    """
    rng = np.random.default_rng(seed)
    k = min(k, dimension)
    block = np.empty((dimension, 0))
    lower_bound = math.inf
    while True:
        width = min(max(2 * block.shape[1], k + max(k // 2, 8)), dimension)
        block = np.hstack(
            [block, rng.standard_normal((dimension, width - block.shape[1]))]
        )
        for iteration in range(_FILTERS_PER_WIDTH):
            values, vectors, products = _rayleigh_ritz(multiply, np.linalg.qr(block).Q)
            residuals = np.linalg.norm(products - vectors * values, axis=0)
            is_converged = residuals[:k] <= tolerance * values[0]
            if is_converged.all() or width == dimension:
                return values[:k], vectors[:, :k]

            # Estimate the smallest eigenvalue. Any eigenvalue below the estimate is amplified by
            # the filter, appears in a later iteration and lowers the estimate.
            lower_bound = max(min(lower_bound, (values - 2 * residuals).min()), 0.0)
            min_unconverged = values[np.flatnonzero(~is_converged)[-1]]
            upper_bound = min(
                values[-1], min_unconverged - _MIN_GAP * (min_unconverged - lower_bound)
            )
            damped_interval = lower_bound, max(
                upper_bound, lower_bound + tolerance * values[0]
            )
            n_locked = int(is_converged.argmin())
            required_gain = residuals[:k].max() / (tolerance * values[0])
            degree = min(
                math.ceil(
                    _degree_for_gain(required_gain, min_unconverged, damped_interval)
                ),
                math.floor(
                    _degree_for_gain(_MAX_GAIN, values[n_locked], damped_interval)
                ),
                # Early estimates of the spectrum are rough, so start with low-degree filters.
                4 << iteration,
            )
            block = _apply_chebyshev_filter(
                multiply, vectors, products, n_locked, damped_interval, degree
            )


def _rayleigh_ritz(multiply: Multiply, basis: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values, Ritz vectors and their matrix products for an orthonormal basis."""
    products = multiply(basis)
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _degree_for_gain(
    gain: float, eigenvalue: float, damped_interval: tuple[float, float]
) -> float:
    """Return the filter degree that amplifies ``eigenvalue`` by ``gain``, up to ``MAX_DEGREE``."""
    low, high = damped_interval
    growth = math.acosh(max((2 * eigenvalue - low - high) / (high - low), 1))
    return min(math.acosh(gain) / growth, MAX_DEGREE) if growth else MAX_DEGREE


def _apply_chebyshev_filter(
    multiply: Multiply,
    vectors: np.ndarray,
    products: np.ndarray,
    n_locked: int,
    damped_interval: tuple[float, float],
    degree: int,
) -> np.ndarray:
    """Filter the vectors with the Chebyshev polynomial bounded by 1 on ``damped_interval``.

    The first ``n_locked`` vectors have converged. They are left unchanged and projected out of the
    remaining vectors.
    """
    centre = sum(damped_interval) / 2
    radius = (damped_interval[1] - damped_interval[0]) / 2
    locked_vectors = vectors[:, :n_locked]

    def shift_and_deflate(block: np.ndarray, product: np.ndarray) -> np.ndarray:
        shifted = (product - centre * block) / radius
        return shifted - locked_vectors @ (locked_vectors.T @ shifted)

    previous = vectors[:, n_locked:]
    current = shift_and_deflate(previous, products[:, n_locked:])
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, multiply(current)) - previous,
        )
    return np.hstack([locked_vectors, current])
