"""Local linear regression for :mod:`tabmill.operators.trend`. Runs within a task, on one row per distinct x."""

from fractions import Fraction

import numpy as np

_BLOCK_CELLS = 50_000


def reach(x: np.ndarray, rows: np.ndarray, frac: Fraction) -> np.ndarray:
    """Return the bandwidth at each sorted x: the distance that covers the nearest ``frac`` of all rows.

    ``rows`` holds the row count at each x. The nearest neighbours form a contiguous window of the sorted
    rows, which is found by binary search.
    """
    cum_counts = np.cumsum(rows)
    window_size = max(int(int(cum_counts[-1]) * frac), 1)

    def get_x(row_index: np.ndarray) -> np.ndarray:
        return x[
            np.minimum(np.searchsorted(cum_counts, row_index, side="right"), len(x) - 1)
        ]

    low = np.zeros_like(cum_counts)
    high = np.full_like(cum_counts, cum_counts[-1] - window_size)
    while (low < high).any():
        mid = (low + high) // 2
        search_right = (x - get_x(mid) > get_x(mid + window_size) - x) & (low < high)
        low = np.where(search_right, mid + 1, low)
        high = np.where(search_right, high, mid)
    return np.maximum(x - get_x(low), get_x(low + window_size - 1) - x)


def fit(
    x: np.ndarray,
    indices: np.ndarray,
    bandwidth: np.ndarray,
    weights: np.ndarray,
    y: np.ndarray,
    mean: np.ndarray,
) -> np.ndarray:
    """Return the fitted values at ``x[indices]`` from a local linear regression of ``y`` on ``x``.

    Points are weighted by ``weights`` times a tricube kernel. Falls back to ``mean`` at any x where fewer
    than two points have nonzero weight.
    """
    blocks = np.array_split(
        indices, 1 + min(len(indices), len(indices) * len(x) // _BLOCK_CELLS)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.concatenate(
            [
                _lines(x - x[idx, None], bandwidth[idx], weights, y, mean[idx])
                for idx in blocks
            ]
        )


def _lines(
    offsets: np.ndarray,
    bandwidth: np.ndarray,
    point_weights: np.ndarray,
    y: np.ndarray,
    mean: np.ndarray,
) -> np.ndarray:
    """Return one fitted value per row of ``offsets``, which holds the signed distances to all points."""
    distance = np.fmin(np.abs(offsets) / bandwidth[:, None], 1.0)
    tricube_base = 1.0 - distance * distance * distance
    weights = tricube_base * tricube_base * tricube_base * point_weights
    has_enough_points = np.count_nonzero(weights, axis=1) > 1

    weights /= weights.sum(axis=1, keepdims=True)
    mean_offset = (weights * offsets).sum(axis=1)
    weighted_mean_y = (weights * y).sum(axis=1)
    centred = offsets - mean_offset[:, None]
    weighted_dx = weights * centred
    slope = (weighted_dx * (y - weighted_mean_y[:, None])).sum(axis=1) / (
        weighted_dx * centred
    ).sum(axis=1)
    fitted = weighted_mean_y - slope * mean_offset

    # A fitted value within floating-point error of the mean must give a residual of exactly 0.
    exceeds_tolerance = np.abs(fitted - mean) > 1e-13 * (
        np.abs(weighted_mean_y) + np.abs(slope * mean_offset)
    )
    return np.where(has_enough_points & exceeds_tolerance, fitted, mean)
