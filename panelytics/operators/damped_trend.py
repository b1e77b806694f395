"""Least-squares fit of additive damped-trend smoothing, vectorized over a task's batch of series.

Each period predicts p = level + phi * trend and has the error e = value - p, or 0 in a gap. Then
level = p + alpha * e and trend = phi * trend + alpha * beta * e (Gardner and McKenzie, 1985).

Errors are linear in the initial state, so its optimum has a closed form. Only alpha, beta and phi
are searched, by grid search followed by a pattern search with a shrinking step size. All arithmetic
is element-wise, so a series' fit does not depend on the other series in its batch.
"""

from collections.abc import Sequence

import numpy as np

FIT_FIELDS = ("alpha", "beta", "phi", "level0", "trend0", "sse", "level", "trend")

PHI_GRID = (0.8, 0.85, 0.9, 0.95, 0.995)
SMOOTHING_GRID = [
    (alpha / 10, beta / 10) for alpha in range(11) for beta in range(alpha + 1)
]
REFINEMENTS = 14

# Half a grid step along alpha, beta, the boundary alpha = beta, and phi; each in both directions.
_STEPS = np.array([[0.05, 0, 0], [0, 0.05, 0], [0.05, 0.05, 0], [0, 0, 0.025]])
_MOVES = np.vstack([_STEPS, -_STEPS]).T[:, None, :]
# Series per chunk, sized to keep the working arrays in the CPU cache.
_CHUNK_SIZE = 192


def fit_series(
    periods: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    refinements: int = REFINEMENTS,
) -> np.ndarray:
    """Fit each series and return its row of `FIT_FIELDS`, or NaNs if no fit is finite.

    Each series needs at least two observations.
    """
    gaps = [np.diff(observed, prepend=observed[0] - 1) for observed in periods]
    # Chunk series with the same gaps together so they can share much of the computation.
    order = sorted(range(len(gaps)), key=lambda i: gaps[i].tobytes())
    fits = np.empty((len(order), len(FIT_FIELDS)))
    with np.errstate(all="ignore"):
        for start in range(0, len(order), _CHUNK_SIZE):
            chunk = order[start : start + _CHUNK_SIZE]
            fits[chunk] = _fit_chunk(
                _pad_and_stack(gaps, chunk), _pad_and_stack(values, chunk), refinements
            )
    fits[~np.isfinite(fits).all(axis=1)] = np.nan
    return fits


def _pad_and_stack(arrays: Sequence[np.ndarray], chunk: list[int]) -> np.ndarray:
    """Right-pad with zeros and stack to shape (observation, series, 1). A gap of 0 is a no-op."""
    stacked = np.zeros(
        (max(len(arrays[i]) for i in chunk), len(chunk), 1), arrays[chunk[0]].dtype
    )
    for column, i in enumerate(chunk):
        stacked[: len(arrays[i]), column, 0] = arrays[i]
    return stacked


def _fit_chunk(gaps: np.ndarray, values: np.ndarray, refinements: int) -> np.ndarray:
    """Fit one chunk of series. Parameter arrays have shape (3, series or 1, candidate)."""
    gaps = [gap[:1] if (gap == gap[0]).all() else gap for gap in gaps]
    centred = values - values[0]
    series = np.arange(values.shape[1])
    best_params = np.full((3, len(series)), np.nan)
    best_sse = np.full(len(series), np.inf)

    def try_candidates(candidates: np.ndarray) -> np.ndarray:
        sse = np.nan_to_num(
            _fit_initial_state(gaps, centred, candidates)[2], nan=np.inf, posinf=np.inf
        )
        best_index = sse.argmin(axis=1)
        improved = sse[series, best_index] < best_sse
        best_params[:, improved] = np.broadcast_to(candidates, (3, *sse.shape))[
            :, series, best_index
        ][:, improved]
        best_sse[improved] = sse[series, best_index][improved]
        return improved

    for phi in PHI_GRID:
        try_candidates(
            np.array([(*pair, phi) for pair in SMOOTHING_GRID]).T[:, None, :]
        )
    step_size = np.ones((len(series), 1))
    for _ in range(refinements):
        alpha, beta, phi = best_params[:, :, None] + step_size * _MOVES
        alpha = alpha.clip(0, 1)
        neighbours = np.array(
            [alpha, beta.clip(0, alpha), phi.clip(PHI_GRID[0], PHI_GRID[-1])]
        )
        step_size[~try_candidates(neighbours)] /= 2

    params = best_params[:, :, None]
    level_offset, trend0, _ = _fit_initial_state(gaps, centred, params)
    level0 = values[0] + level_offset
    damping_factors = _compute_damping_factors(gaps, params[2])
    errors, level, trend = _smooth(damping_factors, values, params, level0, trend0)
    return np.hstack([*params, level0, trend0, _dot(errors, errors), level, trend])


def _fit_initial_state(gaps: list, values: np.ndarray, params: np.ndarray) -> tuple:
    """Return the least-squares initial level and trend, and the resulting sum of squared errors."""
    damping_factors = _compute_damping_factors(gaps, params[2])
    zeros = [0.0] * len(gaps)
    errors = _smooth(damping_factors, values, params, 0.0, 0.0)[0]
    level_grad = _smooth(damping_factors, zeros, params, 1.0, 0.0)[0]
    trend_grad = _smooth(damping_factors, zeros, params, 0.0, 1.0)[0]
    ll = _dot(level_grad, level_grad)
    lt = _dot(level_grad, trend_grad)
    tt = _dot(trend_grad, trend_grad)
    le = _dot(level_grad, errors)
    te = _dot(trend_grad, errors)
    determinant = ll * tt - lt * lt
    level = (lt * te - tt * le) / determinant
    trend = (lt * le - ll * te) / determinant
    return level, trend, np.maximum(_dot(errors, errors) + level * le + trend * te, 0.0)


def _compute_damping_factors(gaps: list, phi: np.ndarray) -> list[tuple]:
    """Return phi^gap, phi + ... + phi^gap and a validity mask for each observation.

    `gap` is the number of periods since the previous observation.
    """
    damping_factors = []
    for gap in gaps:
        # Repeated squaring rounds identically for all array shapes; np.power has no such guarantee.
        decay, square = np.where(gap & 1, phi, 1.0), phi
        for bit in range(1, int(gap.max()).bit_length()):
            square = square * square
            decay = np.where(gap >> bit & 1, decay * square, decay)
        damping_factors.append(
            (decay, phi * ((1 - decay) / (1 - phi)), None if gap.all() else gap > 0)
        )
    return damping_factors


def _smooth(
    damping_factors: list, values: Sequence, params: np.ndarray, level, trend
) -> tuple:
    """Smooth from an initial state; return the one-step errors and the final level and trend."""
    alpha = params[0]
    trend_gain = params[0] * params[1]
    errors = []
    for (decay, decay_sum, mask), value in zip(damping_factors, values):
        predicted = level + decay_sum * trend
        error = value - predicted if mask is None else (value - predicted) * mask
        level = predicted + alpha * error
        trend = decay * trend + trend_gain * error
        errors.append(error)
    return errors, level, trend


def _dot(left: list, right: list) -> np.ndarray:
    return sum(a * b for a, b in zip(left, right))
