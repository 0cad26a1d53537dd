"""Fit daily levels to readings that have an unknown scale factor per download.

Given the levels, a download's scale is its total divided by the sum of its days' levels. This leaves
a convex problem in the log levels, solved by damped Newton steps. The gradient and Hessian both
derive from the coupling operator: the sum over downloads of total * s * s', where s is the vector
of the download's daily levels, normalized to sum to 1.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillhouse.kernels.graphs import find_component_roots

SERIES_KEY = ("geo", "keyword")

# Newton's method converges quadratically, so the final error is roughly the square of this step size.
TOLERANCE = 1e-4

_DOWNLOADS_PER_MATMUL = 2048

Operator = Callable[[np.ndarray], np.ndarray]


def fit_series(readings: pa.Table) -> pa.Table:
    """Fit daily levels for a series small enough to process in a single task."""
    days, day_idx = _factorize(readings, "day")
    _, pull_idx = _factorize(readings, "pull_id")
    values = readings["value"].to_numpy()
    observed = np.bincount(day_idx, values)
    totals = np.bincount(pull_idx, values)
    n_readings = np.bincount(day_idx)
    representative_day = np.empty(len(totals), dtype=int)
    representative_day[pull_idx] = day_idx
    segment = find_component_roots(day_idx, representative_day[pull_idx], len(days))

    def build_coupling_operator(levels: np.ndarray) -> Operator:
        share = levels[day_idx] / np.bincount(pull_idx, levels[day_idx])[pull_idx]
        return lambda x: np.bincount(
            day_idx,
            share * (totals * np.bincount(pull_idx, share * x[day_idx]))[pull_idx],
        )

    levels, step_size = observed / n_readings, np.inf
    while step_size > TOLERANCE:
        levels, step_size = _newton_step(
            levels, observed, build_coupling_operator(levels), segment
        )
    return _build_series_table(
        readings, day=days, first_day=days[segment], n_readings=n_readings, level=levels
    )


def compute_day_coupling(readings: pa.Table) -> pa.Table:
    """Compute the non-zero coupling matrix entries. Requires complete downloads with the current `level`."""
    _, pull_idx = _factorize(readings, "pull_id")
    day = readings["day"].to_numpy()
    level = readings["level"].to_numpy()
    scaled_share = (
        level
        * (
            np.sqrt(np.bincount(pull_idx, readings["value"].to_numpy()))
            / np.bincount(pull_idx, level)
        )[pull_idx]
    )
    # Batch downloads with similar dates together to keep the dense blocks narrow.
    date_rank = np.argsort(
        np.argsort(np.bincount(pull_idx, day) / np.bincount(pull_idx))
    )
    batch_ids, row = np.divmod(date_rank[pull_idx], _DOWNLOADS_PER_MATMUL)
    entries = []
    for mask in (batch_ids == batch_id for batch_id in range(batch_ids.max() + 1)):
        days, column = np.unique(day[mask], return_inverse=True)
        block = np.zeros((row[mask].max() + 1, len(days)))
        block[row[mask], column] = scaled_share[mask]
        weights = block.T @ block
        left, right = np.nonzero(weights)
        entries.append(
            _build_series_table(
                readings,
                day=days[left],
                other_day=days[right],
                weight=weights[left, right],
            )
        )
    return pa.concat_tables(entries)


def update_levels(state: pa.Table, coupling: pa.Table) -> pa.Table:
    """Apply one Newton step to a series, given its per-day state and the summed output of `compute_day_coupling`."""
    state = state.sort_by("day")
    days = state["day"].to_numpy()
    observed = state["observed"].to_numpy()
    weight = coupling["weight"].to_numpy()
    left, right = (
        np.searchsorted(days, coupling[column].to_numpy())
        for column in ("day", "other_day")
    )
    segment = find_component_roots(left, right, len(days))
    levels, step_size = _newton_step(
        state["level"].to_numpy(),
        observed,
        lambda x: np.bincount(left, weight * x[right]),
        segment,
    )
    return _build_series_table(
        state,
        day=days,
        first_day=days[segment],
        n_readings=state["n_readings"].to_numpy(),
        level=levels,
        observed=observed,
        change=np.full(len(days), step_size),
    )


def _newton_step(
    levels: np.ndarray,
    observed: np.ndarray,
    apply_coupling: Operator,
    segment: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return the updated levels, normalized to a peak of 100 per segment, and the step size in log space."""
    fitted = apply_coupling(np.ones(len(levels)))
    # Segment totals match in theory; rescaling removes floating-point error that would make the system inconsistent.
    gradient = (
        observed
        - fitted
        * np.bincount(segment, observed)[segment]
        / np.bincount(segment, fitted)[segment]
    )
    step = _conjugate_gradient(
        lambda x: fitted * x - apply_coupling(x), gradient, fitted
    )
    step_size = float(np.ptp(step))
    if step_size:
        # This damping guarantees descent on a sum of log-sum-exp terms, and vanishes near the solution.
        levels = levels * np.exp(step * np.log1p(step_size) / step_size)
    peaks = np.zeros(len(levels))
    np.maximum.at(peaks, segment, levels)
    return levels / peaks[segment] * 100, step_size


def _conjugate_gradient(
    matvec: Operator, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = residual @ direction
    tolerance = max(error * 1e-12, diagonal.sum() * 1e-24)
    while error > tolerance:
        product = matvec(direction)
        alpha = error / (direction @ product)
        solution = solution + alpha * direction
        residual = residual - alpha * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution


def _factorize(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(table[column].to_numpy(), return_inverse=True)


def _build_series_table(source: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(
        {
            **{
                key: pa.repeat(source[key][0], len(columns["day"]))
                for key in SERIES_KEY
            },
            **columns,
        }
    )
