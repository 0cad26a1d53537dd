"""Iterative outlier removal on a single group's histogram."""

import numpy as np
import pyarrow as pa


def trim_histogram(histogram: pa.Table, key: str, width: float) -> pa.Table:
    """Remove IQR outliers from a (`value`, `n`) histogram until none remain, then return summary statistics."""
    histogram = histogram.sort_by("value")
    values = histogram["value"].to_numpy()
    counts = histogram["n"].to_numpy()
    n_values, n_rounds = counts.sum(), 0
    while True:
        cumulative_counts = np.cumsum(counts)
        ranks = (cumulative_counts[-1] - 1) * np.array([0.25, 0.75])
        lower, upper = values[
            np.searchsorted(
                cumulative_counts, [np.floor(ranks), np.ceil(ranks)], side="right"
            )
        ]
        q1, q3 = lower + (upper - lower) * (ranks % 1)
        is_inlier = (values >= q1 - width * (q3 - q1)) & (
            values <= q3 + width * (q3 - q1)
        )
        if is_inlier.all():
            break
        values = values[is_inlier]
        counts = counts[is_inlier]
        n_rounds = n_rounds + 1
    return pa.table(
        {
            key: histogram[key][:1],
            "n_values": [n_values],
            "n_rounds": pa.array([n_rounds], pa.int32()),
            "n_kept": cumulative_counts[-1:],
            "min_kept": values[:1],
            "max_kept": values[-1:],
            "mean_kept": [np.average(values, weights=counts)],
        }
    )
