"""Exact, linearly interpolated quantiles that scale to any cardinality.

Spark's `percentile` collects every distinct value of a group in one task's memory. These operators
build a histogram of ordered bins instead, and refine only the bins that contain a target rank.
Null, NaN and infinite values are skipped.
"""

import bisect
import itertools
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.config import IQR_MULTIPLIER
from tillhouse.functions.logic import any_of, first_match
from tillhouse.functions.numbers import finite_or_null
from tillhouse.operators.columns import stack
from tillhouse.operators.joins import join_null_safe

# Bins per factor of e. All finite doubles span 1,420 such factors, which bounds the number of bins.
_FIRST_PASS_RESOLUTION = 256
_GROUPED_RESOLUTION = 16384
# Number of equal-width sub-bins per bin in a refinement pass.
_SUBDIVISIONS = 4096

Number = TypeVar("Number", float, Column)


@dataclass(frozen=True)
class Distribution:
    """Summary statistics for one measure. If it has no values, every statistic except the count is None."""

    count: int
    minimum: float | None
    maximum: float | None
    quantiles: Mapping[float, float | None]


class _Bin(NamedTuple):
    """A histogram bin of `size` consecutive sorted values, ranging from `low` to `high`."""

    low: float
    high: float
    size: int


class _Histogram:
    """Bins covering all values of a measure. A rank is resolved once its bin has a single distinct value."""

    def __init__(self, bins: Iterable[_Bin]) -> None:
        self._bins = sorted(bins)
        self._ends = list(itertools.accumulate(bin_.size for bin_ in self._bins))

    def unsettled_bins(self, probabilities: Sequence[float]) -> list[_Bin]:
        target_bins = (
            {bin_ for p in probabilities for bin_ in self._neighbours(p)}
            if self._bins
            else ()
        )
        return sorted(bin_ for bin_ in target_bins if bin_.low < bin_.high)

    def refined(
        self, probabilities: Sequence[float], sub_bins: Iterable[_Bin]
    ) -> "_Histogram":
        return _Histogram(
            [*(set(self._bins) - set(self.unsettled_bins(probabilities))), *sub_bins]
        )

    def distribution(self, probabilities: Sequence[float]) -> Distribution:
        if not self._bins:
            return Distribution(0, None, None, dict.fromkeys(probabilities))
        quantiles = {}
        for p in probabilities:
            lower_bin, upper_bin = self._neighbours(p)
            quantiles[p] = lower_bin.low + (upper_bin.low - lower_bin.low) * (
                self._place(p) % 1
            )
        return Distribution(
            self._ends[-1], self._bins[0].low, self._bins[-1].high, quantiles
        )

    def _place(self, probability: float) -> float:
        return probability * (self._ends[-1] - 1)

    def _neighbours(self, probability: float) -> list[_Bin]:
        position = self._place(probability)
        return [
            self._bins[bisect.bisect_right(self._ends, rank)]
            for rank in (math.floor(position), math.ceil(position))
        ]


def iqr_bounds(
    q1: Number, q3: Number, width: float = IQR_MULTIPLIER
) -> tuple[Number, Number]:
    """Return the lower and upper outlier bounds based on the interquartile range."""
    return q1 - width * (q3 - q1), q3 + width * (q3 - q1)


def exact_quantiles(
    rows: DataFrame, measures: Mapping[str, Column], probabilities: Sequence[float]
) -> dict[str, Distribution]:
    """Compute exact quantiles of several measures over all rows, sharing each pass across the measures.

    Only bin counts are collected to the driver. Prices and quantities usually need one pass; each further
    pass narrows the search 4,096-fold, so the densest measure needs about five.
    """
    values_df = rows.select(
        [
            finite_or_null(measure.cast("double")).alias(name)
            for name, measure in measures.items()
        ]
    )
    first_pass_exprs = {
        name: _log_bin(F.col(name), _FIRST_PASS_RESOLUTION) for name in measures
    }
    histograms = {
        name: _Histogram(bins)
        for name, bins in _count_bins(values_df, first_pass_exprs).items()
    }
    while sub_bin_exprs := {
        name: _sub_bin_index(F.col(name), unresolved_bins)
        for name, histogram in histograms.items()
        if (unresolved_bins := histogram.unsettled_bins(probabilities))
    }:
        for name, sub_bins in _count_bins(values_df, sub_bin_exprs).items():
            histograms[name] = histograms[name].refined(probabilities, sub_bins)
    return {
        name: histogram.distribution(probabilities)
        for name, histogram in histograms.items()
    }


def value_histogram(rows: DataFrame, keys: Sequence[str], measure: Column) -> DataFrame:
    """Return one row per group and distinct finite `value`, with its count `n`."""
    values_df = rows.select(
        *keys, finite_or_null(measure.cast("double")).alias("value")
    ).filter(F.isnotnull("value"))
    return values_df.groupBy(*keys, "value").agg(F.count("*").alias("n"))


def grouped_quantiles(
    histogram_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute per-group quantiles from a `value_histogram`, with one column per named probability.

    Avoids sorting an entire group: one window runs over its bins, and another over the values
    of the few bins that contain a target rank.
    """
    positions = {
        name: (F.col("_total") - 1) * float(probability)
        for name, probability in probabilities.items()
    }
    ranks = [
        rank
        for position in positions.values()
        for rank in (F.floor(position), F.ceil(position))
    ]
    binned_df = histogram_df.withColumn(
        "_bin", _log_bin(F.col("value"), _GROUPED_RESOLUTION)
    )
    group_window = Window.partitionBy(*keys)
    target_bins_df = (
        binned_df.groupBy(*keys, "_bin")
        .agg(F.sum("n").alias("_size"))
        .withColumn(
            "_start", F.sum("_size").over(group_window.orderBy("_bin")) - F.col("_size")
        )
        .withColumn("_total", F.sum("_size").over(group_window))
        .filter(
            any_of(
                (rank - F.col("_start")).between(0, F.col("_size") - 1)
                for rank in ranks
            )
        )
    )
    cumulative_count = F.col("_start") + F.sum("n").over(
        Window.partitionBy(*keys, "_bin").orderBy("value")
    )
    candidates_df = join_null_safe(
        binned_df, target_bins_df, [*keys, "_bin"]
    ).withColumn("_at_most", cumulative_count)

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.min(F.when(F.col("_at_most") > round_fn(position), F.col("value")))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.min(position % 1)

    return candidates_df.groupBy(*keys).agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def _log_bin(value: Column, resolution: int) -> Column:
    """Return a monotonically non-decreasing log-scale bin index. The value range need not be known."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)


def _sub_bin_index(value: Column, bins: Sequence[_Bin]) -> Column:
    """Split each bin into equal-width sub-bins and return the value's sub-bin index, or null if it is outside `bins`."""
    return first_match(
        (
            F.floor((value - bin_.low) / (bin_.high - bin_.low) * _SUBDIVISIONS)
            + index * (_SUBDIVISIONS + 1),
            value.between(bin_.low, bin_.high),
        )
        for index, bin_ in enumerate(bins)
    )


def _count_bins(
    values_df: DataFrame, bin_exprs: Mapping[str, Column]
) -> dict[str, list[_Bin]]:
    """Compute the bins of several columns in one pass. `bin_exprs` maps each column to its bin index expression."""
    bins = {name: [] for name in bin_exprs}
    if bin_exprs:
        indexed_measures = {
            index: {"value": F.col(name), "bin": bin_exprs[name]}
            for index, name in enumerate(bin_exprs)
        }
        bin_stats_df = (
            values_df.select(stack("measure", indexed_measures))
            .filter(F.isnotnull("bin"))
            .groupBy("measure", "bin")
            .agg(F.min("value"), F.max("value"), F.count("*"))
        )
        names = list(bin_exprs)
        for index, _, *bin_stats in bin_stats_df.collect():
            bins[names[index]].append(_Bin(*bin_stats))
    return bins
