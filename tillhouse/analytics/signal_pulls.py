"""Measuring drift between repeated search interest pulls and stitching them into one time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import KEYWORDS
from tillhouse.kernels.levels import (
    SERIES_KEY,
    TOLERANCE,
    compute_day_coupling,
    fit_series,
    update_levels,
)
from tillhouse.operators.columns import stack
from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize, materialize_with_totals

MAX_READINGS_PER_TASK = 1_000_000

_COUPLING_SCHEMA = "geo string, keyword string, day int, other_day int, weight double"
_LEVELS_SCHEMA = "geo string, keyword string, day int, first_day int, n_readings bigint, level double"


def distinct_readings(
    pulls: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Deduplicate and unpivot pulls to one row per region, pull, day and keyword with a non-null `value`."""
    deduplicated = (
        pulls.filter(F.isnotnull("geo"))
        .select("geo", "pull_id", "trend_date", *keywords)
        .distinct()
    )
    keyword_values = stack(
        "keyword", {keyword: {"value": F.col(keyword)} for keyword in keywords}
    )
    return deduplicated.select("geo", "pull_id", "trend_date", keyword_values).filter(
        F.isnotnull("value")
    )


def pull_drift(pulls: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Summarize the spread of readings for each region, keyword and day that was pulled at least twice."""
    return (
        distinct_readings(pulls, keywords)
        .groupBy(*SERIES_KEY, "trend_date")
        .agg(
            F.count("*").alias("n_pulls"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stddev_value"),
        )
        .filter(F.col("n_pulls") > 1)
    )


def stitch_pulls(
    pulls: DataFrame,
    keywords: Sequence[str] = KEYWORDS,
    max_readings_per_task: int = MAX_READINGS_PER_TASK,
) -> DataFrame:
    """Combine pulls, each normalized to a peak of 100, into a comparable daily `level` per region and keyword.

    Each positive reading is modelled as a per-pull scale times a per-day level, fitted to match the
    observed totals of every pull and every day. Days connected by overlapping pulls form a segment,
    which is normalized to a peak of 100. Levels are not comparable across segments.

    Small series are each fitted in a single task. Pulls of regions above `max_readings_per_task` are
    hash-partitioned into blocks and converge to the same solution in a few distributed passes.
    """
    readings = (
        distinct_readings(pulls, keywords)
        .filter(F.col("value") > 0)
        .select(
            *SERIES_KEY,
            "pull_id",
            F.unix_date("trend_date").alias("day"),
            F.col("value").cast("double"),
        )
    )
    block_counts = pulls.groupBy("geo").agg(
        F.ceil(F.count("geo") / max_readings_per_task).alias("n_blocks")
    )
    partitioned = lookup(
        readings,
        block_counts.filter(F.col("n_blocks") > 1),
        ["geo"],
        weight="n_blocks",
        how="left",
    )
    partitioned, totals = materialize_with_totals(
        partitioned.withColumn("block", F.pmod(F.xxhash64("pull_id"), "n_blocks")),
        "readings",
        n_busy=F.count("block"),
    )
    small_series = partitioned.filter(F.isnull("block")).select(*readings.columns)
    levels = small_series.groupBy(*SERIES_KEY).applyInArrow(fit_series, _LEVELS_SCHEMA)
    if totals["n_busy"]:
        levels = levels.unionByName(
            _fit_in_blocks(partitioned.filter(F.isnotnull("block")).drop("n_blocks"))
        )
    return levels.select(
        *SERIES_KEY,
        F.date_from_unix_date("day").alias("trend_date"),
        F.date_from_unix_date("first_day").alias("segment_start"),
        "n_readings",
        "level",
    )


def _fit_in_blocks(readings: DataFrame) -> DataFrame:
    """Fit levels with Newton's method, using partial sums computed per block.

    The task that updates a series receives only day-level aggregates, not individual readings.
    """
    state = readings.groupBy(*SERIES_KEY, "day").agg(
        F.count("*").alias("n_readings"),
        F.avg("value").alias("level"),
        F.sum("value").alias("observed"),
    )
    state = materialize(state, "levels")
    while True:
        coupling = (
            readings.join(
                state.select(*SERIES_KEY, "day", "level"), [*SERIES_KEY, "day"]
            )
            .groupBy(*SERIES_KEY, "block")
            .applyInArrow(compute_day_coupling, _COUPLING_SCHEMA)
            .groupBy(*SERIES_KEY, "day", "other_day")
            .agg(F.sum("weight").alias("weight"))
        )
        cogrouped = state.groupBy(*SERIES_KEY).cogroup(coupling.groupBy(*SERIES_KEY))
        next_state = cogrouped.applyInArrow(
            update_levels, f"{_LEVELS_SCHEMA}, observed double, change double"
        )
        state, totals = materialize_with_totals(
            next_state, "levels", change=F.max("change")
        )
        if (totals["change"] or 0) <= TOLERANCE:
            return state.drop("observed", "change")
