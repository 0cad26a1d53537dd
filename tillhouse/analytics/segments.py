"""K-means clustering of stores by product mix."""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.config import ELT, Conventions
from tillhouse.operators.screening import filter_accepted_sales
from tillhouse.schemas import LABEL_COLUMN
from tillhouse.scratch import materialize

# Centroids that shift less than the tolerance have converged. Profiles within epsilon are treated as equal.
_CONVERGENCE_TOLERANCE = 1e-5
_DISTANCE_EPSILON = 1e-13

Profile = Sequence[float]


class _Segment(NamedTuple):
    centre: Profile
    first_store: int


def segment_stores(
    sales: DataFrame, k: int = 4, conventions: Conventions = ELT
) -> DataFrame:
    """Cluster stores into at most `k` segments and return each store's sales share per label and `segment`.

    K-means is initialized by grouping stores by best-selling label, so it needs no random seed and
    can only improve on that grouping. Each iteration computes the centroids in a single aggregation.
    Segments are numbered in order of their lowest store id.
    """
    share_columns = {label: f"{label}_share" for label in conventions.keywords}
    share_exprs = [
        (F.count_if(F.col(LABEL_COLUMN) == label) / F.count("*")).alias(name)
        for label, name in share_columns.items()
    ]
    sales_by_store = filter_accepted_sales(
        sales.filter(F.isnotnull("store_id")), conventions
    ).groupBy("store_id")
    profiles = materialize(sales_by_store.agg(*share_exprs), "store-profiles")
    features = sorted(share_columns.values())
    top_label_index = F.array_position(
        F.array(*features), F.array_max(F.array(*features))
    )
    segments = _compute_segments(profiles, features, F.least(top_label_index, F.lit(k)))
    if not segments:
        return profiles.withColumn("segment", F.lit(None).cast("int"))

    while True:
        centroids = [segment.centre for segment in segments]
        seeds = (
            _farthest_profile(profiles, features, centroids)
            if len(centroids) < k
            else []
        )
        distances = _squared_distances(features, centroids + seeds)
        assignment = F.array_position(distances, F.array_min(distances)).cast("int")
        segments = _compute_segments(profiles, features, assignment)
        shifts = [
            math.dist(centroid, segment.centre)
            for centroid, segment in zip(centroids, segments, strict=False)
        ]
        if (
            not seeds
            and len(segments) == len(centroids)
            and max(shifts) < _CONVERGENCE_TOLERANCE
        ):
            break

    min_store_ids = [segment.first_store for segment in segments]
    segment_ids = [
        sorted(min_store_ids).index(store_id) + 1 for store_id in min_store_ids
    ]
    return profiles.withColumn("segment", F.element_at(F.lit(segment_ids), assignment))


def _compute_segments(
    profiles: DataFrame, features: Sequence[str], assignment: Column
) -> list[_Segment]:
    """Return the non-empty segments in assignment order.

    Decimal sums do not depend on row order, so the centroids are deterministic.
    """
    centroid = F.array(
        *(
            F.avg(F.col(name).cast("decimal(17, 16)")).cast("double")
            for name in features
        )
    )
    summary = profiles.groupBy(assignment.alias("assigned")).agg(
        centroid, F.min("store_id")
    )
    return [_Segment(*segment) for _, *segment in sorted(summary.collect())]


def _squared_distances(features: Sequence[str], centroids: Sequence[Profile]) -> Column:
    """Return an array column of squared Euclidean distances, one per centroid."""
    return F.array(
        *(
            reduce(
                operator.add,
                (
                    F.pow(F.col(name) - coord, 2)
                    for name, coord in zip(features, centroid, strict=True)
                ),
            )
            for centroid in centroids
        )
    )


def _farthest_profile(
    profiles: DataFrame, features: Sequence[str], centroids: Sequence[Profile]
) -> list[Profile]:
    """Return the profile farthest from its nearest centroid, to seed a new segment.

    The list is empty if every profile already coincides with a centroid.
    """
    distance = F.sqrt(F.array_min(_squared_distances(features, centroids)))
    candidates = profiles.filter(distance > _DISTANCE_EPSILON).orderBy(
        distance.desc(), "store_id"
    )
    return [tuple(row) for row in candidates.select(*features).take(1)]
