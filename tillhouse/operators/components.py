"""Connected components of a graph with 64-bit integer node IDs.

Each round runs a large-star and a small-star step (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014). Both use only aggregations and joins, and converge in a number of rounds logarithmic
in the size of the largest component, regardless of how edges are partitioned. Partition-local contraction
only speeds up convergence. No component or neighbourhood is ever collected in one place.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.kernels.graphs import contract_edges
from tillhouse.operators.columns import stack
from tillhouse.operators.joins import MaterializedTable, materialize_with_stats
from tillhouse.scratch import MaterializedCopy, write_copy


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    *_, components = iter_contraction_rounds(edges)
    return components


def iter_contraction_rounds(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield each round's parent pointers (larger to smaller node). Each result is valid until the next is produced."""
    endpoints = edges.columns
    pointers = _contract_partitions(
        edges.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
        )
    )
    yield pointers.rows
    while not _has_converged(pointers.rows):
        pointers = _run_contraction_round(pointers)
        yield pointers.rows


def _run_contraction_round(pointers: MaterializedCopy) -> MaterializedCopy:
    # Large star: redirect each pointer to its parent's smallest root.
    parent_roots = _min_root_per_node(pointers.rows, "root")
    redirected = parent_roots.lookup(pointers.rows, ["root"], "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )
    # Small star: keep each node's smallest root and attach its other roots to that one.
    min_roots = _min_root_per_node(redirected, "node")
    child = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    result = _contract_partitions(
        min_roots.lookup(redirected, ["node"]).select(
            child.alias("node"), F.col("smallest").alias("root")
        )
    )
    for intermediate in (pointers, parent_roots, min_roots):
        intermediate.discard()
    return result


def _min_root_per_node(pointers: DataFrame, key: str) -> MaterializedTable:
    return materialize_with_stats(
        pointers.groupBy(F.col("node").alias(key)).agg(F.min("root").alias("smallest")),
        "components",
    )


def _contract_partitions(pointers: DataFrame) -> MaterializedCopy:
    """Point each node at the smallest node reachable within its partition.

    Range partitioning co-locates neighbouring nodes while still splitting high-degree nodes across partitions.
    """
    partitioned = (
        pointers.filter(F.col("node") != F.col("root"))
        .distinct()
        .repartitionByRange("node", "root")
    )
    return write_copy(
        partitioned.mapInArrow(contract_edges, "node bigint, root bigint"), "components"
    )


def _has_converged(pointers: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    endpoints = pointers.select(
        stack("points", {True: {"id": F.col("node")}, False: {"id": F.col("root")}})
    )
    node_status = endpoints.groupBy("id").agg(
        (F.bool_or("points") & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
