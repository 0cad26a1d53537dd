"""Distributed union-find over a DataFrame of 64-bit node ids, using only built-in Spark functions.

In each round, every root with an edge to a smaller root hooks onto the smallest such root, and
pointer jumping then compresses all paths. A root that is not merged in one round must hook in the
next, so the number of rounds is logarithmic in the size of the largest component. Every step is an
aggregation or a skew-resistant lookup; no component is ever collected in a single task or on the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import discard, checkpoint_step
from tillhouse.operators.joins import MaterializedTable


class UnionFind:
    """Disjoint sets, each represented by its smallest node. Only non-root nodes are stored."""

    def __init__(self) -> None:
        self._parents: MaterializedTable | None = None

    def find(self, df: DataFrame) -> DataFrame:
        """Add a `root` column holding the root of each row's `node`."""
        return _replace_with_parent(
            df.withColumn("root", F.col("node")), "root", self._parents
        )

    def union(self, edges: DataFrame) -> int:
        """Merge the sets containing each edge's `left` and `right` nodes, and return the number of rounds."""
        n_rounds = 0
        pending_edges = _resolve_links_to_roots(edges, None)
        if self._parents and pending_edges.n_rows:
            input_edges = pending_edges
            pending_edges = _resolve_links_to_roots(pending_edges.rows, self._parents)
            discard(input_edges)
        while pending_edges.n_rows:
            max_root = F.greatest("left", "right")
            min_root = F.least("left", "right")
            new_parents = _compress_paths(
                pending_edges.rows.groupBy(max_root.alias("child")).agg(
                    F.min(min_root).alias("parent")
                )
            )
            processed_edges = pending_edges
            pending_edges = _resolve_links_to_roots(pending_edges.rows, new_parents)
            self._adopt(new_parents)
            discard(processed_edges)
            n_rounds += 1
        discard(pending_edges)
        return n_rounds

    def _adopt(self, new_parents: MaterializedTable) -> None:
        previous, self._parents = self._parents, new_parents
        if previous:
            self._parents = checkpoint_step(
                _replace_with_parent(previous.rows, "parent", new_parents).unionByName(
                    new_parents.rows
                ),
                "forest",
            )
            discard(previous, new_parents)


def _replace_with_parent(
    df: DataFrame, column: str, parents: MaterializedTable | None
) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    if parents is None:
        return df
    other_columns = [name for name in df.columns if name != column]
    keyed_df = df.select(
        F.col(column).alias("child"), F.struct(*other_columns).alias("others")
    )
    return parents.lookup(keyed_df, ["child"], "left").select(
        "others.*", F.coalesce("parent", "child").alias(column)
    )


def _resolve_links_to_roots(
    edges: DataFrame, parents: MaterializedTable | None
) -> MaterializedTable:
    resolved_df = _replace_with_parent(
        _replace_with_parent(edges.select("left", "right"), "left", parents),
        "right",
        parents,
    )
    return checkpoint_step(resolved_df.filter(F.col("left") != F.col("right")), "links")


def _compress_paths(parents_df: DataFrame) -> MaterializedTable:
    """Replace parents with grandparents until every node points to a root. Each iteration halves every path."""
    parents = checkpoint_step(parents_df.withColumn("before", F.col("child")), "hooks")
    while True:
        updated_df = _replace_with_parent(
            parents.rows.withColumn("before", F.col("parent")), "parent", parents
        )
        previous = parents
        parents = checkpoint_step(
            updated_df, "hooks", n_moved=F.count_if(F.col("before") != F.col("parent"))
        )
        discard(previous)
        if not parents.totals["n_moved"]:
            return parents
