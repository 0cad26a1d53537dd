"""Generate candidate pairs for verification from MinHash buckets, using only built-in Spark functions.

Finding connected components takes far fewer comparisons than checking every pair in a bucket, without
losing any connection between two members of a bucket:

1. Each member is verified against its bucket's leader, the member with the most exact duplicates. This
   merges most near-duplicates at linear cost.
2. Only pairs from different components can still add a connection. They are joined in bounded-size tiles,
   where an exact bitmap filter (Sandes et al., 2020) prunes pairs that cannot be similar.
3. Members of oversized buckets are joined on their rarest shingles instead of the bucket, using the
   exact prefix filter (Xiao et al., 2008). Shared boilerplate alone therefore generates no candidates.

Each pair is a row with two node ids, `left` and `right`, where `left` is the smaller.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import discard, checkpoint_step
from tillhouse.llm.union_find import UnionFind
from tillhouse.operators.joins import MaterializedTable, salted_join

# Above roughly this bucket size, ranking shingles by frequency is cheaper than comparing bitmaps.
CROWDED_BUCKET = 2048
TILE_ROWS = 512

_BITMAP_COLUMNS = [f"bits_{word}" for word in range(16)]

ShingleSets = Callable[[MaterializedTable], DataFrame]


@dataclass(frozen=True)
class Buckets:
    """The non-leader members of multi-member buckets, and the distinct member-leader pairs."""

    followers: MaterializedTable
    leader_pairs: MaterializedTable

    def nodes(self) -> DataFrame:
        """Return each distinct `node` that shares a bucket with another node."""
        return self.leader_pairs.rows.select(
            F.explode(F.array("left", "right")).alias("node")
        ).distinct()


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to the fraction its decimal literal denotes, so boundary values compare as equal."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    """Check whether `count / total` is at least `threshold`, using integer arithmetic."""
    return (
        count.cast("bigint") * threshold.denominator
        >= total.cast("bigint") * threshold.numerator
    )


def find_buckets(memberships: DataFrame) -> Buckets:
    """Group materialized `bucket`, `node` and `n_copies` rows by bucket. Most buckets shuffle only a count."""
    bucket_sizes = memberships.groupBy("bucket").agg(F.count("*").alias("n_members"))
    shared_buckets = checkpoint_step(
        bucket_sizes.filter(F.col("n_members") > 1), "buckets"
    )
    members = checkpoint_step(
        shared_buckets.lookup(memberships, ["bucket"], weight="n_members"), "members"
    )
    priority = F.shiftleft(F.col("n_copies"), 20) + F.col("node").bitwiseAND(
        (1 << 20) - 1
    )
    leaders = checkpoint_step(
        members.rows.groupBy("bucket").agg(F.max_by("node", priority).alias("leader")),
        "leaders",
    )
    followers = checkpoint_step(
        leaders.lookup(members.rows, ["bucket"]).filter(
            F.col("node") != F.col("leader")
        ),
        "followers",
    )
    discard(shared_buckets, members, leaders)
    return Buckets(
        followers,
        checkpoint_step(
            followers.rows.select(
                *_ordered_pair(F.col("node"), F.col("leader"))
            ).distinct(),
            "pairs",
        ),
    )


def link_buckets(
    buckets: Buckets,
    threshold: Fraction,
    verified: Callable[[MaterializedTable], DataFrame],
    add_shingles: ShingleSets,
) -> UnionFind:
    """Compute connected components of similar nodes that share a bucket, then discard the bucket checkpoints.

    Args:
        verified: filters candidate pairs to those whose Jaccard similarity meets the threshold.
        add_shingles: adds `shingles`, an array of distinct 64-bit hashes, to rows with a `node` column.
    """
    union_find = UnionFind()
    if buckets.leader_pairs.n_rows:
        union_find.union(verified(buckets.leader_pairs))
        followers = union_find.find(
            buckets.followers.rows.filter(F.col("n_members") > 2)
        )
        unresolved_buckets = checkpoint_step(
            followers.groupBy("bucket")
            .agg(_spans_components())
            .filter("spans_components"),
            "buckets",
        )
        if unresolved_buckets.n_rows:
            pairs = _cross_component_pairs(
                unresolved_buckets.lookup(followers, ["bucket"]),
                threshold,
                add_shingles,
            )
            if pairs.n_rows:
                union_find.union(verified(pairs))
            discard(pairs)
        discard(unresolved_buckets)
    discard(buckets.leader_pairs, buckets.followers)
    return union_find


def join_pair_values(
    pairs: MaterializedTable, values: DataFrame, column: str
) -> DataFrame:
    """Add `left_value` and `right_value` to each pair from `column` of a table with one row per `node`.

    Each side is looked up separately and then joined on the pair, to avoid skew from leaders with many pairs.
    """

    def lookup_side(side: str) -> DataFrame:
        side_values = values.select(
            F.col("node").alias(side), F.col(column).alias(f"{side}_value")
        )
        return (
            side_values.join(pairs.join_side, side)
            if pairs.is_small
            else salted_join(pairs.rows, side_values, [side])
        )

    return lookup_side("left").join(
        lookup_side("right").hint("merge"), ["left", "right"]
    )


def _ordered_pair(node_a: Column, node_b: Column) -> list[Column]:
    return [
        F.least(node_a, node_b).alias("left"),
        F.greatest(node_a, node_b).alias("right"),
    ]


def _spans_components() -> Column:
    return (F.min("root") != F.max("root")).alias("spans_components")


def _cross_component_pairs(
    members: DataFrame, threshold: Fraction, add_shingles: ShingleSets
) -> MaterializedTable:
    """Generate cross-component candidate pairs from the members of buckets that span multiple components."""
    is_oversized = F.col("n_members") > CROWDED_BUCKET
    unresolved_nodes = members.groupBy("node", "root").agg(
        F.bool_or(is_oversized).alias("crowded")
    )
    nodes = checkpoint_step(
        unresolved_nodes, "unsettled", n_crowded=F.count_if("crowded")
    )
    shingle_sets = add_shingles(nodes).select(
        "node", "root", "crowded", F.inline(F.array(F.struct("shingles")))
    )
    node_shingles = shingle_sets.select(
        "node",
        "root",
        "crowded",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("key"),
    )

    word_index = F.shiftright("key", 6).bitwiseAND(len(_BITMAP_COLUMNS) - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("key").bitwiseAND(63).cast("int")
    )
    bitmap_aggs = (
        F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP_COLUMNS)
    )
    bitmaps = checkpoint_step(
        node_shingles.groupBy("node", "root", "size").agg(*bitmap_aggs), "bitmaps"
    )

    blocking_keys = members.filter(~is_oversized).select(
        F.col("bucket").alias("key"), "node", F.lit(None).alias("n_left")
    )
    if nodes.totals["n_crowded"]:
        blocking_keys = blocking_keys.unionByName(
            _prefix_shingles(node_shingles.filter("crowded"), threshold).rows
        )
    entries = checkpoint_step(
        bitmaps.lookup(blocking_keys, ["node"]).withColumn(
            "n_left", F.coalesce("n_left", "size")
        ),
        "entries",
    )
    pairs = _generate_candidate_pairs(entries.rows, threshold)
    discard(nodes, bitmaps, entries)
    return pairs


def _prefix_shingles(
    node_shingles: DataFrame, threshold: Fraction
) -> MaterializedTable:
    """Return each node's prefix shingles as `key`: those that could be the rarest it shares with a similar node.

    `n_left` counts that shingle and the node's more frequent ones. Shingles that occur in only one
    component cannot connect components, so they are treated as the rarest and omitted.
    """
    shingles = checkpoint_step(node_shingles, "shingles")
    shingle_counts = shingles.rows.groupBy("key").agg(
        F.count("*").alias("n_holders"), _spans_components()
    )
    shared_shingles = checkpoint_step(
        shingle_counts.filter("spans_components"), "shingle-counts"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n_holders"), "key")
    ranked = shared_shingles.lookup(
        shingles.rows, ["key"], weight="n_holders"
    ).withColumn("n_left", F.row_number().over(frequency_window))
    is_in_prefix = meets_threshold(F.col("n_left"), F.col("size"), threshold)
    prefixes = checkpoint_step(
        ranked.filter(is_in_prefix).select("key", "node", "n_left"), "prefixes"
    )
    discard(shingles, shared_shingles)
    return prefixes


def _generate_candidate_pairs(
    entries: DataFrame, threshold: Fraction
) -> MaterializedTable:
    """For each key, join nodes outside its largest component to those of other components, pruning by overlap bounds."""
    component_stats = entries.groupBy("key", "root").agg(
        F.count("*").alias("n"), F.min("size").alias("size")
    )
    key_stats = component_stats.groupBy("key").agg(
        F.sum("n").alias("n_holders"),
        (F.sum("n") - F.max("n")).alias("n_outsiders"),
        F.max_by("root", "n").alias("main_root"),
        F.min("size").alias("min_size"),
    )
    keys = checkpoint_step(key_stats.filter(F.col("n_outsiders") > 0), "keys")

    # Two sets are similar if and only if their overlap is at least this fraction of the sum of their sizes.
    min_overlap_ratio = threshold / (1 + threshold)
    eligible_entries = keys.lookup(entries, ["key"], weight="n_holders").filter(
        meets_threshold(
            F.col("n_left"), F.col("size") + F.col("min_size"), min_overlap_ratio
        )
    )

    def assign_tiles(
        df: DataFrame, alias: str, split_by: str, replicate_by: str
    ) -> DataFrame:
        return df.select(
            "key",
            F.pmod(F.xxhash64("node"), F.ceil(F.col(split_by) / TILE_ROWS)).alias(
                f"{split_by}_tile"
            ),
            F.explode(
                F.sequence(F.lit(0), F.ceil(F.col(replicate_by) / TILE_ROWS) - 1)
            ).alias(f"{replicate_by}_tile"),
            F.struct(
                "node", "root", "main_root", "size", "n_left", *_BITMAP_COLUMNS
            ).alias(alias),
        )

    minority_entries = assign_tiles(
        eligible_entries.filter(F.col("root") != F.col("main_root")),
        "one",
        "n_outsiders",
        "n_holders",
    )
    all_entries = assign_tiles(eligible_entries, "other", "n_holders", "n_outsiders")
    left, right = F.col("one"), F.col("other")
    total_size = left["size"] + right["size"]
    hamming_distance = sum(
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in _BITMAP_COLUMNS
    )
    candidates = minority_entries.join(
        all_entries.hint("merge"), ["key", "n_outsiders_tile", "n_holders_tile"]
    ).filter(
        ((right["root"] == right["main_root"]) | (right["root"] < left["root"]))
        & meets_threshold(
            F.least(left["n_left"], right["n_left"]), total_size, min_overlap_ratio
        )
        & meets_threshold(
            total_size - hamming_distance, total_size, 2 * min_overlap_ratio
        )
    )
    pairs = checkpoint_step(
        candidates.select(*_ordered_pair(left["node"], right["node"])).distinct(),
        "pairs",
    )
    discard(keys)
    return pairs
