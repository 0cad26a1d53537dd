"""Remove exact and near-duplicate lines across a corpus using only built-in Spark functions.

Identical lines are deduplicated before the shuffle. Each distinct line gets a MinHash signature of its
character shingles, and lines that match in an LSH band become candidates. Candidates are verified by exact
Jaccard similarity and merged with union-find. One line is kept per connected component.

Lines and shingles are identified by 64-bit hashes. Among a hundred billion distinct lines, hash collisions
would cause a few hundred false duplicates.
"""

from dataclasses import dataclass
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.candidates import (
    Buckets,
    to_exact_fraction,
    find_buckets,
    link_buckets,
    meets_threshold,
    join_pair_values,
)
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    discard,
    document_key,
    evaluate_once,
    override_session_conf,
    checkpoint_step,
    text_or_empty,
)
from tillhouse.llm.union_find import UnionFind
from tillhouse.operators.columns import with_columns_evaluated_once
from tillhouse.operators.joins import MaterializedTable

# Lines are sliced as UTF-32 because its fixed width allows constant-time character indexing.
_CHARACTER_BYTES = 4

# Each task aggregates several bands per line, far exceeding the default capacity of Spark's fast hash map.
_FAST_MAP_BITS = ("spark.sql.codegen.aggregate.fastHashMap.capacityBit", "20")


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate lines.

    With the defaults, about 99% of pairs exactly at the threshold share a band, rising to 99.99%
    at a similarity of 0.9. A line shorter than a shingle matches only its exact duplicates.
    Lines with the same shingle set share every band, regardless of shingle frequency.
    """

    threshold: float = 0.8
    shingle_chars: int = 7
    bands: int = 10
    rows_per_band: int = 4


DEFAULT_SIMILARITY = LineSimilarityConfig()


def remove_repeated_lines(
    docs: DataFrame,
    config: LineSimilarityConfig = DEFAULT_SIMILARITY,
    count_col: str | None = "n_lines_removed",
) -> DataFrame:
    """Remove the lines found by `find_repeated_lines` from `text`, and store the number removed in `count_col`.

    All rows are kept, even those that lose every line. Null text stays null. Other columns pass through
    unchanged, except that an existing `count_col` column is overwritten.
    """
    return _remove_lines(
        docs, find_repeated_lines(docs, config), count_col, keep_emptied=True
    )


def drop_repeated_lines(
    docs: DataFrame, config: LineSimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Like `remove_repeated_lines`, but omit the count and drop documents that lose all their non-blank lines."""
    return _remove_lines(
        docs, find_repeated_lines(docs, config), None, keep_emptied=False
    )


def find_repeated_lines(
    docs: DataFrame, config: LineSimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each duplicate line's `DOCUMENT_KEY` and zero-based `line_no`, with those of the retained line in `original`.

    The retained line is the first occurrence in the document with the smallest id. Null ids sort first,
    and ties are broken by text hash. Rows with the same id and text count as one document.
    Lines are compared without truncation. Blank lines are never removed, so null texts, empty texts
    and empty input produce no rows. Other columns are ignored.
    """
    lines = (
        docs.select(*document_key(), text_or_empty().alias("text"))
        .select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(_has_word(F.col("line")))
        .withColumn("node", F.xxhash64("line"))
    )
    with override_session_conf(docs.sparkSession, *_FAST_MAP_BITS):
        memberships = checkpoint_step(assign_lsh_buckets(lines, config), "line-bands")
    buckets = find_buckets(memberships.rows)
    candidate_nodes = checkpoint_step(
        buckets.nodes().withColumn("is_candidate", F.lit(True)), "candidate-lines"
    )
    flagged_lines = candidate_nodes.lookup(lines, ["node"], "left").withColumn(
        "line", F.when(F.col("is_candidate"), F.col("line"))
    )
    occurrences = checkpoint_step(flagged_lines, "line-places")
    discard(memberships, candidate_nodes)
    union_find = _link_lines(buckets, occurrences.rows.filter("is_candidate"), config)

    members = union_find.find(occurrences.rows.select(*DOCUMENT_KEY, "line_no", "node"))
    line_key = F.struct(*DOCUMENT_KEY, "line_no")
    components = members.groupBy("root").agg(
        F.min(line_key).alias("original"), F.count("*").alias("n_places")
    )
    duplicate_groups = checkpoint_step(
        components.filter(F.col("n_places") > 1), "repeated-lines"
    )
    duplicates = duplicate_groups.lookup(members, ["root"], weight="n_places").filter(
        line_key != F.col("original")
    )
    result = checkpoint_step(
        duplicates.select(*DOCUMENT_KEY, "line_no", "original"), "repeated-lines"
    )
    discard(occurrences, duplicate_groups)
    return result.rows


def assign_lsh_buckets(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Map rows of `node` and `line` to one row of `node`, `n_copies` and `bucket` per distinct line and band.

    The signature is a one-permutation MinHash with optimal densification (Shrivastava, 2017). A single hash gives
    each shingle a bin and a random value. Each bin keeps its minimum, and empty bins are filled from other bins.
    Duplicate shingles hash to the same bin and value, so a line's shingles need not be collected or counted.
    """
    n_rows = config.rows_per_band
    signatures = with_columns_evaluated_once(
        _compute_minhash_bins(lines, config),
        {"signature": _densify_bins(F.col("bins"), config)},
    )
    bands = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1)))
    )
    band_values = [
        F.get("signature", F.col("band") * n_rows + row) for row in range(n_rows)
    ]
    return bands.select(
        "node", "n_copies", F.xxhash64("band", *band_values).alias("bucket")
    )


def _compute_minhash_bins(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Compute `bins` for each distinct line: the minimum hash value per bin, or null for an empty bin.

    Shingles are exploded into rows because Spark uses codegen for generators and aggregates but interprets higher-order functions.
    """
    bands = range(config.bands)
    rows = range(config.rows_per_band)
    utf32 = F.col("wide")
    hashed = (
        lines.groupBy("node")
        .agg(F.first("line").alias("line"), F.count("*").alias("n_copies"))
        .transform(with_columns_evaluated_once, {"wide": _encode_utf32(F.col("line"))})
        .withColumn("start", F.explode(_shingle_starts(utf32, config)))
        .select(
            "node",
            "n_copies",
            F.xxhash64(_shingle(utf32, F.col("start"), config)).alias("hash"),
        )
    )

    def hash_to_index(shift: int, size: int) -> Column:
        return F.shiftright(F.shiftright("hash", shift).bitwiseAND(0xFFFF) * size, 16)

    prefixed_hash = F.shiftleft(hash_to_index(32, len(rows)), 32).bitwiseOR(
        F.col("hash").bitwiseAND(0xFFFFFFFF)
    )
    binned = hashed.select(
        "node",
        "n_copies",
        hash_to_index(48, len(bands)).alias("band"),
        prefixed_hash.alias("draw"),
    )
    # XOR clears a band row's prefix, so its hashes sort below all other rows' without a per-shingle conditional.
    minima = [
        F.min(F.col("draw").bitwiseXOR(row << 32)).alias(f"row_{row}") for row in rows
    ]
    valid_minima = [
        F.when(F.col(f"row_{row}") < 1 << 32, F.col(f"row_{row}")) for row in rows
    ]
    bins = F.array(
        *(
            F.min(F.when(F.col("band") == band, value))
            for band in bands
            for value in valid_minima
        )
    )
    return (
        binned.groupBy("band", "node", "n_copies")
        .agg(*minima)
        .groupBy("node", "n_copies")
        .agg(bins.alias("bins"))
    )


def _densify_bins(bins: Column, config: LineSimilarityConfig) -> Column:
    """Fill each empty bin from the first non-empty one in a per-bin random probe order shared by all lines."""
    n_bins = config.bands * config.rows_per_band
    permutations = (
        ",".join(map(str, Random(bin_idx).sample(range(n_bins), n_bins)))
        for bin_idx in range(n_bins)
    )
    probe_orders = F.array(
        *(F.expr(f"array({permutation})") for permutation in permutations)
    )

    def fill_bin(value: Column, probe_order: Column) -> Column:
        return F.coalesce(
            value,
            F.aggregate(
                probe_order, value, lambda acc, bin_idx: F.coalesce(acc, bins[bin_idx])
            ),
        )

    return F.zip_with(bins, probe_orders, fill_bin)


def _link_lines(
    buckets: Buckets, candidates: DataFrame, config: LineSimilarityConfig
) -> UnionFind:
    threshold = to_exact_fraction(config.threshold)
    texts = checkpoint_step(
        candidates.select("node", "line").dropDuplicates(["node"]), "candidate-lines"
    )

    def meets_jaccard_threshold(left: Column, right: Column) -> Column:
        return meets_threshold(
            F.size(left) + F.size(right) - F.col("n_union"), F.col("n_union"), threshold
        )

    def verify_pairs(pairs: MaterializedTable) -> DataFrame:
        left = F.col("left_shingles")
        right = F.col("right_shingles")
        hashes = {
            f"{side}_shingles": _shingle_hashes(F.col(f"{side}_value"), config)
            for side in ("left", "right")
        }
        return (
            join_pair_values(pairs, texts.rows, "line")
            .transform(with_columns_evaluated_once, hashes)
            .transform(
                with_columns_evaluated_once,
                {"n_union": F.size(F.array_union(left, right))},
            )
            # Counting duplicate shingles overestimates the intersection, so the cheaper first check has no false negatives.
            .filter(
                meets_jaccard_threshold(left, right)
                & meets_jaccard_threshold(
                    F.array_distinct(left), F.array_distinct(right)
                )
            )
            .select("left", "right")
        )

    def get_shingle_sets(nodes: MaterializedTable) -> DataFrame:
        return texts.rows.join(nodes.join_side, "node").withColumn(
            "shingles", _shingle_set(F.col("line"), config)
        )

    union_find = link_buckets(buckets, threshold, verify_pairs, get_shingle_sets)
    discard(texts)
    return union_find


def _remove_lines(
    docs: DataFrame, lines: DataFrame, count_col: str | None, keep_emptied: bool
) -> DataFrame:
    removals = checkpoint_step(
        lines.groupBy(*DOCUMENT_KEY).agg(F.collect_set("line_no").alias("line_nos")),
        "removed-lines",
    )
    joined, matched_row = join_on_document_key(docs, removals.join_side)
    removed_line_nos = matched_row["line_nos"]

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), removed_line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    if not keep_emptied:
        joined = joined.filter(
            removed_line_nos.isNull()
            | (
                F.size(removed_line_nos)
                < F.size(F.filter(F.split("text", "\n"), _has_word))
            )
        )
    text = F.when(removed_line_nos.isNull(), F.col("text")).otherwise(
        evaluate_once(F.split("text", "\n"), join_remaining_lines)
    )
    counts = (
        {count_col: F.coalesce(F.array_size(removed_line_nos), F.lit(0)).cast("bigint")}
        if count_col
        else {}
    )
    return joined.withColumns({"text": text, **counts}).drop(matched_row)


def _has_word(line: Column) -> Column:
    return (line >= "!") | line.rlike(r"[^\x20\x09-\x0D]")


def _encode_utf32(line: Column) -> Column:
    return F.encode(line, "UTF-32")


def _shingle_starts(utf32: Column, config: LineSimilarityConfig) -> Column:
    last_start = F.greatest(
        F.length(utf32) - _CHARACTER_BYTES * config.shingle_chars + 1, F.lit(1)
    )
    return F.sequence(F.lit(1), last_start, F.lit(_CHARACTER_BYTES))


def _shingle(utf32: Column, start: Column, config: LineSimilarityConfig) -> Column:
    return F.substring(utf32, start, _CHARACTER_BYTES * config.shingle_chars)


def _shingle_hashes(line: Column, config: LineSimilarityConfig) -> Column:
    def hash_shingles(utf32: Column) -> Column:
        starts = _shingle_starts(utf32, config)
        return F.transform(
            starts, lambda start: F.xxhash64(_shingle(utf32, start, config))
        )

    return evaluate_once(_encode_utf32(line), hash_shingles)


def _shingle_set(line: Column, config: LineSimilarityConfig) -> Column:
    return F.array_distinct(_shingle_hashes(line, config))
