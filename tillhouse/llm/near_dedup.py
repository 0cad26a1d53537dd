"""Group near-duplicate documents using MinHash LSH with sequential Bayesian verification.

Documents are first deduplicated by shingle set. Sets whose signatures match in an LSH band become
candidate pairs. Each pair's sketches are compared in batches, and the pair is pruned as soon as the
posterior probability of a match is negligible. Texts are joined only for the remaining pairs, and
every match is verified on the full shingle sets.
"""

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.candidates import (
    to_exact_fraction,
    find_buckets,
    link_buckets,
    join_pair_values,
)
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    discard,
    document_key,
    map_chunks,
    checkpoint_step,
    valid_utf8_text,
)
from tillhouse.llm.kernels.minhash import (
    are_similar,
    required_matches,
    shingle_sets,
    compute_signatures,
    passes_sketch_filter,
)
from tillhouse.llm.union_find import UnionFind
from tillhouse.operators.joins import MaterializedTable

_SIGNATURE_SCHEMA = (
    "n_shingles bigint, fingerprint binary, buckets array<bigint>, sketch binary"
)


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Each document is represented by its set of word shingles, after ASCII lowercasing and splitting on
    ASCII whitespace. A text with fewer than `shingle_words` words forms a single shingle.

    Attributes:
        threshold: minimum Jaccard similarity for two shingle sets to match.
        miss_probability: acceptable false negative rate for a pair exactly at the threshold, applied
            separately to LSH banding and the sequential test. The rate is far lower for more similar pairs.
        batch_size, n_batches: number of hashes per batch, and number of batches, in the sequential test.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_probability: float = 1e-6
    rows_per_band: int = 4
    batch_size: int = 32
    n_batches: int = 8

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that satisfies `miss_probability`."""
        band_miss_prob = 1 - self.threshold**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )


DEFAULT_SETTINGS = NearDedupConfig()


def group_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = DEFAULT_SETTINGS
) -> DataFrame:
    """Return `DOCUMENT_KEY`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and `kept` flags the document with that id.
    Null and blank texts never match. Texts are compared without truncation, and the threshold is
    inclusive. Null ids sort last, and duplicate rows get the same result. Other columns are ignored,
    and empty input gives an empty result.
    """
    has_words = F.col("n_shingles") > 0
    nested_signatures = docs.select(*document_key(), _compute_signature(config))
    signatures = checkpoint_step(
        nested_signatures.select(*DOCUMENT_KEY, "signature.*"), "signatures"
    )
    deduplicated = (
        signatures.rows.filter(has_words)
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("n_copies"),
            F.min("doc_id").alias("first_id"),
            F.min(F.struct(*DOCUMENT_KEY, "buckets", "sketch")).alias("example"),
        )
        .select(
            F.monotonically_increasing_id().alias("node"),
            "fingerprint",
            "n_copies",
            "first_id",
            "example.*",
        )
    )
    distinct_sets = checkpoint_step(deduplicated, "shingle-sets")
    union_find = _link_similar_sets(distinct_sets.rows, docs, config)
    members = union_find.find(
        distinct_sets.rows.select("node", "fingerprint", "n_copies", "first_id")
    )
    components = members.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("n_copies").alias("n_docs")
    )
    duplicate_groups = checkpoint_step(components.filter(F.col("n_docs") > 1), "groups")
    grouped = duplicate_groups.lookup(members, ["root"], weight="n_docs").select(
        "fingerprint", "n_copies", "component_id"
    )
    grouped_sets = checkpoint_step(grouped, "grouped-sets")

    doc_fingerprints = signatures.rows.withColumn(
        "fingerprint", F.when(has_words, F.col("fingerprint"))
    ).drop("buckets", "sketch")
    labelled = grouped_sets.lookup(
        doc_fingerprints, ["fingerprint"], "left", weight="n_copies"
    )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    result = checkpoint_step(
        labelled.select(*DOCUMENT_KEY, "n_shingles", component_id), "near-duplicates"
    )
    discard(signatures, distinct_sets, duplicate_groups, grouped_sets)
    return result.rows.withColumn("kept", F.equal_null("doc_id", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows kept by `group_near_duplicates`, unchanged, with one arbitrary row per id and text."""
    key_counts = (
        group_near_duplicates(docs, config).groupBy(*DOCUMENT_KEY, "kept").count()
    )
    duplicates = checkpoint_step(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1)),
        "copies",
        n_relisted=F.count_if("kept"),
    )
    unique_docs, _ = join_on_document_key(docs, duplicates.join_side, "left_anti")
    if not duplicates.totals["n_relisted"]:
        return unique_docs
    exact_duplicates, matched_row = join_on_document_key(
        docs, duplicates.join_side.filter("kept"), "inner"
    )
    deduplicated = exact_duplicates.groupBy(matched_row).agg(
        F.first(F.struct(docs["*"])).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_signature(config: NearDedupConfig) -> Column:
    kernel = partial(
        compute_signatures,
        width=config.shingle_words,
        bands=config.bands,
        rows_per_band=config.rows_per_band,
        sketch_size=config.batch_size * config.n_batches,
    )
    return map_chunks(kernel, valid_utf8_text(), _SIGNATURE_SCHEMA).alias("signature")


def _link_similar_sets(
    distinct_sets: DataFrame, docs: DataFrame, config: NearDedupConfig
) -> UnionFind:
    threshold = to_exact_fraction(config.threshold)
    width = config.shingle_words
    batch_size = config.batch_size
    min_matches = required_matches(
        config.threshold, batch_size, config.n_batches, config.miss_probability
    )
    buckets = find_buckets(
        distinct_sets.select("node", "n_copies", F.explode("buckets").alias("bucket"))
    )
    candidate_keys = checkpoint_step(
        distinct_sets.select("node", *DOCUMENT_KEY).join(buckets.nodes(), "node"),
        "candidates",
    )
    candidates, matched_row = join_on_document_key(
        docs.select("doc_id", "text"), candidate_keys.join_side, "inner"
    )
    node_texts = candidates.select(
        matched_row["node"].alias("node"), valid_utf8_text().alias("text")
    )
    texts = checkpoint_step(node_texts.dropDuplicates(["node"]), "candidate-texts")

    @F.arrow_udf("boolean")
    def sketches_match(left: pa.Array, right: pa.Array) -> pa.Array:
        return passes_sketch_filter(left, right, batch_size, min_matches)

    @F.arrow_udf("boolean")
    def meets_jaccard_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
        return are_similar(left, right, width, threshold)

    def verify_pairs(pairs: MaterializedTable) -> DataFrame:
        filtered_pairs = join_pair_values(pairs, distinct_sets, "sketch").filter(
            sketches_match("left_value", "right_value")
        )
        text_pairs = join_pair_values(
            checkpoint_step(filtered_pairs.select("left", "right"), "survivors"),
            texts.rows,
            "text",
        )
        return text_pairs.filter(
            meets_jaccard_threshold("left_value", "right_value")
        ).select("left", "right")

    def get_shingle_sets(nodes: MaterializedTable) -> DataFrame:
        shingles = map_chunks(
            partial(shingle_sets, width=width), valid_utf8_text(), "array<bigint>"
        )
        return texts.rows.join(nodes.join_side, "node").withColumn("shingles", shingles)

    union_find = link_buckets(buckets, threshold, verify_pairs, get_shingle_sets)
    discard(candidate_keys, texts)
    return union_find
