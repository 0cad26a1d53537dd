"""Test near-duplicate grouping against a brute-force reference and check the sketch filter's error rates."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_components,
    create_documents_df,
    replace_random_words,
    generate_sentence,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from tillhouse.llm import candidates
from tillhouse.llm.kernels import minhash
from tillhouse.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tillhouse.llm.union_find import UnionFind

THRESHOLD = Fraction(3, 4)


def word_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def generate_corpus():
    original = generate_sentence(1, 150)
    words = generate_sentence(2, 400).split()
    texts = [
        *(replace_random_words(original, seed, seed % 9) for seed in range(70)),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            generate_sentence(3, 60) + " " + generate_sentence(seed, 15 + seed % 20)
            for seed in range(100, 140)
        ),
        *(" ".join(generate_sentence(4, 44).split()[:n_words]) for n_words in (44, 34)),
        *(" ".join(generate_sentence(5, 44).split()[:n_words]) for n_words in (44, 33)),
        *("Two WORDS", "two\twords\n", "two words more", "É b", "é b"),
    ]
    return list(
        zip(random.Random(0).sample(range(5000), len(texts)), texts, strict=True)
    )


def expected_groups(rows):
    shingle_sets = {
        (doc_id is None, doc_id or 0, text or ""): word_shingles(text)
        for doc_id, text in rows
    }
    roots = brute_force_components(shingle_sets, THRESHOLD)
    for doc_id, text in rows:
        is_null, min_doc_id, _ = roots[doc_id is None, doc_id or 0, text or ""]
        component = None if is_null else min_doc_id
        yield doc_id, len(word_shingles(text)), component, doc_id == component


def test_groups_match_brute_force_with_chains_ties_and_edge_cases(spark):
    rows = generate_corpus() + EDGE_CASE_ROWS
    assert_same_rows(
        collect_tuples(
            group_near_duplicates(create_documents_df(spark, rows)).drop("text_hash")
        ),
        expected_groups(rows),
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_groups_match_brute_force_with_skewed_buckets_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(candidates, "CROWDED_BUCKET", 6)
    monkeypatch.setattr(candidates, "TILE_ROWS", 4)
    groups_df = group_near_duplicates(
        create_documents_df(spark, generate_corpus())
    ).drop("text_hash")
    assert_same_rows(collect_tuples(groups_df), expected_groups(generate_corpus()))


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = create_documents_df(
        spark,
        [(3, "a b"), (2, "A  b"), (2, "A  b"), (None, "a b"), (4, None), (5, None)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_tuples(deduped_df),
        collect_tuples(docs_df.filter("doc_id <> 3").distinct()),
    )


@pytest.mark.parametrize("crowded_from", [10, 10_000])
def test_link_buckets_finds_non_leader_edges_without_verifying_all_pairs(
    spark, monkeypatch, crowded_from
):
    monkeypatch.setattr(candidates, "CROWDED_BUCKET", crowded_from)
    pair_counts = []

    def verify_pairs(pairs):
        pair_counts.append(pairs.n_rows)
        return pairs.rows.filter("left div 2 = right div 2")

    def add_shingles(nodes):
        shingle_ids = F.expr(
            "concat(sequence(-60L, -1L), sequence(node div 2 * 40, node div 2 * 40 + 39))"
        )
        return nodes.rows.withColumn(
            "shingles", F.transform(shingle_ids, lambda shingle: F.xxhash64(shingle))
        )

    single_bucket_df = spark.range(1500).selectExpr(
        "id AS node", "7L AS bucket", "1L AS n_copies"
    )
    union_find = candidates.link_buckets(
        candidates.find_buckets(single_bucket_df), THRESHOLD, verify_pairs, add_shingles
    )
    assert all(
        root == node - node % 2
        for node, root in collect_tuples(
            union_find.find(single_bucket_df).select("node", "root")
        )
    )
    assert pair_counts == [1499, 749]


def test_union_find_converges_quickly_on_chain_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(-(10**18), 10**18), 160)
    chain, star = nodes[:100], nodes[100:]
    edges = [*itertools.pairwise(chain), *((max(star), neighbor) for neighbor in star)]
    union_find = UnionFind()
    assert union_find.union(create_df(spark, edges, left="bigint", right="bigint")) <= 6
    roots = dict(
        collect_tuples(
            union_find.find(
                create_df(spark, [(node,) for node in [*nodes, 0]], node="bigint")
            )
        )
    )
    assert roots == dict.fromkeys(chain, min(chain)) | dict.fromkeys(
        star, min(star)
    ) | {0: 0}


def test_sketch_match_rate_approximates_jaccard_similarity():
    texts = [
        generate_sentence(1, 300),
        *(
            replace_random_words(generate_sentence(1, 300), seed, 3 * seed)
            for seed in range(1, 12)
        ),
    ]
    signatures = minhash.compute_signatures(
        pa.array(texts), width=5, bands=1, rows_per_band=1, sketch_size=4096
    )
    sketches = [
        np.frombuffer(signature["sketch"], np.uint8)
        for signature in signatures.to_pylist()
    ]
    for text, sketch in zip(texts, sketches, strict=True):
        similarity = len(word_shingles(text) & word_shingles(texts[0])) / len(
            word_shingles(text) | word_shingles(texts[0])
        )
        assert (sketch == sketches[0]).mean() == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize(
    ("similarity", "least", "most"), [(0.75, 0.99, 1), (0.9, 1, 1), (0.5, 0, 0.001)]
)
def test_sketch_filter_keeps_similar_pairs_and_drops_dissimilar_pairs(
    similarity, least, most
):
    rng = np.random.default_rng(1)
    left, noise = rng.integers(0, 256, (2, 5000, 256), np.uint8)
    right = np.where(rng.random(left.shape) < similarity, left, noise)
    sketches = (pa.array([row.tobytes() for row in side]) for side in (left, right))
    passed = minhash.passes_sketch_filter(
        *sketches, 32, minhash.required_matches(0.75, 32, 8, miss_probability=0.01)
    )
    assert least <= np.mean(np.asarray(passed)) <= most


def test_band_count_is_minimal_for_miss_probability():
    config = NearDedupConfig()
    band_miss_probability = 1 - config.threshold**config.rows_per_band
    assert (
        band_miss_probability**config.bands
        <= config.miss_probability
        < band_miss_probability ** (config.bands - 1)
    )
