"""Tests that line deduplication keeps one line per near-duplicate cluster, matching an all-pairs comparison."""

import hashlib
import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    brute_force_components,
    create_documents_df,
    replace_random_words,
    generate_sentence,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from tillhouse.llm.line_dedup import (
    DEFAULT_SIMILARITY,
    assign_lsh_buckets,
    remove_repeated_lines,
)


def char_shingles(line):
    return {line[start : start + 7] for start in range(max(len(line) - 6, 1))}


def test_dedup_matches_brute_force_and_preserves_other_columns(spark):
    footer = generate_sentence(1, 40)
    chinese = "".join(chr(0x4E00 + 7 * i) for i in range(120))
    texts = [
        *(
            f"{generate_sentence(seed, 20)}\n\n{replace_random_words(footer, seed, (0, 1, 1, 12)[seed % 4])}\nHome"
            for seed in range(10, 50)
        ),
        "twice here\ntwice here\n \n \nhome",
        chinese,
        chinese[:60] + "🥐" + chinese[61:],
        "ab" * 40 + "\n" + "ab" * 90,
        replace_random_words(LONG_TEXT, 1, 50) + "\nHome\n",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    def get_keyed_lines(doc_id, text):
        return [
            ((doc_id or 0, text, line_no), line)
            for line_no, line in enumerate((text or "").split("\n"))
        ]

    shingles_by_key = {
        key: char_shingles(line)
        for row in rows
        for key, line in get_keyed_lines(*row)
        if line.strip()
    }
    roots = brute_force_components(shingles_by_key, Fraction(4, 5))
    expected = []
    for doc_id, text in rows:
        retained_lines = [
            line
            for key, line in get_keyed_lines(doc_id, text)
            if roots.get(key, key) == key
        ]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(get_keyed_lines(doc_id, text)) - len(retained_lines),
            )
        )

    docs = create_documents_df(spark, rows).withColumn(
        "n_lines_removed", F.lit("stale")
    )
    result_df = remove_repeated_lines(docs)
    assert result_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(result_df.select("doc_id", "text", "n_lines_removed")), expected
    )
    assert sum(n_removed for *_, n_removed in expected) > 70


def test_lsh_has_high_recall_at_threshold_and_no_false_positives(spark):
    def perturb_to_threshold(line):
        prefix_length = math.ceil((len(line) - 6) * 8 / 9) + 6
        return line[:prefix_length] + line[prefix_length:].upper().replace(" ", "_")

    lines = [generate_sentence(seed, 8 + seed % 80) for seed in range(1000)]
    lines_df = create_df(
        spark,
        enumerate([*lines, *map(perturb_to_threshold, lines)]),
        node="bigint",
        line="string",
    )
    nodes_by_bucket = defaultdict(list)
    for node, bucket in collect_tuples(
        assign_lsh_buckets(lines_df, DEFAULT_SIMILARITY).select("node", "bucket")
    ):
        nodes_by_bucket[bucket].append(node % len(lines))
    assert all(len(set(nodes)) == 1 for nodes in nodes_by_bucket.values())
    assert len(
        {nodes[0] for nodes in nodes_by_bucket.values() if len(nodes) == 2}
    ) >= 0.985 * len(lines)


def test_lsh_has_high_recall_at_threshold_for_short_lines_with_mostly_empty_bins(spark):
    lines = [
        hashlib.sha256(str(seed).encode()).hexdigest()[: 6 + 5 * (1 + seed % 8)]
        for seed in range(2000)
    ]
    truncated_lines = [line[: 6 + (len(line) - 6) * 4 // 5] for line in lines]
    lines_df = create_df(
        spark, enumerate([*lines, *truncated_lines]), node="bigint", line="string"
    )
    buckets = defaultdict(set)
    for node, bucket in collect_tuples(
        assign_lsh_buckets(lines_df, DEFAULT_SIMILARITY).select("node", "bucket")
    ):
        buckets[node].add(bucket)
    assert all(
        len(buckets[node]) == DEFAULT_SIMILARITY.bands for node in range(2 * len(lines))
    )
    assert sum(
        bool(buckets[node] & buckets[node + len(lines)]) for node in range(len(lines))
    ) >= 0.985 * len(lines)


def test_signature_is_independent_of_shingle_frequency(spark):
    phrases = [generate_sentence(seed, 1 + seed) + " " for seed in range(30)]
    repeats = (3, 10, 400)
    lines = [phrase * n_times for phrase in phrases for n_times in repeats]
    lines_df = create_df(spark, enumerate(lines), node="bigint", line="string")
    buckets = defaultdict(set)
    for node, bucket in collect_tuples(
        assign_lsh_buckets(lines_df, DEFAULT_SIMILARITY).select("node", "bucket")
    ):
        buckets[node].add(bucket)
    for node in range(len(lines)):
        assert len(buckets[node]) == DEFAULT_SIMILARITY.bands
        assert buckets[node] == buckets[node - node % len(repeats)]


def test_dedup_matches_brute_force_for_repetitive_lines_of_very_different_lengths(
    spark,
):
    lines = ["=" * 7, "=" * 20_000, "ab" * 9000, "ba" * 5]
    for seed in range(12):
        phrase = generate_sentence(seed, 14 + seed) + " "
        lines += [phrase * 300, phrase * 301, phrase * 2, phrase * 40 + "end"]
    roots = brute_force_components(
        dict(enumerate(map(char_shingles, lines))), Fraction(4, 5)
    )
    expected = [
        (doc_id, line, 0) if roots[doc_id] == doc_id else (doc_id, "", 1)
        for doc_id, line in enumerate(lines)
    ]
    result_df = remove_repeated_lines(create_documents_df(spark, enumerate(lines)))
    assert_same_rows(
        collect_tuples(result_df.select("doc_id", "text", "n_lines_removed")), expected
    )
    assert len(set(roots.values())) == 14
