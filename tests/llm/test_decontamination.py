"""Tests that the prefix-filtered join matches a brute-force sliding-window search."""

import re

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_sentence,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from tillhouse.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    measure_contamination,
)

QUESTION = generate_sentence(1, 30).split()
BENCHMARK_ITEMS = [
    *[(2, " ".join(QUESTION))] * 2,
    (10, " ".join(QUESTION[5:17])),
    (11, "Zyx, Wvu!"),
    (12, "qqq"),
    (13, " ".join(LONG_TEXT.split()[-12:])),
    (14, "ha " * 11),
    (15, "Éa éb"),
    (16, None),
    (17, "?!"),
    (None, "nameless item"),
]
TEXTS = [
    f"{generate_sentence(2, 20)} {' '.join(QUESTION)} {generate_sentence(3, 20)}",
    "--".join(QUESTION[3:13]).encode().upper().decode(),
    " ".join(QUESTION[:9]),
    " ".join(QUESTION[21:]),
    " ".join([*QUESTION[:8], "other", *QUESTION[9:17], "other", *QUESTION[18:]]),
    "zyx wvu zyx\nWVU qqq qqqq",
    "wvu zyx",
    "ha " * 25,
    "éa éb Éa éB",
    "a nameless item",
]
ROWS = [*enumerate(TEXTS), *EDGE_CASE_ROWS, (None, "qqq"), (9006, "qqq")]


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, config):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in (
        (item_id, split_words(item))
        for item_id, item in BENCHMARK_ITEMS
        if split_words(item)
    ):
        size = min(config.window_words or len(item), len(item))
        width = min(config.shingle_words, size)
        item_shingles = set(
            zip(*(item[offset:] for offset in range(width)), strict=False)
        )
        anchors = [
            start
            for start in range(len(words))
            if tuple(words[start : start + width]) in item_shingles
        ]
        candidate_starts = {
            start for anchor in anchors for start in range(anchor - size, anchor + 1)
        }
        for window in (
            item[offset : offset + size] for offset in range(len(item) - size + 1)
        ):
            for start in candidate_starts & set(range(len(words) - size + 1)):
                matches = [
                    window[n : n + width] == words[start + n : start + n + width]
                    for n in range(size - width + 1)
                ]
                if sum(matches) >= config.min_containment * len(matches):
                    matched_positions |= set(range(start, start + size))
                    matched_item_ids |= {item_id} - {None}
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions),
    )


def assert_equals_brute_force(spark, config):
    benchmark_df = create_documents_df(spark, BENCHMARK_ITEMS).withColumnRenamed(
        "doc_id", "item_id"
    )
    actual = collect_tuples(
        measure_contamination(create_documents_df(spark, ROWS), benchmark_df, config)
    )
    assert_same_rows(
        actual,
        [(doc_id, *brute_force_contamination(text, config)) for doc_id, text in ROWS],
    )


def test_exact_windows_short_items_and_edge_cases_match_brute_force(spark):
    assert_equals_brute_force(spark, OverlapConfig())


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_fuzzy_matches_whole_items_without_broadcast(spark):
    config = OverlapConfig(window_words=None, min_containment=0.75)
    assert brute_force_contamination(TEXTS[4], config)[1:3] == (30, [2])
    assert_equals_brute_force(spark, config)


def test_empty_benchmark_keeps_all_documents(spark):
    docs = create_documents_df(spark, ROWS)
    assert_same_rows(
        collect_tuples(
            drop_contaminated(
                docs, create_df(spark, [], item_id="string", text="string")
            )
        ),
        collect_tuples(docs),
    )
