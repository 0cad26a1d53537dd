"""Test text counts, the label model over rule votes, and the positive-unlabeled quality classifier."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_low_quality_text,
    generate_sentence,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from tillhouse.llm.kernels.text_counts import compute_text_counts
from tillhouse.llm.quality_classifier import classify_quality
from tillhouse.llm.quality_rules import (
    BAD,
    RULES,
    assess_quality,
    drop_low_quality,
    fit_label_model,
)

TEXT_FRAGMENTS = [
    "a",
    "a",
    "a b c d e",
    "B#",
    "é🥐",
    "<|>",
    " ",
    " ",
    "\n",
    "\r",
    "\x0b",
    "\x1c",
    " ",
]
MIXED_QUALITY_ROWS = [
    (
        doc_id,
        (
            generate_low_quality_text(doc_id // 5)
            if doc_id % 5 == 0
            else generate_sentence(doc_id, 25 + doc_id % 90)
        ),
    )
    for doc_id in range(1000)
]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map(" ".join),
        min_size=1,
        max_size=5,
    )
)
def test_text_counts_match_reference_implementation(texts):
    for text, actual in zip(
        texts,
        compute_text_counts(pa.array(["skipped", *texts])[1:], ["a"]).to_pylist(),
        strict=True,
    ):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.encode().split()]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngrams.count(ngram) > 1
            for offset in range(5)
        }
        expected = {
            "n_words": len(words),
            "word_chars": len("".join(words)),
            "n_symbols": len(re.findall("[#*$%&|<>]", text)),
            "n_stop_words": words.count("a"),
            "n_top_word": max(Counter(words).values(), default=0),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated_positions),
        }
        assert {name: actual[name] for name in expected} == expected


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(2)
    accuracy_on_good = [0.97, 0.9, 0.8, 0.95, 0.6]
    accuracy_on_bad = [0.85, 0.7, 0.9, 0.5, 0.6]
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})), RULES[:5]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert (*model.accuracy_on_good, *model.accuracy_on_bad) == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.03
    )


def test_rules_reject_low_quality_documents_but_tolerate_single_bad_vote(spark):
    unterminated_row = (2000, generate_sentence(1, 60).rstrip("."))
    repeated_ngram_row = (2001, "p q r s t " * 2 + generate_sentence(2, 40))
    docs_df = create_documents_df(
        spark,
        [*MIXED_QUALITY_ROWS, unterminated_row, repeated_ngram_row, *EDGE_CASE_ROWS],
    )
    assessments = assess_quality(docs_df).collect()
    retained_ids = [(row["doc_id"],) for row in assessments if row["kept"]]
    expected_ids = [doc_id for doc_id, _ in MIXED_QUALITY_ROWS if doc_id % 5] + [
        2000,
        2001,
        9004,
        None,
        9005,
        9005,
        9006,
        9006,
    ]
    assert_same_rows(retained_ids, [(doc_id,) for doc_id in expected_ids])
    assert len(assessments) == docs_df.count() and all(
        0 <= row["quality"] <= 1 for row in assessments
    )
    assert all(BAD in row["votes"] for row in assessments if row["doc_id"] == 2000)
    assert all(
        row["base_failed"] for row in assessments if row["doc_id"] in (9001, 9002, 9003)
    )

    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(collect_tuples(filtered_df.select("doc_id")), retained_ids)


def test_rules_keep_all_documents_in_clean_corpus(spark):
    assert (
        assess_quality(
            create_documents_df(
                spark, [row for row in MIXED_QUALITY_ROWS if row[0] % 5]
            )
        )
        .filter("NOT kept")
        .isEmpty()
    )


def test_classifier_estimates_prior_and_classifies_unlabeled_documents(spark):
    trusted_df = create_df(
        spark,
        [(None,), *[(doc_id,) for doc_id in range(600) if doc_id % 5] * 2],
        doc_id="bigint",
    )
    scored_rows = collect_tuples(
        classify_quality(
            create_documents_df(spark, MIXED_QUALITY_ROWS + EDGE_CASE_ROWS),
            trusted_df,
            max_training_rows=900,
        )
    )
    scores = {doc_id: score for doc_id, score, _ in scored_rows}
    assert len(scored_rows) == len(MIXED_QUALITY_ROWS + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score, _ in scored_rows
    )
    assert scored_rows[0][2] == pytest.approx(0.8, abs=0.05)
    assert (
        np.mean(
            [(scores[doc_id] >= 0.3) == (doc_id % 5 > 0) for doc_id in range(600, 1000)]
        )
        >= 0.98
    )
    assert scores[9001] == scores[9002]


def test_classifier_returns_neutral_scores_without_trusted_documents(spark):
    scored_df = classify_quality(
        create_documents_df(spark, EDGE_CASE_ROWS),
        create_df(spark, [], doc_id="bigint"),
    )
    assert collect_tuples(scored_df.drop("doc_id")) == [(0.5, None)] * len(
        EDGE_CASE_ROWS
    )
