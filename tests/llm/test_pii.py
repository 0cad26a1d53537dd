"""Test pattern-based and model-based PII detection and redaction. All addresses and numbers are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_sentence,
)
from tests.support import assert_same_rows, collect_tuples
from tillhouse.llm.kernels.boosting import fit_trees
from tillhouse.llm.kernels.checksums import passes_luhn
from tillhouse.llm.kernels.pii_candidates import find_high_confidence_spans
from tillhouse.llm.kernels.pii_detector import detect_pii_spans
from tillhouse.llm.kernels.pii_examples import generate_synthetic_example
from tillhouse.llm.pii import (
    find_pii,
    fit_isotonic_calibration,
    generate_synthetic_examples,
    redact_pii,
    train_pii_model,
)

TEXT_FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "1",
    "0255",
    "256",
    "1.2.3",
    "4111111111111111",
    " ",
    "-",
    "+",
    "(555) 010",
    "é",
    "\n",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(
        generate_synthetic_examples(create_documents_df(spark, EDGE_CASE_ROWS))
    )


def find_reference_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=40).map("".join))
def test_high_confidence_spans_match_reference_regexes(text):
    assert find_high_confidence_spans(text) == find_reference_spans(text)


def test_long_repetitive_text_is_scanned_in_linear_time(model):
    texts = pa.array(
        [
            "a" * 500_000 + "@",
            "7" * 500_000 + ".1.1.1",
            "+1" + " " * 500_000,
            "x@" * 50_000,
        ]
    )
    assert detect_pii_spans(texts, model, 0.5).to_pylist() == [[]] * 4


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (3000, 4))
    labels = (features[:, 0] > 3) ^ (features[:, 1] > 6)
    assert (
        (fit_trees(features[:2000], labels[:2000], 20, 3).margin(features[2000:]) > 0)
        == labels[2000:]
    ).all()


def test_isotonic_calibration_pools_decreasing_bins_and_computes_thresholds():
    curve = fit_isotonic_calibration([(-2, 0, 10), (0, 6, 10), (1, 2, 10), (3, 9, 10)])
    assert [curve.probability(margin) for margin in (-9, 0, 2, 3)] == [0, 0.4, 0.4, 0.9]
    assert [curve.threshold(probability) for probability in (0.4, 0.5, 0.95)] == [
        0,
        3,
        np.inf,
    ]


def test_precision_and_recall_on_unseen_examples(model):
    words = generate_sentence(5, 500).split()
    texts, labeled_spans = zip(
        *(
            generate_synthetic_example(seed, words)
            for seed in range(10**6, 10**6 + 2000)
        ),
        strict=True,
    )
    predicted = {
        (index, span["kind"], span["start"], span["end"])
        for index, spans in enumerate(
            detect_pii_spans(pa.array(texts), model, 0.5).to_pylist()
        )
        for span in spans
    }
    expected = {
        (index, *span) for index, spans in enumerate(labeled_spans) for span in spans
    }
    high_confidence = {
        (index, *span)
        for index, text in enumerate(texts)
        for span in find_high_confidence_spans(text)
    }
    assert (
        len(predicted & expected)
        >= 0.93 * len(expected)
        > 2 * len(high_confidence & expected)
    )
    assert len((predicted - high_confidence) & expected) >= 0.95 * len(
        predicted - high_confidence
    )


def test_redaction_masks_obfuscated_pii_and_preserves_non_pii(spark, model):
    cases = {
        "🥐 write to ada@example.com or ada [at] example [dot] org.": "🥐 write to [EMAIL] or [EMAIL].",
        "her number (212) 555-0142, his +44 20 7946 0958": "her number [PHONE], his [PHONE]",
        "paid with 4111 1111 1111 1111 12/29 from 192.0.2.7": "paid with [CARD] 12/29 from [IP]",
        "SSN 123-45-6789 and account GB82 WEST 1234 5698 7654 32": "SSN [SSN] and account [IBAN]",
        LONG_TEXT + " bob@example.org": LONG_TEXT + " [EMAIL]",
    }
    non_pii_text = (
        "version 2.10.4 of 2024-03-12, order 1234567890123456, costs 1.299.000"
    )
    rows = [*enumerate([*cases, non_pii_text]), *EDGE_CASE_ROWS]
    docs_df = create_documents_df(spark, rows)
    redacted_df = redact_pii(docs_df, model)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_tuples(redacted_df.select("doc_id", "text")),
        [(doc_id, cases.get(text, text)) for doc_id, text in rows],
    )


def test_find_pii_overwrites_existing_pii_column(spark, model):
    result_df = find_pii(
        create_documents_df(spark, [(1, "a@b.cd"), (2, None)]).withColumn(
            "pii", F.lit(0)
        ),
        model,
    )
    expected_span = {
        "kind": "email",
        "start": 0,
        "end": 6,
        "probability": 1.0,
        "certain": True,
    }
    assert collect_tuples(result_df.select("pii")) == [([expected_span],), ([],)]
