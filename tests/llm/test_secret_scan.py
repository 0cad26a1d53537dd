"""Test secret detection and masking, using a full-text regex search as the reference. All credentials are fake."""

import hashlib
import re
import zlib

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows, collect_tuples
from tillhouse.llm.kernels import checksums
from tillhouse.llm.kernels.secret_spans import BASE_RULES, RULES, find_secrets
from tillhouse.llm.secret_scan import mask_secrets, scan_secrets

TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "secre",
    "ſecret",
    "=",
    ": ",
    '"',
    "AKIA",
    "0123456789ab",
    "ABCDEF",
    " ",
    "İ",
]


def find_secret_spans(text, rules=RULES):
    return [
        tuple(span.values())
        for span in find_secrets(pa.array([text]), rules)[0].as_py()
    ]


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


def generate_fake_tokens():
    token_body = "Made0Up1For2This3Test4Only5xyz"
    wallet_payload = bytes.fromhex("0488ade4") + bytes(range(74))
    payload_with_checksum = (
        wallet_payload
        + hashlib.sha256(hashlib.sha256(wallet_payload).digest()).digest()[:4]
    )
    return {
        "github": f"ghp_{token_body}{encode_base_n(zlib.crc32(token_body.encode()), checksums.BASE62, 6)}",
        "wallet": encode_base_n(
            int.from_bytes(payload_with_checksum), checksums.BASE58, 111
        ),
    }


@settings(deadline=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=60).map("".join))
@example("token=token: abcdefghij")
def test_keyword_search_matches_reference_regexes(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    expected = [
        *(
            ("assign", *match.span())
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 8
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 16
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 32
        ),
    ]
    assert [span[:3] for span in find_secret_spans(text, BASE_RULES)] == sorted(
        expected, key=lambda span: span[1]
    )


@pytest.mark.parametrize(("kind", "token"), generate_fake_tokens().items())
def test_token_detection_requires_valid_checksum(kind, token):
    assert find_secret_spans(f"🥐 {token}.") == [(kind, 2, 2 + len(token), 2, True)]
    assert find_secret_spans(token[:10] + token[11] + token[10] + token[12:]) == []


def test_bech32_accepts_spec_test_vector_and_rejects_invalid_checksum():
    assert checksums.passes_bech32("A12UEL5L") and not checksums.passes_bech32(
        "A12UEL5X"
    )


def test_repeated_keywords_are_scanned_in_linear_time():
    text = " ".join(["f" * 400_000, "AKIA" * 50_000, "eyJ" * 50_000])
    assert [span[0] for span in find_secret_spans(text)] == ["hex", "access"]


def test_masking_merges_overlaps_and_preserves_key_names_and_edge_case_rows(spark):
    private_key = (
        "-----BEGIN EC PRIVATE KEY-----\n"
        + "TUFERSBVUA" * 5
        + "\n-----END EC PRIVATE KEY-----"
    )
    cases = {
        f'é token = "{"ab12" * 10}" end': 'é token = "[ASSIGN]" end',
        f"db://reader:not-real@host {private_key}!": "db://reader:[URL]@host [PEM]!",
        LONG_TEXT + " AKIA" + "X" * 16: LONG_TEXT + " [ACCESS]",
    }
    rows = [*enumerate([*cases, "password: short"]), *EDGE_CASE_ROWS]
    docs_df = create_documents_df(spark, rows).withColumn("secrets", F.lit(0))
    masked_rows = collect_tuples(mask_secrets(docs_df).select("doc_id", "text"))
    assert_same_rows(
        masked_rows, [(doc_id, cases.get(text, text)) for doc_id, text in rows]
    )
    scanned_df = scan_secrets(docs_df)
    assert scanned_df.columns == docs_df.columns
    assert dict(
        collect_tuples(
            scanned_df.filter("size(secrets) <> 0").select("doc_id", F.size("secrets"))
        )
    ) == {0: 2, 1: 2, 2: 1}
