"""Detect and mask passwords, keys and tokens.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex runs only at its keyword
matches, and tokens with a checksum are reported only if it is valid. The cost is nearly independent of
the number of rules, and no shuffle is needed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import map_chunks, valid_utf8_text
from tillhouse.llm.kernels.secret_spans import RULES, SecretRule, find_secrets
from tillhouse.llm.spans import redact_spans

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, secret_start: int, verified: boolean>>"


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a `secrets` column holding an array of spans, replacing any existing column of that name.

    A span covers the full match, and the confidential part begins at `secret_start`. `verified`
    means the match passed checksum validation. Spans are sorted by start, then by rule. Each row is
    scanned in full and independently of its id and other rows, so duplicate rows get identical spans.
    Null and empty texts have no spans, and empty input returns an empty result.
    """
    return docs.withColumn("secrets", _secret_spans(rules))


def mask_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace each secret in `text` with a `[KIND]` placeholder. Null text stays null."""
    redaction_spans = F.transform(
        _secret_spans(rules), lambda span: span.withField("start", span["secret_start"])
    )
    return docs.withColumn("text", redact_spans(F.col("text"), redaction_spans))


def _secret_spans(rules: Sequence[SecretRule]) -> Column:
    return map_chunks(
        partial(find_secrets, rules=tuple(rules)), valid_utf8_text(), _SPANS_SCHEMA
    )
