"""Secret detection: keyword search, then a regex match anchored at each keyword, then checksum validation."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa

from tillhouse.llm.kernels.checksums import (
    passes_base58_check,
    passes_bech32,
    passes_crc32_suffix,
)

# Bare hex keys have no keyword. To find them, map every lowercase hex digit to "0" and everything
# else to a space, then search for this string.
HEX_RUN = "0" * 32
_HEX_TRANSLATION_TABLE = bytes(
    ord("0" if chr(code) in "0123456789abcdef" else " ") for code in range(256)
)

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "secret_start": pa.int32(),
        "verified": pa.bool_(),
    }
)


class SecretRule(NamedTuple):
    """A detection rule for one type of credential.

    Attributes:
        keywords: Lowercase prefixes. Every match starts with one of them, ignoring case.
        pattern: Regex tried only where a keyword starts. Its optional `secret` group captures the secret value.
        checksum: Optional validator that rejects false positives.
        min_length: Minimum length of the secret value, in characters.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    checksum: Callable[[str], bool] | None = None
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    SecretRule("access", ("akia",), r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", (HEX_RUN,), r"[0-9a-f]+", min_length=len(HEX_RUN)),
)

# The published token formats of common services and tools.
RULES = (
    *BASE_RULES,
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}\b",
        passes_crc32_suffix,
    ),
    SecretRule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}\b", passes_crc32_suffix),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        passes_base58_check,
    ),
    SecretRule(
        "age",
        ("age-secret-key-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        passes_bech32,
    ),
    SecretRule(
        "slack", ("xoxb-", "xoxp-"), r"xox[bp]-(?:[0-9]{10,13}-){2,3}[A-Za-z0-9]{24,}"
    ),
    SecretRule("stripe", ("sk_live_", "rk_live_"), r"[sr]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("jwt", ("eyj",), r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule(
        "pem",
        ("-----begin ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----(?:[\w+/=\s:,\\]|-(?!-)){32,}+-----END \1-----",
    ),
    SecretRule("url", ("://",), r"://[^\s:/@]++:(?P<secret>[^\s/@]{4,}+)(?=@\w)"),
)


def find_secrets(texts: pa.Array, rules: Sequence[SecretRule]) -> pa.Array:
    """Return the secret spans in each text, sorted by start and then by rule order.

    Each rule resumes after its previous match, even if that match was too short or failed its checksum.
    """
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    keyword_to_rules = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            keyword_to_rules[keyword].append(rule_id)
    automaton = ahocorasick.Automaton()
    for keyword in keyword_to_rules:
        automaton.add_word(keyword, keyword)
    automaton.make_automaton()

    def scan(text: str) -> Iterator[tuple]:
        hits = {
            (start, rule_id)
            for start, keyword in _find_keyword_matches(text, automaton)
            for rule_id in keyword_to_rules[keyword]
        }
        resume_offsets = [0] * len(rules)
        for start, rule_id in sorted(hits):
            if start >= resume_offsets[rule_id] and (
                match := patterns[rule_id].match(text, start)
            ):
                rule, resume_offsets[rule_id] = rules[rule_id], match.end()
                secret_start = match.start(match.re.groupindex.get("secret", 0))
                if match.end() - secret_start >= rule.min_length and (
                    not rule.checksum or rule.checksum(match[0])
                ):
                    yield rule.kind, start, match.end(), secret_start, rule.checksum is not None

    return pa.array(
        [list(scan(text)) for text in texts.to_pylist()], pa.list_(SPAN_TYPE)
    )


def _find_keyword_matches(
    text: str, automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, str]]:
    """Yield `(start, keyword)` for each match. Encoding one byte per code point preserves the text's offsets."""
    ascii_bytes = text.encode("ascii", "replace")
    for last_index, keyword in automaton.iter(ascii_bytes.lower().decode()):
        yield last_index + 1 - len(keyword), keyword
    hex_mask = ascii_bytes.translate(_HEX_TRANSLATION_TABLE).decode() + " "
    start = hex_mask.find(HEX_RUN)
    while start >= 0:
        yield start, HEX_RUN
        start = hex_mask.find(HEX_RUN, hex_mask.index(" ", start))
