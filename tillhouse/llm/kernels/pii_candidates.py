"""PII candidate span generation and extraction of format and context features."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

from tillhouse.llm.kernels.boosting import N_BINS
from tillhouse.llm.kernels.checksums import iban_remainder, passes_luhn

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban")

# Texts that do not match this pattern contain no candidates.
PREFILTER_PATTERN = r"[0-9@]|[\[(](?:at|AT)[\])]| (?:dot|DOT) "


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


# Spans in these formats count as PII regardless of the model score. The email pattern also matches bare
# words, and the IP pattern only starts at the first digit of a number; both keep the search linear.
_HIGH_CONFIDENCE_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_DOT = r"(?:\.| ?[\[(](?:dot|DOT|\.)[\])] ?| (?:dot|DOT) )"
_AT_AND_DOMAIN = re.compile(
    rf"(?:@ ?|[\[(](?:at|AT)[\])] ?| (?:at|AT) )[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}}"
)
_EMAIL_LOCAL_PART = re.compile(r"(?<![\w.%+'-])[\w.%+'-]+ ?\Z")
_MAX_LOCAL_PART_LENGTH = 64
_IPV4 = re.compile(r"[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])")
_IPV6 = re.compile(
    r"(?<![\w:])(?=[a-fA-F:]{0,38}[0-9])[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7}"
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ ()./-]{1,2}[0-9]+){0,5}")
_NUMBER = re.compile(r"[0-9]+")
_WORD = re.compile(r"\w+")
_N_DIGITS = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}

# Keywords that precede each PII type or a non-PII number, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "kontakt", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "login", "address", "adresse", "servidor"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "version",
    "build",
    "isbn",
    "serial",
    "total",
    "date",
    "ref",
    "rechnung",
    "facture",
)

_CONTEXT_PATTERNS = {
    kind: re.compile(rf"\b(?:{'|'.join(words)})\b", re.IGNORECASE)
    for kind, words in {**CONTEXT_KEYWORDS, "": NON_PII_KEYWORDS}.items()
}
_YEAR = re.compile(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])")
_ADJACENT_NUMBER = re.compile(r"[ ()./-]{0,2}([0-9]*)")
_TLD_SUFFIX = re.compile(r"\W[^\W\d_]{2,12}\Z")
_SEPARATOR_CHARS = " -./:(+@["
_CONTEXT_CHARS = 32


def find_high_confidence_spans(text: str) -> list[Span]:
    """Return each high-confidence pattern's valid, leftmost non-overlapping matches, ordered by kind and start."""
    validators = {
        "email": lambda value: "@" in value,
        "ip": lambda value: all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
        ),
        "card": lambda value: 13 <= len(_extract_digits(value)) <= 19
        and passes_luhn(_extract_digits(value)),
        "phone": lambda value: 9 <= len(_extract_digits(value)) <= 15,
    }
    return [
        Span(kind, *match.span())
        for kind, pattern in _HIGH_CONFIDENCE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if validators[kind](match[0])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans for every possible type and boundary. Candidates often overlap."""
    for domain in _AT_AND_DOMAIN.finditer(text):
        if local_part := _EMAIL_LOCAL_PART.search(
            text, max(domain.start() - _MAX_LOCAL_PART_LENGTH, 0), domain.start()
        ):
            yield Span("email", local_part.start(), domain.end())
    if ":" in text:
        yield from (Span("ip", *address.span()) for address in _IPV6.finditer(text))
    for number in _NUMBER.finditer(text):
        yield from _numeric_candidates_at(text, number.start())


def extract_span_features(text: str, span: Span) -> list[int]:
    """Encode a span's kind, format, validity and context as integer features below `N_BINS`."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    groups = _NUMBER.findall(value) or [""]
    sizes = [len(group) for group in groups]
    features = (
        *(span.kind == kind for kind in PII_TYPES),
        *(
            len(value),
            sum(sizes),
            len(sizes),
            sizes[0],
            sizes[-1],
            min(sizes),
            max(sizes),
            int(groups[0][:1] or 10),
        ),
        *map(value.count, _SEPARATOR_CHARS),
        "dot" in value.lower(),
        len(_YEAR.findall(value)),
        _is_valid(span.kind, value),
        *map(_character_class, (before[-2:-1], before[-1:], after[:1], after[1:2])),
        *(len(_ADJACENT_NUMBER.match(context)[1]) for context in (before[::-1], after)),
        len(_NUMBER.findall(f"{before} {after}")),
        *(_cue_distance(before, span.kind), _cue_distance(before, "")),
    )
    return [min(int(feature), N_BINS - 1) for feature in features]


def _numeric_candidates_at(text: str, start: int) -> Iterator[Span]:
    """Yield the candidates whose first digit is at `start`."""
    if address := _IPV4.match(text, start):
        yield Span("ip", *address.span())
    if start >= 2 and (iban := _IBAN.match(text, start - 2)):
        ends = (word.end() for word in _WORD.finditer(text, *iban.span()))
        yield from (
            Span("iban", iban.start(), end) for end in ends if end - iban.start() >= 15
        )
    n_digits = 0
    for group in _NUMBER.finditer(text, *_DIGIT_GROUPS.match(text, start).span()):
        n_digits += len(group[0])
        for kind, valid_lengths in _N_DIGITS.items():
            if n_digits in valid_lengths:
                has_prefix = kind == "phone" and text[start - 1 : start] in ("+", "(")
                yield Span(kind, start - has_prefix, group.end())


def _is_valid(kind: str, value: str) -> bool:
    digits = _extract_digits(value)
    match kind:
        case "email":
            return bool(_TLD_SUFFIX.search(value))
        case "ip":
            return _is_ip_address(value.replace("[.]", "."))
        case "card":
            return passes_luhn(digits)
        case "phone":
            return value.count("(") == value.count(")")
        case "ssn":
            return (
                "001" <= digits[:3] <= "899"
                and digits[:3] != "666"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
        case _:
            return iban_remainder(value.replace(" ", "")) == 1


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _extract_digits(value: str) -> str:
    return "".join(_NUMBER.findall(value))


def _character_class(character: str) -> int:
    """Classify a character as empty or whitespace (0), other symbol (1), connector (2), letter (3) or digit (4)."""
    checks = (
        character.strip(),
        character in tuple("-./_"),
        character.isalpha(),
        character.isdigit(),
    )
    return max(
        (class_id for class_id, is_match in enumerate(checks, start=1) if is_match),
        default=0,
    )


def _cue_distance(before: str, kind: str) -> int:
    return min(
        (
            len(before) - match.end()
            for match in _CONTEXT_PATTERNS[kind].finditer(before)
        ),
        default=N_BINS,
    )
