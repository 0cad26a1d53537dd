"""Text normalization, rule-based classification and hash key generation."""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.config import LabelRule
from tillhouse.functions.logic import any_of, first_match

# Use Unicode classes so that accented letters count as word characters and non-breaking spaces as whitespace.
_WORD_CHARS = r"\p{L}\p{N}_"
_SPACE = r"\p{IsWhite_Space}"


def lower_or_empty(text: Column) -> Column:
    """Lowercase the text, replacing null with an empty string."""
    return F.lower(F.coalesce(text, F.lit("")))


def isin_lowercase(text: Column, values: Sequence[str]) -> Column:
    """Check whether the lowercased, untrimmed text is in `values`. Never returns null."""
    return lower_or_empty(text).isin(*values) if values else F.lit(False)


def normalize_text(text: Column) -> Column:
    """Lowercase the text, then collapse and trim whitespace. Return null if the result is empty."""
    return F.nullif(
        F.trim(F.regexp_replace(F.lower(text), f"{_SPACE}+", " ")), F.lit("")
    )


def is_blank(text: Column) -> Column:
    """Check for null, empty or whitespace-only text, without the cost of running `normalize_text`."""
    return text.isNull() | ~text.rlike(f"[^{_SPACE}]")


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercase words in the text, or an empty array for null."""
    return F.array_distinct(
        F.regexp_extract_all(lower_or_empty(text), F.lit(f"[{_WORD_CHARS}]+"), 0)
    )


def mask_digits(text: Column) -> Column:
    """Replace every ASCII digit with '9' to expose the value's format."""
    return F.translate(text, "012345678", "9" * 9)


def normalize_column_name(header_field: Column) -> Column:
    """A header field as a standard column name: ' Unit - Price ($)' gives 'unit_price_'."""
    trimmed = F.regexp_replace(header_field, rf"^{_SPACE}+|{_SPACE}+\z", "")
    sanitized = F.regexp_replace(F.lower(trimmed), f"[^{_WORD_CHARS} -]", "")
    return F.regexp_replace(sanitized, "[ _-]+", "_")


def content_key(values: Sequence[Column]) -> Column:
    """Compute a deterministic SHA-256 hash key from the given values.

    Values are length-prefixed and nulls use a dedicated marker, so the encoding is unambiguous.
    A 64-bit hash would start to collide at a few billion rows.
    """
    strings = [value.cast("string") for value in values]
    parts = [
        F.coalesce(
            F.concat(F.octet_length(s).cast("string"), F.lit(":"), s), F.lit("-")
        )
        for s in strings
    ]
    return F.sha2(F.concat(*parts), 256)


def classify(text: Column, rules: Sequence[LabelRule]) -> Column:
    """Return the label of the first rule that matches case-insensitively, or null if none does."""
    lowered = F.lower(text)
    return first_match(
        (rule.label, any_of(_rule_conditions(lowered, rule))) for rule in rules
    ).cast("string")


def _rule_conditions(lowered: Column, rule: LabelRule) -> Iterator[Column]:
    """Yield one predicate per pattern. A cheap substring check short-circuits the regex for most rows."""
    for substring in rule.substrings:
        yield lowered.contains(substring)
    for term in rule.terms:
        words = term.split()
        prefilter = lowered.contains(words[0])
        yield (
            prefilter
            if len(words) == 1
            else prefilter & lowered.rlike(f"{_SPACE}+".join(map(re.escape, words)))
        )
    for word in rule.words:
        yield lowered.contains(word) & lowered.rlike(
            f"(?<![{_WORD_CHARS}]){re.escape(word)}(?![{_WORD_CHARS}])"
        )
    for suffix in rule.endings:
        yield lowered.contains(suffix) & lowered.rlike(
            f"{re.escape(suffix)}(?![{_WORD_CHARS}])"
        )
