"""Per-text word, character, line and repetition counts. Each distinct word is processed once per chunk."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.kernels.texts import (
    EncodedTokens,
    to_struct_array,
    mix64,
    offsets_to_segment_ids,
    sum_segments,
    concat_ranges,
    split_lines,
    split_words,
    utf8_bytes,
    hash_windows,
)

REPEAT_WINDOW = 5

# Byte values for each character count. Non-ASCII characters count as letters, matched by their UTF-8 lead byte.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + bytes(range(0xC0, 0x100)),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
}
_SENTENCE_ENDS = list(".!?\"'…”»。！？")

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lettered_words",
    "n_stop_words",
    "n_distinct_words",
    "n_top_word",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_ended_lines",
)


def compute_text_counts(texts: pa.Array, stop_words: Sequence[str]) -> pa.StructArray:
    """Return a struct of `COUNT_FIELDS` for each text."""
    words = split_words(texts)
    lines = split_lines(texts)
    data, offsets = utf8_bytes(words.vocabulary)
    word_stats = {
        name: sum_segments(
            np.isin(np.arange(256), list(byte_values)).take(data), offsets
        )
        for name, byte_values in _CHARACTER_CLASSES.items()
    }
    normalized_words = pc.ascii_lower(pc.ascii_trim(words.vocabulary, ".,;:"))
    word_stats["word_chars"] = pc.utf8_length(words.vocabulary)
    word_stats["n_lettered_words"] = word_stats["n_letters"] > 0
    word_stats["n_stop_words"] = pc.is_in(
        normalized_words, pa.array(stop_words, normalized_words.type)
    )
    last_characters = pc.utf8_slice_codeunits(
        pc.ascii_rtrim_whitespace(lines.vocabulary), -1
    )

    counts = {name: words.total(values) for name, values in word_stats.items()}
    counts["n_words"] = np.diff(words.offsets)
    counts["n_distinct_words"], counts["n_top_word"] = (
        _count_distinct_and_top_frequency(words)
    )
    counts["n_doubled_words"], counts["n_repeat_words"] = _count_repeated_words(words)
    counts["n_lines"] = np.diff(lines.offsets)
    counts["n_dup_lines"] = (
        counts["n_lines"] - _count_distinct_and_top_frequency(lines)[0]
    )
    counts["n_ended_lines"] = lines.total(
        pc.is_in(last_characters, pa.array(_SENTENCE_ENDS, last_characters.type))
    )
    return to_struct_array({name: counts[name] for name in COUNT_FIELDS})


def _codes_by_text(tokens: EncodedTokens) -> np.ndarray:
    """Pack each token's text index and dictionary code into a composite integer key."""
    return offsets_to_segment_ids(tokens.offsets) << 32 | tokens.codes


def _count_distinct_and_top_frequency(
    tokens: EncodedTokens,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct token count and the frequency of its most common token."""
    keys, counts = np.unique(_codes_by_text(tokens), return_counts=True)
    max_counts = np.zeros(len(tokens.offsets) - 1, np.int64)
    np.maximum.at(max_counts, keys >> 32, counts)
    return np.bincount(keys >> 32, minlength=len(max_counts)), max_counts


def _count_repeated_words(words: EncodedTokens) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text counts of words equal to the previous word and of words covered by a repeated n-gram."""
    keys = _codes_by_text(words) + 1
    hashes, offsets = hash_windows(
        mix64(keys.view(np.uint64)), words.offsets, REPEAT_WINDOW
    )
    sorted_hashes = np.sort(hashes)
    is_repeated = np.asarray(
        pc.is_in(
            hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
        )
    )
    starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[is_repeated]
    is_covered = np.zeros(len(keys), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[starts + shift] = True
    return sum_segments(np.diff(keys, prepend=0) == 0, words.offsets), sum_segments(
        is_covered, words.offsets
    )
