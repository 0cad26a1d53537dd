"""Text statistics used as inputs to the quality rules and the quality classifier."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.documents import map_chunks, valid_utf8_text
from tillhouse.llm.kernels.text_counts import COUNT_FIELDS, compute_text_counts

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to in a is that it for on was as with be by are this at from have".split(),
    *"der die und den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    *"de la le et les en un du une que est pour qui dans par pas au sur".split(),
    *"el y los del se las por con no una su para es al lo".split(),
)

# Each signal is a ratio of two counts: (numerator, denominator).
SIGNALS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "lettered_word_share": ("n_lettered_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "ended_line_share": ("n_ended_lines", "n_lines"),
}


def text_counts(stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Compute a struct of counts over the full `text`. Words are split on ASCII whitespace.

    The fields include `word_chars` (code points in words), `n_symbols` (the characters `#*$%&|<>`),
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words
    covered by any 5-gram that occurs more than once).
    """
    result_schema = ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    return map_chunks(
        partial(compute_text_counts, stop_words=list(stop_words)),
        valid_utf8_text(),
        result_schema,
    )


def signal(counts: Column, name: str) -> Column:
    """Compute the named ratio from `SIGNALS`, or null if its denominator is zero."""
    numerator, denominator = SIGNALS[name]
    return F.try_divide(counts[numerator], counts[denominator])


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic (sigmoid) function."""
    return 1 / (1 + F.exp(-log_odds))
