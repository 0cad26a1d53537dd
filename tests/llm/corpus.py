"""Small test corpora and a brute-force reference implementation. All texts are synthetic."""

import itertools
import random
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "node",
    "root",
    "words",
    "line",
    "counts",
    "size",
    "start",
    "text_hash",
    "score",
    "kept",
    "ids",
    "_facts",
)

_SYLLABLES = [
    prefix + suffix
    for prefix in "bdfgklmnprstvzé"
    for suffix in ("a", "e", "i", "o", "u", "an", "or")
]
_FUNCTION_WORDS = ("the", "of", "and", "to", "in", "is", "for", "with")


def generate_sentence(seed: int, n_words: int) -> str:
    """Generate a sentence of random pseudo-words in which every third word is a function word."""
    rng = random.Random(seed)
    words = (
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 3 == 0
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for i in range(n_words)
    )
    return " ".join(words) + "."


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new pseudo-words."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "".join(rng.choices(_SYLLABLES, k=3))
    return " ".join(words)


def generate_low_quality_text(seed: int) -> str:
    """Generate a text with one of four quality defects, selected by the seed."""
    words = generate_sentence(seed, 60).split()
    return (
        " ".join(word + "###" for word in words),
        " | ".join(word for word in words if word not in _FUNCTION_WORDS),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word for word in words[:6] for _ in range(10)),
    )[seed % 4]


LONG_TEXT = generate_sentence(900, 30_000)

# Null, empty, blank and very long texts, null ids, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\n"),
    (9004, LONG_TEXT),
    (None, generate_sentence(901, 30)),
    (None, None),
    (9005, generate_sentence(902, 30)),
    (9005, generate_sentence(902, 30)),
    (9006, generate_sentence(903, 30)),
    (9006, generate_sentence(904, 30)),
    (-9007, "Ünï cödé 🥐 \x00 İß\r\nΣ"),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows and append the `CONFLICTING_COLUMNS`."""
    return create_df(spark, rows, doc_id="bigint", text="string").withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def brute_force_components(sets: Mapping[Hashable, set], threshold: Fraction) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    components = {key: {key} for key in sets}
    for (left_key, left_set), (right_key, right_set) in itertools.combinations(
        sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and overlap >= threshold * (
            len(left_set) + len(right_set) - overlap
        ):
            merged = components[left_key] | components[right_key]
            components |= dict.fromkeys(merged, merged)
    return {key: min(component) for key, component in components.items()}
