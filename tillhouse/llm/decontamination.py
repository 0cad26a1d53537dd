"""Detect benchmark contamination with a prefix-filtered set similarity join, using only built-in Spark functions.

Each benchmark item is split into sliding windows, each represented as a set of positional word shingles.

1. Rank the shingles by their frequency in the whole corpus.
2. A text span that meets the containment threshold must include one of the window's rarest shingles, so
   join only on that prefix. Common phrases therefore generate no candidates.
3. Derive the span's start from the joined shingle's position, and drop spans outside the document's bounds.
4. Verify each candidate span word by word against its window, which has the same length.

The corpus is split into words once, and documents with a candidate are split a second time.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.candidates import to_exact_fraction, meets_threshold
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    discard,
    document_key,
    checkpoint_step,
    valid_utf8_text,
)
from tillhouse.operators.joins import MaterializedTable

# Matches runs of characters other than ASCII punctuation, whitespace and control characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark passages. Matching ignores ASCII case and punctuation.

    Attributes:
        window_words: the sliding window size in words; a shorter item forms a single window.
            If None, every item forms a single window.
        min_containment: the minimum fraction of a window's shingles that must match at the same offsets.
            1 requires an exact match; lower values also match passages with substituted words.
    """

    window_words: int | None = 10
    min_containment: float = 1.0
    shingle_words: int = 3


DEFAULT_OVERLAP = OverlapConfig()


def find_passages(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = DEFAULT_OVERLAP
) -> DataFrame:
    """Return every window match as `DOCUMENT_KEY`, `item_id`, and its zero-based `start` and `size` in words.

    `benchmark` must have `item_id` and `text`. Null texts and texts without words never match, duplicate
    items count once, and a window shared by several items is reported for each. Texts are searched in
    full. Other columns are ignored, and the result is empty if either input is empty.
    """
    threshold = to_exact_fraction(config.min_containment)
    item_windows = checkpoint_step(
        _item_windows(benchmark, config),
        "benchmark-windows",
        widths=F.collect_set("width"),
    )
    windows = checkpoint_step(
        item_windows.rows.drop("item_id").dropDuplicates(["window_id"]),
        "benchmark-windows",
    )
    candidates = _find_candidates(
        docs, windows.rows, item_windows.totals["widths"], config
    )

    joined, candidate = join_on_document_key(
        docs.select("doc_id", "text"), candidates.join_side, "inner"
    )
    spans = (
        joined.select(candidate.alias("found"), _words().alias("text_words"))
        .select(
            "found.doc_id", "found.text_hash", "text_words", F.inline("found.stretches")
        )
        .withColumn(
            "text_words", F.slice("text_words", F.col("start") + 1, F.col("size"))
        )
    )

    def shingle_matches(offset: Column) -> Column:
        return F.slice("words", offset + 1, F.col("width")) == F.slice(
            "text_words", offset + 1, F.col("width")
        )

    n_matches = F.size(F.filter(_shingle_offsets(), shingle_matches))
    spans_with_windows = windows.lookup(spans.drop("size"), ["window_id"])
    verified = spans_with_windows.filter(
        meets_threshold(n_matches, F.size(_shingle_offsets()), threshold)
    )
    passages = checkpoint_step(
        verified.select(*DOCUMENT_KEY, "window_id", "start").distinct(), "passages"
    )
    discard(windows, candidates)
    return item_windows.lookup(passages.rows, ["window_id"]).select(
        *DOCUMENT_KEY, "item_id", "start", "size"
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = DEFAULT_OVERLAP
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, the sorted matching `item_ids` and `contaminated` for each input row.

    `n_hit` counts the words covered by any `find_passages` match. Items with a null id count toward it but are
    not listed. Null texts have no words, and rows with null or duplicate ids are each evaluated on their own text.
    """
    passages = find_passages(docs, benchmark, config)
    spans = F.collect_set(F.struct("start", "size"))
    covered_positions = F.flatten(
        F.transform(
            spans,
            lambda span: F.sequence(span["start"] + 1, span["start"] + span["size"]),
        )
    )
    doc_stats = passages.groupBy(*DOCUMENT_KEY).agg(
        F.size(F.array_distinct(covered_positions)).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    joined, stats = join_on_document_key(
        docs.select("doc_id", "text"),
        checkpoint_step(doc_stats, "contamination").join_side,
    )
    return joined.select(
        "doc_id",
        F.regexp_count(valid_utf8_text(), F.lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("n_words"),
        F.coalesce(stats["n_hit"], F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(stats["items"], F.array()).alias("item_ids"),
        stats.isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = DEFAULT_OVERLAP
) -> DataFrame:
    """Drop documents with a `find_passages` match and return the remaining rows unchanged."""
    contaminated = checkpoint_step(
        find_passages(docs, benchmark, config).select(*DOCUMENT_KEY).distinct(),
        "contaminated",
    )
    return join_on_document_key(docs, contaminated.join_side, "left_anti")[0]


def _item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each item's distinct windows, with their `size` in words and their shingle `width`."""
    items = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    items_with_size = items.withColumn(
        "size", F.least(F.size("words"), F.lit(config.window_words).cast("int"))
    )
    window_starts = items_with_size.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias(
            "start"
        ),
    )
    windows = window_starts.select(
        "item_id",
        "size",
        F.slice("words", F.col("start"), F.col("size")).alias("words"),
    )
    return windows.distinct().withColumns(
        {
            "window_id": F.xxhash64("words"),
            "width": F.least("size", F.lit(config.shingle_words)),
        }
    )


def _find_candidates(
    docs: DataFrame, windows: DataFrame, widths: list[int], config: OverlapConfig
) -> MaterializedTable:
    """Collect each document's candidate spans (`stretches`), which contain a window's prefix shingle at the same offset."""
    window_shingles = _explode_shingles(windows, config).select(
        "window_id", "size", "width", "offset", "shingle"
    )
    vocabulary = checkpoint_step(
        window_shingles.select("shingle").distinct(), "benchmark-shingles"
    )
    doc_words = docs.select(*document_key(), _words().alias("words")).withColumn(
        "size", F.size("words")
    )
    doc_shingles = _explode_shingles(
        doc_words.withColumn(
            "width", F.explode(F.lit(list(widths)).cast("array<int>"))
        ),
        config,
    ).select(
        *DOCUMENT_KEY,
        F.col("size").alias("n_words"),
        F.col("offset").alias("position"),
        "shingle"
    )
    occurrences = checkpoint_step(
        vocabulary.lookup(doc_shingles, ["shingle"]), "shingle-occurrences"
    )

    frequencies = checkpoint_step(
        occurrences.rows.groupBy("shingle").agg(F.count("*").alias("frequency")),
        "shingle-counts",
    )
    frequency_window = Window.partitionBy("window_id").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    n_shingles = F.col("size") - F.col("width") + 1
    ranked = frequencies.lookup(window_shingles, ["shingle"], "left").withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    is_in_prefix = meets_threshold(
        n_shingles - F.col("rank") + 1,
        n_shingles,
        to_exact_fraction(config.min_containment),
    )
    prefixes = checkpoint_step(
        ranked.filter(is_in_prefix & F.isnotnull("frequency")), "prefixes"
    )

    prefix_matches = prefixes.lookup(
        occurrences.rows, ["shingle"], weight="frequency"
    ).withColumn("start", F.col("position") - F.col("offset"))
    in_bounds_matches = prefix_matches.filter(
        (F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.col("n_words"))
    )
    spans = F.collect_set(F.struct("start", "size", "window_id")).alias("stretches")
    candidates = checkpoint_step(
        in_bounds_matches.groupBy(*DOCUMENT_KEY).agg(spans), "candidate-stretches"
    )
    discard(vocabulary, occurrences, frequencies, prefixes)
    return candidates


def _explode_shingles(df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode rows with `words`, `size` and `width` into one row per `offset`, with its `shingle` hash."""
    word_indices = range(config.shingle_words)
    word_columns = [
        F.when(F.col("width") > i, F.get("words", F.col("offset") + i))
        for i in word_indices
    ]
    return df.withColumn("offset", F.explode(_shingle_offsets())).withColumn(
        "shingle", F.xxhash64(*word_columns)
    )


def _shingle_offsets() -> Column:
    return F.when(
        F.col("size") >= F.col("width"),
        F.sequence(F.lit(0), F.col("size") - F.col("width")),
    )


def _words() -> Column:
    """Split `text` into words, lowercasing A-Z. `lower` is much faster than `translate`, but equivalent only on ASCII."""
    text = valid_utf8_text()
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(translated)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
