"""Score documents with a unigram model of corpus word frequencies, as a language model baseline.

The vocabulary grows with the corpus, so it is split by frequency. Words above a fixed fraction of all
tokens are bounded in number and are broadcast. The remaining words cannot be hot keys and are looked
up with a join. Words are identified by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    discard,
    document_key,
    map_chunks,
    checkpoint_step,
    valid_utf8_text,
)
from tillhouse.llm.kernels.texts import (
    to_list_array,
    to_struct_array,
    iter_chunk_slices,
    sizes_to_offsets,
    sum_segments,
    hash_words,
)
from tillhouse.operators.joins import MaterializedTable

SMOOTHING = 0.5

_PARTIAL_SCORE_SCHEMA = (
    "n_words bigint, n_known bigint, gain double, rare_words array<bigint>"
)


def score_by_word_frequency(
    docs: DataFrame, held_out: Column, max_broadcast_words: int = 1 << 21
) -> DataFrame:
    """Return `DOCUMENT_KEY`, `held_out`, `n_tokens`, `n_known`, `train_tokens` and `base_score` for each input row.

    Text is tokenized by splitting on ASCII whitespace, lower-casing A-Z and appending an end token.
    Null and empty texts have only the end token. Token counts come from all rows where `held_out`
    is not true. `base_score` sums `log10((count + 0.5) / (train_tokens + 0.5 * (distinct + 1)))`, and
    `n_known` counts the tokens seen in training. Rows with null or duplicate ids are counted normally,
    other columns are ignored, and empty input returns an empty result.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts_df = docs.select(
        *document_key(), is_held_out, valid_utf8_text().alias("text")
    )
    word_counts = _count_words(texts_df)
    is_common = (
        F.col("n_all") > (word_counts.totals["n_all"] or 0) / max_broadcast_words
    )
    word_gain = F.log10(1 + F.col("n_train") / SMOOTHING)
    common_words = (
        word_counts.rows.filter(is_common)
        .select("word", word_gain.alias("gain"))
        .toArrow()
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        common_words.combine_chunks()
    )

    def score_common_words(chunk: pa.Array) -> pa.Array:
        hashes, offsets = hash_words(chunk)
        words = hashes.view(np.int64)
        gains = (
            broadcast_vocab.value["gain"]
            .take(pc.index_in(words, broadcast_vocab.value["word"]))
            .fill_null(-1.0)
            .to_numpy()
        )
        return to_struct_array(
            {
                "n_words": np.diff(offsets),
                "n_known": sum_segments(gains > 0, offsets),
                "gain": sum_segments(gains.clip(0), offsets),
                "rare_words": to_list_array(
                    words[gains < 0], sizes_to_offsets(sum_segments(gains < 0, offsets))
                ),
            }
        )

    score_parts = map_chunks(score_common_words, F.col("text"), _PARTIAL_SCORE_SCHEMA)
    indexed_df = texts_df.select(
        *DOCUMENT_KEY, "held_out", score_parts.alias("parts")
    ).select(
        F.monotonically_increasing_id().alias("row"),
        *DOCUMENT_KEY,
        "held_out",
        "parts.*",
    )
    partial_scores = checkpoint_step(
        indexed_df, "word-scores", n_ends=F.count_if(~F.col("held_out"))
    )
    rare_counts_df = word_counts.rows.filter(~is_common & (F.col("n_train") > 0))
    rare_scores_df = (
        partial_scores.rows.select("row", F.explode("rare_words").alias("word"))
        .join(rare_counts_df.hint("merge"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(word_gain).alias("rare_gain"))
    )

    n_end_tokens = partial_scores.totals["n_ends"]
    n_train = (word_counts.totals["n_train"] or 0) + n_end_tokens
    vocab_size = word_counts.totals["n_distinct"] + (n_end_tokens > 0)
    unseen_log_prob = np.log10(SMOOTHING / (n_train + SMOOTHING * (vocab_size + 1)))
    total_gain = (
        F.col("gain")
        + F.coalesce("rare_gain", F.lit(0.0))
        + float(np.log10(1 + n_end_tokens / SMOOTHING))
    )
    scored_df = (
        partial_scores.rows.drop("rare_words")
        .join(rare_scores_df, "row", "left")
        .select(
            *DOCUMENT_KEY,
            "held_out",
            (F.col("n_words") + 1).alias("n_tokens"),
            (
                F.col("n_known")
                + F.coalesce("n_rare", F.lit(0))
                + int(n_end_tokens > 0)
            ).alias("n_known"),
            F.lit(n_train).cast("bigint").alias("train_tokens"),
            (total_gain + (F.col("n_words") + 1) * float(unseen_log_prob)).alias(
                "base_score"
            ),
        )
    )
    scores = checkpoint_step(scored_df, "word-scores")
    discard(word_counts, partial_scores)
    broadcast_vocab.destroy()
    return scores.rows


def _count_words(texts_df: DataFrame) -> MaterializedTable:
    """Count each `word` across all texts and across the training texts. Batches are pre-aggregated before the shuffle."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_train in (True, False):
                texts = batch["text"].filter(pc.not_equal(batch["held_out"], is_train))
                hashes = np.concatenate(
                    [
                        hash_words(texts[chunk_slice])[0]
                        for chunk_slice in iter_chunk_slices(texts)
                    ]
                )
                words, counts = np.unique(hashes.view(np.int64), return_counts=True)
                yield pa.record_batch(
                    {"word": words, "n_all": counts, "n_train": counts * is_train}
                )

    sum_exprs = {name: F.sum(name) for name in ("n_all", "n_train")}
    batch_counts_df = texts_df.select("held_out", "text").mapInArrow(
        count_batch_words, "word bigint, n_all bigint, n_train bigint"
    )
    counts_df = batch_counts_df.groupBy("word").agg(
        *(expr.alias(name) for name, expr in sum_exprs.items())
    )
    return checkpoint_step(
        counts_df,
        "word-counts",
        n_distinct=F.count_if(F.col("n_train") > 0),
        **sum_exprs,
    )
