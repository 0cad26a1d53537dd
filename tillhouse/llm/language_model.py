"""Score documents with a causal self-attention language model trained on the corpus itself.

Texts are tokenised once. Subword frequencies, and the bigrams used to cluster subwords into classes, are
counted over all training documents. The network is warm-started on a bounded sample, then trained for
one epoch split into a few rounds: each task runs gradient descent on its own partition, and the resulting
weights are averaged (McDonald, Hall and Mann, 2010). Only counts and weights are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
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
from tillhouse.llm.kernels.adam import Adam
from tillhouse.llm.kernels.attention import Architecture, Lexicon, Network
from tillhouse.llm.kernels.subwords import (
    SubwordEncoder,
    load_vocabulary,
    pack_ids,
    unpack_ids,
)
from tillhouse.llm.kernels.texts import iter_chunk_slices

_SMOOTHING = 0.01
_CLUSTERING_PASSES = 12


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        n_rounds: number of weight-averaging rounds in the single epoch over the corpus.
        start_tokens: maximum number of tokens in the warm-start sample used to fit the shared initial weights.
    """

    architecture: Architecture = Architecture()
    n_rounds: int = 3
    learning_rate: float = 0.01
    start_tokens: int = 500_000
    start_epochs: int = 2


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class LanguageModel:
    """A trained network. Its size depends only on the architecture and the tokenizer."""

    architecture: Architecture
    lexicon: Lexicon
    weights: np.ndarray

    def log10_probability(self, ids: Column) -> Column:
        """Compute each text's log10 probability from its `subword_ids`."""
        architecture = self.architecture
        lexicon = self.lexicon
        weights = self.weights

        def score_chunk(packed_ids: pa.Array) -> pa.Array:
            ids_and_offsets = unpack_ids(packed_ids, len(lexicon.class_of))
            return pa.array(
                Network(architecture, lexicon, weights).log_probabilities(
                    *ids_and_offsets
                )
                / np.log(10)
            )

        return map_chunks(score_chunk, ids, "double")


def score_documents(
    docs: DataFrame,
    tokenizer_path: str,
    held_out: Column,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Return `DOCUMENT_KEY`, `held_out`, `n_subwords` and `score` (log10 probability) for each input row.

    The model is trained on all rows where `held_out` is not true, including duplicates. Texts are scored
    without truncation and with an end token, so null and empty texts have one subword and identical texts
    score the same. With no training rows, the subword distribution is uniform. Ids may be null or duplicated,
    other columns are ignored, and empty input gives an empty result.
    """
    vocab_size = load_vocabulary(tokenizer_path).n_ids + 1
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    tokens = checkpoint_step(
        docs.select(
            *document_key(), is_held_out, subword_ids(tokenizer_path).alias("ids")
        ),
        "subwords",
    )
    model = train_language_model(
        tokens.rows.filter(~F.col("held_out")), vocab_size, config
    )
    scored = tokens.rows.select(
        *DOCUMENT_KEY,
        "held_out",
        _n_subwords(vocab_size).alias("n_subwords"),
        model.log10_probability(F.col("ids")).alias("score"),
    )
    scores = checkpoint_step(scored, "scores")
    discard(tokens)
    return scores.rows


def subword_ids(tokenizer_path: str) -> Column:
    """Tokenise `text` into ids packed as binary, appending an end id one above the tokenizer's largest id."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = SubwordEncoder(tokenizer_path)
        end_id = encoder.vocabulary.n_ids
        for texts in batches:
            encoded = (
                encoder.encode(texts[chunk], end_id)
                for chunk in iter_chunk_slices(texts)
            )
            yield pa.concat_arrays(
                [pack_ids(ids, offsets, end_id + 1) for ids, offsets in encoded]
            )

    return encode(valid_utf8_text())


def train_language_model(
    tokens: DataFrame, vocab_size: int, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> LanguageModel:
    """Train a model on materialized rows of `DOCUMENT_KEY` and `ids`. Token ids must be less than `vocab_size`."""
    counts = _count_subwords(tokens, vocab_size)
    sample_key = F.xxhash64(*DOCUMENT_KEY) / 2.0**64 + 0.5
    sample = _collect_initial_sample(
        tokens.withColumn("draw", sample_key),
        vocab_size,
        config.start_tokens,
        counts.sum(),
    )
    network = Network(
        config.architecture, _build_lexicon(tokens, counts, config.architecture)
    )
    optimiser = Adam(network.weights)
    for _ in range(config.start_epochs if len(sample[0]) else 0):
        network.learn(*sample, optimiser, 3 * config.learning_rate)

    model = LanguageModel(config.architecture, network.lexicon, network.weights)
    for round_idx in range(config.n_rounds):
        shard = tokens.filter(
            F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(config.n_rounds)) == round_idx
        )
        model = _run_training_round(
            model, shard.select("ids"), config.learning_rate / (round_idx + 1)
        )
    return model


def _n_subwords(vocab_size: int) -> Column:
    return (F.length("ids") / np.min_scalar_type(vocab_size).itemsize).cast("bigint")


def _count_subwords(tokens: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["ids"]):
                counts += np.bincount(
                    unpack_ids(batch["ids"][chunk], vocab_size)[0], minlength=vocab_size
                )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "value": counts[counts > 0].astype(float)}
        )

    return _sum_sparse_vectors(
        tokens.select("ids").mapInArrow(count_partition, "place bigint, value double"),
        vocab_size,
    )


def _count_bigrams(
    tokens: DataFrame, token_to_embedding: np.ndarray, n_embeddings: int
) -> np.ndarray:
    """Return bigram counts indexed by [current, previous] embedding. A text's first token follows the end id."""
    n_cells = n_embeddings**2

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["ids"]):
                embedding_ids = token_to_embedding.take(
                    unpack_ids(batch["ids"][chunk], len(token_to_embedding))[0]
                )
                # Every text ends with the end id, so the counts do not depend on the order of the texts.
                np.add.at(
                    counts, embedding_ids * n_embeddings + np.roll(embedding_ids, 1), 1
                )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "value": counts[counts > 0].astype(float)}
        )

    totals = _sum_sparse_vectors(
        tokens.select("ids").mapInArrow(count_partition, "place bigint, value double"),
        n_cells,
    )
    return totals.reshape(n_embeddings, n_embeddings)


def _run_training_round(
    model: LanguageModel, tokens: DataFrame, learning_rate: float
) -> LanguageModel:
    """Train a copy of the model on each partition and average the parameters, weighted by token count."""
    architecture = model.architecture
    lexicon = model.lexicon
    weights = model.weights

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(architecture, lexicon, weights)
        n_tokens = 0
        optimiser = Adam(network.weights)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["ids"]):
                ids, offsets = unpack_ids(batch["ids"][chunk], len(lexicon.class_of))
                network.learn(ids, offsets, optimiser, learning_rate)
                n_tokens += len(ids)
        if n_tokens:
            weighted_params = np.append(network.weights, 1) * n_tokens
            yield pa.record_batch(
                {"place": np.arange(len(weighted_params)), "value": weighted_params}
            )

    totals = _sum_sparse_vectors(
        tokens.mapInArrow(train_partition, "place bigint, value double"),
        len(weights) + 1,
    )
    return (
        replace(model, weights=(totals[:-1] / totals[-1]).astype(np.float32))
        if totals[-1]
        else model
    )


def _sum_sparse_vectors(entries: DataFrame, size: int) -> np.ndarray:
    """Sum sparse vectors, given as rows of `place` (index) and `value`, into a dense vector of length `size`."""
    totals = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(totals["place"].to_numpy(), totals["value"].to_numpy(), size)


def _collect_initial_sample(
    tokens: DataFrame, vocab_size: int, max_tokens: int, n_tokens: float
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the token ids and offsets of the texts with the smallest `draw`, up to `max_tokens` in total."""
    size = _n_subwords(vocab_size)
    sampled = tokens.filter(
        (F.col("draw") <= max_tokens / max(n_tokens, 1)) & (size <= max_tokens)
    )
    sizes = (
        sampled.groupBy("draw")
        .agg(F.max(size).alias("size"))
        .orderBy("draw")
        .limit(max_tokens)
        .toArrow()
    )
    cutoff = (
        sizes["draw"]
        .to_numpy()[sizes["size"].to_numpy().cumsum() <= max_tokens]
        .max(initial=-1.0)
    )
    texts = (
        sampled.filter(F.col("draw") <= cutoff)
        .select("draw", "ids")
        .dropDuplicates(["draw"])
        .toArrow()
    )
    return unpack_ids(texts.sort_by("draw")["ids"].combine_chunks(), vocab_size)


def _build_lexicon(
    tokens: DataFrame, counts: np.ndarray, architecture: Architecture
) -> Lexicon:
    rank = np.argsort(np.argsort(-counts, kind="stable"))
    n_shared = architecture.n_embeddings // 8
    n_dedicated = architecture.n_embeddings - n_shared
    token_to_embedding = np.where(
        rank < n_dedicated, rank, n_dedicated + rank % n_shared
    )
    token_to_class = _cluster_by_context(
        _count_bigrams(tokens, token_to_embedding, architecture.n_embeddings),
        architecture,
    )[token_to_embedding]
    frequency = (counts + _SMOOTHING) / (counts + _SMOOTHING).sum()
    class_frequency = np.bincount(
        token_to_class, frequency, architecture.n_classes
    ).astype(np.float32)
    return Lexicon(
        token_to_embedding, token_to_class, np.log(frequency), class_frequency
    )


def _cluster_by_context(
    bigram_counts: np.ndarray, architecture: Architecture
) -> np.ndarray:
    """Assign each embedding a class by k-means on its preceding tokens, seeded with the most frequent embeddings."""
    membership = np.eye(
        architecture.n_classes, architecture.n_embeddings, dtype=np.float32
    )
    for _ in range(_CLUSTERING_PASSES):
        context_counts = membership @ bigram_counts + _SMOOTHING
        classes = (
            bigram_counts
            @ np.log(context_counts / context_counts.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
        membership = (classes == np.arange(architecture.n_classes)[:, None]).astype(
            np.float32
        )
    return classes
