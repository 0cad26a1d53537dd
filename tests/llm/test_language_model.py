"""Tests that the attention model is a valid causal LM that learns word order, and that unigram counts are exact."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_sentence
from tests.support import assert_same_rows, collect_tuples
from tillhouse.llm.documents import get_tokenizer_path
from tillhouse.llm.kernels.attention import (
    Architecture,
    Lexicon,
    Network,
    context_windows,
)
from tillhouse.llm.kernels.texts import sizes_to_offsets
from tillhouse.llm.language_model import (
    TrainingConfig,
    _cluster_by_context,
    score_documents,
    train_language_model,
)
from tillhouse.llm.unigram import score_by_word_frequency

END_ID = 8


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    arch = Architecture(width=4, window=5, overlap=2, n_embeddings=6, n_classes=3)
    frequency = rng.dirichlet(np.ones(END_ID + 1))
    class_ids = np.arange(END_ID + 1) % 3
    lexicon = Lexicon(
        np.arange(END_ID + 1) % 6,
        class_ids,
        np.log(frequency),
        np.bincount(class_ids, frequency),
    )
    return Network(
        arch, lexicon, rng.normal(0, 0.7, len(Network(arch, lexicon).weights))
    )


def flatten_token_ids(sequences):
    return np.concatenate([[*seq, END_ID] for seq in sequences]), sizes_to_offsets(
        np.array([len(seq) + 1 for seq in sequences])
    )


def test_overlapping_windows_score_each_token_once_after_its_predecessor():
    ids, offsets = flatten_token_ids(
        [range(10, 10 + size) for size in (0, 3, 4, 5, 7, 30)]
    )
    windows = context_windows(ids, offsets, window=5, overlap=2)
    assert windows.targets[windows.scored].tolist() == ids.tolist()
    assert windows.inputs[windows.scored].tolist() == np.roll(ids, 1).tolist()
    assert not windows.scored[windows.inputs[:, 0] != END_ID, :2].any()


def test_scores_match_per_token_softmax_over_vocabulary(network):
    layers, lexicon = network.layers, network.lexicon
    sequences = [[], [3], np.random.default_rng(1).integers(0, END_ID, 23).tolist()]
    for seq, score in zip(
        sequences, network.log_probabilities(*flatten_token_ids(sequences)), strict=True
    ):
        expected = 0
        for position, token in enumerate([*seq, END_ID]):
            start = max(position - 2, 0) // 3 * 3
            context = layers["embedding"][
                lexicon.embedding_of[[END_ID, *seq][start : position + 1]]
            ]
            attention = np.exp(
                context @ (context[-1] @ layers["query"])
                + layers["position"][len(context) - 1, : len(context)]
            )
            hidden_state = (
                context[-1] + attention @ context @ layers["value"] / attention.sum()
            )
            exp_logits = np.exp(
                lexicon.log_frequency
                + (hidden_state @ layers["output"])[lexicon.class_of]
            )
            expected += math.log(exp_logits[token] / exp_logits.sum())
        assert score == pytest.approx(expected)


def test_next_token_probabilities_sum_to_one_in_float32(network):
    fp32_model = Network(
        network.shape, network.lexicon, network.weights.astype(np.float32)
    )

    def score_prefix(model, *tokens):
        return model.log_probabilities(
            np.array([*tokens, END_ID]), sizes_to_offsets(np.array([len(tokens), 1]))
        )[0]

    log_probs = [score_prefix(fp32_model, 1, 2, token) for token in range(END_ID + 1)]
    assert np.exp(log_probs - score_prefix(fp32_model, 1, 2)).sum() == pytest.approx(
        1, abs=1e-5
    )
    assert log_probs == pytest.approx(
        [score_prefix(network, 1, 2, token) for token in range(END_ID + 1)], rel=0.05
    )


def test_gradients_match_finite_differences(network):
    batch = context_windows(
        *flatten_token_ids([[1, 2, 3, 4, 5, 6, 7, 0, 1], [2]]), window=5, overlap=2
    )

    def compute_loss(delta):
        return Network(
            network.shape, network.lexicon, network.weights + delta
        ).loss_and_gradient(batch)[0]

    numerical_grad = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.weights))
    ]
    assert network.loss_and_gradient(batch)[1] == pytest.approx(
        numerical_grad, abs=1e-6
    )


@pytest.mark.parametrize(("width", "overlap"), [(3, 0), (4, 1), (3, 4)])
def test_scoring_and_training_losses_match(network, width, overlap):
    arch = network.shape._replace(width=width, overlap=overlap)
    lexicon = network.lexicon
    model = Network(
        arch, lexicon, network.weights[: len(Network(arch, lexicon).weights)]
    )
    ids, offsets = flatten_token_ids([[], [1, 2, 3, 4, 5, 6, 7, 0, 1, 1, 2], [2]])
    log_likelihood_ratio = (
        model.log_probabilities(ids, offsets).sum() - lexicon.log_frequency[ids].sum()
    )
    loss = model.loss_and_gradient(context_windows(ids, offsets, arch.window, overlap))[
        0
    ]
    assert loss == pytest.approx(-log_likelihood_ratio / len(ids))


def test_held_out_sentences_score_higher_than_shuffled_versions(spark):
    rng = random.Random(0)
    slots = [
        slot.split("/")
        for slot in "the/a old/red/shy cat/dog/owl sees/likes some/no fish/rain".split()
    ]
    texts = [" ".join(rng.choice(slot) for slot in slots * 20) for _ in range(2000)]
    shuffled = [
        (10_000 + doc_id, " ".join(rng.sample(texts[doc_id].split(), 120)))
        for doc_id in range(0, 100, 5)
    ]
    rows = [*enumerate(texts), *shuffled, *EDGE_CASE_ROWS]
    docs = create_documents_df(spark, rows).coalesce(2)
    held_out = F.col("doc_id") % 5 == 0
    scored_df = score_documents(
        docs,
        get_tokenizer_path("byte_bpe_50k.tiktoken"),
        held_out,
        TrainingConfig(start_tokens=20_000),
    )
    actual = collect_tuples(scored_df.select("doc_id", "n_subwords", "score"))
    score_per_token = {
        doc_id: score / n_subwords for doc_id, n_subwords, score in actual
    }
    assert len(actual) == len(rows) and all(
        -math.inf < score < 0 for *_, score in actual
    )
    assert all(
        score_per_token[doc_id] < -1.2 and score_per_token[doc_id - 10_000] > -0.7
        for doc_id, _ in shuffled
    )
    assert score_per_token[9001] == pytest.approx(score_per_token[9002], rel=1e-5)


@pytest.mark.parametrize(("start_tokens", "n_tasks"), [(1, 1), (40, 3)])
def test_token_classes_use_full_corpus_bigrams_regardless_of_sample(
    spark, start_tokens, n_tasks
):
    rng = random.Random(0)
    arch = Architecture(n_embeddings=32, n_classes=6)
    end_id = 40
    sequences = [
        [*rng.choices(range(end_id), k=rng.randrange(12)), end_id] for _ in range(300)
    ]
    rows = [(doc_id, 0, bytes(seq)) for doc_id, seq in enumerate(sequences)]
    tokens_df = spark.createDataFrame(
        rows, "doc_id bigint, text_hash bigint, ids binary"
    ).repartition(n_tasks)
    lexicon = train_language_model(
        tokens_df,
        end_id + 1,
        TrainingConfig(arch, n_rounds=1, start_tokens=start_tokens),
    ).lexicon

    bigram_counts = np.zeros((arch.n_embeddings, arch.n_embeddings))
    for seq in sequences:
        for prev_token, token in pairwise([end_id, *seq]):
            bigram_counts[
                lexicon.embedding_of[token], lexicon.embedding_of[prev_token]
            ] += 1
    assert len(set(lexicon.class_of)) == arch.n_classes
    assert (
        lexicon.class_of.tolist()
        == _cluster_by_context(bigram_counts, arch)[lexicon.embedding_of].tolist()
    )


@pytest.mark.parametrize(
    ("max_broadcast_words", "held_out_every"), [(40, 3), (1 << 21, 1)]
)
def test_unigram_baseline_matches_python_reference(
    spark, max_broadcast_words, held_out_every
):
    rows = [
        *((doc_id, generate_sentence(doc_id % 25, 30).title()) for doc_id in range(40)),
        *EDGE_CASE_ROWS,
    ]
    tokenized = [
        (
            doc_id,
            doc_id is not None and doc_id % held_out_every == 0,
            [*(text or "").encode().lower().split(), None],
        )
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, seq in tokenized if not held_out for token in seq
    )
    n_train = counts.total()

    def score(seq):
        return sum(
            math.log10((counts[token] + 0.5) / (n_train + 0.5 * (len(counts) + 1)))
            for token in seq
        )

    result_df = score_by_word_frequency(
        create_documents_df(spark, rows),
        F.col("doc_id") % held_out_every == 0,
        max_broadcast_words,
    )
    expected = [
        (*key, len(seq), sum(map(counts.__contains__, seq)), n_train, score(seq))
        for *key, seq in tokenized
    ]
    assert_same_rows(collect_tuples(result_df.drop("text_hash")), expected)
