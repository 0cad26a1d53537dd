"""Test that encoding matches the reference tokenizer and packing places each token once with little unused space."""

import math
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_sentence
from tests.support import assert_same_rows, collect_tuples
from tillhouse.llm.documents import get_tokenizer_path
from tillhouse.llm.kernels import subwords
from tillhouse.llm.kernels.best_fit import OpenBins
from tillhouse.llm.packing import assemble_sequences, pack_documents

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    "a",
    "The",
    "'s",
    "'",
    "12",
    "é",
    "🥐",
    "!",
    ".",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    " ",
    "　",
]


@cache
def load_tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def load_encoder(name):
    return subwords.SubwordEncoder(get_tokenizer_path(name))


def encode_reference(text, name=BYTE_LEVEL_TOKENIZER):
    return [*load_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


def encode_cached(texts, name):
    token_ids, offsets = load_encoder(name).encode(
        pa.array(["skipped ", *texts])[1:], 2
    )
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize(
    "name", [BYTE_LEVEL_TOKENIZER, "byte_bpe_50k.tiktoken", "word_bpe_49k.json"]
)
@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert encode_cached(texts, name) == [
        encode_reference(text, name.replace("tiktoken", "json")) for text in texts
    ]


def test_encoding_handles_special_tokens_and_full_cache(monkeypatch):
    monkeypatch.setattr(subwords, "_MAX_CACHED_BYTES", 10)
    for text in (
        "one  <|endoftext|> two<|endoftext|>three",
        generate_sentence(1, 50),
        generate_sentence(1, 60),
    ):
        assert encode_cached([text], BYTE_LEVEL_TOKENIZER) == [encode_reference(text)]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(["Q\x00W", "Q\x00P", *"QW \x00"])).map("".join),
        min_size=1,
    )
)
def test_encoding_handles_text_containing_word_separators(texts):
    assert encode_cached(texts, "byte_bpe_50k.tiktoken") == list(
        map(encode_reference, texts)
    )


def test_encoding_handles_very_long_whitespace_run():
    assert encode_cached([" " * 1_200_000], "byte_bpe_50k.tiktoken") == [
        encode_reference(" ")[:1] * 1_200_000 + [2]
    ]


@pytest.mark.parametrize("max_open", [1, 3, 50])
def test_bitset_best_fit_matches_linear_search(max_open):
    bins, free_capacities, used_by_bin = OpenBins(100, max_open), [], defaultdict(int)
    for size in random.Random(max_open).choices(range(1, 101), k=2000):
        free_capacity = min(
            (capacity for capacity in free_capacities if capacity >= size), default=100
        )
        if free_capacity < 100:
            free_capacities.remove(free_capacity)
        if free_capacity > size:
            free_capacities = [
                *sorted(free_capacities)[len(free_capacities) == max_open :],
                free_capacity - size,
            ]
        bin_id, offset = bins.place(size)
        assert offset == 100 - free_capacity == used_by_bin[bin_id]
        assert bins.n_open == len(free_capacities) <= max_open
        used_by_bin[bin_id] += size


def test_packing_preserves_document_tokens_and_fills_sequences(spark):
    boundary_rows = [(5000 + n_words, " a" * n_words) for n_words in (127, 128, 255)]
    rows = [
        *(
            (doc_id, generate_sentence(doc_id, 1 + doc_id % 70))
            for doc_id in range(600)
        ),
        *boundary_rows,
        *EDGE_CASE_ROWS,
    ]
    docs_df = create_documents_df(spark, rows).coalesce(2)
    packed_df = pack_documents(
        docs_df, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), end_id=2, sequence_length=128
    )
    pieces = packed_df.toArrow().to_pylist()

    expected = []
    for doc_id, token_ids in (
        (doc_id, encode_reference(text)) for doc_id, text in rows
    ):
        for piece_index, end in enumerate(
            range((len(token_ids) - 1) % 128 + 1, len(token_ids) + 1, 128)
        ):
            piece_tokens = token_ids[max(end - 128, 0) : end]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    end - len(piece_tokens),
                    len(piece_tokens),
                    piece_tokens,
                    zlib.crc32(np.array(piece_tokens, "<u4")),
                )
            )
    assert_same_rows([tuple(piece.values())[:6] for piece in pieces], expected)

    sequences = dict(
        collect_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for piece in pieces:
        assert (
            sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
            == piece["ids"]
        )
    assert max(map(len, sequences.values())) == 128
    assert len(sequences) <= 1.02 * math.ceil(sum(map(len, sequences.values())) / 128)
