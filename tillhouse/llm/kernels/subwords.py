"""Subword encoding with a pretrained tokenizer, using a cache to avoid re-encoding repeated words."""

import base64
import string
from collections.abc import Callable
from functools import partial
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from tillhouse.llm.kernels.texts import sizes_to_offsets, concat_ranges, utf8_bytes

# Pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Regardless of context, the pattern splits between a letter and punctuation, and before the last whitespace
# character preceding a word. Four UTF-8 lead bytes are excluded because they can start a Unicode space.
_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_BLANK = np.isin(_BYTES, list(b" \n"))
_STARTS_WORD = (_BYTES > ord(" ")) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_FIRST_NON_PUNCTUATION = ord("0")

# These sentinel tokens cannot occur in a word, because pre-tokenization splits between a letter and a NUL byte.
_WORD_END, _PIECE_END = "Q\x00W", "Q\x00P"

_MAX_CACHED_BYTES = 8 << 20
_WORDS_PER_CALL = 256
_MAX_TIKTOKEN_WORD_LENGTH = 100_000

Encoded = tuple[np.ndarray, np.ndarray]


class Vocabulary(NamedTuple):
    """A loaded tokenizer. `encode` returns the concatenated token ids of its inputs and their offsets.

    The inputs are pre-tokenized words if `splits_at_spaces` is true, and whole texts otherwise.
    """

    n_ids: int
    encode: Callable[[list[str]], Encoded]
    splits_at_spaces: bool


def load_vocabulary(path: str) -> Vocabulary:
    """Load a `.tiktoken` rank file or a Hugging Face `tokenizers` JSON file."""
    if path.endswith(".tiktoken"):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        vocab_size = max(ranks.values()) + 1
        special_tokens = {_WORD_END: vocab_size, _PIECE_END: vocab_size + 1}
        encoding = tiktoken.Encoding(
            path,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        return Vocabulary(vocab_size, partial(_encode_with_tiktoken, encoding), True)

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_plain_byte_level(tokenizer):
        return Vocabulary(
            tokenizer.get_vocab_size(), _make_batch_encoder(tokenizer), True
        )
    encode = _make_sequential_encoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )
    return Vocabulary(tokenizer.get_vocab_size(), encode, False)


class SubwordEncoder:
    """Encodes texts, using a bounded word cache when that gives the same ids as tokenizing each text whole."""

    def __init__(self, path: str) -> None:
        self.vocabulary = load_vocabulary(path)
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> Encoded:
        """Return token ids and offsets, appending `end_id` to each text. Texts must be non-null."""
        if self.vocabulary.splits_at_spaces:
            words, text_offsets = _pretokenize(texts)
            dict_encoded = words.dictionary_encode()
            slots = self._slots(dict_encoded.dictionary).take(
                dict_encoded.indices.to_numpy()
            )
            sizes = np.diff(self._offsets).take(slots)
            ids = self._ids.take(concat_ranges(self._offsets.take(slots), sizes))
            offsets = sizes_to_offsets(sizes)[text_offsets]
        else:
            ids, offsets = self.vocabulary.encode(texts.to_pylist())
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses. `words` must be distinct."""
        if self._words.nbytes > _MAX_CACHED_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        slots[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
        cache_misses = words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(cache_misses))
        ids, offsets = self.vocabulary.encode(
            cache_misses.to_numpy(zero_copy_only=False).tolist()
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._offsets = np.concatenate([self._offsets, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return slots

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.string()),
            np.empty(0, np.int32),
            np.zeros(1, np.int64),
        )


def pack_ids(ids: np.ndarray, offsets: np.ndarray, vocab_size: int) -> pa.Array:
    """Pack each text's ids as binary, which Spark transfers fastest, using the smallest dtype that fits `vocab_size`."""
    downcast_ids = ids.astype(np.min_scalar_type(vocab_size))
    buffers = [
        None,
        pa.py_buffer((offsets * downcast_ids.itemsize).astype(np.int32)),
        pa.py_buffer(downcast_ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_ids(packed: pa.Array, vocab_size: int) -> Encoded:
    """Unpack the output of `pack_ids` into token ids and offsets."""
    data, offsets = utf8_bytes(packed)
    dtype = np.min_scalar_type(vocab_size)
    return data.view(dtype), offsets // dtype.itemsize


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently tokenizable words. Return the words and the index of each text's first word."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    delimiter_indices = np.flatnonzero(data[:-1] < _FIRST_NON_PUNCTUATION)
    before, delimiter, after = (
        data.take(delimiter_indices + shift) for shift in (-1, 0, 1)
    )
    is_boundary[delimiter_indices] = _IS_LETTER.take(before) | (
        _IS_BLANK.take(delimiter) & _STARTS_WORD.take(after)
    )
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


def _is_plain_byte_level(tokenizer: tokenizers.Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(
            token.content.isascii()
            and ord(min(token.content)) >= _FIRST_NON_PUNCTUATION
            for token in added_tokens
        )
    )


def _encode_with_tiktoken(encoding: tiktoken.Encoding, words: list[str]) -> Encoded:
    """Encode pre-tokenized words in one call, with a sentinel token after each.

    tiktoken's regex engine overflows on a million consecutive whitespace characters, so very long words are chunked.
    """

    def chunk_word(word: str) -> str:
        return _PIECE_END.join(map("".join, batched(word, _MAX_TIKTOKEN_WORD_LENGTH)))

    text = _WORD_END.join(
        [
            word if len(word) <= _MAX_TIKTOKEN_WORD_LENGTH else chunk_word(word)
            for word in words
        ]
        + [""]
    )
    ids = np.array(encoding.encode(text, allowed_special="all"), np.int32)
    word_end_id = encoding.encode_single_token(_WORD_END)
    is_ordinary = ids < word_end_id
    return ids[is_ordinary], np.append(0, is_ordinary.cumsum()[ids == word_end_id])


def _make_sequential_encoder(
    encode_text: Callable[[str], list[int]],
) -> Callable[[list[str]], Encoded]:
    def encode(texts: list[str]) -> Encoded:
        ids, offsets = [], [0]
        for text in texts:
            ids += encode_text(text)
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets)

    return encode


def _make_batch_encoder(
    tokenizer: tokenizers.Tokenizer,
) -> Callable[[list[str]], Encoded]:
    """Build a batched word encoder. Byte-level tokens have one character per byte, so their lengths give word offsets."""
    ids_by_token = tokenizer.get_vocab()
    token_lengths = np.zeros(max(ids_by_token.values()) + 1, np.int64)
    token_lengths[list(ids_by_token.values())] = list(map(len, ids_by_token))

    def encode(words: list[str]) -> Encoded:
        batches = ([batch] for batch in batched(words, _WORDS_PER_CALL))
        encodings = map(
            partial(
                tokenizer.encode_batch_fast,
                is_pretokenized=True,
                add_special_tokens=False,
            ),
            batches,
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encodings), np.int32
        )
        word_starts = utf8_bytes(pa.array(words, pa.string()))[1]
        return ids, np.searchsorted(sizes_to_offsets(token_lengths[ids]), word_starts)

    return encode
