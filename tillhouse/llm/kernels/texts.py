"""Vectorized operations on text batches stored as flat arrays, where `offsets[i]:offsets[i + 1]` is text i's segment."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels allocate tens of bytes per byte of text, so the chunk size bounds worker memory.
CHUNK_BYTES = 3 << 20

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group items into consecutive slices. A slice's total size may exceed `limit` by less than its last item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Return slices that split non-null string or binary values into chunks of about `CHUNK_BYTES`."""
    return runs(pc.binary_length(values).to_numpy(), CHUNK_BYTES)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(fields: dict[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Build an Arrow struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null string or binary values, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    for shift, multiplier in _MIXERS:
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)


class EncodedTokens(NamedTuple):
    """Dictionary-encoded words or lines of a text batch. Each code is an index into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum the values of each text's tokens, given one value per vocabulary entry."""
        return sum_segments(np.asarray(vocab_values).take(self.codes), self.offsets)


def split_words(texts: pa.Array) -> EncodedTokens:
    """Split texts into words on ASCII whitespace."""
    words = pc.ascii_split_whitespace(texts)
    return _dictionary_encode(words, pc.binary_length(words.flatten()).to_numpy() > 0)


def split_lines(texts: pa.Array) -> EncodedTokens:
    """Split texts into lines, dropping blank ones."""
    lines = pc.split_pattern(texts, "\n")
    return _dictionary_encode(
        lines,
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())).to_numpy() > 0,
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and per-text offsets. Words are read in 8-byte blocks."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    padded = np.concatenate(
        [np.insert(data, offsets[1:], ord(" ")), np.full(8, ord(" "), np.uint8)]
    )
    is_space = (padded == ord(" ")) | (
        padded - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    def hash_blocks(
        word_idx: np.ndarray | slice, byte_offset: np.ndarray | int
    ) -> np.ndarray:
        n_remaining = (sizes[word_idx] - byte_offset).view(np.uint64)
        return mix64(
            (
                blocks[starts[word_idx] + byte_offset]
                << 64 - 8 * np.minimum(n_remaining, 8)
            )
            + n_remaining * GOLDEN_GAMMA
        )

    hashes = hash_blocks(slice(None), 0)
    long_words = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_words] - 1) // 8
    block_to_word = np.repeat(long_words, n_extra_blocks)
    np.add.at(
        hashes,
        block_to_word,
        hash_blocks(
            block_to_word,
            8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks),
        ),
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def hash_windows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every sliding window of `width` values in each segment, and return the hashes and their offsets.

    A non-empty segment shorter than `width` counts as a single window.
    """
    sizes = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(sizes)) * width
    padded = np.zeros(len(values) + (len(sizes) + 1) * width, np.uint64)
    padded[concat_ranges(starts, sizes)] = values
    hashes = np.zeros(len(padded) - width, np.uint64)
    for i in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[i : i + len(hashes)]
    n_windows = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return mix64(hashes[concat_ranges(starts, n_windows)]), sizes_to_offsets(n_windows)


def _dictionary_encode(tokens: pa.ListArray, mask: np.ndarray) -> EncodedTokens:
    encoded = tokens.flatten().filter(mask).dictionary_encode()
    return EncodedTokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(mask)[tokens.offsets.to_numpy()],
    )
