"""Bounded-space online best-fit bin packing (Csirik and Johnson, 2001), and chunking of its input token streams."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillhouse.llm.kernels.subwords import SubwordEncoder
from tillhouse.llm.kernels.texts import (
    to_list_array,
    iter_chunk_slices,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)


class OpenBins:
    """Tracks up to `max_open` partially filled bins. Bit `f` of the bitset is set when some bin has `f` free slots."""

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._by_free_space: list[list[int]] = [[] for _ in range(capacity)]
        self._bitset = 0
        self.n_open = 0
        self.n_bins = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to the best-fitting open bin, or a new bin if none fits. Return the bin id and offset.

        If opening a bin would exceed `max_open`, the fullest of the other bins is closed permanently.
        """
        if fit_mask := self._bitset >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self.n_bins
            self.n_bins += 1
        if remaining := free_space - size:
            if self.n_open == self._max_open:
                self._take(_lowest_set_bit(self._bitset))
            self._by_free_space[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self.n_open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()


def pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    max_open: int,
    lookahead: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize, chunk and pack rows of `doc_id` and `text`. Chunks are buffered until they total `lookahead` tokens."""
    encoder = SubwordEncoder(tokenizer_path)
    bins = OpenBins(capacity, max_open)
    buffer, n_buffered_tokens = [], 0
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][row_slice], end_id)
            buffer.append(
                _split_into_chunks(batch["doc_id"][row_slice], ids, offsets, capacity)
            )
            n_buffered_tokens += len(ids)
            if n_buffered_tokens >= lookahead:
                yield from _assign_to_bins(pa.Table.from_batches(buffer), bins)
                buffer, n_buffered_tokens = [], 0
    if buffer:
        yield from _assign_to_bins(pa.Table.from_batches(buffer), bins)


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each document into `capacity`-token chunks aligned to its end, so only the first chunk may be shorter."""
    sizes = np.diff(offsets)
    n_chunks = -(-sizes // capacity)
    doc_indices = offsets_to_segment_ids(sizes_to_offsets(n_chunks))
    chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    ends = sizes[doc_indices] - (n_chunks[doc_indices] - 1 - chunk_indices) * capacity
    lengths = np.minimum(ends, capacity)
    chunk_offsets = sizes_to_offsets(lengths)
    checksums = [
        zlib.crc32(chunk) for chunk in np.split(ids.astype("<u4"), chunk_offsets[1:-1])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_list_array(ids, chunk_offsets),
            "ids_crc32": pa.array(checksums, pa.int64()),
        }
    )


def _assign_to_bins(chunks: pa.Table, bins: OpenBins) -> list[pa.RecordBatch]:
    """Assign chunks to bins in decreasing length order, so shorter chunks fill the remaining gaps."""
    lengths = chunks["length"].to_numpy()
    order = np.argsort(-lengths, kind="stable")
    assignments = np.empty((len(order), 2), np.int64)
    assignments[order] = [bins.place(length) for length in lengths[order].tolist()]
    return (
        chunks.append_column("bin", [assignments[:, 0]])
        .append_column("offset", [assignments[:, 1]])
        .to_batches()
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
