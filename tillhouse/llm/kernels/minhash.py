"""Word shingling, MinHash signatures and sequential Bayesian filtering of candidate pairs."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.kernels.texts import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    mix64,
    sizes_to_offsets,
    runs,
    utf8_bytes,
    hash_windows,
    hash_words,
)

# Sketches store one byte per MinHash value, so different values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_SHINGLES_IN_CACHE = 1 << 16
_POSTERIOR_GRID_SIZE = 4000


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, offsets = _distinct_shingles(texts, width)
    return to_list_array(hashes.view(np.int64), offsets)


def compute_signatures(
    texts: pa.Array, width: int, bands: int, rows_per_band: int, sketch_size: int
) -> pa.StructArray:
    """Compute each text's `n_shingles`, 128-bit shingle set `fingerprint`, per-band LSH `buckets` and `sketch`.

    The bands and the sketch use different hash functions, so sharing a bucket does not bias the sketch filter.
    """
    hashes, offsets = _distinct_shingles(texts, width)
    minhashes = _compute_minhashes(
        hashes.astype(np.uint32), offsets, bands * rows_per_band + sketch_size
    ).astype(np.uint64)
    buckets = mix64(np.arange(1, bands + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        buckets = mix64(buckets + minhashes[:, row * bands : (row + 1) * bands])
    sketches = (minhashes[:, bands * rows_per_band :] * GOLDEN_GAMMA >> 56).astype(
        np.uint8
    )
    return to_struct_array(
        {
            "n_shingles": np.diff(offsets),
            "fingerprint": pa.array(
                map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1])),
                pa.binary(),
            ),
            "buckets": to_list_array(
                buckets.ravel().view(np.int64), np.arange(len(offsets)) * bands
            ),
            "sketch": pa.array([sketch.tobytes() for sketch in sketches], pa.binary()),
        }
    )


def required_matches(
    threshold: float, batch_size: int, n_batches: int, miss_probability: float
) -> list[int]:
    """Return the minimum cumulative number of matching hashes a pair needs after each batch.

    Each is the smallest count for which `P(similarity >= threshold)` is at least `miss_probability / n_batches`.
    The prior on the similarity is uniform (Satuluri and Parthasarathy, "Bayesian LSH", 2012).
    """
    similarity = (np.arange(_POSTERIOR_GRID_SIZE) + 0.5) / _POSTERIOR_GRID_SIZE
    match_probability = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    is_similar = similarity >= min(threshold, similarity[-1])
    min_matches = []
    for n_compared in range(batch_size, batch_size * n_batches + 1, batch_size):
        matches = np.arange(n_compared + 1)[:, None]
        log_likelihood = matches * np.log(match_probability) + (
            n_compared - matches
        ) * np.log1p(-match_probability)
        posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        is_candidate = (
            posterior[:, is_similar].sum(axis=1) / posterior.sum(axis=1)
            >= miss_probability / n_batches
        )
        min_matches.append(int(np.argmax(is_candidate)))
    return min_matches


def passes_sketch_filter(
    left: pa.Array, right: pa.Array, batch_size: int, min_matches: list[int]
) -> pa.Array:
    """Compare sketch pairs batch by batch, pruning a pair as soon as it has too few matches."""
    left, right = (
        utf8_bytes(side)[0].reshape(len(side), len(min_matches), batch_size)
        for side in (left, right)
    )
    candidates = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for batch, threshold in enumerate(min_matches):
        matches += (left[candidates, batch] == right[candidates, batch]).sum(axis=1)
        candidates = candidates[matches >= threshold]
        matches = matches[matches >= threshold]
    return pa.array(np.isin(np.arange(len(left)), candidates))


def are_similar(
    left: pa.Array, right: pa.Array, width: int, threshold: Fraction
) -> pa.Array:
    """Return whether each text pair meets the Jaccard similarity threshold, comparing words rather than hashes."""

    def get_shingles(text: pa.Scalar) -> set[tuple[bytes, ...]]:
        words = text.as_buffer().to_pybytes().lower().split()
        return set(
            zip(
                *(words[offset:] for offset in range(min(width, len(words)))),
                strict=False
            )
        )

    def is_similar(left_set: set, right_set: set) -> bool:
        overlap = len(left_set & right_set)
        return overlap > 0 and overlap >= threshold * (
            len(left_set) + len(right_set) - overlap
        )

    return pa.array(
        map(is_similar, map(get_shingles, left), map(get_shingles, right)), pa.bool_()
    )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_windows(*hash_words(texts), width)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]


def _compute_minhashes(
    hashes: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return the minimum hash for each text and permutation. Each permutation uses its own odd multiplier."""
    multipliers = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )
    sizes = np.diff(offsets)
    minhashes = np.zeros((len(sizes), n_permutations), np.uint32)
    for chunk in runs(sizes, _SHINGLES_IN_CACHE):
        nonempty_rows = chunk.start + np.flatnonzero(sizes[chunk])
        block, starts = (
            hashes[offsets[chunk.start] : offsets[chunk.stop]],
            offsets[nonempty_rows] - offsets[chunk.start],
        )
        permuted = np.empty_like(block)
        minima = [
            np.minimum.reduceat(np.multiply(block, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        minhashes[nonempty_rows] = np.transpose(minima)
    return minhashes
