"""Vectorized 64-bit hashing of words and word shingles over batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunetally.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, with A-Z lowercased, and the word count of each text."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    # Pad the texts with spaces so that every word starts and ends at a whitespace transition.
    data = np.insert(data, offsets, ord(" "))
    is_space = (data == ord(" ")) | (data - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    n_words = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))

    chunks = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        bytes_left = bytes_left.view(np.uint64)
        return mix64(
            (chunks[positions] << (64 - 8 * np.minimum(bytes_left, 8)))
            + bytes_left * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_indices] - 1) >> 3
    word_indices = np.repeat(long_word_indices, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return hashes, n_words


def shingle_sets(
    hashes: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes and the per-text offsets.

    A text with fewer than `width` words yields one shingle, and a text without words yields none.
    """
    padded = np.insert(hashes, np.repeat(np.cumsum(n_words), width), 0)
    window_hashes = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        window_hashes = (window_hashes ^ (window_hashes >> 29)) * GOLDEN_GAMMA + padded[
            shift : shift + len(window_hashes)
        ]
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingles = mix64(
        window_hashes[concat_ranges(lengths_to_offsets(n_words + width)[:-1], counts)]
    ).view(np.int64)

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
