"""Suffix array and longest common prefix (LCP) array construction for a single shard."""

import numpy as np

from tunetally.llm.arrays import sliding_uint64, run_start_mask

# Two ranks and a position must fit into one 64-bit sort key.
MAX_BYTES = (1 << 21) - 1

_LANE_LENGTH = 64


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse, the rank of each suffix.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes that share their first h bytes form
    a group, numbered by its sorted position. Sorting a group by the group numbers at offset h
    doubles h, and singleton groups are skipped in later rounds. The initial sort packs as many
    bytes as fit into a key.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    index_bits = size.bit_length()
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(int(alphabet[-1]).bit_length(), 1)
    depth = (63 - index_bits) // symbol_bits
    symbols = np.append(alphabet[data], np.zeros(depth, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + size]

    # Groups are numbered from 1, so that the empty suffix at the end sorts first.
    group = np.zeros(size + 1, np.int32)
    suffixes = np.arange(size)
    positions = np.arange(1, size + 1)
    while len(suffixes):
        keys <<= index_bits
        keys |= suffixes
        keys.sort()
        suffixes = keys & ((1 << index_bits) - 1)
        is_start = run_start_mask(keys >> index_bits)
        group_ids = np.maximum.accumulate(positions * is_start)
        group[suffixes] = group_ids
        unsorted = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        suffixes = suffixes[unsorted]
        positions = positions[unsorted]
        keys = group_ids[unsorted] << index_bits | group.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    rank = group[:-1] - 1
    order = np.empty(size, np.int32)
    order[rank] = np.arange(size)
    return order, rank


def lcp_array(
    data: np.ndarray, order: np.ndarray, rank: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the LCP length of each suffix in `order` with its predecessor, capped at `max_lcp`.

    Follows Kasai et al. (2001). In text order the LCP decreases by at most one per position, so
    each comparison resumes where the last one stopped. The scan is vectorized across lanes of the
    text and compares eight bytes at a time.
    """
    size = len(data)
    words = sliding_uint64(data)
    lengths = np.zeros(size, np.int32)
    previous = np.append(size, order)[rank]
    matched = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        starts = np.arange(step, size, _LANE_LENGTH)
        prev_starts = previous[step::_LANE_LENGTH].copy()
        limit = np.minimum(size - np.maximum(starts, prev_starts), max_lcp)
        matched = np.maximum(matched[: len(starts)] - 1, 0)
        active = np.flatnonzero(matched < limit)
        while len(active):
            prefix_len = matched[active]
            diff = (
                words[starts[active] + prefix_len]
                ^ words[prev_starts[active] + prefix_len]
            )
            prefix_len += np.bitwise_count(~diff & (diff - 1)) >> 3
            matched[active] = prefix_len
            active = active[(diff == 0) & (prefix_len < limit[active])]
        matched = lengths[step::_LANE_LENGTH] = np.minimum(matched, limit)
    return lengths[order]
