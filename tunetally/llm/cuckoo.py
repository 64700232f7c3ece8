"""A vectorized cuckoo filter (Fan et al., 2014) over arrays of 64-bit hashes."""

import numpy as np

from tunetally.llm.arrays import mix64

_SLOTS_PER_BUCKET = 4
_INITIAL_LOAD_FACTOR = 0.8
_MAX_KICKS = 500


class CuckooFilter:
    """Filter with four 16-bit fingerprints per bucket and about 1 false positive in 10,000."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter containing the keys, with spare capacity."""
        n_buckets = (
            1 << int(len(keys) / _SLOTS_PER_BUCKET / _INITIAL_LOAD_FACTOR).bit_length()
        )
        while not (
            cuckoo_filter := cls(np.zeros((n_buckets, _SLOTS_PER_BUCKET), "<u2"))
        ).add(keys):
            n_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        """Deserialize a filter from the output of `to_bytes`."""
        return cls(np.frombuffer(data, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        """Serialize the fingerprint table."""
        return self.table.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask, with rare false positives and no false negatives."""
        fingerprints, buckets = self._place(keys)
        candidates = np.hstack(
            [self.table[buckets], self.table[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False if the filter overflowed and must be rebuilt."""
        fingerprints, buckets = self._place(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            # Insert one pending fingerprint per bucket, into a free slot or by evicting another.
            targets, first_idx = np.unique(buckets, return_index=True)
            is_free = self.table[targets] == 0
            eviction_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(targets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            self.table[targets, slots], fingerprints[first_idx] = (
                fingerprints[first_idx],
                self.table[targets, slots],
            )
            buckets = buckets[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
            buckets = self._other(buckets, fingerprints)
        return not len(fingerprints)

    def remove(self, keys: np.ndarray) -> None:
        """Delete previously added keys. Each clears one fingerprint, so colliding keys remain."""
        fingerprints, buckets = self._place(keys)
        for _ in range(2 * _SLOTS_PER_BUCKET):
            matches = self.table[buckets] == fingerprints[:, None]
            found = np.flatnonzero(matches.any(axis=1))
            flat_slots = buckets[found] * _SLOTS_PER_BUCKET + matches[found].argmax(
                axis=1
            )
            slots_to_clear, first_idx = np.unique(flat_slots, return_index=True)
            self.table.flat[slots_to_clear] = 0
            fingerprints = np.delete(fingerprints, found[first_idx])
            buckets = np.delete(buckets, found[first_idx])
            buckets = self._other(buckets, fingerprints)

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's nonzero fingerprint and primary bucket index."""
        return np.maximum((keys >> 48).astype("<u2"), 1), keys & (len(self.table) - 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ mix64(fingerprints.astype(np.uint64)).view(np.int64)) & (
            len(self.table) - 1
        )
