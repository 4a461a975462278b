"""A cuckoo filter (Fan et al., 2014) on arrays of 64-bit keys. This code runs on executors.

Each key is stored as a 16-bit fingerprint in one of two four-slot buckets. Either bucket can be
derived from the other and the fingerprint, so fingerprints can be relocated and deleted without
storing their keys. The false positive rate is about 1 in 8,000.
"""

import numpy as np

_SLOTS = 4
_MAX_MOVES = 500
_LOAD_AFTER_RESIZE = 0.75


class CuckooFilter:
    def __init__(self, content: bytes = bytes(2 * _SLOTS)):
        self._rows = np.frombuffer(content, "<u2").reshape(-1, _SLOTS).copy()

    @classmethod
    def holding(cls, keys: np.ndarray, min_capacity: int = _SLOTS) -> "CuckooFilter":
        """Build a filter sized for and populated with ``keys``, which must be distinct."""
        capacity = min_capacity
        while True:
            if len(keys) <= capacity * _LOAD_AFTER_RESIZE:
                if (new_filter := cls(bytes(2 * capacity))).insert(keys):
                    return new_filter
            capacity *= 2

    @property
    def capacity(self) -> int:
        return self._rows.size

    def to_bytes(self) -> bytes:
        return self._rows.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(keys)
        return self._holds(buckets, fingerprints) | self._holds(
            self._other(buckets, fingerprints), fingerprints
        )

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Returns False on overflow; the filter must then be rebuilt from all keys."""
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        if np.count_nonzero(self._rows) + len(keys) > self.capacity:
            return False
        for _ in range(_MAX_MOVES):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket, using a free slot or evicting an existing entry.
            targets, indices = np.unique(buckets, return_index=True)
            is_free = self._rows[targets] == 0
            slots = np.where(
                is_free.any(1),
                is_free.argmax(1),
                rng.integers(_SLOTS, size=len(indices)),
            )
            self._rows[targets, slots], fingerprints[indices] = (
                fingerprints[indices],
                self._rows[targets, slots],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                self._other(buckets, fingerprints)[fingerprints != 0],
            )
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys known to be present. Deleting an absent key could remove a colliding one."""
        fingerprints, buckets = self._locate(keys)
        while len(fingerprints):
            buckets = np.where(
                self._holds(buckets, fingerprints),
                buckets,
                self._other(buckets, fingerprints),
            )
            if not self._holds(buckets, fingerprints).all():
                raise KeyError("a key to delete is not in the filter")
            targets, indices = np.unique(buckets, return_index=True)
            self._rows[
                targets, (self._rows[targets] == fingerprints[indices, None]).argmax(1)
            ] = 0
            fingerprints = np.delete(fingerprints, indices)
            buckets = np.delete(buckets, indices)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = np.maximum(keys >> 48, 1).astype(np.uint16)
        return fingerprints, (keys % len(self._rows)).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (fingerprints.astype(np.int64) * 0x5BD1E995 % len(self._rows))

    def _holds(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (self._rows[buckets] == fingerprints[:, None]).any(1)
