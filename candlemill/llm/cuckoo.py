"""A cuckoo filter (Fan et al., 2014): approximate set membership that supports deletion."""

import random
from collections.abc import Iterable

import numpy as np

SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    """Stores a 16-bit fingerprint of each well-mixed 64-bit key in one of two candidate buckets.

    There are no false negatives. The false positive rate is about one in ten thousand.
    """

    def __init__(self, content: bytes) -> None:
        self._table = np.frombuffer(content, "<u2").reshape(-1, SLOTS).copy()

    @classmethod
    def holding(cls, keys: list[int]) -> "CuckooFilter":
        """Build a filter from distinct `keys` with a load factor of at most 50%."""
        n_buckets = 1 << (2 * len(keys) // SLOTS).bit_length()
        while not (cuckoo_filter := cls(bytes(2 * SLOTS * n_buckets))).add_all(keys):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter in the format that the constructor accepts."""
        return self._table.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        fingerprints, primary, alternate = self._places(keys)
        return (
            np.hstack([self._table[primary], self._table[alternate]])
            == fingerprints[:, None]
        ).any(axis=1)

    def add_all(self, keys: Iterable[int]) -> bool:
        """Add keys. Return False if the filter overflowed and must be rebuilt."""
        rng = random.Random(0)
        return all(self._add(key, rng) for key in keys)

    def remove_all(self, keys: Iterable[int]) -> None:
        """Remove keys, each of which must have been added."""
        for key in keys:
            fingerprint, primary, alternate = self._places(key)
            if not (
                self._swap(primary, fingerprint, 0)
                or self._swap(alternate, fingerprint, 0)
            ):
                raise KeyError(key)

    def _add(self, key: int, rng: random.Random) -> bool:
        fingerprint, primary, bucket = self._places(key)
        if self._swap(primary, 0, fingerprint):
            return True
        for _ in range(MAX_KICKS):
            if self._swap(bucket, 0, fingerprint):
                return True
            slot = rng.randrange(SLOTS)
            self._table[bucket, slot], fingerprint = fingerprint, int(
                self._table[bucket, slot]
            )
            bucket = self._other_bucket(bucket, fingerprint)
        return False

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        slots = self._table[bucket].tolist()
        if old in slots:
            self._table[bucket, slots.index(old)] = new
        return old in slots

    def _places(self, keys: int | np.ndarray) -> tuple:
        """Return the fingerprint and both buckets. Fingerprint 0 is reserved for empty slots."""
        fingerprints = (keys >> 32) % 0xFFFF + 1
        primary = keys & (len(self._table) - 1)
        return fingerprints, primary, self._other_bucket(primary, fingerprints)

    def _other_bucket(
        self, buckets: int | np.ndarray, fingerprints: int | np.ndarray
    ) -> int | np.ndarray:
        return (buckets ^ fingerprints * 0x5BD1E995) & (len(self._table) - 1)
