"""A cuckoo filter over 64-bit hashes: a compact probabilistic set that supports deletion.

See Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014). With four 16-bit fingerprints
per bucket, the false positive rate is about 1 in 10,000 and there are no false negatives.
"""

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
# Maximum load factor of a new filter, leaving room for later insertions.
INITIAL_LOAD_FACTOR = 0.7
_TAG_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Stores an item's fingerprint (tag) in one of two buckets, each derivable from the other."""

    def __init__(self, content: bytes):
        self._table = np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from `hashes`, doubling its capacity until they all fit."""
        n_buckets = (
            1
            << int(len(hashes) / (SLOTS_PER_BUCKET * INITIAL_LOAD_FACTOR)).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return self._table.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean membership mask for `hashes`. False positives are possible."""
        buckets, tags = self._places(hashes)
        slots = np.hstack(
            [self._table[buckets], self._table[self._other(buckets, tags)]]
        )
        return (slots == tags[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False if the filter is full, has lost an item and must be rebuilt."""
        buckets, tags = self._places(hashes)
        for _ in range(2):
            for slot in range(SLOTS_PER_BUCKET):
                candidate_idx = np.flatnonzero(self._table[buckets, slot] == 0)
                insert_idx = candidate_idx[
                    np.unique(buckets[candidate_idx], return_index=True)[1]
                ]
                self._table[buckets[insert_idx], slot] = tags[insert_idx]
                buckets = np.delete(buckets, insert_idx)
                tags = np.delete(tags, insert_idx)
            buckets = self._other(buckets, tags)
        return all(map(self._displace, buckets.tolist(), tags.tolist()))

    def delete(self, hashes: np.ndarray) -> None:
        """Delete hashes. Each must be in the filter, or another item's tag may be removed instead."""
        for bucket, tag in zip(*(array.tolist() for array in self._places(hashes))):
            if tag not in self._table[bucket]:
                bucket = self._other(bucket, tag)
            self._table[bucket, self._table[bucket].tolist().index(tag)] = 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes & (len(self._table) - 1), (hashes >> 32) % 0xFFFF + 1

    def _other(self, bucket, tag):
        return bucket ^ (tag * _TAG_HASH_MULTIPLIER >> 8) & (len(self._table) - 1)

    def _displace(self, bucket: int, tag: int) -> bool:
        """Evict tags to their alternate buckets until a free slot is found, up to `MAX_KICKS` times."""
        for kick in range(MAX_KICKS):
            slots = self._table[bucket].tolist()
            slot = slots.index(0) if 0 in slots else (tag + kick) % SLOTS_PER_BUCKET
            self._table[bucket, slot], tag = tag, slots[slot]
            if not tag:
                return True
            bucket = self._other(bucket, tag)
        return False
