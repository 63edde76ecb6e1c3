"""A cuckoo filter over digests. See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo filter" (2014)."""

import random
from array import array
from collections.abc import Iterable

_SLOTS_PER_BUCKET = 4
_INITIAL_BUCKETS = 64
_MAX_KICKS = 500
_EMPTY_SLOT = 0


class CuckooFilter:
    """Membership filter with 16-bit fingerprints, no false negatives and a false positive rate of 1 in 8,000.

    ``digests`` holds the full keys. Lookups never read them, so a read-only filter can omit them. They are needed
    to rebuild the table on overflow, since a fingerprint alone does not determine its bucket in a larger table.
    """

    def __init__(
        self, table: bytes | None = None, digests: Iterable[bytes] = ()
    ) -> None:
        self._slots = array(
            "H", table or [_EMPTY_SLOT] * (_INITIAL_BUCKETS * _SLOTS_PER_BUCKET)
        )
        self._chance = random.Random(0)
        self.digests = list(digests)

    @property
    def table(self) -> bytes:
        """The serialized fingerprint table, in the format the constructor accepts."""
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket = self._address(digest)
        return (
            self._find(fingerprint, bucket, self._other_nest(bucket, fingerprint))
            is not None
        )

    def add(self, digest: bytes) -> None:
        """Insert a digest that is not already stored. On overflow, double the table and rehash the stored keys."""
        self.digests.append(digest)
        inserted = self._place(digest)
        while not inserted:
            self._slots = array("H", [_EMPTY_SLOT]) * (2 * len(self._slots))
            inserted = all(map(self._place, self.digests))

    def remove(self, digests: Iterable[bytes]) -> None:
        """Delete the given digests. Unknown ones are skipped, as they could clear a stored key's fingerprint."""
        to_remove = set(digests).intersection(self.digests)
        for digest in sorted(to_remove):
            fingerprint, bucket = self._address(digest)
            self._slots[
                self._find(fingerprint, bucket, self._other_nest(bucket, fingerprint))
            ] = _EMPTY_SLOT
        self.digests = [digest for digest in self.digests if digest not in to_remove]

    def _place(self, digest: bytes) -> bool:
        fingerprint, bucket = self._address(digest)
        for _ in range(_MAX_KICKS):
            alt_bucket = self._other_nest(bucket, fingerprint)
            if (free_slot := self._find(_EMPTY_SLOT, bucket, alt_bucket)) is not None:
                self._slots[free_slot] = fingerprint
                return True
            bucket = alt_bucket
            victim_slot = bucket * _SLOTS_PER_BUCKET + self._chance.randrange(
                _SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
        return False

    def _address(self, digest: bytes) -> tuple[int, int]:
        return (
            int.from_bytes(digest[:2]) or 1,
            int.from_bytes(digest[2:10]) % self._nests,
        )

    def _other_nest(self, bucket: int, fingerprint: int) -> int:
        """Return the alternate bucket. The mapping is its own inverse because the bucket count is a power of two."""
        return (bucket ^ (fingerprint * 0x9E3779B97F4A7C15 >> 24)) % self._nests

    def _find(self, value: int, *buckets: int) -> int | None:
        for bucket in buckets:
            start = bucket * _SLOTS_PER_BUCKET
            if value in (entries := self._slots[start : start + _SLOTS_PER_BUCKET]):
                return start + entries.index(value)
        return None

    @property
    def _nests(self) -> int:
        return len(self._slots) // _SLOTS_PER_BUCKET
