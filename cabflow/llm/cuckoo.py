"""A cuckoo filter over numpy arrays: may a hash have been added, and not been removed since?

Each hash is stored as a 32-bit tag in one of two buckets, both of which follow from the tag. So a filter can
grow without the hashes, and a tag can be taken out again. Hashes are added and looked up many at once.
"""

from __future__ import annotations

import numpy as np

from cabflow.llm import textblocks as tb

SLOTS = 4
#: Share of the slots in use beyond which the filter doubles, and moves it tries before it does so anyway.
FULL, MOVES = 0.8, 200


class CuckooFilter:
    """``table`` has a row per bucket; a free slot is 0. It can be stored as bytes and read back."""

    def __init__(self, stored: bytes | None = None):
        self.table = np.frombuffer(stored, np.uint32).reshape(-1, SLOTS).copy() if stored else np.zeros((1, SLOTS), np.uint32)

    def __bytes__(self) -> bytes:
        return self.table.tobytes()

    def __len__(self) -> int:
        return int(np.count_nonzero(self.table))

    @staticmethod
    def _tags(hashes: np.ndarray) -> np.ndarray:
        return np.maximum((hashes >> np.uint64(32)).astype(np.uint32), np.uint32(1))

    def _buckets(self, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spread = tb.mixed(tags.astype(np.uint64))
        last = np.uint64(len(self.table) - 1)
        return (spread & last).astype(np.int64), ((spread >> np.uint64(32)) & last).astype(np.int64)

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """True for every hash in the filter, and for about one in a billion others per bucket slot in use."""
        tags = self._tags(hashes)
        a, b = self._buckets(tags)
        return ((self.table[a] == tags[:, None]) | (self.table[b] == tags[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Store hashes that are not in the filter yet."""
        self._place(self._tags(hashes))

    def _place(self, tags: np.ndarray) -> None:
        while len(self) + len(tags) > FULL * self.table.size:
            tags = self._doubled(tags)
        random = np.random.default_rng(0)
        to = self._buckets(tags)[0]
        for _ in range(MOVES):
            if not len(tags):
                return
            bucket, one = np.unique(to, return_index=True)  # one tag for a bucket at a time
            free = self.table[bucket] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), random.integers(0, SLOTS, len(bucket)))
            pushed = self.table[bucket, slot]
            self.table[bucket, slot] = tags[one]
            # A tag that had to leave goes to its other bucket.
            a, b = self._buckets(pushed)
            out = pushed > 0
            waits = np.ones(len(tags), bool)
            waits[one] = False
            tags, to = np.concatenate([tags[waits], pushed[out]]), np.concatenate([to[waits], np.where(a == bucket, b, a)[out]])
        self._place(self._doubled(tags))

    def _doubled(self, tags: np.ndarray) -> np.ndarray:
        """Empty a table of twice the size and return all tags that belong into it."""
        tags = np.concatenate([self.table[self.table > 0], tags])
        self.table = np.zeros((2 * len(self.table), SLOTS), np.uint32)
        return tags

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were added before, each once."""
        tags = self._tags(hashes)
        while len(tags):
            now, one = np.unique(tags, return_index=True)
            tags = np.delete(tags, one)  # equal tags of different hashes go one after the other
            for bucket in self._buckets(now):
                # Tags of one bucket differ, so no two of them clear the same slot.
                held = (self.table[bucket] == now[:, None]) & (now[:, None] > 0)
                found = held.any(axis=1)
                self.table[bucket[found], held.argmax(axis=1)[found]] = 0
                now[found] = 0
