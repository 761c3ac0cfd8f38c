"""A compact hash table mapping 64-bit hashes to numbers, with vectorized lookups and inserts."""

import numpy as np

MISSING = -1


class HashTable:
    """Open addressing with linear probing and a load factor <= 0.5. Values must be non-negative."""

    def __init__(self, capacity: int, dtype: type = np.int32):
        n_slots = 2 << max(capacity - 1, 0).bit_length()
        self._keys = np.zeros(n_slots, np.uint64)
        self._values = np.full(n_slots, MISSING, dtype)
        self._mask = n_slots - 1
        self.room = capacity

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        """Build a table from distinct keys and their values, with no spare capacity."""
        table = cls(len(keys))
        table.add(keys, values)
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        slots = (keys & self._mask).astype(np.intp)
        values = self._values[slots]
        collisions = np.flatnonzero((self._keys[slots] != keys) & (values != MISSING))
        slots = slots[collisions]
        while len(collisions):
            slots = (slots + 1) & self._mask
            values[collisions] = self._values[slots]
            unresolved = (self._keys[slots] != keys[collisions]) & (
                values[collisions] != MISSING
            )
            collisions = collisions[unresolved]
            slots = slots[unresolved]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if len(keys) > self.room:
            raise ValueError(f"no room for {len(keys)} more keys")
        self.room -= len(keys)
        slots = (keys & self._mask).astype(np.intp)
        while len(keys):
            is_free = self._values[slots] == MISSING
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & self._mask
