"""Number tables for numpy code: counting keys as they stream by, and looking them up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Distinct keys that a tally holds before it hands them on.
TALLY_KEYS = 1 << 19
FREE = np.uint64(0xFFFFFFFFFFFFFFFF)


def distinct(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with its summed counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Tally:
    """Counts of 64-bit keys, in bounded memory: ``add`` returns counts that no longer fit."""

    def __init__(self) -> None:
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        part = np.unique(keys, return_counts=True)
        self._parts.append(part)
        self._size += len(part[0])
        if self._size > 2 * TALLY_KEYS:
            merged = self.rest()
            if len(merged[0]) > TALLY_KEYS:
                yield merged
            else:
                self._parts, self._size = [merged], len(merged[0])

    def rest(self) -> tuple[np.ndarray, np.ndarray]:
        """The counts held now; the tally is empty afterwards."""
        parts, self._parts, self._size = self._parts, [], 0
        if not parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return distinct(*map(np.concatenate, zip(*parts)))


class Lookup:
    """Values of distinct 64-bit keys, found for whole arrays of keys at once.

    A key lies in the first of several hashed slots that was free when it came;
    half of the slots at least stay free.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._bits = max(4, int(2 * len(keys)).bit_length())
        self._keys = np.full(1 << self._bits, FREE)
        self._values = np.zeros(1 << self._bits, values.dtype)
        self._tries = 0
        while len(keys):
            slots = self._slots(keys, self._tries)
            free = self._keys[slots] == FREE
            self._keys[slots[free]] = keys[free]
            placed = free & (self._keys[slots] == keys)
            self._values[slots[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            self._tries += 1

    def __getstate__(self) -> tuple[np.ndarray, np.ndarray]:
        held = self._keys != FREE  # tasks get the entries only and deal them out again
        return self._keys[held], self._values[held]

    def __setstate__(self, entries: tuple[np.ndarray, np.ndarray]) -> None:
        self.__init__(*entries)

    def _slots(self, keys: np.ndarray, attempt: int) -> np.ndarray:
        factor = np.uint64((0x9E3779B97F4A7C15 + 0x5851F42D4C957F2E * attempt) % (1 << 64) | 1)
        return ((keys ^ (keys >> np.uint64(29))) * factor) >> np.uint64(64 - self._bits)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key (0 if it has none), and which keys have one."""
        values, found = np.zeros(len(keys), self._values.dtype), np.zeros(len(keys), bool)
        left = None
        for attempt in range(self._tries):
            slots = self._slots(keys, attempt)
            there = self._keys[slots]
            hit = there == keys
            at = np.flatnonzero(hit)
            rows = at if left is None else left[at]
            values[rows] = self._values[slots[at]]
            found[rows] = True
            more = np.flatnonzero(~hit & (there != FREE))
            if not len(more):
                break
            left = more if left is None else left[more]
            keys = keys[more]
        return values, found
