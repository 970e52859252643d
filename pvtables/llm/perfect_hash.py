"""Minimal perfect hashing of whole numbers."""

from __future__ import annotations

import numpy as np

# Places offered for each key that has none yet.
ROOM = 1.5


class PerfectHash:
    """Gives each of n distinct keys its own place from 0 to n - 1.

    Keys are hashed into a table with some room.  Those alone in their place
    keep it, and the others try again in a smaller table, until none is left.
    The keys are kept in order of place, so that an unknown key is recognised.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, placed = np.asarray(keys, np.int64), 0
        while len(left):
            size = int(len(left) * ROOM) + 1
            spots = self._spots(left, len(self.levels), size)
            alone = np.bincount(spots, minlength=size) == 1
            places = np.full(size, -1, np.int32)
            places[alone] = np.arange(placed, placed + alone.sum())
            self.levels.append(places)
            placed += int(alone.sum())
            left = left[~alone[spots]]
        self.keys = np.zeros(placed, np.int64)
        self.keys[self._places(np.asarray(keys, np.int64))] = keys

    @staticmethod
    def _spots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        """Each key's spot in the table of one level."""
        mixed = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
        return ((mixed ^ mixed >> np.uint64(31)) % np.uint64(size)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        open_at = np.arange(len(keys))
        for level, places in enumerate(self.levels):
            found[open_at] = places[self._spots(keys[open_at], level, len(places))]
            open_at = open_at[found[open_at] < 0]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1 where it is not one of the keys given."""
        found = self._places(keys)
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)
