"""Numbers computed once for each distinct word a worker meets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class WordTable:
    """Rows of numbers by word; ``compute`` gives the rows of new words, many at once.

    Holds about ``limit`` words: once past that, it starts again from nothing.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], columns: int, limit: int = 200_000):
        self.compute, self.limit = compute, limit
        self.known: dict[str, int] = {}
        self.table = np.empty((0, columns), np.float32)

    def learn(self, words: list[str]) -> None:
        known = self.known
        if len(known) > self.limit:
            known.clear()
        if new := [w for w in dict.fromkeys(words) if w not in known]:
            first, last = len(known), len(known) + len(new)
            if last > len(self.table):
                grown = np.empty((2 * last, self.table.shape[1]), np.float32)
                grown[:first] = self.table[:first]
                self.table = grown
            self.table[first:last] = self.compute(new)
            known.update(zip(new, range(first, last)))

    def rows(self, words: list[str]) -> np.ndarray:
        """A row for each word; all of them must have been learnt since the table last started again."""
        return self.table[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]
