"""Work on words that a Python worker does once for each distinct one."""

from __future__ import annotations

import numpy as np


class WordMemory:
    """Numbers the words met so far. Subclasses keep results by these numbers: `learn` adds some, `forget` drops all."""

    def __init__(self, limit: int):
        self.limit = limit
        self.known: dict[str, int] = {}
        self.forget()

    def learn(self, words: list[str]) -> None:
        raise NotImplementedError

    def forget(self) -> None:
        raise NotImplementedError

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word, after learning the new ones. Earlier numbers may no longer hold."""
        found = list(map(self.known.get, words))
        new = list(dict.fromkeys(w for w, n in zip(words, found) if n is None))
        if new and len(self.known) + len(new) > self.limit:
            self.known = {}
            self.forget()
            new = list(dict.fromkeys(words))
        if new:
            self.learn(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            found = list(map(self.known.__getitem__, words))
        return np.array(found, np.int64)


def gather(values: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of values with the given numbers, one after the other, and where each begins and the last ends.

    Run i is values[ends[i]:ends[i + 1]].
    """
    begins, sizes = ends[numbers], np.diff(ends)[numbers]
    at = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(begins - at[:-1], sizes) + np.arange(at[-1])], at
