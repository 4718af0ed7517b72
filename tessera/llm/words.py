"""Helpers for work on whole texts inside Arrow-batched Spark steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE = 50_000  # words handled at a time in one very long text


def columns(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """The rows of an Arrow batch as tuples of Python values."""
    return zip(*[batch.column(batch.schema.get_field_index(n)).to_pylist() for n in names])


class WordTable(dict):
    """Numbers of each distinct word, computed once and summed over texts.

    Rows are kept for at most ``capacity`` words; a full table starts again
    empty, which costs time but never changes a result.
    """

    def __init__(self, width: int, measure: Callable[[bytes], Iterable[float]], capacity: int = 400_000):
        super().__init__()
        self.rows = np.zeros((capacity, width))
        self.measure = measure

    def __missing__(self, word: bytes) -> int:
        at = len(self)
        self.rows[at] = self.measure(word)
        self[word] = at
        return at

    def totals(self, words: list[bytes]) -> np.ndarray:
        """Sum of the words' rows."""
        total = np.zeros(self.rows.shape[1])
        for start in range(0, len(words), SLICE):
            part = words[start:start + SLICE]
            if len(self) + len(part) > len(self.rows):
                self.clear()
            at = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            total += self.rows[at].sum(0)
        return total
