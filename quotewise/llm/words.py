"""Helpers for work that is done once per distinct word and then looked up.

Texts repeat their words, so the costly part of tokenising, tagging or scoring
runs once per distinct word of a task and every occurrence is a table look-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np

SLICE_CHARS = 2_000_000


def text_slices(texts: list[str], size: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about ``size`` characters; a longer text is its own run."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


class WordIds:
    """Numbers distinct words in order of first sight."""

    def __init__(self) -> None:
        self.ids: dict[str, int] = {}

    def __len__(self) -> int:
        return len(self.ids)

    def number(self, words: list[str]) -> tuple[np.ndarray, list[str]]:
        """The id of every word, and the words not seen before in order of their ids."""
        ids = self.ids
        found = np.fromiter(map(ids.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0).tolist()
        known = len(ids)
        for i in missing:
            found[i] = ids.setdefault(words[i], len(ids))
        return found, list(ids)[known:] if len(ids) > known else []


def sums_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of ``values``; a run of length zero sums to zero."""
    totals = np.zeros((len(values) + 1, *values.shape[1:]), values.dtype)
    np.cumsum(values, axis=0, out=totals[1:])
    ends = np.cumsum(counts)
    return totals[ends] - totals[ends - counts]
