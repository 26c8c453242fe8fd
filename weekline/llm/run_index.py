"""A run-compressed Burrows-Wheeler index of many short texts.

The rows of the index are all suffixes of the texts in sorted order, each with the byte
before it. Texts that repeat each other put equal bytes beside each other, so the index
keeps runs of them: where a run begins, to which row its first row leads (the suffix one
byte longer), and how many bytes that row shares with the row above it. Within a run both
follow by counting, so nothing needs to be held for single rows.

Matches are read by walking every text from its end to its start, all texts at once: a
step leads to the next row and gives its match length, from the run's sample at the head
of a run and else one more than before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes that one sort key holds; its last byte tells how many there are.
_KEY = 7


def _keys(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Sort keys of the next bytes at each place; ``left`` counts the bytes up to the text's end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).tobytes()
    keys = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    held = np.minimum(left, _KEY).astype(np.uint64)
    gone = np.uint64(8) * (np.uint64(8) - held)  # 8 to 64 bits
    half = gone >> np.uint64(1)
    return (keys >> half >> (gone - half) << half << (gone - half)) | held


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the different keys."""
    order = np.argsort(keys)
    steps = keys[order]
    steps = np.concatenate([[False], steps[1:] != steps[:-1]])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(steps)
    return ranks


class RunIndex:
    """The index of ``texts``, given one after another with their lengths.

    ``longest`` is the greatest match length that is told apart.
    """

    def __init__(self, texts: np.ndarray, lengths: np.ndarray, longest: int):
        self.lengths = lengths
        ends = np.cumsum(lengths + 1) - 1  # each text is followed by an end mark
        n = len(texts) + len(lengths)
        data = np.zeros(n, np.uint8)
        inside = np.ones(n, bool)
        inside[ends] = False
        data[inside] = texts
        left = np.repeat(ends, lengths + 1) - np.arange(n)

        keys = _keys(data, left)
        ranks = _ranks(keys)
        width = _KEY
        while width < lengths.max(initial=0) and ranks.max() < n - 1:
            further = np.zeros(n, np.int64)
            more = np.flatnonzero(left > width)
            further[more] = ranks[more + width] + 1
            ranks = _ranks(ranks * (n + 1) + further)
            width *= 2
        # Equal suffixes stand in the order of their texts, and so do the longer ones before them.
        order = np.argsort(ranks * n + np.arange(n))
        row = np.empty(n, np.int64)
        row[order] = np.arange(n)

        before = data[order - 1].astype(np.int16)
        before[~inside[order - 1] | (order == 0)] = -1
        self._starts = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        heads = order[self._starts]
        self._leads = row[heads - 1]
        above = order[np.maximum(self._leads - 1, 0)]
        self._matches = _shared(keys, left, heads - 1, above, longest)
        self._matches[self._leads == 0] = 0

    def walk(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """From the ends of all texts to their starts: length of the suffixes reached, the texts
        that are as long, their rows, and what each row shares with the row above it."""
        texts = np.argsort(-self.lengths, kind="stable")
        still = np.searchsorted(-self.lengths[texts], -np.arange(1, self.lengths.max(initial=0) + 1), "right")
        rows, shared = texts.copy(), np.zeros(len(texts), np.int64)
        for length, n in enumerate(still, 1):
            texts, rows, shared = texts[:n], rows[:n], shared[:n]
            run = np.searchsorted(self._starts, rows, "right") - 1
            into = rows - self._starts[run]
            shared = np.where(into == 0, self._matches[run], shared + 1)
            rows = self._leads[run] + into
            yield length, texts, rows, shared


def _shared(keys: np.ndarray, left: np.ndarray, a: np.ndarray, b: np.ndarray, longest: int) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` have in common, up to ``longest``."""
    most = np.minimum(np.minimum(left[a], left[b]), longest)
    common, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(open_):
        at = common[open_]
        differ = keys[a[open_] + at] ^ keys[b[open_] + at]
        equal = sum((differ < np.uint64(1 << 8 * i)).astype(np.int64) for i in range(1, _KEY + 1))
        common[open_] += equal
        open_ = open_[(equal == _KEY) & (common[open_] < most[open_])]
    return np.minimum(common, most)


def shared_windows(texts: np.ndarray, lengths: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all windows of ``size`` bytes that a text with a smaller owner holds too: text, start."""
    text, row, first, ends = [], [], [], []
    for length, walkers, rows, shared in RunIndex(texts, lengths, size).walk() if len(lengths) else ():
        if length >= size:
            text.append(walkers)
            row.append(rows)
            first.append(rows[shared < size])
            ends.append(np.full(len(walkers), length))
    if not text:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    text, row, ends = np.concatenate(text), np.concatenate(row), np.concatenate(ends)
    # Rows of equal windows stand together, from one that shares less with the row above it.
    group = np.searchsorted(np.sort(np.concatenate(first)), row, "right")
    least = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, owners[text])
    later = np.flatnonzero(least[group] < owners[text])
    return text[later], lengths[text[later]] - ends[later]
