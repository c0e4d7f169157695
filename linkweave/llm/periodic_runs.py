r"""Periodic runs in texts: stretches of words that repeat with a fixed period.

A run is a stretch of consecutive words with smallest period q, of at least ``LEAST_WORDS``
words and ``LEAST_ROUNDS`` times q, that can't be extended without losing that period. Runs
are found with a dictionary of basic factors: for each power of two, equal stretches of that
many words get the same name, made from the names of their two halves. The next occurrence
of a factor within twice its length proposes the distance as a period. Where neighbouring
factors propose the same distance they form one arithmetic progression, which is extended to
both sides by comparing names, and equal stretches count once, by their smallest period.

Factors that occur once can't repeat at greater lengths either, so each level only looks at
those that are left. All texts of a batch share one dictionary, with a word of its own
after each text.

Defined cases: words are what lies between ASCII white space, compared exactly; a null or
empty text has no words and no runs; repeated rows get the same runs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.llm.columns import as_bytes, chunks, map_column

LEAST_WORDS = 6
LEAST_ROUNDS = 4
TEXT_BYTES = 2_000_000  # looked at together
RUNS = "array<struct<start:long,length:long,period:long>>"


def _names(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct key, and whether the key occurs twice or more."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(keys)]
    name = np.cumsum(new) - 1
    names, repeated = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    names[order] = name
    repeated[order] = np.bincount(name)[name] > 1
    return names, repeated


class BasicFactors:
    """Names of all factors whose length is a power of two; equal factors have equal names."""

    def __init__(self, words: np.ndarray):
        """``words`` holds a number per word; equal words have equal numbers."""
        self.size = len(words)
        name, repeated = _names(words)
        # A factor that occurs once is named after its own position, so it equals no other.
        self.levels = [np.where(repeated, name, -1 - np.arange(self.size))]
        self.repeated = [np.flatnonzero(repeated)]
        half = 1
        while len(self.repeated[-1]) and 2 * half <= self.size:
            last = self.levels[-1]
            at = self.repeated[-1]
            at = at[at + 2 * half <= self.size]
            at = at[last[at + half] >= 0]
            name, repeated = _names(last[at] * self.size + last[at + half])
            level = -1 - np.arange(self.size)
            level[at[repeated]] = name[repeated]
            self.levels.append(level)
            self.repeated.append(at[repeated])
            half *= 2

    def _common(self, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        """How many words are equal from ``a`` and ``b`` on, or before them; ``a`` is less than ``b``."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            level, span = self.levels[k], 1 << k
            if back:
                x, y = a - total - span, b - total - span
                inside = x >= 0
            else:
                x, y = a + total, b + total
                inside = y + span <= self.size
            equal = inside & (level[np.where(inside, x, 0)] == level[np.where(inside, y, 0)])
            total += equal * span
        return total

    def runs(self, least_words: int = LEAST_WORDS, least_rounds: int = LEAST_ROUNDS) -> np.ndarray:
        """``(start, length, period)`` of every run, by start and then period."""
        found = []
        for k, at in enumerate(self.repeated):
            order = np.lexsort((at, self.levels[k][at]))
            here = at[order]
            gap = np.diff(here)
            near = (self.levels[k][here[1:]] == self.levels[k][here[:-1]]) & (gap <= 2 << k)
            first, gap = here[:-1][near], gap[near]
            # Neighbours with the same gap belong to one stretch of that period.
            order = np.lexsort((first, gap))
            first, gap = first[order], gap[order]
            leads = np.ones(len(first), bool)
            leads[1:] = (np.diff(first) != 1) | (np.diff(gap) != 0)
            first, gap = first[leads], gap[leads]
            start = first - self._common(first, first + gap, back=True)
            end = first + gap + self._common(first, first + gap, back=False)
            found.append(np.stack([start, end - start, gap], axis=1))
        runs = np.concatenate(found)
        runs = runs[runs[:, 1] >= np.maximum(least_words, least_rounds * runs[:, 2])]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        once = np.ones(len(runs), bool)
        once[1:] = np.any(runs[1:, :2] != runs[:-1, :2], axis=1)
        runs = runs[once]
        return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: Sequence[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, with one round left of each run."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def _start():
    def find(column: pa.Array):
        texts = as_bytes(column)
        found, collapsed = [], []
        for a, b in chunks(texts, TEXT_BYTES):
            split = [t.split() for t in texts[a:b]]
            sizes = np.array([len(words) + 1 for words in split])
            starts = np.cumsum(sizes) - sizes
            numbers: dict[bytes, int] = {}
            flat = np.empty(sizes.sum(), np.int64)
            for words, at, size in zip(split, starts.tolist(), sizes.tolist(), strict=True):
                flat[at : at + size - 1] = [numbers.setdefault(w, len(numbers)) for w in words]
                flat[at + size - 1] = -1 - at
            runs = BasicFactors(flat).runs()
            edges = np.searchsorted(runs[:, 0], [*starts, len(flat)])
            for words, at, low, high in zip(split, starts.tolist(), edges[:-1], edges[1:], strict=True):
                own = runs[low:high] - [at, 0, 0]
                found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in own.tolist()])
                collapsed.append(collapse(words, own).decode())
        return found, collapsed

    return find


def find_runs(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    ``runs`` lists start, length and period in words, counted from 0, by start and then
    period. ``collapsed`` is the ``text`` with the first round of each run only, its words
    joined by one space. Without ``keep_text`` the texts are left out.
    """
    return map_column(docs, "text", f"runs {RUNS}, collapsed string", _start, keep_text)


def strongest(runs: Column) -> Column:
    """The run with the most rounds, counting parts of a round; of equals the first, then of the smallest period."""
    ranked = F.transform(
        runs,
        lambda r: F.struct((-r["length"] / r["period"]).alias("rounds"), r["start"], r["period"], r["length"]),
    )
    return F.array_min(ranked)
