"""Word hashes and top-k thresholds shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest


class WordHashes(dict):
    """64-bit hash of each word; common words are remembered, up to ``limit`` of them."""

    def __init__(self, limit: int = 100_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxh64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value

    def of(self, documents: Sequence[Iterable[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words, one document after the other, and where each document starts."""
        starts = np.concatenate([[0], np.cumsum([len(d) for d in documents], dtype=np.int64)])
        words = chain.from_iterable(documents)
        return np.fromiter(map(self.__getitem__, words), np.uint64, int(starts[-1])), starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending. Sorting is many times faster here than numpy's hash table."""
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)]]


def mixed(values: np.ndarray) -> np.ndarray:
    """The 64-bit values with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def kth_largest(values: DataFrame, k: int, bins: int = 4096) -> float | None:
    """The ``k``-th largest number of a one-column DataFrame, within a relative 1e-12.

    Each pass counts the values per bin and goes on in the bin that holds the sought
    one, so only ``bins`` counts ever reach the driver. None if there are fewer values.
    """
    x = values.toDF("x").where("x is not null")
    low, high, n = x.agg(F.min("x"), F.max("x"), F.count("x")).first()
    if k < 1 or n < k:
        return None
    while high - low > 1e-12 * max(1.0, abs(low), abs(high)):
        width = (high - low) / bins
        at = F.least(F.floor((F.col("x") - low) / width), F.lit(bins - 1))
        counts = x.where(F.col("x").between(low, high)).groupBy(at.alias("bin")).agg(
            F.count("x").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")
        )
        for row in sorted(counts.collect(), key=lambda r: -r["bin"]):
            if row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low
