"""Benchmark decontamination: find benchmark passages in training documents and remove them.

Words are runs of letters and digits, with A-Z in lower case. The benchmark's windows
of 13 words form a hash set that every task holds; a document's windows are looked up
in it and each hit is confirmed word by word. An item of fewer than 13 words is one
window of its own length.

The set is broadcast in blocks of at most ``BLOCK_BYTES`` of benchmark text. A
benchmark beyond one block is scanned block by block, each pass stored in the shared
checkpoint folder, so that the memory of a task never follows the benchmark's size.

Defined cases: a null or empty text has no words and no hits; repeated documents are
judged alike; items without words match nothing; items that share an id count once,
and items without an id mark words but are not listed; an empty benchmark leaves every
document clean.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.llm.columns import as_bytes, brought_back, chunks, map_column, pick, set_aside, with_results
from linkweave.llm.spans import replace_spans
from linkweave.session import cut_lineage

WINDOW = 13
BLOCK_BYTES = 16_000_000  # about 200 MB of memory for the index of a block
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BASE = 0x9E3779B97F4A7C15
RUNS = "array<struct<first:int,last:int,start:int,end:int>>"


class Vocabulary(dict):
    """Word numbers from 1; any other word is 0."""

    def __missing__(self, word: bytes) -> int:
        return 0


class WindowSet:
    """The windows of some benchmark items, by length, as places in one array of all their words.

    Windows with the same words are one entry, which lists the items that hold it. An entry
    costs a few dozen bytes, however long the window.
    """

    def __init__(self, items: Iterable[tuple[str | None, str | None]]):
        self.ids, self.words, sizes = [], Vocabulary(), []
        numbers = array("I")
        for item_id, text in items:
            words = WORD.findall((text or "").encode().lower())
            numbers.extend([self.words.setdefault(w, len(self.words) + 1) for w in words])
            self.ids.append(item_id)
            sizes.append(len(words))
        self.numbers = np.array(numbers, np.uint32)
        counts = np.array(sizes, np.int64)
        ends = np.cumsum(counts)
        owner = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        self.by_size = {}
        for size in sorted({min(WINDOW, n) for n in sizes if n}):
            # Only items of at least WINDOW words have more than one window.
            fits = counts >= WINDOW if size == WINDOW else counts == size
            at = np.flatnonzero(fits[owner] & (np.arange(len(owner)) + size <= ends[owner]))
            hashes = window_hashes(self.numbers, size)[at]
            order = np.argsort(hashes, kind="stable")
            hashes, at = hashes[order], at[order]
            new = np.ones(len(at), bool)
            new[1:] = hashes[1:] != hashes[:-1]
            for i in range(size):
                new[1:] |= self.numbers[at[1:] + i] != self.numbers[at[:-1] + i]
            first = np.flatnonzero(new)
            self.by_size[size] = hashes[first], at[first], np.append(first, len(at)), owner[at]

    def find(self, numbers: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(position, size, items)`` of every window that occurs in the word numbers."""
        for size, (hashes, places, bounds, items) in self.by_size.items():
            if len(numbers) < size:
                continue
            seen = window_hashes(numbers, size)
            at = np.searchsorted(hashes, seen)
            at[at == len(hashes)] = 0
            for position in np.flatnonzero(hashes[at] == seen):
                own = numbers[position : position + size]
                k = at[position]
                while k < len(hashes) and hashes[k] == seen[position]:
                    if np.array_equal(self.numbers[places[k] : places[k] + size], own):
                        yield int(position), size, items[bounds[k] : bounds[k + 1]]
                    k += 1


def window_hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` numbers from each position on, the same wherever they stand."""
    up, down = powers(BASE, len(numbers)), powers(pow(BASE, -1, 2**64), len(numbers))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers * up, dtype=np.uint64)])
    return (sums[size:] - sums[:-size]) * down[: len(numbers) - size + 1]


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _runs(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words, with their place in code points."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    places = [m.span() for m in WORD.finditer(text.lower())]
    starts = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    points = lambda at: int(starts[at - 1]) if at else 0
    return [
        {"first": int(a), "last": int(b), "start": points(places[a][0]), "end": points(places[b - 1][1])}
        for a, b in zip(edges[::2], edges[1::2], strict=True)
    ]


def _scanner(windows: WindowSet) -> Callable[[pa.Array], Sequence]:
    def scan(column: pa.Array):
        texts = as_bytes(column)
        n_words, runs, found = [], [], []
        for a, b in chunks(texts):
            words = [WORD.findall(t.lower()) for t in texts[a:b]]
            sizes = [len(w) for w in words]
            # One unknown word after each document keeps windows within documents.
            all_words = chain.from_iterable(chain(w, (b"",)) for w in words)
            numbers = np.fromiter(map(windows.words.__getitem__, all_words), np.uint64, sum(sizes) + len(sizes))
            starts = np.concatenate([[0], np.cumsum(np.array(sizes) + 1)])
            hits = np.zeros(len(numbers), bool)
            items: dict[int, set[str]] = {}
            for at, size, ids in windows.find(numbers):
                hits[at : at + size] = True
                of = items.setdefault(int(np.searchsorted(starts, at, "right")) - 1, set())
                of.update(windows.ids[i] for i in ids if windows.ids[i] is not None)
            n_words += sizes
            for i in range(b - a):
                own = i in items
                runs.append(_runs(texts[a + i], hits[starts[i] : starts[i + 1] - 1]) if own else [])
                found.append(sorted(items[i]) if own else [])
        return n_words, runs, found

    return scan


def _covered(runs: Column) -> Column:
    """Number of words in at least one run."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))
    step = lambda acc, r: F.struct(
        (acc["n"] + F.greatest(F.lit(0), r["last"] - F.greatest(r["first"], acc["upto"]))).alias("n"),
        F.greatest(acc["upto"], r["last"]).alias("upto"),
    )
    return F.aggregate(F.array_sort(runs), start, step, lambda acc: acc["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``item_ids`` and ``hit_runs`` (words and code points).

    ``docs`` has a ``text``; ``benchmark`` has ``item_id`` and ``text``.
    """
    spark = docs.sparkSession
    items = pick(benchmark, "item_id", "text").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    out = docs
    for n in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == n) if n_blocks > 1 else items
        shared = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in block.collect()]))
        fields = f"n_words long, _runs_{n} {RUNS}, _items_{n} array<string>"
        out = map_column(out, "text", fields, lambda shared=shared: _scanner(shared.value))
        if n_blocks > 1:
            out = cut_lineage(out)
    runs = [f"_runs_{n}" for n in range(n_blocks)]
    ids = [f"_items_{n}" for n in range(n_blocks)]
    found = with_results(
        out,
        lambda df: {
            "n_hit": _covered(F.concat(*[df[r] for r in runs])),
            "item_ids": F.array_sort(F.array_distinct(F.concat(*[df[i] for i in ids]))),
            "hit_runs": F.array_sort(F.concat(*[df[r] for r in runs])),
        },
        [*runs, *ids],
    )
    return found.drop(*runs, *ids)


def is_contaminated(n_hit: Column, n_words: Column, one_in: int = 20) -> Column:
    """True when at least one word in ``one_in`` lies in a benchmark passage."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, spans: bool = False) -> DataFrame:
    """``docs`` without contaminated documents, or with their benchmark passages cut out.

    With ``spans``, every document stays and every passage found goes, however short
    its share. The columns are those of ``docs``.
    """
    found = find_contamination(set_aside(docs, "text"), benchmark)
    if spans:
        found = found.withColumn("text", replace_spans(F.col("text"), F.col("hit_runs"), ""))
    else:
        found = found.where(~is_contaminated(F.col("n_hit"), F.col("n_words")))
    return brought_back(found, docs, "text")
