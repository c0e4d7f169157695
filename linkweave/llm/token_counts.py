"""Token counts per section of a document.

Each document is encoded once and whole, as a model would read it, so counts add up to
the document's own. Token lengths give every token's span of bytes, and the spans are
joined to the sections by binary search. A token that crosses a boundary counts for one
section by a fixed rule: ``first`` (where it starts), ``last`` (where it ends) or
``most`` (where most of its bytes lie, the first of equals).

A section is a line of text with the line breaks after it.

Defined cases: a null or empty text has one empty section without tokens; a text of line
breaks only is one section; repeated rows get the same counts.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.llm.columns import map_column, pick

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SECTION = re.compile(rb"[^\n]*\n+|[^\n]+")
RULES = ("first", "last", "most")
SECTIONS = "array<struct<start:int,end:int,n_tokens:int,n_crossing:int>>"


@lru_cache(maxsize=2)
def _encoding(ranks_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file's content, and each token's length in bytes."""
    pairs = [line.split() for line in ranks_file.splitlines() if line]
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), lengths


def attribute(ends: np.ndarray, bounds: np.ndarray, rule: str = "first") -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them reach into another one.

    ``ends`` holds the end of each token, ``bounds`` the end of each section; both ascend
    and the first of either starts at 0.
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    first = np.searchsorted(bounds, starts, "right")
    last = np.searchsorted(bounds, ends, "left")
    owner = last if rule == "last" else first.copy()
    if rule == "most":
        for i in np.flatnonzero(first != last):
            edges = np.concatenate([[starts[i]], bounds[first[i] : last[i]], [ends[i]]])
            owner[i] = first[i] + np.argmax(np.diff(edges))
    n = len(bounds)
    return np.bincount(owner, minlength=n), np.bincount(owner[first != last], minlength=n)


def count_section_tokens(docs: DataFrame, ranks_path: str | None = None, rule: str = "first") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``sections``: start and end in code points, tokens, crossing tokens.

    ``ranks_path`` names a tiktoken rank file; by default the 50k one in TOKENIZER_DIR.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        encoding, lengths = _encoding(shared.value)

        def count(column: pa.Array):
            totals, sections = [], []
            for text in column.to_pylist():
                raw = (text or "").encode()
                if not raw:
                    totals.append(0)
                    sections.append([(0, 0, 0, 0)])
                    continue
                tokens = np.asarray(encoding.encode_ordinary(text))
                bounds = np.array([m.end() for m in SECTION.finditer(raw)])
                own, crossing = attribute(np.cumsum(lengths[tokens]), bounds, rule)
                points = np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)[bounds - 1].tolist()
                totals.append(len(tokens))
                sections.append(list(zip([0, *points[:-1]], points, own.tolist(), crossing.tolist(), strict=True)))
            return totals, sections

        return count

    return map_column(docs, "text", f"n_tokens long, sections {SECTIONS}", start)


def section_tokens(docs: DataFrame, ranks_path: str | None = None, rule: str = "first") -> DataFrame:
    """``(doc_id, section, start, end, n_tokens, n_crossing)``, one row per document and section."""
    counted = count_section_tokens(pick(docs, "doc_id", "text"), ranks_path, rule)
    return counted.select("doc_id", F.posexplode("sections").alias("section", "s")).select(
        "doc_id", "section", "s.start", "s.end", F.col("s.n_tokens").cast("long").alias("n_tokens"),
        F.col("s.n_crossing").cast("long").alias("n_crossing"),
    )
