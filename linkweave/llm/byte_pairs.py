r"""Byte-level BPE encoding and decoding with recursive DuckDB queries, one database per task.

A text is split by the vocabulary's pattern, and each new word of a batch becomes rows of
``(position, token)``, one for each byte at first. A recursive query joins neighbouring
tokens to the merge table, contracts each word's leftmost pair of the least rank, and goes
on with the words that changed, until no pair is left to merge. The token ids equal those
of the tiktoken library. Decoding joins a text's tokens to the vocabulary and puts their
bytes together by an ordered aggregation.

A word is encoded once per worker while it stays in a store of ``KEPT_WORDS``. The query's
steps and rows grow with the square of a word's length, so words of over ``LONG_WORD`` bytes
(runs of signs, text without spaces) are merged with a heap instead, by the same rule.

Tokens are stored as training shards hold them: packed little-endian 32-bit integers.

Defined cases: a null or empty text has no tokens and decodes to an empty text; special
tokens are ordinary text; null tokens decode to an empty text; repeated rows get the same
tokens.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from linkweave.llm.columns import chunks, map_column

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_WORDS = 400_000
LONG_WORD = 200
QUERY_COST = 10_000_000  # sum of squared word lengths in one query
DECODED_BYTES = 2_000_000  # of packed tokens decoded in one query
PLACE_BITS = 20  # the low bits of a row's key hold the position, the high ones the word; a token fits as many

LOW = (1 << PLACE_BITS) - 1

MERGE = f"""
WITH RECURSIVE state(key, token, live) AS (
  SELECT key, token, true FROM bytes
  UNION ALL
  (WITH paired AS MATERIALIZED (
     SELECT key, token, after, rank
     FROM (SELECT key, token, lead((key << {PLACE_BITS}) | token) OVER (ORDER BY key) AS after FROM state WHERE live)
     LEFT JOIN merges ON pair = CASE WHEN after >> {2 * PLACE_BITS} = key >> {PLACE_BITS}
                                     THEN (token::BIGINT << 32) | (after & {LOW}) END),
   least AS (
     SELECT word, (word << {PLACE_BITS}) | ((best >> {PLACE_BITS}) & {LOW}) AS chosen,
            (word << {PLACE_BITS}) | (best & {LOW}) AS taken, (best >> {2 * PLACE_BITS})::INT AS merged
     FROM (SELECT key >> {PLACE_BITS} AS word,
                  min((rank::BIGINT << {2 * PLACE_BITS}) | ((key & {LOW}) << {PLACE_BITS}) | ((after >> {PLACE_BITS}) & {LOW})) AS best
           FROM paired GROUP BY word))
   SELECT key, CASE WHEN key = chosen THEN merged ELSE token END, chosen IS NOT NULL
   FROM paired JOIN least ON word = key >> {PLACE_BITS}
   WHERE key IS DISTINCT FROM taken))
SELECT key >> {PLACE_BITS} AS word, token FROM state WHERE NOT live ORDER BY key
"""
DECODE = """
SELECT owner, string_agg(chars, '' ORDER BY place) AS chars
FROM tokens JOIN vocabulary USING (token) GROUP BY owner
"""


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The ranks of a tiktoken file: each token's bytes and id."""
    pairs = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class BytePairCodec:
    """Encoder and decoder for a vocabulary of byte strings with ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.words: dict[str, bytes] = {}  # the ids, packed
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # No spilling: a worker's folder is not the place for a query's rows.
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        merges = [
            ((ranks[token[:i]] << 32) | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self._store("merges", pair=np.array([m[0] for m in merges]), rank=np.array([m[1] for m in merges], np.int32))
        # Bytes are held as the characters of the same numbers, as tokens may end inside a character.
        self._store("vocabulary", token=np.array(list(ranks.values()), np.int32), chars=[t.decode("latin-1") for t in ranks])

    def _store(self, name: str, **columns: Sequence) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _rows(self, name: str, query: str, **columns: Sequence) -> pa.Table:
        self.db.register(name, pa.table(columns))
        found = self.db.sql(query).to_arrow_table()
        self.db.unregister(name)
        return found

    def _merged(self, words: Sequence[bytes]) -> list[bytes]:
        """Packed ids of short words, from one recursive query."""
        sizes = np.array([len(w) for w in words])
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        key = np.repeat(np.arange(len(words)), sizes) << PLACE_BITS | place
        found = self._rows("bytes", MERGE, key=key, token=self.single[np.frombuffer(b"".join(words), np.uint8)])
        ends = 4 * np.cumsum(np.bincount(found["word"].to_numpy(), minlength=len(words)))
        packed = found["token"].to_numpy().astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _merged_with_heap(self, word: bytes) -> bytes:
        """Packed ids of one long word."""
        end = len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        size = [1] * end  # bytes of the token at each position; 0 once it is part of another
        ranks = self.ranks.get
        heap = [(r, i, 2) for i in range(end - 1) if (r := ranks(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, joined = heapq.heappop(heap)
            j = after[i]
            if not size[i] or j == end or size[i] + size[j] != joined:
                continue  # one of the two has been merged since
            size[i], size[j], after[i] = joined, 0, after[j]
            if after[i] < end:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < end:
                    both = size[a] + size[after[a]]
                    if (r := ranks(word[a : a + both])) is not None:
                        heapq.heappush(heap, (r, a, both))
        ids = [self.ranks[word[i : i + n]] for i, n in enumerate(size) if n]
        return np.array(ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        short: list[tuple[str, bytes]] = []
        cost = 0
        for word in words:
            raw = word.encode()
            rank = self.ranks.get(raw)
            if rank is not None:
                self.words[word] = rank.to_bytes(4, "little")
            elif len(raw) > LONG_WORD:
                self.words[word] = self._merged_with_heap(raw)
            else:
                short.append((word, raw))
                cost += len(raw) ** 2
            if cost >= QUERY_COST:
                self.words.update(zip([w for w, _ in short], self._merged([r for _, r in short]), strict=True))
                short, cost = [], 0
        if short:
            self.words.update(zip([w for w, _ in short], self._merged([r for _, r in short]), strict=True))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The packed ids of each text."""
        split = [self.split(t) for t in texts]
        used = set().union(*split)
        if len(self.words) > KEPT_WORDS:
            # Words in use again are the common ones.
            self.words = {w: self.words[w] for w in used & self.words.keys()}
        self._learn([w for w in used if w not in self.words])
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, packed: Sequence[bytes]) -> list[bytes]:
        """The bytes that each row of packed ids stands for."""
        sizes = np.array([len(p) // 4 for p in packed], np.int64)
        found = self._rows(
            "tokens",
            DECODE,
            owner=np.repeat(np.arange(len(packed)), sizes),
            place=np.arange(sizes.sum()),
            token=np.frombuffer(b"".join(packed), "<u4").astype(np.int32),
        )
        texts = [b""] * len(packed)
        for owner, chars in zip(found["owner"].to_pylist(), found["chars"].to_pylist(), strict=True):
            texts[owner] = chars.encode("latin-1")
        return texts


@lru_cache(maxsize=2)
def _codec(ranks: bytes, pattern: str) -> BytePairCodec:
    return BytePairCodec(read_ranks(ranks), pattern)


def _start(df: DataFrame, ranks_path: str | None, pattern: str, use: Callable[[BytePairCodec, list], Iterator]) -> Callable:
    """What a task runs on a column; every task gets the rank file, which is of fixed size."""
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())

    def start():
        codec = _codec(shared.value, pattern)
        return lambda column: [pa.array(use(codec, column.to_pylist()), pa.binary())]

    return start


def encode_bytes(docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``tokens``: the packed ids of each ``text``.

    ``ranks_path`` names a tiktoken rank file, by default the 50k one in TOKENIZER_DIR, and
    ``pattern`` splits texts into words. Without ``keep_text`` the texts are left out.
    """

    def encoded(codec: BytePairCodec, texts: list[str | None]) -> Iterator[bytes]:
        texts = [t or "" for t in texts]
        for a, b in chunks(texts):
            yield from codec.encode(texts[a:b])

    return map_column(docs, "text", "tokens binary", _start(docs, ranks_path, pattern, encoded), keep_text)


def decode_bytes(encoded: DataFrame, ranks_path: str | None = None, keep_tokens: bool = True) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that the packed ids in ``tokens`` stand for."""

    def decoded(codec: BytePairCodec, rows: list[bytes | None]) -> Iterator[bytes]:
        rows = [r or b"" for r in rows]
        for a, b in chunks(rows, DECODED_BYTES):
            yield from codec.decode(rows[a:b])

    return map_column(encoded, "tokens", "decoded binary", _start(encoded, ranks_path, SPLIT, decoded), keep_tokens)
