"""SentencePiece encoding and decoding by suffix-array matching.

A batch's distinct words are joined to one text whose suffixes are sorted. Binary search
then gives, for every piece of the vocabulary, the range of suffixes that start with it:
all its occurrences at once. Each occurrence is an edge from one position to another, and
relaxing the edges in the order of their ends leaves one last piece per position, from
which the encoding is read backwards.

For a byte-pair vocabulary, the edge to take is not the one of the best total score. A
row of pieces is what merging gives exactly if merging any two neighbours' text on its
own gives those two again; so an edge is relaxed if its piece can follow the last piece at
its start in this sense. The results equal those of the SentencePiece library.

Words can be encoded on their own because no piece holds a space after another character.
Characters outside the vocabulary become their UTF-8 bytes.

Defined cases: a null or empty text has no pieces; decoding gives the text back exactly,
except that U+2581, the vocabulary's sign for a space, comes back as a space; repeated
rows get the same pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkweave.llm.columns import chunks, map_column
from linkweave.llm.hashing import mixed

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
TEXT_CHARS = 2_000_000  # encoded at a time
INDEX_CHARS = 400_000
KEPT_WORDS = 200_000
NEVER = float("-inf")  # the score of text that is no piece
PAIR_SLOTS = 1 << 21  # for the latest pairs of pieces looked at


class PieceCodec:
    """Encoder and decoder for a byte-pair vocabulary, given as (piece, score) by id."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        self.pieces = [p for p, _ in vocabulary]
        as_byte = [re.fullmatch("<0x([0-9A-F]{2})>", p) for p in self.pieces]
        self.byte_ids = {int(m[1], 16): i for i, m in enumerate(as_byte) if m}
        special = re.compile("<unk>|<s>|</s>|<pad>")
        self.ids = {p: i for i, p in enumerate(self.pieces) if not as_byte[i] and not special.fullmatch(p)}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece holds a space after another character, so words can't be encoded alone")
        self.scores = {p: vocabulary[i][1] for p, i in self.ids.items()}
        self.width = max(map(len, self.ids))
        self.sorted_pieces = np.array(sorted(self.ids))
        self.past_pieces = np.char.add(self.sorted_pieces, "\U0010ffff")
        self.sorted_ids = np.array([self.ids[p] for p in self.sorted_pieces.tolist()])
        self.sizes = np.array([len(p) for p in self.pieces])
        self.raw = [bytes([int(m[1], 16)]) if m else p.replace(SPACE, " ").encode() for p, m in zip(self.pieces, as_byte)]
        self.words: dict[str, bytes] = {}  # the ids as packed 32-bit integers
        self.pairs = np.full(PAIR_SLOTS, -1)
        self.follows = np.zeros(PAIR_SLOTS, bool)

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the best-scored neighbours first, from the left."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) != NEVER:
            i = scores.index(best)
            part = parts[i] + parts.pop(i + 1)
            parts[i] = part
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + part, NEVER)
            if i < len(scores):
                scores[i] = score(part + parts[i + 1], NEVER)
        return parts

    def _text(self, piece: int) -> str:
        """A piece's text; numbers from the vocabulary's size on stand for single characters."""
        if piece < 0:
            return ""
        return self.pieces[piece] if piece < len(self.pieces) else chr(piece - len(self.pieces))

    def _can_follow(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging the text of both gives these two again, for each pair."""
        pairs = ((last + 1) << 24) | piece
        slots = (mixed(pairs.astype(np.uint64)) & np.uint64(PAIR_SLOTS - 1)).astype(np.int64)
        known = self.pairs[slots] == pairs
        follows = self.follows[slots]
        if not known.all():
            new, at = np.unique(pairs[~known], return_inverse=True)
            made = np.zeros(len(new), bool)
            for i, pair in enumerate(new.tolist()):
                one, other = self._text((pair >> 24) - 1), self._text(pair & 0xFFFFFF)
                made[i] = self._merged(one + other) == ([one, other] if one else [other])
            follows[~known] = made[at]
            self.pairs[slots[~known]], self.follows[slots[~known]] = pairs[~known], made[at]
        return follows

    def _edges(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ends and pieces of all occurrences of pieces, by end and then from the longest."""
        padded = np.concatenate([points, np.zeros(self.width, np.uint32)])
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.width)[: len(points)]
        suffixes = np.ascontiguousarray(windows).view(f"<U{self.width}").ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.sorted_pieces)
        count = np.searchsorted(suffixes, self.past_pieces) - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        pieces = np.repeat(self.sorted_ids, count)
        sizes = self.sizes[pieces]
        # One number holds an edge's end, how far its piece is from the longest, and the piece.
        edges = np.sort(((order[at] + sizes) * (self.width + 1) + self.width - sizes) << 24 | pieces)
        return (edges >> 24) // (self.width + 1), edges & 0xFFFFFF

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Packed piece ids of each word, from one suffix index over all of them.

        Edges are relaxed for all words at once: first those that end at every word's first
        character, then at its second, and so on.
        """
        points = np.frombuffer("\0".join(words).encode("utf-32-le"), np.uint32)
        ends, pieces = self._edges(points)
        first = np.searchsorted(ends, np.arange(len(points) + 2))
        lengths = np.array([len(w) for w in words])
        starts = np.cumsum(lengths + 1) - lengths - 1
        n = len(self.pieces)
        last = np.full(len(points) + 1, -1)  # the last piece of a word's encoding up to each position
        size_of = lambda piece: np.where(piece < n, self.sizes[np.minimum(piece, n - 1)], 1)
        by_length = np.argsort(-lengths, kind="stable")
        longest_first = -lengths[by_length]
        for end in range(1, int(lengths.max()) + 1):
            here = starts[by_length[: np.searchsorted(longest_first, -end, "right")]] + end
            last[here] = n + points[here - 1].astype(np.int64)  # a character without a piece stands for itself
            edge, stop = first[here], first[here + 1]
            begin = here - end
            while len(here):
                more = edge < stop
                here, edge, stop, begin = here[more], edge[more], stop[more], begin[more]
                piece = pieces[edge]
                before = here - self.sizes[piece]
                fits = self._can_follow(np.where(before == begin, -1, last[before]), piece)
                last[here[fits]] = piece[fits]
                here, edge, stop, begin = here[~fits], edge[~fits] + 1, stop[~fits], begin[~fits]
        used = np.zeros(len(points) + 1, bool)
        at, begin = starts + lengths, starts
        while len(at):
            used[at] = True
            at = at - size_of(last[at])
            at, begin = at[at > begin], begin[at > begin]
        places = np.flatnonzero(used)
        chosen = last[places]
        stops = np.searchsorted(places, starts + lengths, "right").tolist()
        packed, encoded = chosen.astype(np.int32).tobytes(), []
        unknown = np.logical_or.reduceat(chosen >= n, [0, *stops[:-1]]).tolist()
        for a, b, odd in zip([0, *stops[:-1]], stops, unknown, strict=True):
            encoded.append(self._with_bytes(chosen[a:b]) if odd else packed[4 * a : 4 * b])
        return encoded

    def _with_bytes(self, chosen: np.ndarray) -> bytes:
        """Packed ids, with the bytes of characters that have no piece."""
        ids = []
        for piece in chosen.tolist():
            ids += [piece] if piece < len(self.pieces) else [self.byte_ids[b] for b in self._text(piece).encode()]
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        new = list(set().union(*split) - self.words.keys())
        while new:
            size, n = 0, 0
            while n < len(new) and (n == 0 or size < INDEX_CHARS):
                size += len(new[n])
                n += 1
            self.words.update(zip(new[:n], self._encode_words(new[:n]), strict=True))
            new = new[n:]
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.raw.__getitem__, ids)).decode(errors="replace")[1:]


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces and scores of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


@lru_cache(maxsize=2)
def _codec(vocabulary: tuple[tuple[str, float], ...]) -> PieceCodec:
    return PieceCodec(vocabulary)


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` with ``pieces`` (ids), ``n_pieces`` and ``exact``: whether decoding gives the text back.

    ``model_path`` names a byte-pair SentencePiece model; by default the 32k one in
    TOKENIZER_DIR. Every task gets the vocabulary, which is of fixed size.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(read_vocabulary(path)))

    def start():
        codec = _codec(shared.value)

        def encode(column: pa.Array):
            texts = [t or "" for t in column.to_pylist()]
            encoded, exact = [], []
            for a, b in chunks(texts, TEXT_CHARS):
                made = codec.encode(texts[a:b])
                encoded += made
                exact += [codec.decode(ids.tolist()) == t for ids, t in zip(made, texts[a:b], strict=True)]
            return encoded, [len(ids) for ids in encoded], exact

        return encode

    return map_column(docs, "text", "pieces array<int>, n_pieces long, exact boolean", start)
