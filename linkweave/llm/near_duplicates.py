"""Near-duplicate documents by MinHash with tensored banding.

A document's set holds its distinct two-word shingles, and documents with a Jaccard
similarity of at least 0.8 are linked. Two collections of ``PER_SIDE`` short MinHash
keys are computed per document; each pair of keys, one of either collection, is the key
of one table (Andoni and Indyk, "Efficient algorithms for substring near neighbor
problem", 2006). ``PER_SIDE`` squared tables thus cost the minhashes of twice
``PER_SIDE`` keys. At similarity 0.8 a pair shares a table with probability 0.998, at
0.9 with more than 0.9999.

Links between documents that share a table are confirmed on the full sets. A bucket's
members are not all compared with each other:

1. exact copies of a set are one member;
2. every member is compared with the bucket's member of the smallest id;
3. members that then still lie in other groups than that one's are searched for in the
   group and its neighbours. Both sides are cut into blocks of about ``BLOCK_BYTES`` of
   text, and a task takes one block of either side: an index from shingles to documents,
   and the documents to look up in it. Only links leave a task, never the pairs compared,
   and no link between groups is lost.

Defined cases: a null or empty text has an empty set and links with nothing; documents
that share an id are one vertex; a document without an id is its own group and kept;
repeated rows get the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from linkweave.llm.columns import as_bytes, brought_back, chunks, map_column, pick, set_aside
from linkweave.llm.hashing import WordHashes, distinct, mixed
from linkweave.operators.components import weakly_connected_components
from linkweave.session import cut_lineage

PER_SIDE = 10  # keys in each of the two collections
HASHES = 3  # minhashes in a key
PERCENT = 80
BLOCK_BYTES = 4_000_000
KEYS_AT_ONCE = 500_000  # table keys that a task makes, about 50 MB while it groups them


def shingle_sets(texts: list[bytes], hashes: WordHashes, width: int = 2) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes; the whole text where it has fewer words."""
    words, starts = hashes.of([t.lower().split() for t in texts])
    sets = []
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        own = words[a:b]
        span = min(width, len(own))
        joined = np.zeros(max(0, len(own) - span + 1) if span else 0, np.uint64)
        for i in range(span):
            joined = mixed(joined + own[i : i + len(joined)])
        sets.append(distinct(joined))
    return sets


def _side_keys(sets: list[np.ndarray]) -> np.ndarray:
    """``2 * PER_SIDE`` keys of ``HASHES`` minhashes for each non-empty set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    factors = mixed(np.arange(1, 2 * PER_SIDE * HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.zeros((len(sets), 2 * PER_SIDE), np.uint64)
    for i, factor in enumerate(factors):
        least = np.minimum.reduceat(mixed(values * factor), starts)
        keys[:, i // HASHES] = mixed(keys[:, i // HASHES] * np.uint64(3) + least)
    return keys.view(np.int64)


def _start_signatures():
    hashes = WordHashes()

    def signatures(column: pa.Array):
        texts = as_bytes(column)
        sizes, digests, keys = [], [], []
        for a, b in chunks(texts):
            sets = shingle_sets(texts[a:b], hashes)
            filled = [s for s in sets if len(s)]
            made = iter(_side_keys(filled)) if filled else iter(())
            for own in sets:
                sizes.append(len(own))
                digests.append(xxh3_128_digest(own.tobytes()) if len(own) else None)
                keys.append(next(made) if len(own) else None)
        return sizes, digests, keys

    return signatures


def _table_keys(vertices: DataFrame, most: int) -> DataFrame:
    """``(key, id)`` for every pair of keys of the two collections.

    A vertex takes little room and its table keys take a lot, so the vertices, ``most`` of them
    at most, are dealt out by the number of their table keys first.
    """
    tasks = max(1, -(-most * PER_SIDE**2 // KEYS_AT_ONCE))
    tables = F.flatten(
        F.transform(
            F.slice("keys", 1, PER_SIDE),
            lambda u, a: F.transform(
                F.slice("keys", PER_SIDE + 1, PER_SIDE), lambda v, b: F.xxhash64(a, b, u, v)
            ),
        )
    )
    return vertices.repartition(tasks, "id").select(F.explode(tables).alias("key"), "id")


def _first_pairs(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members ``(key, id)`` of shared buckets, and their pairs with the bucket's smallest id."""
    buckets = keyed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = buckets.where("first != last").select("key", "first")
    members = cut_lineage(keyed.join(shared.hint("rebalance"), "key"))
    pairs = members.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    return members.select("key", "id"), pairs.distinct()


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        ones, others = as_bytes(batch.column(2)), as_bytes(batch.column(3))
        linked = []
        for a, b in chunks([x + y for x, y in zip(ones, others, strict=True)]):
            pairs = zip(shingle_sets(ones[a:b], hashes), shingle_sets(others[a:b], hashes), strict=True)
            for one, other in pairs:
                common = len(np.intersect1d(one, other, assume_unique=True))
                union = len(one) + len(other) - common
                linked.append(union > 0 and 100 * common >= PERCENT * union)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], names=["a", "b", "linked"]
        )


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``(a, b, linked)`` for each pair of ids, from the full sets of both."""
    one = texts.select(F.col("id").alias("a"), F.col("text").alias("one"))
    other = texts.select(F.col("id").alias("b"), F.col("text").alias("other"))
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other")
    return cut_lineage(both.mapInArrow(_confirm, "a long, b long, linked boolean"))


def _groups(tested: DataFrame) -> DataFrame:
    """``(id, group)`` for the ids with a link so far."""
    links = tested.where("linked").select(F.col("a").alias("to_id"), F.col("b").alias("from_id"))
    return weakly_connected_components(links).select(
        F.col("page_id").alias("id"), F.col("component").alias("group")
    )


def _neighbourhoods(members: DataFrame, tested: DataFrame) -> DataFrame:
    """``(hub, id, group, asks)``: who may still have a link to another group.

    The hub of a bucket is its group with the smallest label. Its neighbourhood holds every
    member of the buckets that it is hub of; those of other groups ask for links.
    """
    grouped = (
        members.join(_groups(tested).hint("rebalance"), "id", "left")
        .select("key", "id", F.coalesce("group", "id").alias("group"))
    )
    # Both members of a bucket of two have been compared already.
    buckets = grouped.groupBy("key").agg(
        F.min("group").alias("hub"), F.max("group").alias("high"), F.count("*").alias("n")
    )
    open_ = buckets.where("hub != high and n > 2").select("key", "hub")
    near = grouped.join(open_.hint("rebalance"), "key").select("hub", "id", "group").distinct()
    return near.withColumn("asks", F.col("group") != F.col("hub"))


class _Block:
    """The sets of one block of a neighbourhood, indexed by shingle."""

    def __init__(self):
        self.ids, self.groups, self.sets = [], [], []
        self.values = None

    def add(self, doc: int, group: int, own: np.ndarray) -> None:
        self.ids.append(doc)
        self.groups.append(group)
        self.sets.append(own)

    def links(self, group: int, own: np.ndarray) -> list[int]:
        """One linked id of each other group that has any."""
        if self.values is None:
            self.sizes = np.array([len(s) for s in self.sets])
            values = np.concatenate(self.sets)
            order = np.argsort(values, kind="stable")
            self.values, self.owners = values[order], np.repeat(np.arange(len(self.sets)), self.sizes)[order]
            self.sets = []
        low, high = np.searchsorted(self.values, own), np.searchsorted(self.values, own, "right")
        count = high - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        common = np.bincount(self.owners[at], minlength=len(self.ids))
        linked = np.flatnonzero(100 * common >= PERCENT * (self.sizes + len(own) - common))
        return list({self.groups[i]: self.ids[i] for i in linked if self.groups[i] != group}.values())


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of those who ask, from rows sorted by tile, with the rows to index first."""
    hashes, place, block = WordHashes(), None, _Block()
    for batch in batches:
        *tiles, asks, ids, groups = (batch.column(i).to_pylist() for i in range(6))
        tiles, texts, found = list(zip(*tiles, strict=True)), as_bytes(batch.column(6)), []
        for a, b in chunks(texts):
            for i, own in enumerate(shingle_sets(texts[a:b], hashes), a):
                if tiles[i] != place:
                    place, block = tiles[i], _Block()
                if not asks[i]:
                    block.add(ids[i], groups[i], own)
                elif block.ids:
                    found += [(min(ids[i], other), max(ids[i], other)) for other in block.links(groups[i], own)]
        columns = [pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([True] * len(found), pa.bool_())], names=["a", "b", "linked"])


def _tiles(near: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(hub, block, share, asks, id, group)``: the rows of each task's part of a neighbourhood.

    A tile pairs one block of a neighbourhood's members with one share of those who ask, so
    that every one who asks meets every member once. ``sizes`` has the ``(id, size)`` of texts.
    """
    sized = near.join(sizes, "id")
    whole = sized.groupBy("hub").agg(
        F.ceil(F.sum("size") / BLOCK_BYTES).cast("int").alias("blocks"),
        F.ceil(F.sum(F.when(F.col("asks"), F.col("size"))) / BLOCK_BYTES).cast("int").alias("shares"),
    )
    placed = near.join(whole.where("shares > 0").hint("rebalance"), "hub")
    dealt = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    indexed = placed.select("hub", dealt("blocks").alias("block"), every("shares").alias("share"), F.lit(False).alias("asks"), "id", "group")
    asking = placed.where("asks").select("hub", every("blocks").alias("block"), dealt("shares").alias("share"), "asks", "id", "group")
    return indexed.unionByName(asking)


def _remaining_links(near: DataFrame, texts: DataFrame) -> DataFrame:
    """``(a, b, linked)`` for links between groups, from comparing each who asks with its neighbourhood."""
    sizes = texts.groupBy("id").agg(F.sum(F.octet_length("text")).alias("size"))
    tile = ["hub", "block", "share"]
    rows = _tiles(near, sizes).join(texts, "id").select(*tile, "asks", "id", "group", "text")
    ordered = rows.repartition(*tile).sortWithinPartitions(*tile, "asks")
    return cut_lineage(ordered.mapInArrow(_search_blocks, "a long, b long, linked boolean"))


def _links(vertices: DataFrame, most: int, docs: DataFrame) -> DataFrame:
    """Confirmed links ``(a, b)`` that join up every group of near copies."""
    members, pairs = _first_pairs(_table_keys(vertices, most))
    ids = members.select("id").distinct()
    texts = cut_lineage(
        docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi").dropDuplicates()
    )
    tested = _compare(pairs, texts)
    near = cut_lineage(_neighbourhoods(members, tested))
    return tested.unionByName(_remaining_links(near, texts)).where("linked").select("a", "b")


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    ``docs`` has an integer ``doc_id`` and a ``text``. ``component_id`` is the smallest id
    reachable over links; the document of that id is the one kept.
    """
    own = pick(docs, "doc_id", "text").select(F.col("doc_id").cast("long"), "text")
    fields = "n_shingles long, digest binary, keys array<long>"
    signed = cut_lineage(map_column(own, "text", fields, _start_signatures, keep_inputs=False))
    filled = signed.where("doc_id is not null and digest is not null")
    vertices = filled.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("keys").alias("keys")
    )
    copies = (
        filled.select("doc_id", "digest")
        .join(vertices.select("digest", "id").hint("rebalance"), "digest")
        .where(F.col("doc_id") != F.col("id"))
        .select(F.col("id").alias("to_id"), F.col("doc_id").alias("from_id"))
    )
    links = _links(vertices.select("id", "keys"), signed.count(), own).toDF("to_id", "from_id")
    groups = weakly_connected_components(links.unionByName(copies)).toDF("doc_id", "component")
    component = F.coalesce("component", "doc_id")
    return signed.join(groups, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with the columns of ``docs``.

    Of several rows with the kept id, the one whose text sorts first stays.
    """
    hidden = set_aside(docs, "doc_id", "text")
    dropped = find_near_duplicates(hidden).where("not kept").select("doc_id").distinct()
    repeated = hidden.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id")
    # Only rows of repeated ids are aggregated; all others pass as they are.
    single = hidden.join(dropped.union(repeated), "doc_id", "left_anti")
    row = F.min_by(F.struct(*hidden.columns), F.coalesce("text", F.lit("")))
    first = hidden.join(repeated, "doc_id", "left_semi").join(dropped, "doc_id", "left_anti").groupBy("doc_id").agg(row.alias("row"))
    return brought_back(single.unionByName(first.select("row.*")), docs, "doc_id", "text")
