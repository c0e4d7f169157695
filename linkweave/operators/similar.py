"""Pages alike: by the pages that link to them, and titles alike but for their spelling."""

from __future__ import annotations

import itertools
import math
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.operators import resolve
from linkweave.operators.degrees import distinct_edges
from linkweave.session import cut_lineage

TILE_LINKS = 1_000_000
PAIRS_AT_ONCE = 4_000_000
BLOCK = ["pages", "counts", "place", "source"]
FOUND = "page_id long, related_id long, shared long, similarity double"


def _most_alike(page: np.ndarray, other: np.ndarray, similarity: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` best pairs of each page: the most similar, then the smallest other id."""
    order = np.lexsort((other, -similarity, page))
    page = page[order]
    rank = np.arange(len(page)) - np.searchsorted(page, page)
    return order[rank < k]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All links of a task as one row of packed arrays, with the links ordered by source."""
    if held := [b for b in batches if b.num_rows]:
        links = pa.Table.from_batches(held)
        page, source, counts = (links[c].to_numpy() for c in ("page", "source", "links"))
        ids, first, place = np.unique(page, return_index=True, return_inverse=True)
        order = np.argsort(source, kind="stable")
        row = [ids, counts[first], place[order].astype(np.int32), source[order].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in row], names=BLOCK)


def _unpacked(block: Row) -> tuple[np.ndarray, ...]:
    return tuple(np.frombuffer(block[c], np.int32 if c == "place" else np.int64) for c in BLOCK)


def _shared(asked: np.ndarray, at: np.ndarray, size: np.ndarray, other: np.ndarray, width: int):
    """Pairs ``asked * width + other`` with a common source, and how many they share, by whole pages.

    The links of the ``asked`` pages come in page order; the source of each has ``size``
    links in ``other``, from ``at`` on.
    """
    pairs, shares = np.empty(0, np.int64), np.empty(0, np.int64)
    cuts = np.searchsorted(np.cumsum(size), np.arange(PAIRS_AT_ONCE, size.sum(), PAIRS_AT_ONCE))
    for a, b in zip([0, *cuts], [*cuts, len(asked)], strict=True):
        own = size[a:b]
        begin = np.cumsum(own) - own
        partner = other[np.repeat(at[a:b] - begin, own) + np.arange(own.sum())]
        new, n = np.unique(np.repeat(asked[a:b] * width, own) + partner, return_counts=True)
        if len(pairs):
            # The last page of the stretch before may go on in this one.
            same = np.searchsorted(new, (pairs[-1] // width + 1) * width)
            both, place = np.unique(np.concatenate([pairs, new[:same]]), return_inverse=True)
            sums = np.bincount(place, np.concatenate([shares, n[:same]])).astype(np.int64)
            new, n = np.concatenate([both, new[same:]]), np.concatenate([sums, n[same:]])
        done = len(new) if b == len(asked) else np.searchsorted(new, asked[b - 1] * width)
        yield new[:done], n[:done]
        pairs, shares = new[done:], n[done:]


def _block_search(k: int):
    """Compare the pages of one block with those of others, one at a time; keep each page's best."""

    def search(meetings: Iterator[tuple[Row, Row]]) -> Iterator[tuple[bytes, ...]]:
        for _, same in itertools.groupby(meetings, lambda both: both[0]["pages"]):
            best = None
            for one, two in same:
                if best is None:
                    ids, n_ids, place, source = _unpacked(one)
                    by_page = np.argsort(place, kind="stable")
                    asked = place[by_page].astype(np.int64)
                    best = [np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.float64)]
                    least = np.zeros(len(ids))  # what a page's next pair must reach
                others, n_others, other, other_source = _unpacked(two)
                at = np.searchsorted(other_source, source)
                size = (np.searchsorted(other_source, source, "right") - at)[by_page]
                met = size > 0
                found = [best]
                for pairs, shared in _shared(asked[met], at[by_page][met], size[met], other, len(others)):
                    a, b = np.divmod(pairs, len(others))
                    alike = shared / (n_ids[a] + n_others[b] - shared)
                    good = (alike >= least[a]) & (ids[a] != others[b])
                    found.append([a[good], others[b[good]], shared[good], alike[good]])
                every = [np.concatenate(c) for c in zip(*found, strict=True)]
                kept = _most_alike(every[0], every[1], every[3], k)
                best = [c[kept] for c in every]
                # Pages come in order, each with its best pair first.
                full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
                least[full] = best[3][np.searchsorted(best[0], full, "right") - 1]
            yield tuple(c.tobytes() for c in (ids[best[0]], *best[1:]))

    return search


def _as_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.to_pylist():
            columns = [np.frombuffer(c, np.float64 if n == "similarity" else np.int64) for n, c in packed.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*packed])


def related_pages(edges: DataFrame, k: int = 10, tile_links: int = TILE_LINKS) -> DataFrame:
    """``(page_id, rank, related_id, shared, similarity)``: the ``k`` pages most alike to each page.

    Two pages are as alike as the sets of pages that link to them: ``shared`` sources,
    divided by all sources of either. Of equals, the smaller id comes first. Every source
    counts, and none is capped.

    A page with thousands of links puts millions of pairs of pages in relation, so pairs are
    never sent around, and neither are links once they are dealt out. The pages and all links
    into them are stored in blocks of about ``tile_links`` links. A task compares one block with
    many others, which it reads from the store one after the other, and only the ``k`` best of
    each page leave it. A page with more than half of ``tile_links`` links would fill its block;
    there are few such pages, and they are compared with all others by a join on the source.
    """
    spark = edges.sparkSession
    arcs = cut_lineage(distinct_edges(edges).select(F.col("to_id").alias("page"), F.col("from_id").alias("source")))
    total = arcs.count()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = max(math.ceil(total / tile_links), math.ceil(math.sqrt(partitions)))
    counts = arcs.groupBy("page").agg(F.count("*").alias("links"))
    sized = cut_lineage(arcs.join(counts.hint("rebalance"), "page"))
    popular = F.col("links") > tile_links / 2
    group = F.pmod(F.xxhash64("page"), F.lit(groups)).cast("int")
    dealt = sized.where(~popular).repartitionById(groups, group)
    blocks = cut_lineage(dealt.mapInArrow(_packed, ", ".join(f"{c} binary" for c in BLOCK))).rdd
    # Enough tasks for all cores, and no more, as each returns the best pairs of its pages.
    meetings = blocks.cartesian(blocks.coalesce(math.ceil(partitions / groups)))
    names = [f.split()[0] for f in FOUND.split(", ")]
    best = spark.createDataFrame(meetings.mapPartitions(_block_search(k)), ", ".join(f"{n} binary" for n in names))
    found = best.mapInArrow(_as_rows, FOUND)

    one = sized.where(popular).select(F.col("page").alias("page_id"), "source", F.col("links").alias("n"))
    pairs = one.join(sized, "source").where("page != page_id").groupBy("page_id", F.col("page").alias("related_id")).agg(
        F.count("*").alias("shared"), F.first("n").alias("n"), F.first("links").alias("links")
    )
    alike = (F.col("shared") / (F.col("n") + F.col("links") - F.col("shared"))).alias("similarity")
    with_popular = pairs.select("page_id", "related_id", "shared", alike, popular.alias("both"))
    mirrored = with_popular.where("not both").select(
        F.col("related_id").alias("page_id"), F.col("page_id").alias("related_id"), "shared", "similarity"
    )
    every_pair = found.unionByName(with_popular.drop("both")).unionByName(mirrored)
    order = Window.partitionBy("page_id").orderBy(F.desc("similarity"), "related_id")
    ranked = every_pair.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("page_id", F.col("rank").cast("int").alias("rank"), "related_id", "shared", "similarity")


def caseless(title: str) -> str:
    """What canonical caseless matches of a title have in common (Unicode Standard, definition D145).

    Spaces count as underscores, and underscores at the ends don't count.
    """
    plain = title.replace(" ", "_").strip("_")
    if plain.isascii():
        return plain.lower()
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", plain).casefold())


@F.pandas_udf(T.StringType())
def _caseless(titles: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in titles:
        yield batch.map(caseless, na_action="ignore")


def near_title_matches(missing: DataFrame, titles: DataFrame) -> DataFrame:
    """``(title, links, match_title, page_id)``: existing titles that differ from a missing one in spelling only.

    ``missing`` holds ``(title, links)``, one row per title, and ``titles`` is a title map.
    Letter case, composed or decomposed accents, and spaces for underscores make no
    difference, and everything else does. Neither Spark's ``lower`` nor its collations fold
    case as the standard defines it, so Python does, once per distinct title.
    """
    wanted = missing.select("title", "links", _caseless("title").alias("_key"))
    known = resolve.title_lookup(titles).where("title is not null")
    known = known.select(F.col("title").alias("match_title"), "page_id", _caseless("title").alias("_key"))
    return wanted.join(known, "_key").select("title", "links", "match_title", "page_id")
