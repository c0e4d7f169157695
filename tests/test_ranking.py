"""Rank, closeness, related pages and near titles, checked against plain Python."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest

from linkweave.operators import resolve, similar
from linkweave.sources import tables as T

import graphref


@pytest.fixture(scope="module")
def links(spark, odd):
    edges = resolve.edges(T.page(spark, odd), T.redirect(spark, odd), T.pagelinks(spark, odd)).cache()
    return edges, {(r.to_id, r.from_id) for r in edges.collect()}


def exact_ranks(arcs):
    ids = sorted({v for arc in arcs for v in arc})
    at = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    chance = np.zeros((n, n))
    for to_id, from_id in arcs:
        chance[at[to_id], at[from_id]] = 1
    out = chance.sum(axis=0)
    chance = np.where(out > 0, chance / np.maximum(out, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * chance, np.full(n, 0.15 / n))
    return dict(zip(ids, scores, strict=True))


@pytest.mark.parametrize("tile_links", [similar.TILE_LINKS, 300])
def test_related_pages_equal_all_pairs(links, tile_links, monkeypatch):
    edges, arcs = links
    monkeypatch.setattr(similar, "PAIRS_AT_ONCE", 5000)
    sources, targets = collections.defaultdict(set), collections.defaultdict(set)
    for to_id, from_id in arcs:
        sources[to_id].add(from_id)
        targets[from_id].add(to_id)
    want = set()
    for a, own in sources.items():
        near = set().union(*(targets[s] for s in own)) - {a}
        shared = {b: len(own & sources[b]) for b in near}
        best = sorted((-n / len(own | sources[b]), b) for b, n in shared.items())[:10]
        want |= {(a, i, b, shared[b], -s) for i, (s, b) in enumerate(best, 1)}
    assert {tuple(r) for r in similar.related_pages(edges, tile_links=tile_links).collect()} == want


def test_related_pages_send_each_link_once(links):
    # With many blocks too, no link is copied to the tasks that compare them.
    plan = similar.related_pages(links[0], tile_links=300)._jdf.queryExecution().toString()
    assert "mapinarrow" in plan.lower() and "generate" not in plan.lower() and "explode" not in plan.lower()


def test_near_titles(spark):
    # Made-up titles for the test: case, accents composed and decomposed, full folding, spaces.
    missing = ["café_bar", "STRASSE", "ᾳx", "A b_", "ς", "none", "İ", "_"]
    known = ["Café Bar", "CAFÉ_BAR", "Straße", "ΑΙX", "ᾳx", "a_B", "a__b", "Σ", "Cafe_Bar", "i̇", "İ", "i"]
    titles = spark.createDataFrame([(t, i) for i, t in enumerate([*known, known[0], None])], "title string, page_id long")
    wanted = spark.createDataFrame([(t, 7) for t in missing], "title string, links long")
    got = {(r.title, r.match_title, r.page_id) for r in similar.near_title_matches(wanted, titles).collect()}
    pairs = [(0, 0), (0, 1), (1, 2), (2, 3), (2, 4), (3, 5), (4, 7), (6, 9), (6, 10)]
    assert got == {(missing[a], known[b], b) for a, b in pairs}


def _well_linked(spark, pages, links):
    """Made-up arcs for the test: every page links to the next one and to some drawn at random."""
    draw = random.Random(5)
    made = {(draw.randrange(pages) if j else (i + 1) % pages, i) for i in range(pages) for j in range(links)}
    return spark.createDataFrame(sorted(made), "to_id long, from_id long"), made
