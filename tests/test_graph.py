"""Paths, distances, components and redirect chains, checked against plain Python."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from linkweave import catalog, schemas
from linkweave.operators import chains, components, resolve
from linkweave.sources import tables as T

import graphref
from conftest import assert_same_bag, duck


@pytest.fixture(scope="module")
def graph(spark, odd):
    page, redirect, links = T.page(spark, odd), T.redirect(spark, odd), T.pagelinks(spark, odd)
    edges = resolve.edges(page, redirect, links)
    titles = resolve.title_map(page, redirect)
    edge_rows = [(r.to_id, r.from_id) for r in edges.collect()]
    lookup = graphref.title_lookup([(r.title, r.page_id) for r in titles.collect()])
    requests = T.path_requests(spark, odd)
    return edges, titles, edge_rows, lookup, requests


def test_components(graph):
    edges, _, edge_rows, _, _ = graph
    weak = {r.page_id: r.component for r in components.weakly_connected_components(edges).collect()}
    assert weak == graphref.weak_components(edge_rows)
    strong = {r.page_id: r.component for r in components.strongly_connected_components(edges).collect()}
    assert strong == graphref.strong_components(edge_rows)


def test_components_on_chain_and_cycles(spark):
    # Made-up arcs for the test: a long chain, two cycles joined one way, a self-loop.
    arcs = [(i + 1, i) for i in range(1, 40)]
    arcs += [(101, 100), (102, 101), (100, 102), (103, 102), (104, 103), (103, 104), (200, 200)]
    edges = spark.createDataFrame(arcs, "to_id long, from_id long")
    strong = {r.page_id: r.component for r in components.strongly_connected_components(edges).collect()}
    assert strong == graphref.strong_components(arcs)
    weak = {r.page_id: r.component for r in components.weakly_connected_components(edges).collect()}
    assert weak == graphref.weak_components(arcs)


def test_strong_components_label_each_page_once(spark, monkeypatch):
    # Made-up arcs for the test: one component, in which the smallest id that reaches a page
    # within some steps halves with every further step.
    arcs = [((2 * i + bit) % 256, i) for i in range(256) for bit in (0, 1)]
    sent = []
    follow = components.follow
    monkeypatch.setattr(components, "follow", lambda rows, *a: sent.append(rows.count()) or follow(rows, *a))
    edges = spark.createDataFrame(arcs, "to_id long, from_id long")
    got = {r.page_id: r.component for r in components.strongly_connected_components(edges).collect()}
    assert got == dict.fromkeys(range(256), 0)
    assert sum(sent) <= 2 * 256


@pytest.mark.parametrize("pairs", [40, 2000])
def test_strong_components_of_many_small_parts(spark, pairs):
    # Made-up arcs for the test: pairs of pages that link to each other, and an id that is missing.
    arcs = [(i ^ 1, i) for i in range(2 * pairs)] + [(None, 0), (9999, None)]
    edges = spark.createDataFrame(arcs, "to_id long, from_id long")
    got = components.strongly_connected_components(edges).collect()
    want = [(i, i & ~1) for i in range(2 * pairs)] + [(9999, 9999), (None, None)]
    assert_same_bag(got, want)


def _page_row(i, title, flag):
    return (i, 0, title, "", flag, 0, 0.5, "20190101000000", None, 1, 1, "wikitext", None)


def test_redirect_chains_with_cycles(spark):
    # Made-up pages for the test: a chain to a direct page, a missing end, a
    # two-page cycle with a tail into it, a self-redirect and a page with no row.
    pages = [
        _page_row(1, "Home", 0),
        _page_row(2, "R1", 1), _page_row(3, "R2", 1), _page_row(4, "R3", 1),
        _page_row(5, "M1", 1),
        _page_row(6, "C1", 1), _page_row(7, "C2", 1), _page_row(8, "T1", 1), _page_row(9, "T2", 1),
        _page_row(10, "Self", 1), _page_row(11, "Lonely", 1),
    ]
    rows = [(2, 0, "R2", "", ""), (3, 0, "R3", "", ""), (4, 0, "Home", "", ""), (5, 0, "Nowhere", "", ""),
            (6, 0, "C2", "", ""), (7, 0, "C1", "", ""), (8, 0, "T2", "", ""), (9, 0, "C1", "", ""),
            (10, 0, "Self", "", "")]
    page = spark.createDataFrame(pages, schemas.PAGE)
    redirect = spark.createDataFrame(rows, schemas.REDIRECT)
    got = {r.page_id: (r.hops, r.final_id, r.outcome) for r in chains.redirect_chains(page, redirect).collect()}
    con = duckdb.connect()
    con.register("page", page.toPandas())
    con.register("redirect", redirect.toPandas())
    con.register("pagelinks", spark.createDataFrame([], schemas.PAGELINKS).toPandas())
    by_sql = {r[0]: (r[2], r[3], r[4]) for r in con.execute(chains.REDIRECT_CHAINS_SQL).fetchall()}
    assert by_sql == got
    assert got == {
        2: (3, 1, "resolved"), 3: (2, 1, "resolved"), 4: (1, 1, "resolved"),
        5: (1, None, "missing"), 11: (1, None, "missing"),
        6: (2, None, "cycle"), 7: (2, None, "cycle"), 8: (4, None, "cycle"), 9: (3, None, "cycle"),
        10: (1, None, "cycle"),
    }


def test_redirect_chains_match_walk(spark, odd):
    page, redirect = T.page(spark, odd), T.redirect(spark, odd)
    targets = {r.page_id: (r.title, r.rd_title) for r in resolve.redirect_targets(page, redirect).collect()}
    direct = graphref.title_lookup([(r.title, r.page_id) for r in resolve.page_direct(page).collect()])
    redirects = graphref.title_lookup([(r.title, r.page_id) for r in resolve.page_redirect(page).collect()])
    want = {}
    for pid, (title, _) in targets.items():
        seen, cur = [pid], pid
        while True:
            t = targets[cur][1]
            if t is not None and t in direct:
                want[pid] = (pid, title, len(seen), direct[t], "resolved")
                break
            if t is None or t not in redirects:
                want[pid] = (pid, title, len(seen), None, "missing")
                break
            if redirects[t] in seen:
                want[pid] = (pid, title, len(seen), None, "cycle")
                break
            seen.append(redirects[t])
            cur = redirects[t]
    got = {r.page_id: tuple(r) for r in chains.redirect_chains(page, redirect).collect()}
    assert got == want
    assert chains.redirect_chains(page, redirect).where(F.col("outcome").isNull()).count() == 0


SEARCH_SQL = {
    "weakly_connected_components": components.WEAKLY_CONNECTED_COMPONENTS_SQL,
    "strongly_connected_components": components.STRONGLY_CONNECTED_COMPONENTS_SQL,
    "redirect_chains": chains.REDIRECT_CHAINS_SQL,
    "redirect_chain_lengths": chains.REDIRECT_CHAIN_LENGTHS_SQL,
}


@pytest.mark.parametrize("name", sorted(SEARCH_SQL))
def test_searches_match_recursive_sql(spark, odd, name):
    got = getattr(catalog, name)(spark, odd).collect()
    assert_same_bag(got, duck(odd).execute(SEARCH_SQL[name]).fetchall())
