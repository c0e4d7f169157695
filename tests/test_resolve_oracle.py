"""Each resolution and metric job equals its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from linkweave import catalog
from linkweave.operators import degrees, quality, resolve

from conftest import assert_same_bag, duck

CASES = {
    "content_pages": resolve.CONTENT_PAGES_SQL,
    "page_direct": resolve.PAGE_DIRECT_SQL,
    "page_redirect": resolve.PAGE_REDIRECT_SQL,
    "redirect_main": resolve.REDIRECT_MAIN_SQL,
    "links_main": resolve.LINKS_MAIN_SQL,
    "redirect_targets": resolve.REDIRECT_TARGETS_SQL,
    "redirect_resolved": resolve.REDIRECT_RESOLVED_SQL,
    "title_map": resolve.TITLE_MAP_SQL,
    "edges": resolve.EDGES_SQL,
    "adjacency_export": degrees.ADJACENCY_SQL,
    "in_degree": degrees.IN_DEGREE_SQL,
    "out_degree": degrees.OUT_DEGREE_SQL,
    "top_linked_pages": degrees.TOP_LINKED_PAGES_SQL,
    "dead_end_pages": degrees.DEAD_END_PAGES_SQL,
    "orphan_pages": degrees.ORPHAN_PAGES_SQL,
    "distinct_edges": degrees.DISTINCT_EDGES_SQL,
    "reciprocal_links": degrees.RECIPROCAL_LINKS_SQL,
    "self_links": degrees.SELF_LINKS_SQL,
    "repeated_edges": degrees.REPEATED_EDGES_SQL,
    "red_links": degrees.RED_LINKS_SQL,
    "link_resolution_rate": degrees.LINK_RESOLUTION_RATE_SQL,
    "edges_titled": degrees.EDGES_TITLED_SQL,
    "redirect_resolution_rate": quality.REDIRECT_RESOLUTION_RATE_SQL,
    "broken_redirects": quality.BROKEN_REDIRECTS_SQL,
    "double_redirects": quality.DOUBLE_REDIRECTS_SQL,
    "redirect_pages_without_row": quality.REDIRECT_PAGES_WITHOUT_ROW_SQL,
    "stray_redirect_rows": quality.STRAY_REDIRECT_ROWS_SQL,
    "duplicate_titles": quality.DUPLICATE_TITLES_SQL,
    "namespace_link_counts": quality.NAMESPACE_LINK_COUNTS_SQL,
    "interwiki_redirects": quality.INTERWIKI_REDIRECTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = getattr(catalog, name)(spark, folder).collect()
    want = duck(folder).execute(CASES[name]).fetchall()
    assert_same_bag(got, want)
