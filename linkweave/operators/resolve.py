"""From page, redirect and link rows to a title map and an integer edge list.

Only the content namespace counts: a page's own namespace, a redirect's target
namespace and both ends of a link must be 0, and a null namespace fails the test.
Redirects are followed exactly one hop, against direct (non-redirect) pages only.
Titles match exactly: no case folding, trimming or underscore handling.

A lookup never fans out. Every lookup side is first reduced to one row per key
(the smallest id or title), so joins keep the row count of the probing side. The
reductions are plain aggregations, which Spark combines map-side before the
shuffle, so a title that takes a large share of all links costs one row per task.

Every operator takes an optional ``scope``: columns that split the input into
independent graphs, such as ``["wiki"]`` when several wikis share one table.
Scope columns join every key and are carried to the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.operators import skew

CONTENT_NAMESPACE = 0


def _scope(scope: Sequence[str] | None) -> list[str]:
    return list(scope or [])


def _cols(scope: Sequence[str] | None, *names: str) -> list[Column]:
    return [F.col(c) for c in _scope(scope)] + [F.col(n) for n in names]


def content_pages(page: DataFrame, namespace: int = CONTENT_NAMESPACE) -> DataFrame:
    """Pages of the content namespace, all columns unchanged."""
    return page.where(F.col("page_namespace") == namespace)


def is_redirect_flag() -> Column:
    """True only for a flag equal to 1; a null flag is not a redirect."""
    return F.col("page_is_redirect").eqNullSafe(1)


def page_direct(page: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Content pages that are not redirects, as ``(title, page_id)``.

    Direct pages are the complement of ``page_is_redirect = 1``, so a page with a
    null flag is direct.
    """
    return content_pages(page).where(~is_redirect_flag()).select(
        *_cols(scope), F.col("page_title").alias("title"), F.col("page_id")
    )


def page_redirect(page: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Content pages flagged as redirects, as ``(title, page_id)``."""
    return content_pages(page).where(is_redirect_flag()).select(
        *_cols(scope), F.col("page_title").alias("title"), F.col("page_id")
    )


def split_pages(page: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Content pages in one pass as ``(title, page_id, is_redirect)``.

    ``is_redirect`` is true only for a flag equal to 1, so filtering it gives
    :func:`page_redirect` and its negation :func:`page_direct`; writing the result
    once with ``partitionBy("is_redirect")`` serves both without a second scan.
    """
    return content_pages(page).select(
        *_cols(scope),
        F.col("page_title").alias("title"),
        F.col("page_id"),
        is_redirect_flag().alias("is_redirect"),
    )


def redirect_main(redirect: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Redirect rows whose target is in the content namespace, as ``(rd_from, rd_title)``.

    ``rd_interwiki`` and ``rd_fragment`` are ignored, so an interwiki redirect stays.
    """
    return redirect.where(F.col("rd_namespace") == CONTENT_NAMESPACE).select(
        *_cols(scope, "rd_from", "rd_title")
    )


def links_main(pagelinks: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Links with both ends in the content namespace, as ``(pl_title, pl_from)``."""
    both_content = (F.col("pl_from_namespace") == CONTENT_NAMESPACE) & (
        F.col("pl_namespace") == CONTENT_NAMESPACE
    )
    return pagelinks.where(both_content).select(*_cols(scope, "pl_title", "pl_from"))


def redirect_target_titles(redirect: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """One target title per redirect page: the smallest ``rd_title`` of its content rows."""
    return (
        redirect_main(redirect, scope)
        .groupBy(*_cols(scope, "rd_from"))
        .agg(F.min("rd_title").alias("rd_title"))
    )


def redirect_targets(
    page: DataFrame, redirect: DataFrame, scope: Sequence[str] | None = None
) -> DataFrame:
    """Each content redirect page with its target title, null when it has no redirect row."""
    s = _scope(scope)
    pages = page_redirect(page, scope)
    targets = redirect_target_titles(redirect, scope).withColumnRenamed("rd_from", "page_id")
    return pages.join(targets, s + ["page_id"], "left").select(
        *_cols(scope, "title", "page_id", "rd_title")
    )


def direct_ids_by_title(page: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Direct content titles with the smallest page id carrying each."""
    return (
        page_direct(page, scope)
        .groupBy(*_cols(scope, "title"))
        .agg(F.min("page_id").alias("page_id"))
    )


def redirect_resolved(
    page: DataFrame, redirect: DataFrame, scope: Sequence[str] | None = None
) -> DataFrame:
    """Alias titles with the id of the direct page their redirect names, one hop only.

    Null targets, missing titles and targets that are themselves redirect pages
    drop. Two redirect pages sharing a title give two rows.
    """
    s = _scope(scope)
    targets = redirect_targets(page, redirect, scope).where(F.col("rd_title").isNotNull())
    direct = direct_ids_by_title(page, scope).select(
        *_cols(scope), F.col("title").alias("rd_title"), F.col("page_id").alias("target_id")
    )
    # Many aliases may name one popular title.
    return skew.lookup_join(targets, direct, s + ["rd_title"]).select(
        *_cols(scope, "title"), F.col("target_id").alias("page_id")
    )


def title_map(page: DataFrame, redirect: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Every usable title with its canonical id: direct pages plus resolved redirects, as a bag."""
    return page_direct(page, scope).unionByName(redirect_resolved(page, redirect, scope))


def title_lookup(titles: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """Reduce a title map to one row per title, keeping the smallest page id."""
    return titles.groupBy(*_cols(scope, "title")).agg(F.min("page_id").alias("page_id"))


def resolve_links(
    links: DataFrame, titles: DataFrame, scope: Sequence[str] | None = None
) -> DataFrame:
    """Replace each link's target title by its canonical id, as ``(to_id, from_id)``.

    ``links`` holds ``(pl_title, pl_from)``; ``titles`` is a title map. Unknown and
    null titles drop without error; the source id passes through unchecked. The
    reduced lookup has one row per title, so this is a many-to-one join,
    and Spark splits the links of a popular title over several tasks.
    """
    s = _scope(scope)
    lookup = title_lookup(titles, scope).withColumnRenamed("title", "pl_title")
    return skew.lookup_join(links, lookup, s + ["pl_title"]).select(
        *_cols(scope), F.col("page_id").alias("to_id"), F.col("pl_from").alias("from_id")
    )


def edges(
    page: DataFrame,
    redirect: DataFrame,
    pagelinks: DataFrame,
    scope: Sequence[str] | None = None,
) -> DataFrame:
    """The integer edge list ``(to_id, from_id)``: target first, as a bag."""
    return resolve_links(links_main(pagelinks, scope), title_map(page, redirect, scope), scope)


# Reference SQL (DuckDB or Spark) for the tables above, over views named page,
# redirect and pagelinks. Queries that build on them prefix these common tables.
RESOLVE_CTES_SQL = """
page_direct AS (
  SELECT page_title AS title, page_id FROM page
  WHERE page_namespace = 0 AND page_is_redirect IS DISTINCT FROM 1),
page_redirect AS (
  SELECT page_title AS title, page_id FROM page
  WHERE page_namespace = 0 AND page_is_redirect = 1),
redirect_main AS (
  SELECT rd_from, rd_title FROM redirect WHERE rd_namespace = 0),
redirect_targets AS (
  SELECT a.title, a.page_id, r.rd_title FROM page_redirect a
  LEFT JOIN (SELECT rd_from, min(rd_title) AS rd_title FROM redirect_main GROUP BY rd_from) r
    ON r.rd_from = a.page_id),
direct_by_title AS (
  SELECT title, min(page_id) AS page_id FROM page_direct GROUP BY title),
redirect_resolved AS (
  SELECT t.title, d.page_id FROM redirect_targets t JOIN direct_by_title d ON d.title = t.rd_title),
title_map AS (
  SELECT title, page_id FROM page_direct UNION ALL SELECT title, page_id FROM redirect_resolved),
title_lookup AS (
  SELECT title, min(page_id) AS page_id FROM title_map GROUP BY title),
links_main AS (
  SELECT pl_title, pl_from FROM pagelinks WHERE pl_from_namespace = 0 AND pl_namespace = 0),
edges AS (
  SELECT m.page_id AS to_id, l.pl_from AS from_id
  FROM links_main l JOIN title_lookup m ON m.title = l.pl_title)
"""


def with_resolve_ctes(select: str) -> str:
    """Prefix a reference query with the common tables of link resolution.

    ``select`` may start with ``, name AS (...)`` to add common tables of its own.
    """
    return "WITH " + RESOLVE_CTES_SQL.strip() + "\n" + select.strip()


CONTENT_PAGES_SQL = "SELECT * FROM page WHERE page_namespace = 0"
PAGE_DIRECT_SQL = with_resolve_ctes("SELECT title, page_id FROM page_direct")
PAGE_REDIRECT_SQL = with_resolve_ctes("SELECT title, page_id FROM page_redirect")
REDIRECT_MAIN_SQL = with_resolve_ctes("SELECT rd_from, rd_title FROM redirect_main")
LINKS_MAIN_SQL = with_resolve_ctes("SELECT pl_title, pl_from FROM links_main")
REDIRECT_TARGETS_SQL = with_resolve_ctes("SELECT title, page_id, rd_title FROM redirect_targets")
REDIRECT_RESOLVED_SQL = with_resolve_ctes("SELECT title, page_id FROM redirect_resolved")
TITLE_MAP_SQL = with_resolve_ctes("SELECT title, page_id FROM title_map")
EDGES_SQL = with_resolve_ctes("SELECT to_id, from_id FROM edges")
