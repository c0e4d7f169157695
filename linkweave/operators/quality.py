"""Data-health reports on pages and redirects: broken, double and stray redirects.

Each report is a join or anti-join against a lookup reduced to one row per key,
so no page fans out, and each keeps the exact title comparison of resolution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.operators import resolve, skew
from linkweave.operators.resolve import with_resolve_ctes


def redirect_resolution_rate(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Content redirect pages, how many resolve one hop to a direct page, and the share."""
    direct = resolve.direct_ids_by_title(page).select(
        F.col("title").alias("rd_title"), F.col("page_id").alias("target_id")
    )
    joined = resolve.redirect_targets(page, redirect).join(direct.hint("rebalance"), "rd_title", "left")
    counts = joined.agg(
        F.count("*").alias("redirect_pages"), F.count("target_id").alias("resolved")
    )
    return counts.select(
        "redirect_pages",
        "resolved",
        F.try_divide(F.col("resolved").cast("double"), F.col("redirect_pages")).alias("rate"),
    )


def broken_redirects(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Content redirect pages whose target title names no content page at all."""
    content_titles = resolve.content_pages(page).select(F.col("page_title").alias("rd_title")).distinct()
    return (
        resolve.redirect_targets(page, redirect)
        .where(F.col("rd_title").isNotNull())
        .join(content_titles.hint("rebalance"), "rd_title", "left_anti")
        .select("page_id", "title", "rd_title")
    )


def double_redirects(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Content redirect pages whose target is another redirect page, with that page's id."""
    direct_titles = resolve.page_direct(page).select(F.col("title").alias("rd_title")).distinct()
    redirect_ids = (
        resolve.page_redirect(page)
        .groupBy(F.col("title").alias("rd_title"))
        .agg(F.min("page_id").alias("next_id"))
    )
    return (
        resolve.redirect_targets(page, redirect)
        .where(F.col("rd_title").isNotNull())
        .join(direct_titles.hint("rebalance"), "rd_title", "left_anti")
        .join(redirect_ids.hint("rebalance"), "rd_title")
        .select("page_id", "title", "rd_title", "next_id")
    )


def redirect_pages_without_row(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Pages of any namespace flagged as redirects that have no redirect row."""
    rows = redirect.select(F.col("rd_from").alias("page_id")).distinct()
    return (
        page.where(F.col("page_is_redirect") == 1)
        .join(rows, "page_id", "left_anti")
        .select("page_id", "page_namespace", "page_title")
    )


def stray_redirect_rows(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Redirect rows whose source is not a redirect page, with the reason.

    ``no_page`` when no page has the id, else ``not_redirect``. Repeated rows stay.
    """
    pages = page.select(
        F.col("page_id").alias("rd_from"), resolve.is_redirect_flag().alias("_is_redirect")
    )
    return (
        redirect.join(pages, "rd_from", "left")
        .where(~F.coalesce(F.col("_is_redirect"), F.lit(False)))
        .select(
            "rd_from",
            "rd_namespace",
            "rd_title",
            F.when(F.col("_is_redirect").isNull(), F.lit("no_page"))
            .otherwise(F.lit("not_redirect"))
            .alias("reason"),
        )
    )


def duplicate_titles(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Titles with more than one title-map row, their distinct ids and the id lookups use."""
    per_id = resolve.title_map(page, redirect).groupBy("title", "page_id").agg(F.count("*").alias("n"))
    return (
        per_id.groupBy("title")
        .agg(
            F.sum("n").alias("rows"),
            F.sort_array(F.collect_list("page_id")).alias("page_ids"),
            F.min("page_id").alias("chosen_id"),
        )
        .where(F.col("rows") > 1)
        .select("title", F.col("rows").cast("long").alias("rows"), "page_ids", "chosen_id")
    )


def namespace_link_counts(pagelinks: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Links per (source namespace, target namespace) with both namespace names."""
    counts = pagelinks.groupBy(
        F.col("pl_from_namespace").alias("from_ns"), F.col("pl_namespace").alias("to_ns")
    ).agg(F.count("*").alias("links"))
    names = ns_names.select("ns_id", "ns_name")
    src = names.select(F.col("ns_id").alias("from_ns"), F.col("ns_name").alias("from_name"))
    dst = names.select(F.col("ns_id").alias("to_ns"), F.col("ns_name").alias("to_name"))
    return (
        counts.join(src, "from_ns", "left")
        .join(dst, "to_ns", "left")
        .select("from_ns", "to_ns", "from_name", "to_name", "links")
    )


def interwiki_redirects(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Redirects marked with another wiki's code that still resolve to a local page."""
    direct = resolve.direct_ids_by_title(page).select(
        F.col("title").alias("rd_title"), F.col("page_id").alias("target_id")
    )
    # Many redirects may name one popular title.
    resolved = skew.lookup_join(resolve.redirect_targets(page, redirect), direct, "rd_title")
    marked = (
        redirect.where(
            (F.col("rd_namespace") == resolve.CONTENT_NAMESPACE)
            & F.col("rd_interwiki").isNotNull()
            & (F.col("rd_interwiki") != "")
        )
        .groupBy(F.col("rd_from").alias("page_id"), "rd_title")
        .agg(F.min("rd_interwiki").alias("rd_interwiki"))
    )
    return resolved.join(marked, ["page_id", "rd_title"]).select(
        "page_id", "rd_title", "rd_interwiki", "target_id"
    )


REDIRECT_RESOLUTION_RATE_SQL = with_resolve_ctes(
    "SELECT a.n AS redirect_pages, r.n AS resolved, "
    "CASE WHEN a.n = 0 THEN NULL ELSE CAST(r.n AS DOUBLE) / a.n END AS rate "
    "FROM (SELECT count(*) AS n FROM page_redirect) a, (SELECT count(*) AS n FROM redirect_resolved) r"
)
BROKEN_REDIRECTS_SQL = with_resolve_ctes(
    "SELECT page_id, title, rd_title FROM redirect_targets t WHERE rd_title IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM page p WHERE p.page_namespace = 0 AND p.page_title = t.rd_title)"
)
DOUBLE_REDIRECTS_SQL = with_resolve_ctes(
    "SELECT t.page_id, t.title, t.rd_title, r.next_id FROM redirect_targets t "
    "JOIN (SELECT title, min(page_id) AS next_id FROM page_redirect GROUP BY title) r "
    "ON r.title = t.rd_title "
    "WHERE NOT EXISTS (SELECT 1 FROM page_direct d WHERE d.title = t.rd_title)"
)
REDIRECT_PAGES_WITHOUT_ROW_SQL = (
    "SELECT page_id, page_namespace, page_title FROM page p WHERE page_is_redirect = 1 "
    "AND NOT EXISTS (SELECT 1 FROM redirect r WHERE r.rd_from = p.page_id)"
)
STRAY_REDIRECT_ROWS_SQL = (
    "SELECT r.rd_from, r.rd_namespace, r.rd_title, "
    "CASE WHEN p.page_id IS NULL THEN 'no_page' ELSE 'not_redirect' END AS reason "
    "FROM redirect r LEFT JOIN page p ON p.page_id = r.rd_from "
    "WHERE p.page_is_redirect IS DISTINCT FROM 1"
)
DUPLICATE_TITLES_SQL = with_resolve_ctes(
    "SELECT title, count(*) AS rows, list_sort(list(DISTINCT page_id)) AS page_ids, "
    "min(page_id) AS chosen_id FROM title_map GROUP BY title HAVING count(*) > 1"
)
NAMESPACE_LINK_COUNTS_SQL = (
    "SELECT c.from_ns, c.to_ns, f.ns_name AS from_name, t.ns_name AS to_name, c.links "
    "FROM (SELECT pl_from_namespace AS from_ns, pl_namespace AS to_ns, count(*) AS links "
    "      FROM pagelinks GROUP BY 1, 2) c "
    "LEFT JOIN ns_names f ON f.ns_id = c.from_ns LEFT JOIN ns_names t ON t.ns_id = c.to_ns"
)
INTERWIKI_REDIRECTS_SQL = with_resolve_ctes(
    "SELECT t.page_id, t.rd_title, min(r.rd_interwiki) AS rd_interwiki, d.page_id AS target_id "
    "FROM redirect_targets t JOIN direct_by_title d ON d.title = t.rd_title "
    "JOIN redirect r ON r.rd_from = t.page_id AND r.rd_namespace = 0 AND r.rd_title = t.rd_title "
    "AND r.rd_interwiki IS NOT NULL AND r.rd_interwiki <> '' "
    "GROUP BY t.page_id, t.rd_title, d.page_id"
)
