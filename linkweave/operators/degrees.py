"""Link-graph metrics over the edge list: degrees, top pages, dead ends, red links.

All metrics are grouped aggregations or anti-joins. Counts are combined map-side
before the shuffle. What is counted or kept once per pair of pages is dealt out by both
ids first, which spreads a page with a very large in-degree over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkweave.operators import positions, resolve, skew
from linkweave.operators.resolve import with_resolve_ctes
from linkweave.session import cut_lineage


def _copies(edges: DataFrame) -> DataFrame:
    """Each ``(to_id, from_id)`` once, with its number of ``copies``."""
    return skew.dealt_out(edges, "to_id", "from_id").groupBy("to_id", "from_id").agg(F.count("*").alias("copies"))


def _degree(edges: DataFrame, page: str, other: str, distinct: str) -> DataFrame:
    """Edges per ``page``, and how many non-null ids of the ``other`` end they have."""
    return _copies(edges).groupBy(F.col(page).alias("page_id")).agg(
        F.sum("copies").alias("links"), F.count(other).alias(distinct)
    )


def in_degree(edges: DataFrame) -> DataFrame:
    """Links into each page: ``links`` counts repeats and self-loops, ``sources`` distinct sources."""
    return _degree(edges, "to_id", "from_id", "sources")


def out_degree(edges: DataFrame) -> DataFrame:
    """Resolved links out of each source id, with and without repeats."""
    return _degree(edges, "from_id", "to_id", "targets")


def top_linked_pages(edges: DataFrame, page: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pages linked from the most distinct pages, ties by smaller id.

    ``orderBy().limit()`` runs as a per-task top-k followed by one merge of at most
    ``k`` rows per task, so no task sees more than its own input and ``k`` rows.
    """
    # Stored, as two joins read it. At most k rows from here on: the window and both
    # broadcasts are bounded by k.
    top = cut_lineage(in_degree(edges).orderBy(F.desc("sources"), F.asc("page_id")).limit(k))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("sources"), F.asc("page_id")))
    )
    top_titles = page.select("page_id", F.col("page_title").alias("title")).join(
        F.broadcast(top.select("page_id")), "page_id"
    )
    return ranked.join(F.broadcast(top_titles), "page_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "page_id", "title", "sources"
    )


def dead_end_pages(page: DataFrame, edges: DataFrame) -> DataFrame:
    """Direct content pages with no resolved outgoing link."""
    # Distinct first: a page with a huge out-degree collapses to one row per task.
    sources = edges.select(F.col("from_id").alias("page_id")).distinct()
    return resolve.page_direct(page).join(sources, "page_id", "left_anti").select("page_id", "title")


def orphan_pages(page: DataFrame, edges: DataFrame) -> DataFrame:
    """Direct content pages that no other page links to; a self-link alone does not count."""
    linked = (
        edges.where(F.col("to_id") != F.col("from_id")).select(F.col("to_id").alias("page_id")).distinct()
    )
    return resolve.page_direct(page).join(linked, "page_id", "left_anti").select("page_id", "title")


def distinct_edges(edges: DataFrame) -> DataFrame:
    """The edge list as a simple directed graph: each ``(to_id, from_id)`` once."""
    return skew.dealt_out(edges.select("to_id", "from_id"), "to_id", "from_id").distinct()


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``page_a < page_b`` linked in both directions.

    One aggregate per pair notes which directions occur, so the edges are built once.
    """
    pairs = edges.where(F.col("to_id") != F.col("from_id")).select(
        F.least("from_id", "to_id").alias("page_a"),
        F.greatest("from_id", "to_id").alias("page_b"),
        (F.col("from_id") < F.col("to_id")).alias("_upward"),
    )
    return (
        skew.dealt_out(pairs, "page_a", "page_b")
        .groupBy("page_a", "page_b")
        .agg(F.bool_or("_upward").alias("_up"), F.bool_or(~F.col("_upward")).alias("_down"))
        .where(F.col("_up") & F.col("_down"))
        .select("page_a", "page_b")
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """The link graph with vertices numbered from 0 by ascending id: ``vertex, page_id, targets``.

    ``targets`` holds the numbers of the pages a page links to, ascending and each once;
    it is empty for a page without outgoing links. A list is as long as its page's number
    of distinct targets.
    """
    arcs = cut_lineage(distinct_edges(edges))
    ids = arcs.select(F.explode(F.array("from_id", "to_id")).alias("page_id")).distinct()
    vertices = cut_lineage(positions.with_positions(ids, ["page_id"], pos_col="vertex"))
    numbers = vertices.select(F.col("page_id").alias("to_id"), F.col("vertex").alias("_target"))
    targets = (
        skew.lookup_join(arcs, numbers, "to_id")
        .groupBy(F.col("from_id").alias("page_id"))
        .agg(F.sort_array(F.collect_list("_target")).alias("targets"))
    )
    none = F.array().cast("array<bigint>")
    return vertices.join(targets, "page_id", "left").select(
        "vertex", "page_id", F.coalesce("targets", none).alias("targets")
    )


def self_links(edges: DataFrame) -> DataFrame:
    """Pages that link to themselves, directly or through an alias, with the link count."""
    return (
        edges.where(F.col("to_id") == F.col("from_id"))
        .groupBy(F.col("to_id").alias("page_id"))
        .agg(F.count("*").alias("links"))
    )


def repeated_edges(edges: DataFrame) -> DataFrame:
    """Edges that occur more than once, with their number of copies."""
    return _copies(edges).where(F.col("copies") > 1)


def red_links(page: DataFrame, redirect: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Linked titles that no direct page or resolvable redirect carries.

    Links are aggregated per title first, so the anti-join against the title map
    sees one row per title however many links a title has.
    """
    per_title = (
        resolve.links_main(pagelinks)
        .where(F.col("pl_title").isNotNull())
        .groupBy(F.col("pl_title").alias("title"))
        .agg(F.count("*").alias("links"), F.countDistinct("pl_from").alias("sources"))
    )
    known = resolve.title_map(page, redirect).select("title").distinct()
    return per_title.join(known, "title", "left_anti")


def link_resolution_rate(page: DataFrame, redirect: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Content links, how many resolve to a page id, and the share that do.

    Links are counted per title first, so the join sees one row per title.
    """
    lookup = resolve.title_lookup(resolve.title_map(page, redirect)).withColumnRenamed(
        "title", "pl_title"
    )
    per_title = resolve.links_main(pagelinks).groupBy("pl_title").agg(F.count("*").alias("_links"))
    known = F.when(F.col("page_id").isNotNull(), F.col("_links"))
    counts = per_title.join(lookup, "pl_title", "left").agg(
        F.coalesce(F.sum("_links"), F.lit(0)).alias("links"), F.coalesce(F.sum(known), F.lit(0)).alias("resolved")
    )
    return counts.select(
        "links", "resolved", F.try_divide(F.col("resolved").cast("double"), F.col("links")).alias("rate")
    )


def edges_titled(page: DataFrame, redirect: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """The edge list with the stored title of both ends.

    The target's title is attached to the one-row-per-title lookup before the link
    join, so the heavily linked targets need no second join on ``to_id``.
    """
    titles = page.select("page_id", F.col("page_title").alias("to_title"))
    lookup = (
        resolve.title_lookup(resolve.title_map(page, redirect))
        .join(titles, "page_id", "left")
        .withColumnRenamed("title", "pl_title")
    )
    linked = skew.lookup_join(resolve.links_main(pagelinks), lookup, "pl_title").select(
        F.col("pl_from").alias("from_id"), F.col("page_id").alias("to_id"), "to_title"
    )
    sources = page.select(F.col("page_id").alias("from_id"), F.col("page_title").alias("from_title"))
    # One source page may hold a large share of all edges; split it out as well.
    return skew.lookup_join(linked, sources, "from_id", "left").select(
        "from_id", "from_title", "to_id", "to_title"
    )


IN_DEGREE_SQL = with_resolve_ctes(
    "SELECT to_id AS page_id, count(*) AS links, count(DISTINCT from_id) AS sources "
    "FROM edges GROUP BY to_id"
)
OUT_DEGREE_SQL = with_resolve_ctes(
    "SELECT from_id AS page_id, count(*) AS links, count(DISTINCT to_id) AS targets "
    "FROM edges GROUP BY from_id"
)
TOP_LINKED_PAGES_SQL = with_resolve_ctes(
    """
    SELECT CAST(row_number() OVER (ORDER BY d.sources DESC, d.page_id) AS INTEGER) AS rank,
           d.page_id, p.page_title AS title, d.sources
    FROM (SELECT to_id AS page_id, count(DISTINCT from_id) AS sources FROM edges GROUP BY to_id) d
    LEFT JOIN page p ON p.page_id = d.page_id
    ORDER BY d.sources DESC, d.page_id LIMIT 100
    """
)
DEAD_END_PAGES_SQL = with_resolve_ctes(
    "SELECT page_id, title FROM page_direct d "
    "WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.from_id = d.page_id)"
)
ORPHAN_PAGES_SQL = with_resolve_ctes(
    "SELECT page_id, title FROM page_direct d WHERE NOT EXISTS "
    "(SELECT 1 FROM edges e WHERE e.to_id = d.page_id AND e.from_id <> d.page_id)"
)
DISTINCT_EDGES_SQL = with_resolve_ctes("SELECT DISTINCT to_id, from_id FROM edges")
RECIPROCAL_LINKS_SQL = with_resolve_ctes(
    "SELECT DISTINCT a.from_id AS page_a, a.to_id AS page_b FROM edges a "
    "JOIN edges b ON b.from_id = a.to_id AND b.to_id = a.from_id WHERE a.from_id < a.to_id"
)
ADJACENCY_SQL = with_resolve_ctes(
    """
    , v AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS vertex
            FROM (SELECT to_id AS id FROM edges UNION SELECT from_id FROM edges))
    SELECT s.vertex, s.id AS page_id,
           coalesce(list_sort(list(DISTINCT t.vertex) FILTER (WHERE t.vertex IS NOT NULL)), []) AS targets
    FROM v s LEFT JOIN edges e ON e.from_id = s.id LEFT JOIN v t ON t.id = e.to_id
    GROUP BY s.vertex, s.id
    """
)
SELF_LINKS_SQL = with_resolve_ctes(
    "SELECT to_id AS page_id, count(*) AS links FROM edges WHERE to_id = from_id GROUP BY to_id"
)
REPEATED_EDGES_SQL = with_resolve_ctes(
    "SELECT to_id, from_id, count(*) AS copies FROM edges GROUP BY to_id, from_id HAVING count(*) > 1"
)
RED_LINKS_SQL = with_resolve_ctes(
    "SELECT pl_title AS title, count(*) AS links, count(DISTINCT pl_from) AS sources "
    "FROM links_main l WHERE pl_title IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM title_map m WHERE m.title = l.pl_title) GROUP BY pl_title"
)
LINK_RESOLUTION_RATE_SQL = with_resolve_ctes(
    "SELECT l.n AS links, e.n AS resolved, CASE WHEN l.n = 0 THEN NULL "
    "ELSE CAST(e.n AS DOUBLE) / l.n END AS rate "
    "FROM (SELECT count(*) AS n FROM links_main) l, (SELECT count(*) AS n FROM edges) e"
)
EDGES_TITLED_SQL = with_resolve_ctes(
    "SELECT e.from_id, f.page_title AS from_title, e.to_id, t.page_title AS to_title "
    "FROM edges e LEFT JOIN page f ON f.page_id = e.from_id LEFT JOIN page t ON t.page_id = e.to_id"
)
