"""Connected components of the link graph, labelled by their smallest page id.

Weak components use the alternating large-star / small-star algorithm (Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond", SoCC 2014). Each step is one aggregation and one join over the edge
set, and the number of rounds grows with the logarithm of the graph size, not its
diameter. It ends when the edges form stars around each component's smallest id.

Strong components use min-label propagation forward and backward, with each
round's vertices split by their (forward, backward) label pair (as in the
min-label algorithms of Yan, Cheng, Xing, Lu, Ng and Bu, "Pregel Algorithms for
Graph Connectivity Problems with Performance Guarantees", VLDB 2014). A vertex
whose two labels agree belongs to the component of that label; every other
component lies inside one label pair, so later rounds search the pairs apart.
The first round starts from few well-linked vertices instead of all. Most links lie in
one large component, where each vertex then gets its final label at once, while with
all vertices as starts its label improves more often the larger the graph is.

Every round is checkpointed to the shared folder; the driver only reads whether
anything changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.operators import resolve, skew
from linkweave.operators.arcs import StoredArcs, follow, stored_arcs
from linkweave.operators.degrees import distinct_edges
from linkweave.session import cut_lineage

#: Numbers of starts to try in turn before all vertices are starts.
HUBS = (1, 32, 1024)


def _vertices(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("to_id").alias("id"))
        .unionByName(edges.select(F.col("from_id").alias("id")))
        .distinct()
    )


def _normalized(pairs: DataFrame, x: str, y: str) -> DataFrame:
    return pairs.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).where(
        F.col("a") != F.col("b")
    ).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _normalized(both.where(F.col("v") > F.col("u")).join(low.hint("rebalance"), "u"), "v", "m")


def _small_star(e: DataFrame) -> DataFrame:
    up = e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    low = up.groupBy("u").agg(F.min("v").alias("m"))
    spokes = up.join(low.hint("rebalance"), "u").select("v", "m")
    centers = low.select(F.col("u").alias("v"), "m")
    return _normalized(spokes.unionByName(centers), "v", "m")


def _is_star_forest(e: DataFrame) -> bool:
    """True when every larger end has one partner and no smaller end is a larger end."""
    shared = e.select(F.col("a").alias("x")).join(e.select(F.col("b").alias("x")), "x", "left_semi")
    many = e.groupBy("b").count().where(F.col("count") > 1)
    return shared.isEmpty() and many.isEmpty()


def weakly_connected_components(edges: DataFrame) -> DataFrame:
    """``(page_id, component)`` for every id in the edge list, ignoring arc direction."""
    e = cut_lineage(_normalized(edges, "to_id", "from_id"))
    while not _is_star_forest(e):
        e = cut_lineage(_small_star(cut_lineage(_large_star(e))))
    center = e.select(F.col("b").alias("page_id"), F.col("a").alias("component"))
    return (
        _vertices(edges)
        .select(F.col("id").alias("page_id"))
        .join(center, "page_id", "left")
        .select("page_id", F.coalesce("component", "page_id").alias("component"))
    )


def _least_labels(parts: list[DataFrame]) -> DataFrame:
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return cut_lineage(every.groupBy("id").agg(F.min("label").alias("label")))


def _propagate_min(starts: DataFrame, arcs: StoredArcs, everywhere: bool) -> DataFrame:
    """``(id, label)``: the smallest id of ``starts`` that reaches each vertex along ``arcs``, if one does.

    A start has its own id as label. Each step offers the labels that changed in the last one
    along their arcs, and stores the labels that an offer improves, and only those. Changes are
    merged into one label per vertex now and then, so that a step reads few parts. ``everywhere``
    says that every vertex that counts is a start; then no step has to read their own ids.
    """
    own = starts.select("id", F.col("id").alias("label"))
    frontier, known = own, [] if everywhere else [own]
    while True:
        offers = follow(frontier, arcs, "id").select(F.col("dst").alias("id"), F.col("label").alias("offer"))
        if everywhere:
            offers = offers.where(F.col("offer") < F.col("id"))
        both = offers.withColumn("label", F.lit(None).cast("long"))
        for change in known:
            both = both.unionByName(change.select("id", F.lit(None).cast("long").alias("offer"), "label"))
        best = both.groupBy("id").agg(F.min("offer").alias("offer"), F.min("label").alias("label"))
        better = best.where("label is null or offer < label")
        frontier = cut_lineage(better.select("id", F.col("offer").alias("label")))
        if frontier.isEmpty():
            return _least_labels([own, *known] if everywhere else known)
        known = [*known, frontier] if len(known) < 3 else [_least_labels([*known, frontier])]


def _live(out: StoredArcs, into: StoredArcs) -> tuple[DataFrame, DataFrame]:
    """Every end of an arc, and those with an arc out and one in, with the lesser number as ``arcs``.

    A vertex with no arc in or no arc out is a component by itself.
    """
    outs = out.table.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("outs"))
    ins = into.table.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("ins"))
    ends = cut_lineage(outs.join(ins, "id", "full"))
    return ends.select("id"), ends.where("outs > 0 and ins > 0").select("id", F.least("outs", "ins").alias("arcs"))


def _labels(live: DataFrame, starts: DataFrame, out: StoredArcs, into: StoredArcs, everywhere: bool) -> DataFrame:
    """``(id, fw, bw)``: the smallest start that reaches a vertex, and the smallest that it reaches."""
    forward = _propagate_min(starts, out, everywhere).withColumnRenamed("label", "fw")
    backward = _propagate_min(starts, into, everywhere).withColumnRenamed("label", "bw")
    return cut_lineage(live.select("id").join(forward, "id", "left").join(backward, "id", "left"))


def _first_labels(live: DataFrame, out: StoredArcs, into: StoredArcs) -> DataFrame:
    """Labels from the vertices with the most arcs, from as few as it takes to label half of all."""
    total = live.count()
    for hubs in HUBS:
        starts = cut_lineage(live.orderBy(F.desc("arcs"), "id").limit(hubs))
        labels = _labels(live, starts, out, into, everywhere=False)
        if 2 * labels.where("fw is not null or bw is not null").count() >= total:
            return labels
    return _labels(live, live, out, into, everywhere=True)


def _arcs_left(out: StoredArcs, labels: DataFrame) -> DataFrame:
    """The arcs between different vertices of ``labels`` that have the same two labels."""
    src = labels.select("id", F.col("fw").alias("s1"), F.col("bw").alias("s2"))
    dst = labels.select(F.col("id").alias("dst"), F.col("fw").alias("d1"), F.col("bw").alias("d2"))
    return (
        follow(src, out, "id")
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst", "s1", "s2")
        .join(dst, "dst")
        .where(F.col("s1").eqNullSafe(F.col("d1")) & F.col("s2").eqNullSafe(F.col("d2")))
        .select("src", "dst")
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """``(page_id, component)``: vertices that reach each other share the smallest id among them."""
    n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = cut_lineage(distinct_edges(edges).select(F.col("from_id").alias("src"), F.col("to_id").alias("dst")))
    arcs, vertices, found = pairs, None, []
    while vertices is None or not arcs.isEmpty():
        back = arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        # Each direction's arcs are stored for the round (bucketed by source, hot
        # sources spread), so propagation steps shuffle only the labels.
        with (
            stored_arcs(arcs, "scc_forward", n, distinct=False) as out,
            stored_arcs(back, "scc_backward", n, distinct=False) as into,
        ):
            ends, live = _live(out, into)
            if vertices is None:
                vertices, labels = ends, _first_labels(live, out, into)
            else:
                labels = _labels(live, live, out, into, everywhere=True)
            found.append(labels.where("fw = bw").select("id", "fw"))
            arcs = cut_lineage(_arcs_left(out, labels.where("not fw <=> bw or fw is null")))
    members = found[0]
    for part in found[1:]:
        members = members.unionByName(part)
    # A hub need not have the smallest id of its component.
    least = members.groupBy("fw").agg(F.min("id").alias("component"))
    no_id = pairs.where("src is null or dst is null").select(F.lit(None).cast("long").alias("id")).limit(1)
    return (
        vertices.unionByName(no_id)
        .join(skew.lookup_join(members, least, "fw"), "id", "left")
        .select(F.col("id").alias("page_id"), F.coalesce("component", "id").alias("component"))
    )


# Reference SQL (DuckDB) over views named page, redirect and pagelinks: weak
# components by recursive min-label propagation keyed by page, strong components
# from the reachability closure (small graphs only).
WEAKLY_CONNECTED_COMPONENTS_SQL = "WITH RECURSIVE " + resolve.RESOLVE_CTES_SQL.strip() + """,
v AS (SELECT to_id AS id FROM edges UNION SELECT from_id FROM edges),
und AS (SELECT from_id AS src, to_id AS dst FROM edges WHERE from_id <> to_id
        UNION SELECT to_id, from_id FROM edges WHERE from_id <> to_id),
lab(id, comp) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT n.dst, min(l.comp) FROM lab l JOIN und n ON n.src = l.id
  JOIN recurring.lab r ON r.id = n.dst
  GROUP BY n.dst, r.comp HAVING min(l.comp) < r.comp)
SELECT id AS page_id, comp AS component FROM lab"""
STRONGLY_CONNECTED_COMPONENTS_SQL = "WITH RECURSIVE " + resolve.RESOLVE_CTES_SQL.strip() + """,
v AS (SELECT to_id AS id FROM edges UNION SELECT from_id FROM edges),
arcs AS (SELECT DISTINCT from_id AS src, to_id AS dst FROM edges WHERE from_id <> to_id),
reach(a, b) AS (
  SELECT src, dst FROM arcs
  UNION
  SELECT r.a, x.dst FROM reach r JOIN arcs x ON x.src = r.b)
SELECT v.id AS page_id, least(v.id, coalesce(min(r1.b), v.id)) AS component
FROM v LEFT JOIN reach r1 ON r1.a = v.id AND EXISTS (SELECT 1 FROM reach r2 WHERE r2.a = r1.b AND r2.b = v.id)
GROUP BY v.id"""
