"""Redirect chains followed to their end, with pointer doubling instead of hop-by-hop walks.

Each content redirect page takes one step: to the smallest direct page with its
target title (the chain is ``resolved``), else to the smallest redirect page with
that title (the chain goes on), else nowhere (``missing``, a null target included).
The steps form a functional graph over redirect pages, so every chain ends at a
terminal or runs into a cycle.

Pointer doubling jumps each page 1, 2, 4, ... steps per round while adding up the
pages passed, so chains of any length finish in a logarithmic number of rounds.
Pages that never reach a terminal lead into a cycle: a second doubling pass, run
long enough to cover all of them, lands each on its cycle and finds each cycle's
smallest member; cycle lengths are counts per cycle, and a last doubling pass
measures each page's distance to its cycle. A cycle's page count is the number of
redirects visited before one repeats.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.operators import resolve, skew
from linkweave.session import cut_lineage

RESOLVED = "resolved"
MISSING = "missing"
CYCLE = "cycle"


def first_steps(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Each redirect page's first step: ``id, title, nxt, term, final``."""
    targets = resolve.redirect_targets(page, redirect)
    direct = resolve.direct_ids_by_title(page).select(
        F.col("title").alias("rd_title"), F.col("page_id").alias("direct_id")
    )
    redirects = (
        resolve.page_redirect(page)
        .groupBy(F.col("title").alias("rd_title"))
        .agg(F.min("page_id").alias("next_id"))
    )
    # Many redirects may name one popular title, or none.
    joined = skew.lookup_join(
        skew.lookup_join(targets, direct, "rd_title", "left"), redirects, "rd_title", "left"
    )
    term = (
        F.when(F.col("direct_id").isNotNull(), F.lit(RESOLVED))
        .when(F.col("next_id").isNull(), F.lit(MISSING))
    )
    return joined.select(
        F.col("page_id").alias("id"),
        "title",
        F.when(term.isNull(), F.col("next_id")).alias("nxt"),
        term.alias("term"),
        F.col("direct_id").alias("final"),
    )


def _double_until_terminal(state: DataFrame) -> DataFrame:
    """Jump every non-terminal row along ``ptr`` until no row reaches a terminal in a round.

    ``state``: ``id, ptr, hops, term, final``; terminal rows have a ``term``.
    """
    state = cut_lineage(state)
    while True:
        look = state.select(
            F.col("id").alias("p"),
            F.col("ptr").alias("p_ptr"),
            F.col("hops").alias("p_hops"),
            F.col("term").alias("p_term"),
            F.col("final").alias("p_final"),
        )
        moving = state.where(F.col("term").isNull()).join(look, F.col("ptr") == F.col("p"))
        stepped = cut_lineage(
            moving.select(
                "id",
                F.when(F.col("p_term").isNull(), F.col("p_ptr")).alias("ptr"),
                (F.col("hops") + F.col("p_hops")).alias("hops"),
                F.col("p_term").alias("term"),
                F.col("p_final").alias("final"),
            )
        )
        state = cut_lineage(
            state.where(F.col("term").isNotNull()).select(*stepped.columns).unionByName(stepped)
        )
        if stepped.where(F.col("term").isNotNull()).isEmpty():
            return state


def redirect_chains(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """``page_id, title, hops, final_id, outcome`` for every content redirect page."""
    steps = cut_lineage(first_steps(page, redirect))
    state = steps.select(
        "id",
        F.col("nxt").alias("ptr"),
        F.lit(1).alias("hops"),
        "term",
        "final",
    )
    walked = _double_until_terminal(state)
    ended = walked.where(F.col("term").isNotNull()).select("id", "hops", "term", "final")

    # Pages that never reach a terminal run into a cycle.
    looping = cut_lineage(
        steps.join(ended.select("id"), "id", "left_anti").select("id", F.col("nxt").alias("succ"))
    )
    n_looping = looping.count()
    if n_looping:
        rounds = max(1, math.ceil(math.log2(n_looping)) + 1)
        jump = cut_lineage(looping.select("id", F.col("succ").alias("ptr"), F.col("id").alias("mn")))
        for _ in range(rounds):
            look = jump.select(F.col("id").alias("p"), F.col("ptr").alias("p_ptr"), F.col("mn").alias("p_mn"))
            jump = cut_lineage(
                jump.join(look, F.col("ptr") == F.col("p")).select(
                    "id", F.col("p_ptr").alias("ptr"), F.least("mn", "p_mn").alias("mn")
                )
            )
        on_cycle = jump.select(F.col("ptr").alias("id")).distinct().join(jump.select("id", "mn"), "id")
        cycle_len = on_cycle.groupBy("mn").agg(F.count("*").cast("int").alias("cycle_len"))
        cycles = cut_lineage(on_cycle.join(cycle_len, "mn").select("id", "cycle_len"))
        tail_state = looping.join(cycles.select("id", F.lit(True).alias("_on")), "id", "left").select(
            "id",
            F.when(F.col("_on").isNull(), F.col("succ")).alias("ptr"),
            F.when(F.col("_on").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("hops"),
            F.when(F.col("_on").isNotNull(), F.lit(CYCLE)).alias("term"),
            F.when(F.col("_on").isNotNull(), F.col("id")).alias("final"),
        )
        tails = _double_until_terminal(tail_state)
        looped = tails.join(
            cycles.select(F.col("id").alias("final"), "cycle_len"), "final"
        ).select(
            "id",
            (F.col("hops") + F.col("cycle_len")).alias("hops"),
            F.lit(CYCLE).alias("term"),
            F.lit(None).cast("long").alias("final"),
        )
        ended = ended.unionByName(looped)

    return steps.select("id", "title").join(ended, "id").select(
        F.col("id").alias("page_id"),
        "title",
        F.col("hops").cast("int").alias("hops"),
        F.when(F.col("term") == RESOLVED, F.col("final")).alias("final_id"),
        F.col("term").alias("outcome"),
    )


def redirect_chain_lengths(chains: DataFrame) -> DataFrame:
    """Redirect pages per (outcome, hops): how long chains are and how they end."""
    return chains.groupBy("outcome", "hops").agg(F.count("*").alias("pages"))


# Reference SQL (DuckDB) over views named page and redirect: each chain walked
# step by step with the list of pages it has visited.
REDIRECT_CHAINS_SQL = "WITH RECURSIVE " + resolve.RESOLVE_CTES_SQL.strip() + """,
step AS (
  SELECT t.page_id AS id, t.title,
         d.page_id AS direct_id,
         CASE WHEN d.page_id IS NULL THEN r.next_id END AS next_id
  FROM redirect_targets t
  LEFT JOIN direct_by_title d ON d.title = t.rd_title
  LEFT JOIN (SELECT title, min(page_id) AS next_id FROM page_redirect GROUP BY title) r
    ON r.title = t.rd_title),
walk(start, cur, seen, done) AS (
  SELECT id, id, [id], false FROM step
  UNION ALL
  SELECT w.start, s.next_id, list_append(w.seen, s.next_id), list_contains(w.seen, s.next_id)
  FROM walk w JOIN step s ON s.id = w.cur
  WHERE NOT w.done AND s.next_id IS NOT NULL),
last AS (
  SELECT start, cur, seen, done FROM walk w
  WHERE w.done OR NOT EXISTS (SELECT 1 FROM step s WHERE s.id = w.cur AND s.next_id IS NOT NULL))
SELECT l.start AS page_id, s0.title,
       CAST(CASE WHEN l.done THEN len(l.seen) - 1 ELSE len(l.seen) END AS INTEGER) AS hops,
       CASE WHEN NOT l.done THEN s.direct_id END AS final_id,
       CASE WHEN l.done THEN 'cycle' WHEN s.direct_id IS NOT NULL THEN 'resolved' ELSE 'missing' END AS outcome
FROM last l JOIN step s ON s.id = l.cur JOIN step s0 ON s0.id = l.start"""

REDIRECT_CHAIN_LENGTHS_SQL = (
    "SELECT outcome, hops, count(*) AS pages FROM ("
    + REDIRECT_CHAINS_SQL
    + ") c GROUP BY outcome, hops"
)
