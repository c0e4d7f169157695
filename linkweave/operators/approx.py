"""Approximate statistics of the link graph, each with a stated error bound.

- distinct link targets: HyperLogLog++ with 1% relative standard deviation;
- in-degree quantiles: Greenwald-Khanna summaries with rank error 1/10,000;
- heavy link targets: exact per-title counts with map-side combining, so the
  share of every reported title is exact and the 1% cut-off is never crossed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.operators import degrees, resolve

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_link_targets(pagelinks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null titles that content links name."""
    return resolve.links_main(pagelinks).agg(
        F.approx_count_distinct("pl_title", rsd).cast("double").alias("targets")
    )


def approx_in_degree_quantiles(
    edges: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the number of distinct sources linking to each page."""
    qs = [float(q) for q in quantiles]
    summary = degrees.in_degree(edges).agg(
        F.percentile_approx("sources", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v")
    )
    return summary.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value")))
    ).select(F.col("col.q").alias("q"), F.col("col.value").cast("double").alias("value"))


def approx_top_linked(pagelinks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Link targets that take at least ``min_share`` of all content links, with their share.

    The total is a scalar subquery, so no row passes through the driver.
    """
    links = resolve.links_main(pagelinks)
    total = links.select(F.count("*")).scalar()
    counts = links.where(F.col("pl_title").isNotNull()).groupBy(F.col("pl_title").alias("title")).agg(
        F.count("*").alias("n")
    )
    share = F.col("n").cast("double") / total
    return counts.where(share >= min_share).select("title", share.alias("share"))
