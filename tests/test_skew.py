"""Hot keys are split over tasks, and joins keep exactly the rows of the plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkweave import catalog
from linkweave.operators import degrees, skew


def test_hot_key_is_split_over_tasks(spark):
    # Made-up rows for the test: one title takes nearly all links.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        n = F.col("id")
        big = spark.range(0, 400_000, 1, 8).select(F.when(n % 50 > 0, "hot").otherwise(F.concat(F.lit("k"), n % 7)).alias("k"), n.alias("v"))
        lookup = spark.range(0, 1000).select(F.when(F.col("id") == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id"))).alias("k"), "id").groupBy("k").agg(F.min("id").alias("id"))
        for how in ("inner", "left"):
            joined = skew.lookup_join(big, lookup, "k", how)
            assert joined.select(F.sum(F.hash("k", "v", "id"))).first() == big.join(lookup, "k", how).select(F.sum(F.hash("k", "v", "id"))).first()
            joined.collect()
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_key_count_is_bounded(spark):
    big = spark.range(0, 4000).select((F.col("id") % 7).cast("string").alias("k"))
    hot = skew.hot_keys(big, "k", partitions=8)
    assert hot.count() <= 8 / skew.HOT_SHARE_OF_PARTITION


PAIR_REPORTS = ["reciprocal_links", "in_degree", "out_degree", "repeated_edges"]


@pytest.mark.parametrize("report", PAIR_REPORTS)
def test_links_of_a_hot_page_are_not_held_by_one_task(spark, odd, report):
    plan = getattr(catalog, report)(spark, odd)._jdf.queryExecution().executedPlan().toString()
    # The links stream past the lookup, and are dealt out by pair before they are aggregated.
    assert "ShuffledHashJoin" in plan
    above, _, below = plan.partition("REPARTITION_BY_NUM")
    assert "HashAggregate" in above and "HashAggregate" not in below.partition("ShuffledHashJoin")[0]


def test_top_pages_count_links_dealt_out_by_pair(spark, odd, monkeypatch):
    plans = []

    def noted(df, cut=degrees.cut_lineage):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut(df)

    monkeypatch.setattr(degrees, "cut_lineage", noted)
    assert catalog.top_linked_pages(spark, odd).count() > 0
    assert "REPARTITION_BY_NUM" in plans[0] and "ShuffledHashJoin" in plans[0]


def test_dealt_out_groups_are_few_per_task(spark):
    # All groups of a task stay in memory, so a task gets less than a usual partition of 10,000 rows.
    dealt = skew.dealt_out(spark.range(80_000).selectExpr("1L AS to_id", "id AS from_id"), "to_id", "from_id")
    held = dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert held < 10_000 / 3
