"""Physical plans: no Python UDFs, filters pushed to the scans, bounded broadcasts."""

from __future__ import annotations

import os
import tempfile

import pytest

from linkweave import catalog
from linkweave.operators import keyed, resolve
from linkweave.sources import dumps
from linkweave.sources import tables as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.maxMetadataStringLength")
    conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize(
    "name",
    ["edges", "in_degree", "red_links", "edges_titled", "duplicate_titles", "dump_page_rows",
     "dump_quarantine", "kv_scan", "redirect_chains", "approx_top_linked"],
)
def test_no_python_in_plans(spark, sf001, name):
    text = plan_text(getattr(catalog, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_namespace_filters_reach_the_scan(spark, sf001):
    text = plan_text(resolve.links_main(T.pagelinks(spark, sf001)))
    assert "PushedFilters: [IsNotNull(pl_from_namespace), IsNotNull(pl_namespace), EqualTo(pl_from_namespace,0), EqualTo(pl_namespace,0)]" in text


def test_exact_lookup_is_pushed_to_parquet(spark, sf001):
    titles = resolve.title_map(T.page(spark, sf001), T.redirect(spark, sf001))
    path = keyed.store_keyed_table(titles, os.path.join(tempfile.mkdtemp(prefix="linkweave-plan-"), "t"))
    text = plan_text(keyed.lookup_key(keyed.read_keyed_table(spark, path), "Some_title"))
    assert "EqualTo(title,Some_title)" in text


def test_dump_decoding_stays_in_the_jvm(spark, sf001):
    text = plan_text(dumps.dump_link_rows(T.dump_lines(spark, sf001)))
    assert "Generate" in text and not any(node in text for node in PYTHON_NODES)


def test_edges_read_the_links_once(spark, sf001):
    text = plan_text(catalog.edges(spark, sf001))
    assert text.count("pl_from_namespace:int") == 1 or text.count("pagelinks.parquet") == 1
