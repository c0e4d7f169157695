"""Sorted tables, positions, keyed lookups, key/value lines, sinks and the whole job."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkweave import catalog, schemas
from linkweave.operators import approx, degrees, exports, keyed, positions, resolve
from linkweave.plans import link_graph as job
from linkweave.sources import dumps, kv, sinks
from linkweave.sources import tables as T

from conftest import assert_same_bag, duck

ORACLE = {
    "kv_scan": kv.KV_SCAN_SQL,
    "row_count": kv.ROW_COUNT_SQL,
    "sort_lines": keyed.SORT_LINES_SQL,
    "merge_sorted": keyed.MERGE_SORTED_SQL,
    "sort_table": keyed.SORT_TABLE_SQL,
    "row_at": keyed.ROW_AT_SQL,
    "keyed_table_sink": keyed.KEYED_TABLE_SQL,
    "lookup_key": keyed.LOOKUP_KEY_SQL,
    "lookup_keys": keyed.LOOKUP_KEYS_SQL,
    "sort_and_lookup": keyed.SORT_AND_LOOKUP_SQL,
    "csv_sink": resolve.TITLE_MAP_SQL,
    "link_graph_tables": resolve.EDGES_SQL,
    "kv_conflicts": exports.KV_CONFLICTS_SQL,
    "stale_kv_ids": exports.STALE_KV_IDS_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_reference_sql(spark, odd, name):
    got = getattr(catalog, name)(spark, odd).collect()
    assert_same_bag(got, duck(odd).execute(ORACLE[name]).fetchall())


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_positions_do_not_depend_on_partitioning(spark, odd, parts):
    lines = T.kv_lines(spark, odd).select("line").repartition(parts)
    got = positions.with_positions(lines, ["line"], partitions=parts).select("pos", "line").collect()
    want = duck(odd).execute(keyed.SORT_LINES_SQL).fetchall()
    assert_same_bag(got, want)


def test_positions_restart_in_each_group(spark):
    # Made-up rows for the test: two groups with ties.
    rows = [("b", "x", 2), ("a", "y", 1), ("b", "x", 2), ("a", "x", 5), ("b", "a", 9), ("a", "y", 0)]
    df = spark.createDataFrame(rows, "g string, t string, v long")
    got = positions.with_positions(df, ["t", "v"], group_cols=["g"], partitions=3).collect()
    got = sorted((r.g, r.pos, r.t, r.v) for r in got)
    assert got == [
        ("a", 0, "x", 5), ("a", 1, "y", 0), ("a", 2, "y", 1),
        ("b", 0, "a", 9), ("b", 1, "x", 2), ("b", 2, "x", 2),
    ]


def test_key_value_split_rules(spark):
    # Made-up lines for the test.
    rows = [("f", 1, "a,b,12"), ("f", 2, "nocomma"), ("f", 3, "t,"), ("f", 4, ",5"), ("f", 5, " s , 7")]
    got = kv.kv_scan(spark.createDataFrame(rows, schemas.KV_LINES)).collect()
    assert [(r.key, r.value) for r in sorted(got, key=lambda r: r.line_no)] == [
        ("a,b", "12"), ("nocomma", None), ("t", ""), ("", "5"), (" s ", " 7"),
    ]


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up titles for the test.
    rows = [("carriage\rreturn", 0), ("\\N", 11), ("a,b", 1), ('say "hi"', 2), ("back\\slash", 3), ("  padded  ", 4), ("NULL", 5),
            ("", 6), (None, 7), ("東京_é", 8), ("two\nlines", 9), ("'quoted'", 10)]
    df = spark.createDataFrame(rows, "title string, page_id long")
    path = os.path.join(tempfile.mkdtemp(prefix="linkweave-csv-"), "out")
    back = sinks.csv_round_trip(df, path)
    assert_same_bag(back.collect(), rows)
    with pytest.raises(FileExistsError):
        sinks.write_csv(df, path)
    assert not any(name.startswith("_staging") for name in os.listdir(os.path.dirname(path)))


def test_lookup_key_hit_miss_and_null(spark, odd):
    titles = resolve.title_map(T.page(spark, odd), T.redirect(spark, odd))
    path = keyed.store_keyed_table(titles, os.path.join(tempfile.mkdtemp(prefix="linkweave-kt-"), "t"))
    table = keyed.read_keyed_table(spark, path)
    some = table.orderBy("pos").first()
    hit = keyed.lookup_key(table, some.title).collect()
    assert [tuple(r) for r in hit] == [tuple(some)]
    assert keyed.lookup_key(table, some.title + " ").count() == 0
    assert keyed.lookup_key(table, None).count() == 0
    empty = spark.createDataFrame([], "key string")
    assert keyed.lookup_keys(empty, table).count() == 0
    first_two = table.where(F.col("pos") <= 1).select(F.col("title").alias("key"))
    bounded = {r.key: r.pos for r in keyed.lookup_keys(first_two, table, low=1, high=5).collect()}
    assert sorted(bounded.values(), key=lambda p: (p is None, p)) == [1, None]


def test_row_at_negative_and_out_of_range(spark):
    # Made-up lines for the test.
    lines = spark.createDataFrame([("c,3",), ("a,1",), ("b,2",), ("a,1",)], "line string")
    ordered = keyed.sort_lines(lines)
    got = {r.requested: (r.pos, r.line) for r in keyed.row_at(ordered, [0, 1, -1, -4, -5, 4, 10**9]).collect()}
    assert got == {0: (0, "a,1"), 1: (1, "a,1"), -1: (3, "c,3"), -4: (0, "a,1")}


class Stop(Exception):
    pass


def test_whole_job_resumes_after_a_stop(spark, odd):
    lines = T.dump_lines(spark, odd)
    root = os.path.join(tempfile.mkdtemp(prefix="linkweave-job-"), "run")
    first = job.LinkGraphJob(spark, lines, root)
    original = job.write_title_map

    def failing(titles, path, scope=job.WIKI):
        titles.limit(3).write.parquet(path)
        raise Stop()

    job.write_title_map = failing
    try:
        with pytest.raises(Stop):
            first.run()
    finally:
        job.write_title_map = original
    assert first.stages.built == ["page", "redirect", "pagelinks", "redirect_resolved"]
    again = job.LinkGraphJob(spark, lines, root)
    paths = again.run()
    assert again.stages.reused == ["page", "redirect", "pagelinks", "redirect_resolved"]
    assert again.stages.built == ["title_map", "edges"]
    fresh = job.link_graph(spark, lines, os.path.join(os.path.dirname(root), "fresh"))
    assert_same_bag(job.read_edges(spark, paths).collect(), job.read_edges(spark, fresh).collect())
    assert_same_bag(job.read_title_map(spark, paths).collect(), job.read_title_map(spark, fresh).collect())
    third = job.LinkGraphJob(spark, lines, root)
    third.run()
    assert third.stages.built == []


def test_whole_job_matches_decoded_rows(spark, odd):
    lines = T.dump_lines(spark, odd)
    paths = job.link_graph(spark, lines, os.path.join(tempfile.mkdtemp(prefix="linkweave-job-"), "run"))
    page, redirect, links = dumps.dump_page_rows(lines), dumps.dump_redirect_rows(lines), dumps.dump_link_rows(lines)
    want = resolve.edges(page, redirect, links, scope=["wiki"])
    assert_same_bag(job.read_edges(spark, paths).collect(), want.collect())
    report = job.ingest_report(spark, lines, paths)
    rejected = dumps.dump_quarantine(lines).groupBy("dump_file").count()
    got = {r.dump_file: r.tuples_rejected for r in report.collect()}
    for r in rejected.collect():
        assert got[r.dump_file] == r["count"]
    ok = {r.dump_file: r.tuples_ok for r in report.collect()}
    assert sum(ok.values()) == page.count() + redirect.count() + links.count()


def test_title_map_table_is_not_replaced(spark, sf001):
    page, redirect, links = T.page(spark, sf001), T.redirect(spark, sf001), T.pagelinks(spark, sf001)
    root = os.path.join(tempfile.mkdtemp(prefix="linkweave-tables-"), uuid.uuid4().hex)
    job.link_graph_tables(page, redirect, links, root)
    with pytest.raises(FileExistsError):
        job.link_graph_tables(page, redirect, links, root)


def test_approximations_hold_their_bounds(spark, sf01):
    links, page, redirect = T.pagelinks(spark, sf01), T.page(spark, sf01), T.redirect(spark, sf01)
    exact = resolve.links_main(links).where(F.col("pl_title").isNotNull()).select("pl_title").distinct().count()
    est = approx.approx_distinct_link_targets(links).first().targets
    assert abs(est - exact) <= 0.05 * exact
    edges = resolve.edges(page, redirect, links)
    values = sorted(r.sources for r in degrees.in_degree(edges).collect())
    n = len(values)

    def lower_quantile(q):
        q = min(max(q, 0.0), 1.0)
        for i, v in enumerate(values, start=1):
            if i / n >= q:
                return v
        return values[-1]

    for r in approx.approx_in_degree_quantiles(edges).collect():
        assert lower_quantile(r.q - 0.01) <= r.value <= lower_quantile(r.q + 0.01)
    main = resolve.links_main(links)
    total = main.count()
    counts = {r.pl_title: r["count"] for r in main.where(F.col("pl_title").isNotNull()).groupBy("pl_title").count().collect()}
    got = {r.title: r.share for r in approx.approx_top_linked(links).collect()}
    for title, c in counts.items():
        if c / total >= 0.01:
            assert title in got and abs(got[title] - c / total) <= 0.1 * c / total
        if c / total < 0.009:
            assert title not in got


def test_export_reports_on_made_up_lines(spark, sf001):
    page, redirect = T.page(spark, sf001), T.redirect(spark, sf001)
    known = resolve.title_lookup(resolve.title_map(page, redirect)).orderBy("title").first()
    # Made-up export lines for the test: a right id, a wrong id, a bad value, an unknown title.
    rows = [
        ("export/a.csv", 1, f"{known.title},{known.page_id}"),
        ("export/a.csv", 2, f"{known.title},{known.page_id + 1}"),
        ("export/b.csv", 1, f"{known.title},x1"),
        ("export/b.csv", 2, "No_such_title_here,5"),
    ]
    lines = spark.createDataFrame(rows, schemas.KV_LINES)
    got = sorted((r.file, r.line_no, r.reason) for r in exports.stale_kv_ids(lines, page, redirect).collect())
    assert got == [("export/a.csv", 2, "other_id"), ("export/b.csv", 1, "bad_value"),
                   ("export/b.csv", 2, "unknown_title")]
    conflicts = exports.kv_conflicts(lines).collect()
    assert [(r.key, r.values, r.lines) for r in conflicts] == [
        (known.title, sorted([str(known.page_id), str(known.page_id + 1), "x1"]), 3)
    ]


def test_split_pages_partitions_content_pages(spark, odd):
    page = T.page(spark, odd)
    split = resolve.split_pages(page)
    direct = split.where(~F.col("is_redirect")).select("title", "page_id")
    redirects = split.where(F.col("is_redirect")).select("title", "page_id")
    assert_same_bag(direct.collect(), resolve.page_direct(page).collect())
    assert_same_bag(redirects.collect(), resolve.page_redirect(page).collect())
    assert split.count() == resolve.content_pages(page).count()


def test_headerless_csv_reads_by_position(spark):
    # Made-up rows for the test.
    folder = tempfile.mkdtemp(prefix="linkweave-rows-")
    with open(os.path.join(folder, "rows.csv"), "w", encoding="utf-8") as f:
        f.write('7,"a,b"\n8,\\N\n9," x "\n')
    schema = StructType([schemas.PAGELINKS["pl_from"], schemas.PAGELINKS["pl_title"]])
    got = T.read_headerless_csv(spark, folder, schema).collect()
    assert sorted(tuple(r) for r in got) == [(7, "a,b"), (8, None), (9, " x ")]
