"""Dump decoding: compared with a plain Python parser, a golden dump and a round trip."""

from __future__ import annotations

import gzip
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkweave import schemas
from linkweave.operators import resolve
from linkweave.sources import dumps

import dumpref
from conftest import assert_same_bag


def _lines(folder):
    t = pq.read_table(os.path.join(folder, "dump_lines.parquet")).to_pylist()
    return [(r["dump_file"], r["line_no"], r["line"]) for r in t]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_decoding_matches_plain_parser(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows, rejects, tuples = dumpref.parse(_lines(folder))
    lines = spark.read.parquet(os.path.join(folder, "dump_lines.parquet"))
    assert_same_bag(dumps.dump_to_rows(lines).collect(), tuples)
    assert_same_bag(dumps.dump_page_rows(lines).collect(), rows["page"])
    assert_same_bag(dumps.dump_redirect_rows(lines).collect(), rows["redirect"])
    assert_same_bag(dumps.dump_link_rows(lines).collect(), rows["pagelinks"])
    assert_same_bag(dumps.dump_quarantine(lines).collect(), rejects)


# Golden dumps: made-up rows for the test, covering commas, quotes, ),( and
# accents in titles, the title text NULL, a null redirect flag and aliases.
NOISE = [
    "-- MySQL dump",
    "/*!40101 SET NAMES utf8mb4 */;",
    "CREATE TABLE `noise` (`a` int(8), `b` varbinary(255));",
]
P = ",'',{flag},0,0.1,'20190301000000',NULL,1,9,'wikitext',NULL"


def _page(i, ns, title, flag):
    return f"({i},{ns},'{title}'" + P.format(flag=flag) + ")"


GOLDEN = {
    "page": [
        "INSERT INTO `page` VALUES " + ",".join([
            _page(1, 0, "Alpha", 0), _page(2, 0, "Paris,_Texas", 0), _page(3, 0, "O\\'Brien", 0)]) + ";",
        "INSERT INTO `page` VALUES " + ",".join([
            _page(4, 0, "f(a),(b)", 0), _page(5, 0, "Zürich", 0), _page(6, 0, "NULL", 0)]) + ";",
        "INSERT INTO `page` VALUES " + ",".join([
            _page(7, 1, "Alpha", 0), _page(8, 0, "A", 1), _page(9, 0, "AA", 1)]) + ";",
        "INSERT INTO `page` VALUES " + ",".join([
            _page(10, 0, "Broken", 1), _page(11, 0, "Cross", 1), _page(12, 0, "No_row", 1)]) + ";",
        "INSERT INTO `page` VALUES " + ",".join([
            _page(13, 0, "Paris_TX", 1), _page(14, 0, "Inter", 1), _page(15, 0, "Island", "NULL")]) + ";",
    ],
    "redirect": [
        "INSERT INTO `redirect` VALUES (8,0,'Alpha','',''),(9,0,'A','',''),(10,0,'Nowhere','',''),"
        "(11,4,'Alpha','',''),(13,0,'Paris,_Texas','','History'),(14,0,'Zürich','fr',NULL);"
    ],
    "pagelinks": [
        "INSERT INTO `pagelinks` VALUES (1,0,'Paris,_Texas',0),(1,0,'Paris_TX',0),(1,0,'A',0),"
        "(1,0,'O\\'Brien',0),(2,0,'f(a),(b)',0),(3,0,'f(a),(b)',0),(4,0,'Zürich',0);",
        "INSERT INTO `pagelinks` VALUES (5,0,'NULL',0),(5,0,'AA',0),(5,0,'Red_link',0),"
        "(5,14,'Alpha',0),(7,0,'Alpha',1),(8,0,'Alpha',0),(99,0,'Alpha',0);",
    ],
}


@pytest.fixture(scope="module")
def golden_files():
    folder = tempfile.mkdtemp(prefix="linkweave-golden-")
    paths = []
    for table, statements in GOLDEN.items():
        path = os.path.join(folder, f"goldwiki-20190301-{table}.sql.gz")
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write("\n".join(NOISE + statements) + "\n")
        paths.append(path)
    return folder, paths


def test_golden_dump_gives_expected_edges(spark, golden_files):
    folder, paths = golden_files
    lines = dumps.read_dump_files(spark, paths)
    page = dumps.dump_page_rows(lines).drop("wiki")
    redirect = dumps.dump_redirect_rows(lines).drop("wiki")
    links = dumps.dump_link_rows(lines).drop("wiki")
    assert (page.count(), redirect.count(), links.count()) == (15, 6, 14)
    assert sorted(r.page_id for r in resolve.page_direct(page).collect()) == [1, 2, 3, 4, 5, 6, 15]
    assert sorted(r.page_id for r in resolve.page_redirect(page).collect()) == list(range(8, 15))
    resolved = sorted(tuple(r) for r in resolve.redirect_resolved(page, redirect).collect())
    assert resolved == [("A", 1), ("Inter", 5), ("Paris_TX", 2)]
    got = sorted(tuple(r) for r in resolve.edges(page, redirect, links).collect())
    assert got == [(1, 1), (1, 8), (1, 99), (2, 1), (2, 1), (3, 1), (4, 2), (4, 3), (5, 4), (6, 5)]


def test_line_numbers_follow_each_file(spark, golden_files):
    _, paths = golden_files
    lines = dumps.read_dump_files(spark, paths)
    got = {(r.dump_file, r.line_no): r.line for r in lines.collect()}
    name = "goldwiki-20190301-redirect.sql.gz"
    assert got[(name, 1)] == NOISE[0]
    assert got[(name, 4)].startswith("INSERT INTO `redirect`")


def test_stored_dump_lines_spread_over_tasks(spark, golden_files, tmp_path):
    _, paths = golden_files
    read = dumps.read_dump_files(spark, paths)
    stored = dumps.store_dump_files(spark, paths, str(tmp_path / "lines"))
    assert sorted(map(tuple, stored.select(*read.columns).collect())) == sorted(map(tuple, read.collect()))
    one = stored.where("dump_file = 'goldwiki-20190301-page.sql.gz'")
    assert len(one.inputFiles()) > 1
    for table in ("page", "redirect", "pagelinks"):
        assert sorted(map(repr, dumps.dump_rows(stored, table).collect())) == sorted(
            map(repr, dumps.dump_rows(read, table).collect())
        )


def _render(value):
    if value is None:
        return "NULL"
    if isinstance(value, str):
        out = value.replace("\\", "\\\\").replace("'", "\\'").replace('"', '\\"').replace("\n", "\\n")
        return "'" + out + "'"
    return repr(value)


def test_round_trip_of_rendered_rows(spark):
    # Made-up rows for the test: awkward titles that must come back exactly.
    rows = [
        (1, 0, "a,b", 0), (2, 0, "it's", 0), (3, 0, 'say "hi"', 0), (4, 0, "back\\slash\\", 0),
        (5, 0, "f(a),(b)", 0), (6, 0, "NULL", 0), (7, None, None, 0), (8, 0, "", 0),
        (9, 0, "line\nbreak", 0), (10, 0, "東京_é", 0), (11, 0, "\\'", 0),
    ]
    line = "INSERT INTO `pagelinks` VALUES " + ",".join(
        "(" + ",".join(_render(v) for v in r) + ")" for r in rows
    ) + ";"
    lines = spark.createDataFrame([("rt-20190301-pagelinks.sql.gz", 1, line)], schemas.DUMP_LINES)
    got = dumps.dump_link_rows(lines).drop("wiki").collect()
    assert_same_bag(got, rows)


def test_dirty_tuples_are_quarantined(spark):
    # Made-up dirty statements for the test.
    text = [
        ("d-20190301-redirect.sql.gz", 1, "INSERT INTO `redirect` VALUES (1,0,'A','',''),(x,0,'B','',''),(3,0,'C','');"),
        ("d-20190301-redirect.sql.gz", 2, "INSERT INTO `redirect` (`rd_from`) VALUES (4,0,'D','',''),(5,0,'E"),
        ("d-20190301-other.sql.gz", 1, "INSERT INTO `other` VALUES (1);"),
        ("d-20190301-redirect.sql.gz", 3, "insert into `redirect` VALUES (6,0,'F','','');"),
    ]
    lines = spark.createDataFrame(text, schemas.DUMP_LINES)
    bad = sorted(tuple(r) for r in dumps.dump_quarantine(lines).collect())
    assert bad == [
        ("d-20190301-redirect.sql.gz", 1, 2, "bad_value"),
        ("d-20190301-redirect.sql.gz", 1, 3, "field_count"),
        ("d-20190301-redirect.sql.gz", 2, 2, "incomplete"),
    ]
    ok = sorted(r.rd_from for r in dumps.dump_redirect_rows(lines).collect())
    assert ok == [1, 4]


def test_megabyte_statement_parses(spark):
    # A made-up statement of about 1.5 MB.
    body = ",".join(f"({i},0,'T_{i}_,(x)\\'q',0)" for i in range(40000))
    line = f"INSERT INTO `pagelinks` VALUES {body};"
    assert len(line) > 1_000_000
    lines = spark.createDataFrame([("big-20190301-pagelinks.sql.gz", 1, line)], schemas.DUMP_LINES)
    rows = dumps.dump_link_rows(lines)
    assert rows.count() == 40000
    assert rows.where(F.col("pl_title") == "T_39999_,(x)'q").count() == 1


def test_dump_scan_fails_on_missing_file(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "dump_lines.parquet"))
    with pytest.raises(FileNotFoundError):
        dumps.dump_scan(lines, "nowiki", "20190301", "page")
    first = lines.select("dump_file").orderBy("dump_file").first()[0]
    wiki, date, table = dumpref.NAME.match(first).groups()
    got = dumps.dump_scan(lines, wiki, date, table)
    assert got.count() == lines.where(F.col("dump_file") == first).count()


def test_odd_tuples_spoil_only_themselves(spark):
    # Made-up tuples for the test, each odd in one way; every second one is plain.
    tuples = [
        "(7,0,(1),0)", "(8,0,'after parentheses',0)", "(9,0,'a\\\u2028b',0)", "(10,0,'after a line separator',0)",
        "(,0,'x',0)", "(11, 0, 'spaced', 0)", "(12,0,bare,0)", "(13,0,'f(a),(b)',0)", "(14,0,'x',0,5)", "(15,0,'last',0)",
    ]
    line = "INSERT INTO `pagelinks` VALUES " + ",".join(tuples) + ";"
    lines = spark.createDataFrame([("a-latest-pagelinks.sql.gz", 1, line)], "dump_file string, line_no long, line string")
    assert [r["tuple"] for r in dumps.dump_to_rows(lines).orderBy("tuple_no").collect()] == [t[1:-1] for t in tuples]
    kept = {r["pl_from"]: r["pl_title"] for r in dumps.dump_link_rows(lines).collect()}
    assert kept == {8: "after parentheses", 9: "a\u2028b", 10: "after a line separator", 13: "f(a),(b)", 15: "last"}
    reasons = {r["tuple_no"]: r["reason"] for r in dumps.dump_quarantine(lines).collect()}
    assert reasons == {1: "bad_value", 5: "bad_value", 6: "bad_value", 7: "bad_value", 9: "field_count"}
