"""Sorted and searched text files, and outputs that are replaced, checked against plain Python."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkweave.functions import mysql
from linkweave.operators import text_files
from linkweave.sources import dumps, sinks
from linkweave.sources import tables as T

# Made-up lines for the test: carriage returns, commas in keys, missing values, repeats.
FILES = {
    "sorted/run-1.csv": ["b,1", "a,b,2", "a\r,3", "a\r,3", "", ",", "é,5\r", "a,b,", "Z,0"],
    "export/x y%20+.csv": ["b,9", "b,8", "no comma", "a,b,7"],
    "one.csv": ["b,1"],
}


def test_sorted_text_files_and_first_hits(spark, tmp_path):
    for name, lines in FILES.items():
        path = tmp_path / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\n" for line in lines).encode())
    read = text_files.read_text_files(spark, str(tmp_path / "raw"))
    ordered = text_files.sort_text_files(read, str(tmp_path / "sorted"))
    want = {name: sorted(lines, key=str.encode) for name, lines in FILES.items()}
    got = {name: [] for name in want}
    for row in sorted(ordered.collect(), key=lambda r: r.pos):
        assert row.pos == len(got[row.file])
        got[row.file].append(row.line)
    assert got == want
    parts = sorted(path for path in (tmp_path / "sorted" / "file=one.csv").iterdir() if path.name.startswith("part-"))
    assert b"".join(p.read_bytes() for p in parts) == b"b,1\n"
    keys = ["b", "a,b", "a\r", "é", "Z", "", "missing", "no comma"]
    hits = text_files.first_hits(ordered, spark.createDataFrame([(k,) for k in keys], "key string"))
    expected = set()
    for name, lines in want.items():
        for key in keys:
            own = [(i, line.rpartition(",")[2]) for i, line in enumerate(lines) if "," in line and line.rpartition(",")[0] == key]
            own = [hit for hit in own if hit[1]]
            expected |= {(name, key, *own[0])} if own else set()
    assert {tuple(r) for r in hits.collect()} == expected


def test_an_extract_is_replaced_whole_or_not_at_all(spark, tmp_path):
    root = str(tmp_path / "extract")
    titles = ["a,b", 'q"x', "back\\", "two\nlines", " out ", "NULL", "\\N", "", None, "\r"]
    first = spark.createDataFrame([(t, i) for i, t in enumerate([*titles, *titles])], sinks.LINK_EXTRACT_SCHEMA)
    second = first.where("pl_from < 10")
    with pytest.raises(FileNotFoundError):
        sinks.read_latest_csv(spark, root, sinks.LINK_EXTRACT_SCHEMA)
    rows = lambda df: sorted(map(str, map(tuple, df.collect())))
    read = lambda: sinks.read_latest_csv(spark, root, sinks.LINK_EXTRACT_SCHEMA)
    sinks.replace_csv(first, root)
    still_reading = read()
    sinks.replace_csv(second, root)
    assert rows(read()) == rows(second) and rows(still_reading) == rows(first)
    failing = first.select(F.raise_error(F.lit("stopped on purpose")).cast("string").alias("pl_title"), "pl_from")
    with pytest.raises(Exception, match="stopped on purpose"):
        sinks.replace_csv(failing, root)
    assert rows(read()) == rows(second)


def test_fields_of_a_tuple_are_split_once(spark, odd):
    plan = dumps.dump_link_rows(T.dump_lines(spark, odd))._jdf.queryExecution().optimizedPlan().toString()
    # Once in the tuples, and once for the row of a tuple that was cut off, which has no text.
    assert 1 <= plan.count(mysql.FIELD) <= 2


def test_stored_dump_files_are_read_once(spark, tmp_path, odd):
    import gzip

    path = os.path.join(tmp_path, "w-20190301-page.sql.gz")
    with gzip.open(path, "wt") as f:
        f.write("-- made up\nINSERT INTO `page` VALUES (1);\n\nlast\n")
    stored = dumps.store_dump_files(spark, [path], str(tmp_path / "lines"))
    assert "gz" not in stored._jdf.queryExecution().executedPlan().toString()
    assert [(r.line_no, r.line[:4]) for r in sorted(stored.collect(), key=lambda r: r.line_no)] == [
        (1, "-- m"), (2, "INSE"), (3, ""), (4, "last")
    ]
