"""Streaming jobs equal their batch versions, across stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from linkweave.operators import degrees, resolve
from linkweave.sources import dumps
from linkweave.sources import tables as T
from linkweave.streaming import batch_log
from linkweave.streaming import dumps as dump_stream
from linkweave.streaming import links as link_stream

from conftest import assert_same_bag


def _split_into_files(source: str, folder: str, parts: int) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files; return their paths."""
    table = pq.read_table(source)
    step = max(1, -(-table.num_rows // parts))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def landing(odd):
    work = tempfile.mkdtemp(prefix="linkweave-stream-")
    staged = os.path.join(work, "staged")
    os.makedirs(staged)
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    return work, staged, incoming


def _arrive(staged_paths, incoming, names):
    for path in staged_paths:
        if os.path.basename(path) in names:
            os.link(path, os.path.join(incoming, os.path.basename(path)))


def test_link_streams_survive_restart(spark, odd, landing):
    work, staged, incoming = landing
    files = _split_into_files(os.path.join(odd, "pagelinks.parquet"), staged, 4)
    names = [os.path.basename(p) for p in files]
    page, redirect = T.page(spark, odd), T.redirect(spark, odd)
    lookup = link_stream.materialized_lookup(page, redirect)
    edge_sink, edge_ck = os.path.join(work, "edges"), os.path.join(work, "edges-ck")
    count_sink, count_ck = os.path.join(work, "counts"), os.path.join(work, "counts-ck")

    def run_both():
        links = link_stream.link_stream(spark, incoming, max_files_per_trigger=1)
        link_stream.start_link_resolution(links, lookup, edge_sink, edge_ck).awaitTermination()
        links = link_stream.link_stream(spark, incoming, max_files_per_trigger=1)
        link_stream.start_in_degree(links, lookup, count_sink, count_ck).awaitTermination()

    _arrive(files, incoming, names[:2])
    run_both()
    _arrive(files, incoming, names[2:])
    run_both()
    run_both()

    batch_edges = resolve.edges(page, redirect, T.pagelinks(spark, odd))
    assert_same_bag(link_stream.read_edge_sink(spark, edge_sink).collect(), batch_edges.collect())
    want = degrees.in_degree(batch_edges).select("page_id", "links")
    assert_same_bag(link_stream.read_in_degree(spark, count_sink).collect(), want.collect())


def test_dump_stream_survives_restart(spark, odd, landing):
    work, staged, incoming = landing
    files = _split_into_files(os.path.join(odd, "dump_lines.parquet"), staged, 5)
    names = [os.path.basename(p) for p in files]
    rows_sink, bad_sink, ck = (os.path.join(work, n) for n in ("rows", "bad", "ck"))

    def run():
        lines = dump_stream.dump_line_stream(spark, incoming, max_files_per_trigger=2)
        dump_stream.start_link_ingest(lines, rows_sink, bad_sink, ck).awaitTermination()

    _arrive(files, incoming, names[:3])
    run()
    _arrive(files, incoming, names[3:])
    run()
    run()

    lines = T.dump_lines(spark, odd)
    assert_same_bag(dump_stream.read_link_rows(spark, rows_sink).collect(), dumps.dump_link_rows(lines).collect())
    want_bad = [r for r in dumps.dump_quarantine(lines).collect() if "pagelinks" in r.dump_file]
    assert_same_bag(dump_stream.read_rejects(spark, bad_sink).collect(), want_bad)


def test_replayed_batch_counts_once_and_all_are_one_scan(spark, tmp_path):
    root = str(tmp_path / "log")
    for batch_id, page_id in ((0, 10), (1, 11), (1, 11), (2, 12)):
        rows = spark.createDataFrame([(page_id, 5)], link_stream.IN_DEGREE_SCHEMA)
        batch_log.write_batch(rows, root, batch_id)
    log = batch_log.read_batches(spark, root, link_stream.IN_DEGREE_SCHEMA)
    assert sorted(map(tuple, log.collect())) == [(10, 5, 0), (11, 5, 1), (12, 5, 2)]
    assert log._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
