"""Named jobs over a folder of Parquet tables, one function per report.

Each function takes a SparkSession and the folder holding the tables (``page``,
``redirect``, ``pagelinks``, ``dump_lines``, ``kv_lines``, ``path_requests``,
``ns_names``, one ``<name>.parquet`` each) and returns the report as a DataFrame.
Jobs that write outputs put them in a new folder under the session's shared
checkpoint folder and return what they wrote, read back.

Where a report takes a parameter that the tables do not fix (a title, a dump file),
the job derives it from the tables, as documented on each function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave import session
from linkweave.operators import (
    approx,
    chains,
    components,
    degrees,
    exports,
    keyed,
    paths,
    quality,
    ranking,
    resolve,
    similar,
)
from linkweave.plans import link_graph as graph_job
from linkweave.sources import dumps, kv, sinks
from linkweave.sources import tables as T
from linkweave.streaming import dumps as dump_stream
from linkweave.streaming import links as link_stream


def _graph_inputs(spark: SparkSession, folder: str):
    return T.page(spark, folder), T.redirect(spark, folder), T.pagelinks(spark, folder)


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return resolve.edges(*_graph_inputs(spark, folder))


# Namespace filters and link resolution.


def content_pages(spark: SparkSession, folder: str) -> DataFrame:
    return resolve.content_pages(T.page(spark, folder))


def page_direct(spark: SparkSession, folder: str) -> DataFrame:
    return resolve.page_direct(T.page(spark, folder))


def page_redirect(spark: SparkSession, folder: str) -> DataFrame:
    return resolve.page_redirect(T.page(spark, folder))


def redirect_main(spark: SparkSession, folder: str) -> DataFrame:
    return resolve.redirect_main(T.redirect(spark, folder))


def links_main(spark: SparkSession, folder: str) -> DataFrame:
    return resolve.links_main(T.pagelinks(spark, folder))


def redirect_targets(spark: SparkSession, folder: str) -> DataFrame:
    return resolve.redirect_targets(T.page(spark, folder), T.redirect(spark, folder))


def redirect_resolved(spark: SparkSession, folder: str) -> DataFrame:
    return resolve.redirect_resolved(T.page(spark, folder), T.redirect(spark, folder))


def title_map(spark: SparkSession, folder: str) -> DataFrame:
    return resolve.title_map(T.page(spark, folder), T.redirect(spark, folder))


def edges(spark: SparkSession, folder: str) -> DataFrame:
    return _edges(spark, folder)


def adjacency_export(spark: SparkSession, folder: str) -> DataFrame:
    """The link graph as neighbour lists, written in vertex order and read back."""
    ordered = degrees.adjacency(_edges(spark, folder)).repartitionByRange("vertex").sortWithinPartitions("vertex")
    return spark.read.parquet(sinks.write_parquet(ordered, session.work_dir(spark, "adjacency")))


# Graph metrics.


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.in_degree(_edges(spark, folder))


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.out_degree(_edges(spark, folder))


def top_linked_pages(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.top_linked_pages(_edges(spark, folder), T.page(spark, folder))


def dead_end_pages(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.dead_end_pages(T.page(spark, folder), _edges(spark, folder))


def orphan_pages(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.orphan_pages(T.page(spark, folder), _edges(spark, folder))


def distinct_edges(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.distinct_edges(_edges(spark, folder))


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.reciprocal_links(_edges(spark, folder))


def self_links(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.self_links(_edges(spark, folder))


def repeated_edges(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.repeated_edges(_edges(spark, folder))


def red_links(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.red_links(*_graph_inputs(spark, folder))


def link_resolution_rate(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.link_resolution_rate(*_graph_inputs(spark, folder))


def edges_titled(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.edges_titled(*_graph_inputs(spark, folder))


def page_rank(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.page_rank(_edges(spark, folder))


def page_closeness(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.page_closeness(_edges(spark, folder))


def related_pages(spark: SparkSession, folder: str) -> DataFrame:
    return similar.related_pages(_edges(spark, folder))


# Redirect and title health.


def near_title_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that links name but no page has, with the existing titles that they probably mean."""
    missing = degrees.red_links(*_graph_inputs(spark, folder)).select("title", "links")
    return similar.near_title_matches(missing, resolve.title_map(T.page(spark, folder), T.redirect(spark, folder)))


def redirect_resolution_rate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.redirect_resolution_rate(T.page(spark, folder), T.redirect(spark, folder))


def broken_redirects(spark: SparkSession, folder: str) -> DataFrame:
    return quality.broken_redirects(T.page(spark, folder), T.redirect(spark, folder))


def double_redirects(spark: SparkSession, folder: str) -> DataFrame:
    return quality.double_redirects(T.page(spark, folder), T.redirect(spark, folder))


def redirect_pages_without_row(spark: SparkSession, folder: str) -> DataFrame:
    return quality.redirect_pages_without_row(T.page(spark, folder), T.redirect(spark, folder))


def stray_redirect_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stray_redirect_rows(T.page(spark, folder), T.redirect(spark, folder))


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_titles(T.page(spark, folder), T.redirect(spark, folder))


def namespace_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.namespace_link_counts(T.pagelinks(spark, folder), T.ns_names(spark, folder))


def interwiki_redirects(spark: SparkSession, folder: str) -> DataFrame:
    return quality.interwiki_redirects(T.page(spark, folder), T.redirect(spark, folder))


# Approximate statistics.


def approx_distinct_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_link_targets(T.pagelinks(spark, folder))


def approx_in_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_in_degree_quantiles(_edges(spark, folder))


def approx_top_linked(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_linked(T.pagelinks(spark, folder))


# Dump files.


def _first_dump_file(spark: SparkSession, folder: str) -> tuple[str, str, str]:
    """Wiki, date and table of the dump file whose name sorts first."""
    lines = dumps.with_file_parts(T.dump_lines(spark, folder).select("dump_file").distinct())
    first = lines.where(F.col("wiki").isNotNull()).orderBy("dump_file").first()
    if first is None:
        raise FileNotFoundError(f"no dump files in {folder}")
    return first["wiki"], first["dump_date"], first["table_name"]


def dump_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of one dump file; the file is the one whose name sorts first."""
    wiki, date, table = _first_dump_file(spark, folder)
    return dumps.dump_scan(T.dump_lines(spark, folder), wiki, date, table)


def dump_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.dump_to_rows(T.dump_lines(spark, folder))


def dump_page_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.dump_page_rows(T.dump_lines(spark, folder))


def dump_redirect_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.dump_redirect_rows(T.dump_lines(spark, folder))


def dump_link_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.dump_link_rows(T.dump_lines(spark, folder))


def dump_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.dump_quarantine(T.dump_lines(spark, folder))


def _graph_job(spark: SparkSession, folder: str, name: str, until: str | None = None):
    lines = T.dump_lines(spark, folder)
    return lines, graph_job.link_graph(spark, lines, session.work_dir(spark, name), until)


def dump_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all dumps into typed per-wiki tables and a quarantine; report per file."""
    lines, paths = _graph_job(spark, folder, "dump_ingest", until="pagelinks")
    return graph_job.ingest_report(spark, lines, paths)


def dump_redirect_resolution(spark: SparkSession, folder: str) -> DataFrame:
    _, paths = _graph_job(spark, folder, "dump_redirect_resolution", until="redirect_resolved")
    return graph_job.read_redirect_resolved(spark, paths)


def dump_title_map(spark: SparkSession, folder: str) -> DataFrame:
    _, paths = _graph_job(spark, folder, "dump_title_map", until="title_map")
    return graph_job.read_title_map(spark, paths)


def link_graph(spark: SparkSession, folder: str) -> DataFrame:
    _, paths = _graph_job(spark, folder, "link_graph")
    return graph_job.read_edges(spark, paths)


def link_graph_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job up to the title map, then rerun it whole in the same folder.

    The rerun reuses the finished ingest, redirect and title-map stages and builds
    only the edge list.
    """
    lines = T.dump_lines(spark, folder)
    root = session.work_dir(spark, "link_graph_resume")
    graph_job.link_graph(spark, lines, root, until="title_map")
    paths = graph_job.link_graph(spark, lines, root)
    return graph_job.read_edges(spark, paths)


def link_graph_tables(spark: SparkSession, folder: str) -> DataFrame:
    root = session.work_dir(spark, "link_graph_tables")
    _, edge_path = graph_job.link_graph_tables(*_graph_inputs(spark, folder), root)
    return spark.read.parquet(edge_path).select("to_id", "from_id")


# Key/value lines, sorting and keyed lookups.


def kv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return kv.kv_scan(T.kv_lines(spark, folder))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    return kv.row_count(T.kv_lines(spark, folder))


def _stored_sorted_lines(spark: SparkSession, folder: str) -> DataFrame:
    ordered = keyed.sort_lines(T.kv_lines(spark, folder))
    path = keyed.write_sorted(ordered, session.work_dir(spark, "sort_lines"))
    return spark.read.parquet(path).select("pos", "line")


def sort_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All key/value lines in one ascending binary order, written once and read back."""
    return _stored_sorted_lines(spark, folder)


def merge_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.merge_sorted(T.kv_lines(spark, folder))


def sort_table(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.sort_table(resolve.title_map(T.page(spark, folder), T.redirect(spark, folder)))


def row_at(spark: SparkSession, folder: str) -> DataFrame:
    """Lines at positions 0, 1, -1, -2 and 10^9 of the stored sorted lines."""
    return keyed.row_at(_stored_sorted_lines(spark, folder))


def _stored_keyed_table(spark: SparkSession, folder: str) -> DataFrame:
    titles = resolve.title_map(T.page(spark, folder), T.redirect(spark, folder))
    path = keyed.store_keyed_table(titles, session.work_dir(spark, "keyed_title_table"))
    return keyed.read_keyed_table(spark, path)


def keyed_table_sink(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_keyed_table(spark, folder)


def _first_requested_source(spark: SparkSession, folder: str) -> str | None:
    first = T.path_requests(spark, folder).orderBy("request_id").select("source_title").first()
    return None if first is None else first["source_title"]


def lookup_key(spark: SparkSession, folder: str) -> DataFrame:
    """Look up, in the stored keyed title table, the source title of the first path request."""
    return keyed.lookup_key(_stored_keyed_table(spark, folder), _first_requested_source(spark, folder))


def lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    keys = keyed.linked_title_keys(T.pagelinks(spark, folder))
    return keyed.lookup_keys(keys, _stored_keyed_table(spark, folder))


def kv_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return exports.kv_conflicts(T.kv_lines(spark, folder))


def stale_kv_ids(spark: SparkSession, folder: str) -> DataFrame:
    return exports.stale_kv_ids(T.kv_lines(spark, folder), T.page(spark, folder), T.redirect(spark, folder))


def sort_and_lookup(spark: SparkSession, folder: str) -> DataFrame:
    requests = T.path_requests(spark, folder)
    keys = requests.where(F.col("source_title").isNotNull()).select(
        F.col("source_title").alias("key")
    ).distinct()
    return keyed.sort_and_lookup(T.kv_lines(spark, folder), keys)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the title map as headerless CSV to a new folder and read it back."""
    titles = resolve.title_map(T.page(spark, folder), T.redirect(spark, folder))
    return sinks.csv_round_trip(titles, session.work_dir(spark, "title_map_csv"))


# Paths, distances and components.


def _first_known_request(spark: SparkSession, folder: str, column: str) -> str | None:
    """The ``column`` title of the first path request (by id) whose title the map knows."""
    titles = resolve.title_lookup(
        resolve.title_map(T.page(spark, folder), T.redirect(spark, folder))
    ).select(F.col("title").alias(column))
    first = (
        T.path_requests(spark, folder)
        .join(titles, column, "left_semi")
        .orderBy("request_id")
        .select(column)
        .first()
    )
    return None if first is None else first[column]


def link_path(spark: SparkSession, folder: str) -> DataFrame:
    """A shortest path, within 6 links, between the titles of the first path request."""
    first = T.path_requests(spark, folder).orderBy("request_id").first()
    page, redirect, pagelinks = _graph_inputs(spark, folder)
    source = first["source_title"] if first else None
    target = first["target_title"] if first else None
    return paths.link_path(
        resolve.edges(page, redirect, pagelinks), resolve.title_map(page, redirect), source, target
    )


def link_path_batch(spark: SparkSession, folder: str) -> DataFrame:
    page, redirect, pagelinks = _graph_inputs(spark, folder)
    return paths.link_path_batch(
        resolve.edges(page, redirect, pagelinks),
        resolve.title_map(page, redirect),
        T.path_requests(spark, folder),
    )


def link_path_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Every path request answered with the titles of the pages on its path."""
    page, redirect, pagelinks = _graph_inputs(spark, folder)
    return paths.link_path_titles(
        resolve.edges(page, redirect, pagelinks),
        resolve.title_map(page, redirect),
        T.path_requests(spark, folder),
        page,
    )


def path_lengths(spark: SparkSession, folder: str) -> DataFrame:
    page, redirect, pagelinks = _graph_inputs(spark, folder)
    return paths.path_lengths(
        resolve.edges(page, redirect, pagelinks),
        resolve.title_map(page, redirect),
        T.path_requests(spark, folder),
    )


def hop_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distances from the first requested source title that the title map knows."""
    page, redirect, pagelinks = _graph_inputs(spark, folder)
    source = _first_known_request(spark, folder, "source_title")
    return paths.hop_distances(
        resolve.edges(page, redirect, pagelinks), resolve.title_map(page, redirect), source
    )


def reverse_hop_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distances toward the first requested target title that the title map knows."""
    page, redirect, pagelinks = _graph_inputs(spark, folder)
    target = _first_known_request(spark, folder, "target_title")
    return paths.hop_distances(
        resolve.edges(page, redirect, pagelinks), resolve.title_map(page, redirect), target, reverse=True
    )


def hop_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return paths.hop_histogram(hop_distances(spark, folder))


def weakly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return components.weakly_connected_components(_edges(spark, folder))


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return components.strongly_connected_components(_edges(spark, folder))


def redirect_chains(spark: SparkSession, folder: str) -> DataFrame:
    return chains.redirect_chains(T.page(spark, folder), T.redirect(spark, folder))


def redirect_chain_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return chains.redirect_chain_lengths(redirect_chains(spark, folder))


# Streams.


def link_stream_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the pagelinks table through link resolution into a new edge table."""
    root = session.work_dir(spark, "link_stream_resolve")
    lookup = link_stream.materialized_lookup(T.page(spark, folder), T.redirect(spark, folder))
    links = link_stream.link_stream(spark, T.table_path(folder, "pagelinks"))
    query = link_stream.start_link_resolution(links, lookup, f"{root}/edges", f"{root}/checkpoint")
    query.awaitTermination()
    return link_stream.read_edge_sink(spark, f"{root}/edges")


def in_degree_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the pagelinks table into running in-link counts and read the final counts."""
    root = session.work_dir(spark, "in_degree_stream")
    lookup = link_stream.materialized_lookup(T.page(spark, folder), T.redirect(spark, folder))
    links = link_stream.link_stream(spark, T.table_path(folder, "pagelinks"))
    query = link_stream.start_in_degree(links, lookup, f"{root}/counts", f"{root}/checkpoint")
    query.awaitTermination()
    return link_stream.read_in_degree(spark, f"{root}/counts")


def dump_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the dump lines into typed link rows and a quarantine; return the link rows."""
    root = session.work_dir(spark, "dump_stream_ingest")
    lines = dump_stream.dump_line_stream(spark, T.table_path(folder, "dump_lines"))
    query = dump_stream.start_link_ingest(
        lines, f"{root}/rows", f"{root}/quarantine", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return dump_stream.read_link_rows(spark, f"{root}/rows")
