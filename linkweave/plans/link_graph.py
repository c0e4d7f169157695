"""The whole link-graph job, from dump lines or typed tables to a title map and edges.

Stages, each written once and reused by reruns (see :mod:`linkweave.plans.stages`):

1. ``page``, ``redirect``, ``pagelinks``: decode each table's dumps into typed rows
   per wiki, with rejected tuples and per-file counts beside them;
2. ``redirect_resolved``: alias titles with their one-hop target ids, per wiki;
3. ``title_map``: direct pages plus resolved redirects, per wiki, range-partitioned
   and sorted by title with each row's position;
4. ``edges``: every resolvable content link as ``(to_id, from_id)``, per wiki.

Wikis never mix: every join carries the wiki as part of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave import schemas
from linkweave.operators import positions, resolve
from linkweave.plans.stages import Stages
from linkweave.session import cut_lineage
from linkweave.sources import dumps, sinks

WIKI = ["wiki"]
STAGE_ORDER = ("page", "redirect", "pagelinks", "redirect_resolved", "title_map", "edges")


def ingest_table(dump_lines: DataFrame, table: str, path: str) -> None:
    """Decode one table's dumps once and write rows, rejects and per-file counts.

    The decoded tuples go to the shared checkpoint folder for the three writes, so a lost
    executor takes none of them with it.
    """
    schema = schemas.DUMP_TABLES[table]
    decoded = cut_lineage(dumps.decoded_tuples(dump_lines, table))
    ok = F.col("reason").isNull()
    rows = decoded.where(ok).select("wiki", *schema.fieldNames())
    rows.write.mode("errorifexists").partitionBy("wiki").parquet(f"{path}/rows")
    decoded.where(~ok).select("dump_file", "line_no", "tuple_no", "reason").write.mode(
        "errorifexists"
    ).parquet(f"{path}/rejects")
    decoded.groupBy("dump_file").agg(
        F.count_if(ok).alias("tuples_ok"), F.count_if(~ok).alias("tuples_rejected")
    ).write.mode("errorifexists").parquet(f"{path}/counts")


def read_rows(spark: SparkSession, stage_path: str, table: str) -> DataFrame:
    schema = schemas.DUMP_TABLES[table]
    return spark.read.parquet(f"{stage_path}/rows").select("wiki", *schema.fieldNames())


def write_title_map(titles: DataFrame, path: str, scope: Sequence[str] = WIKI) -> None:
    """Write a title map per scope, ordered by title then id, with each row's position."""
    ranked = positions.with_positions(titles, ["title", "page_id"], group_cols=list(scope))
    ordered = ranked.select(*scope, "pos", "title", "page_id").sortWithinPartitions(
        *scope, "title", "page_id"
    )
    writer = ordered.write.mode("errorifexists")
    if scope:
        writer = writer.partitionBy(*scope)
    writer.parquet(path)


class LinkGraphJob:
    """Run the stages of the job under ``root``; stop after ``until`` if given."""

    def __init__(self, spark: SparkSession, dump_lines: DataFrame, root: str):
        self.spark = spark
        self.dump_lines = dump_lines
        self.stages = Stages(spark, root)
        self.paths: dict[str, str] = {}

    def _table(self, table: str) -> str:
        return self.stages.run(table, lambda p: ingest_table(self.dump_lines, table, p))

    def _redirect_resolved(self, path: str) -> None:
        page = read_rows(self.spark, self.paths["page"], "page")
        redirect = read_rows(self.spark, self.paths["redirect"], "redirect")
        resolved = resolve.redirect_resolved(page, redirect, WIKI)
        resolved.write.mode("errorifexists").partitionBy("wiki").parquet(path)

    def _title_map(self, path: str) -> None:
        page = read_rows(self.spark, self.paths["page"], "page")
        resolved = self.spark.read.parquet(self.paths["redirect_resolved"])
        titles = resolve.page_direct(page, WIKI).unionByName(resolved.select("wiki", "title", "page_id"))
        write_title_map(titles, path)

    def _edges(self, path: str) -> None:
        links = resolve.links_main(read_rows(self.spark, self.paths["pagelinks"], "pagelinks"), WIKI)
        titles = self.spark.read.parquet(self.paths["title_map"]).select("wiki", "title", "page_id")
        edge_rows = resolve.resolve_links(links, titles, WIKI)
        edge_rows.write.mode("errorifexists").partitionBy("wiki").parquet(path)

    def run(self, until: str | None = None) -> dict[str, str]:
        if until is not None and until not in STAGE_ORDER:
            raise ValueError(f"unknown stage {until!r}; stages are {STAGE_ORDER}")
        # Nothing is read or planned for a stage that is finished.
        builders = {
            "redirect_resolved": self._redirect_resolved, "title_map": self._title_map, "edges": self._edges,
        }
        for name in STAGE_ORDER:
            build = builders.get(name)
            self.paths[name] = self.stages.run(name, build) if build else self._table(name)
            if name == until:
                break
        return dict(self.paths)


def link_graph(
    spark: SparkSession, dump_lines: DataFrame, root: str, until: str | None = None
) -> dict[str, str]:
    """Run (or resume) the whole job under ``root``; return the finished stage paths."""
    return LinkGraphJob(spark, dump_lines, root).run(until)


def read_edges(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return spark.read.parquet(paths["edges"]).select("wiki", "to_id", "from_id")


def read_title_map(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return spark.read.parquet(paths["title_map"]).select("wiki", "pos", "title", "page_id")


def read_redirect_resolved(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return spark.read.parquet(paths["redirect_resolved"]).select("wiki", "title", "page_id")


def ingest_report(spark: SparkSession, dump_lines: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Per dump file: wiki, table, line counts and valid and rejected tuple counts."""
    lines = dumps.with_file_parts(
        dump_lines.groupBy("dump_file").agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("line").startswith("INSERT INTO")).alias("insert_lines"),
        )
    )
    counts = None
    for table in ("page", "redirect", "pagelinks"):
        c = spark.read.parquet(f"{paths[table]}/counts")
        counts = c if counts is None else counts.unionByName(c)
    return lines.join(counts, "dump_file", "left").select(
        "dump_file",
        "wiki",
        "table_name",
        "lines",
        "insert_lines",
        F.coalesce("tuples_ok", F.lit(0)).alias("tuples_ok"),
        F.coalesce("tuples_rejected", F.lit(0)).alias("tuples_rejected"),
    )


def read_quarantine(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    parts = [spark.read.parquet(f"{paths[t]}/rejects") for t in ("page", "redirect", "pagelinks")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def link_graph_tables(
    page: DataFrame, redirect: DataFrame, pagelinks: DataFrame, root: str
) -> tuple[str, str]:
    """Build and write the title map (ordered by title) and the edge list of typed tables.

    The title map folder must not exist yet; both outputs are staged and moved into
    place only when committed. Returns (title map path, edge list path).
    """
    titles = resolve.title_map(page, redirect)
    title_path = sinks.staged_write(
        page.sparkSession, f"{root}/title_map", lambda p: write_title_map(titles, p, scope=())
    )
    stored = page.sparkSession.read.parquet(title_path).select("title", "page_id")
    edge_rows = resolve.resolve_links(resolve.links_main(pagelinks), stored)
    edge_path = sinks.write_parquet(edge_rows, f"{root}/edges")
    return title_path, edge_path
