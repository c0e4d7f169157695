"""Links arriving as a stream: resolve them to edges, keep running in-link counts.

The title lookup (one row per title, smallest id) is built once from the fixed
page and redirect tables and checkpointed, so each micro-batch joins against the
materialized lookup instead of recomputing it. Both jobs keep their progress in a
checkpoint folder, so a restarted query resumes after the last finished batch.

One title may be the target of a large share of all links. Edges are resolved batch by batch
as ordinary joins, in which Spark splits such a title over several tasks (a join inside
the stream's own plan can't be split). Counts are kept per title, added up within tasks
first, and only the counts of a batch are joined with the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linkweave import schemas, session
from linkweave.operators import resolve, skew
from linkweave.streaming import batch_log

EDGE_SCHEMA = T.StructType(
    [T.StructField("to_id", T.LongType()), T.StructField("from_id", T.LongType())]
)
IN_DEGREE_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("links", T.LongType())]
)

TITLE_COUNT_SCHEMA = T.StructType([*IN_DEGREE_SCHEMA.fields, T.StructField("pl_title", T.StringType())])


def link_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream pagelinks rows from Parquet files arriving under ``path`` (a folder or a file)."""
    reader = spark.readStream.schema(schemas.PAGELINKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = session.exact_glob(path) if session.is_file(spark, path) else path
    return reader.parquet(source)


def materialized_lookup(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """The title lookup of the fixed tables, computed once and checkpointed."""
    lookup = resolve.title_lookup(resolve.title_map(page, redirect))
    return session.cut_lineage(lookup.withColumnRenamed("title", "pl_title"))


def _start(stream: DataFrame, emit, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(emit)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_link_resolution(
    links: DataFrame, lookup: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append resolved edges to the batch log at ``sink``; exactly once through ``checkpoint``."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        edges = skew.lookup_join(batch, lookup, "pl_title").select(
            F.col("page_id").alias("to_id"), F.col("pl_from").alias("from_id")
        )
        batch_log.write_batch(edges, sink, batch_id)

    return _start(resolve.links_main(links), emit, checkpoint, available_now)


def read_edge_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The edges of all batches that a link-resolution query committed."""
    return batch_log.read_batches(spark, sink, EDGE_SCHEMA).drop("batch_id")


def start_in_degree(
    links: DataFrame, lookup: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running count of resolved links per title, with the page that the title leads to.

    The counts live in Spark's checkpointed state store; each batch's changed counts
    go to the batch log at ``sink``.
    """
    counts = resolve.links_main(links).where("pl_title is not null").groupBy("pl_title").agg(F.count("*").alias("links"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        known = batch.join(lookup, "pl_title").select(*TITLE_COUNT_SCHEMA.fieldNames())
        batch_log.write_batch(known, sink, batch_id)

    return _start(counts, emit, checkpoint, available_now, "update")


def read_in_degree(spark: SparkSession, sink: str) -> DataFrame:
    """Latest count per page from the batch log: the sum over the titles that lead to it."""
    log = batch_log.read_batches(spark, sink, TITLE_COUNT_SCHEMA)
    latest = log.groupBy("page_id", "pl_title").agg(F.max_by("links", "batch_id").alias("links"))
    return latest.groupBy("page_id").agg(F.sum("links").alias("links"))
