"""Dump lines arriving as a stream, decoded into typed link rows and a quarantine.

Each dump line is a whole statement, so lines decode independently and no state
crosses micro-batches. A batch is decoded once, then its valid rows and its
rejected tuples go to two batch logs; the query's checkpoint records which
batches finished, so a restart neither loses nor repeats a tuple.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linkweave import schemas, session
from linkweave.sources import dumps
from linkweave.streaming import batch_log

LINK_ROW_SCHEMA = T.StructType([T.StructField("wiki", T.StringType()), *schemas.PAGELINKS.fields])
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("dump_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("tuple_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)


def dump_line_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``(dump_file, line_no, line)`` rows from Parquet files under ``path``."""
    reader = spark.readStream.schema(schemas.DUMP_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = session.exact_glob(path) if session.is_file(spark, path) else path
    return reader.parquet(source)


def start_link_ingest(
    lines: DataFrame, rows_sink: str, rejects_sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Decode pagelinks statements of each batch into the two batch logs."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        decoded = session.cut_lineage(dumps.decoded_tuples(batch, "pagelinks"))
        ok = F.col("reason").isNull()
        batch_log.write_batch(decoded.where(ok).select(*LINK_ROW_SCHEMA.fieldNames()), rows_sink, batch_id)
        batch_log.write_batch(decoded.where(~ok).select(*REJECT_SCHEMA.fieldNames()), rejects_sink, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_link_rows(spark: SparkSession, rows_sink: str) -> DataFrame:
    return batch_log.read_batches(spark, rows_sink, LINK_ROW_SCHEMA).drop("batch_id")


def read_rejects(spark: SparkSession, rejects_sink: str) -> DataFrame:
    return batch_log.read_batches(spark, rejects_sink, REJECT_SCHEMA).drop("batch_id")
