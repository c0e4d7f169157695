"""An exactly-once sink for ``foreachBatch``: one committed folder per micro-batch.

Each micro-batch writes into a staging folder and moves it into place as
``batch-<id>-<attempt>`` once Spark committed it. If a query stops after the move
but before its checkpoint records the batch, the restarted query replays the same
batch from the same offsets and state, producing an equal second folder. Readers
keep one folder per batch id, so replays are never counted twice and no folder is
ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave import session
from linkweave.sources import sinks


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    path = f"{root.rstrip('/')}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    return sinks.write_parquet(df, path)


def committed_batches(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(batch id, folder)`` for one committed folder per batch id, in batch order."""
    fs, pattern = session.hadoop_fs(spark, f"{root.rstrip('/')}/batch-*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    chosen: dict[int, str] = {}
    for status in found:
        folder = status.getPath().getParent()
        name = folder.getName()
        batch = int(name.split("-")[1])
        path = str(folder.toString())
        if batch not in chosen or path < chosen[batch]:
            chosen[batch] = path
    return sorted(chosen.items())


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed batches as one DataFrame with a ``batch_id`` column, read in one scan."""
    batches = committed_batches(spark, root)
    if not batches:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("long")).where(F.lit(False))
    batch_id = F.regexp_extract("_metadata.file_path", r"/batch-(\d+)-[0-9a-f]+/[^/]+$", 1)
    return (
        spark.read.schema(schema)
        .parquet(*[path for _, path in batches])
        .withColumn("batch_id", batch_id.cast("long"))
    )
