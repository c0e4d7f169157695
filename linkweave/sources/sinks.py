"""Sinks that never expose a partly written output.

Each writer writes into a new staging folder beside the target and moves the
finished folder into place only after Spark's job commit wrote ``_SUCCESS``. On
HDFS-like stores the move is atomic; readers either see the whole output or none.
An existing target is never overwritten.

An output that is written again and again is a folder of versions. A new version is
moved in beside the earlier ones once it is whole, and readers take the latest. At no
moment is there no output, a failed write leaves the earlier version as it is, and whoever
still reads that version can finish. Nothing is deleted; earlier versions can go as the
storage's own rules have it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T

from linkweave import session

# CSV options that read back exactly what was written: quotes are doubled rather
# than backslash-escaped, spaces are kept, a null is written as <null>, which no page
# title can hold, and an empty string as "" so that it stays empty. Lines end with \n on
# both sides, so a carriage return in the first row isn't taken for the line's end.
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "<null>",
    "lineSep": "\n",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
KEYED_ROW_GROUP_BYTES = 8 * 1024 * 1024

CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def staged_write(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Run ``write(staging_path)`` and move the committed result to the new folder ``path``.

    Raises ``FileExistsError`` when ``path`` already exists: outputs are never replaced.
    """
    path = path.rstrip("/")
    if session.path_exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")
    parent, _, leaf = path.rpartition("/")
    staging = f"{parent}/_staging-{leaf}-{uuid.uuid4().hex[:12]}"
    write(staging)
    if not session.is_complete(spark, staging):
        raise IOError(f"write to {staging} did not commit")
    session.rename(spark, staging, path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headerless CSV into the new folder ``path``; refuse to replace."""

    def run(target: str) -> None:
        df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(target)

    return staged_write(df.sparkSession, path, run)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with the same options."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    configure: Callable[[DataFrameWriter], DataFrameWriter] | None = None,
) -> str:
    """Write ``df`` as Parquet into the new folder ``path`` through a staging folder."""

    def run(target: str) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if configure is not None:
            writer = configure(writer)
        writer.parquet(target)

    return staged_write(df.sparkSession, path, run)


def write_key_ordered(df: DataFrame, path: str, key: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` range-partitioned and sorted by ``key`` so lookups skip row groups.

    Each file covers one key range and is sorted inside, so Parquet's per-row-group
    min/max statistics let a filter on ``key`` read only the groups that may match.
    """
    keys = [*partition_by, key]
    ordered = df.sortWithinPartitions(*keys)
    # Small row groups: an exact lookup reads one group of a few megabytes.
    return write_parquet(
        ordered,
        path,
        partition_by=partition_by,
        configure=lambda w: w.option("parquet.block.size", str(KEYED_ROW_GROUP_BYTES)),
    )


VERSION = "version-"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the latest whole version under ``root``; None if there is none."""
    fs, pattern = session.hadoop_fs(spark, f"{root.rstrip('/')}/{VERSION}*/_SUCCESS")
    found = [str(status.getPath().getParent().toString()) for status in fs.globStatus(pattern) or []]
    return max(found, key=lambda path: int(path.rpartition(VERSION)[2]), default=None)


def write_version(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Run ``write(staging_path)`` and make its committed result the latest version under ``root``."""
    last = latest_version(spark, root)
    number = int(last.rpartition(VERSION)[2]) + 1 if last else 1
    return staged_write(spark, f"{root.rstrip('/')}/{VERSION}{number:09d}", write)


def replace_csv(df: DataFrame, root: str) -> str:
    """Write ``df`` as headerless CSV that takes the place of what ``root`` held so far."""
    return write_version(df.sparkSession, root, lambda target: df.write.options(**CSV_OPTIONS).csv(target))


def read_latest_csv(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """What :func:`replace_csv` wrote last under ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no extract in {root}")
    return read_csv(spark, path, schema)


LINK_EXTRACT_SCHEMA = T.StructType(
    [T.StructField("pl_title", T.StringType()), T.StructField("pl_from", T.LongType())]
)
TITLE_MAP_CSV_SCHEMA = T.StructType(
    [T.StructField("title", T.StringType()), T.StructField("page_id", T.LongType())]
)


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write a title map as headerless CSV to ``path`` and read it back."""
    written = write_csv(df.select("title", "page_id"), path)
    return read_csv(df.sparkSession, written, TITLE_MAP_CSV_SCHEMA)

