"""Session-level helpers: the shared checkpoint folder, fresh work folders and files.

Jobs that cut lineage or stage outputs write under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so a lost executor
never takes a finished intermediate table with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: linkweave needs a folder shared by all "
            "executors for checkpoints and staged outputs"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/linkweave/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    Reliable checkpoints survive executor loss, unlike local checkpoints, and keep
    the plan of iterative jobs short.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def bucketed_table(
    df: DataFrame, keys: Sequence[str], buckets: int, name: str
) -> Iterator[DataFrame]:
    """Write ``df`` once as a table bucketed and sorted by ``keys``; yield a reader of it.

    Joins on ``keys`` with the same number of partitions then read the table in
    place: only the other side is shuffled, however often the join runs. The files
    live in a new folder under the shared checkpoint folder; the catalog entry is
    external and is dropped on exit, which leaves the files as they are.
    """
    spark = df.sparkSession
    table = f"linkweave_{name}_{uuid.uuid4().hex[:12]}"
    (
        df.repartition(buckets, *keys)
        .write.bucketBy(buckets, *keys)
        .sortBy(*keys)
        .option("path", work_dir(spark, name))
        .saveAsTable(table)
    )
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds output whose Spark job committed (``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a finished folder into place; on HDFS-like stores this is atomic."""
    fs, jsrc = hadoop_fs(spark, src)
    _, jdst = hadoop_fs(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise IOError(f"could not move {src} to {dst}")


def exact_glob(path: str) -> str:
    """A glob pattern that matches exactly ``path``.

    File stream sources take folders or globs; wrapping the last character in a
    class turns a single file into a glob of one.
    """
    path = path.rstrip("/")
    special = set("*?[]{}\\")
    if not path or path[-1] in special:
        raise ValueError(f"cannot make an exact glob of {path!r}")
    return f"{path[:-1]}[{path[-1]}]"
