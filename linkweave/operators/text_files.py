"""Raw key/value text files: read, sorted one by one, and searched for keys.

Only a newline ends a line, so a carriage return stays part of its line. Each file is
sorted by itself in binary order. All files are sorted together by a range sort on file
and line, in which a large file takes many tasks and many small ones share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators import positions
from linkweave.sources import kv


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """``(file, line)`` of all text files under ``root``; ``file`` is the path below it."""
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    leaf = "/" + root.rstrip("/").rpartition("/")[2] + "/"
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return text.select(F.substring_index(path, leaf, -1).alias("file"), F.col("value").alias("line"))


def sort_text_files(lines: DataFrame, out: str) -> DataFrame:
    """Sort each file and write it as text to ``out``; return ``(file, pos, line)``.

    ``out`` holds one folder per file, whose parts give the sorted file in the order of their
    names. Repeated lines are kept, and ``pos`` counts from 0 in each file.
    """
    ordered = positions.with_positions(lines.select("file", "line"), ["line"], group_cols=["file"])
    ordered.select("file", "line").write.partitionBy("file").text(out)
    return ordered


def first_hits(ordered: DataFrame, keys: DataFrame) -> DataFrame:
    """``(file, key, pos, value)``: where each key first stands in each file with a value, misses left out.

    ``keys`` holds distinct keys in its column ``key``. A null or empty value is no hit.
    """
    split = ordered.select("file", "pos", kv.split_key(F.col("line")).alias("key"), kv.split_value(F.col("line")).alias("value"))
    first = split.where("value != ''").groupBy("file", "key").agg(F.min(F.struct("pos", "value")).alias("hit"))
    return first.join(keys, "key", "left_semi").select("file", "key", "hit.pos", "hit.value")
