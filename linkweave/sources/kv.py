"""Key/value text lines of the form ``key,value``, split at the last comma.

Keys may contain commas, values never do. A line with no comma has the whole line
as its key and a null value. Nothing is trimmed, case-folded or normalized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_comma(line: Column) -> Column:
    """1-based position of the last comma in ``line``, 0 when there is none."""
    from_end = F.instr(F.reverse(line), ",")
    return F.when(from_end > 0, F.length(line) - from_end + 1).otherwise(F.lit(0))


def split_key(line: Column) -> Column:
    at = last_comma(line)
    return F.when(at > 0, F.substring(line, F.lit(1), at - 1)).otherwise(line)


def split_value(line: Column) -> Column:
    at = last_comma(line)
    return F.when(at > 0, F.substring(line, at + 1, F.length(line)))


def kv_scan(kv_lines: DataFrame) -> DataFrame:
    """Each line of ``(file, line_no, line)`` split into ``key`` and ``value``."""
    line = F.col("line")
    return kv_lines.select("file", "line_no", split_key(line).alias("key"), split_value(line).alias("value"))


def read_kv_text(spark, path: str) -> DataFrame:
    """Read ``key,value`` text files into ``(file, line)`` rows."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file"), F.col("value").alias("line")
    )


def row_count(kv_lines: DataFrame) -> DataFrame:
    """Number of lines in each file, repeated lines counted each time."""
    return kv_lines.groupBy("file").agg(F.count("*").alias("n"))


KV_SCAN_SQL = (
    "SELECT file, line_no, "
    "CASE WHEN strpos(line, ',') = 0 THEN line "
    "ELSE left(line, length(line) - strpos(reverse(line), ',')) END AS key, "
    "CASE WHEN strpos(line, ',') = 0 THEN NULL "
    "ELSE right(line, strpos(reverse(line), ',') - 1) END AS value FROM kv_lines"
)
ROW_COUNT_SQL = "SELECT file, count(*) AS n FROM kv_lines GROUP BY file"
