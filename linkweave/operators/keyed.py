"""Sorted tables, positions and keyed lookups.

Sorting is a range-partitioned sort (Spark spills to disk as needed), and the
position of every row comes from :mod:`linkweave.operators.positions`, so no step
funnels the table through one task. A keyed table is stored range-partitioned and
sorted by its key; an exact lookup is a filter that Parquet statistics push down
to the few row groups whose key range can hold the key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.operators import positions, resolve
from linkweave.sources import kv, sinks

DEFAULT_POSITIONS = (0, 1, -1, -2, 10**9)


def sort_table(titles: DataFrame, order: Sequence[str] = ("title", "page_id")) -> DataFrame:
    """Rows of ``titles`` with their 0-based position in ascending ``order``, duplicates kept."""
    return positions.with_positions(titles, list(order)).select("pos", *titles.columns)


def sort_lines(lines: DataFrame) -> DataFrame:
    """Lines ``(line)`` with their 0-based position in ascending binary order."""
    return positions.with_positions(lines.select("line"), ["line"]).select("pos", "line")


def merge_sorted(kv_lines: DataFrame, prefix: str = "sorted/") -> DataFrame:
    """Merge the already sorted run files (names starting with ``prefix``) into one order.

    Runs arrive as rows, so the merge is the same range sort as :func:`sort_lines`;
    each run's own order is not needed for the result and is not trusted.
    """
    return sort_lines(kv_lines.where(F.col("file").startswith(prefix)))


def merge_sorted_tables(tables: Iterable[DataFrame], order: Sequence[str]) -> DataFrame:
    """Merge several tables with the same columns into one sorted table with positions."""
    merged = reduce(DataFrame.unionByName, tables)
    return positions.with_positions(merged, list(order))


def write_sorted(sorted_df: DataFrame, path: str, key: str = "pos") -> str:
    """Write a positioned table as one ordered output: part files in key order."""
    return sinks.write_key_ordered(sorted_df, path, key)


def row_at(sorted_lines: DataFrame, requested: Iterable[int] = DEFAULT_POSITIONS) -> DataFrame:
    """The lines at the requested positions; negative positions count from the end.

    ``sorted_lines`` holds ``(pos, line)``. The line count comes from one aggregate,
    and the positions become a pushed-down ``IN`` filter.
    """
    wanted = sorted({int(p) for p in requested})
    total = sorted_lines.count()
    resolved = {p: (p if p >= 0 else total + p) for p in wanted}
    hits = {p: q for p, q in resolved.items() if 0 <= q < total}
    spark = sorted_lines.sparkSession
    schema = T.StructType(
        [T.StructField("requested", T.LongType()), T.StructField("pos", T.LongType())]
    )
    asked = spark.createDataFrame([(p, q) for p, q in sorted(hits.items())], schema)
    rows = sorted_lines.where(F.col("pos").isin(sorted(set(hits.values())) or [-1]))
    line = F.col("line")
    return F.broadcast(asked).join(rows, "pos").select(
        "requested", "pos", "line", kv.split_key(line).alias("key"), kv.split_value(line).alias("value")
    )


def keyed_title_table(titles: DataFrame) -> DataFrame:
    """The title map reduced to one id per title, with each title's position."""
    reduced = resolve.title_lookup(titles)
    return positions.with_positions(reduced, ["title"]).select("title", "page_id", "pos")


def store_keyed_table(titles: DataFrame, path: str) -> str:
    """Write :func:`keyed_title_table` ordered by title, for fast lookups."""
    return sinks.write_key_ordered(keyed_title_table(titles), path, "title")


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("title", "page_id", "pos")


def lookup_key(keyed: DataFrame, key: str | None) -> DataFrame:
    """The row whose title equals ``key`` exactly; a miss or a null key gives no row."""
    if key is None:
        return keyed.where(F.lit(False))
    return keyed.where(F.col("title") == F.lit(key))


def lookup_keys(
    keys: DataFrame,
    keyed: DataFrame,
    key_col: str = "key",
    low: int | None = None,
    high: int | None = None,
) -> DataFrame:
    """One row per key with its id and position, both null on a miss.

    With ``low`` and/or ``high``, only rows at positions in ``low..high`` count as
    hits; the bounds become a pushed-down filter on the stored positions.
    """
    table = keyed.select(F.col("title").alias(key_col), "page_id", "pos")
    if low is not None:
        table = table.where(F.col("pos") >= low)
    if high is not None:
        table = table.where(F.col("pos") <= high)
    return keys.select(key_col).join(table, key_col, "left")


def linked_title_keys(pagelinks: DataFrame) -> DataFrame:
    """Distinct non-null titles that content links name."""
    return (
        resolve.links_main(pagelinks)
        .where(F.col("pl_title").isNotNull())
        .select(F.col("pl_title").alias("key"))
        .distinct()
    )


def sort_and_lookup(kv_lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Sort key/value lines, then look keys up among them.

    A line is a hit for a key when its key matches exactly and its value is
    non-empty (``0`` is a hit). Per key: the smallest hit value and the smallest hit
    position, both null on a miss.
    """
    ordered = sort_lines(kv_lines)
    line = F.col("line")
    split = ordered.select("pos", kv.split_key(line).alias("key"), kv.split_value(line).alias("value"))
    hits = (
        split.where(F.col("value").isNotNull() & (F.col("value") != ""))
        .groupBy("key")
        .agg(F.min("value").alias("value"), F.min("pos").alias("pos"))
    )
    return keys.select("key").join(hits, "key", "left").select("key", "value", "pos")


SORT_LINES_SQL = "SELECT row_number() OVER (ORDER BY line) - 1 AS pos, line FROM kv_lines"
MERGE_SORTED_SQL = (
    "SELECT row_number() OVER (ORDER BY line) - 1 AS pos, line FROM kv_lines "
    "WHERE starts_with(file, 'sorted/')"
)
SORT_TABLE_SQL = resolve.with_resolve_ctes(
    "SELECT row_number() OVER (ORDER BY title, page_id) - 1 AS pos, title, page_id FROM title_map"
)
KEYED_TABLE_SQL = resolve.with_resolve_ctes(
    "SELECT title, page_id, row_number() OVER (ORDER BY title) - 1 AS pos FROM title_lookup"
)
LOOKUP_KEYS_SQL = resolve.with_resolve_ctes(
    "SELECT k.key, t.page_id, t.pos FROM "
    "(SELECT DISTINCT pl_title AS key FROM links_main WHERE pl_title IS NOT NULL) k "
    "LEFT JOIN (SELECT title, page_id, row_number() OVER (ORDER BY title) - 1 AS pos "
    "FROM title_lookup) t ON t.title = k.key"
)
SORT_AND_LOOKUP_SQL = (
    "WITH s AS (SELECT row_number() OVER (ORDER BY line) - 1 AS pos, line FROM kv_lines), "
    "kv AS (SELECT pos, CASE WHEN strpos(line, ',') = 0 THEN line "
    "ELSE left(line, length(line) - strpos(reverse(line), ',')) END AS key, "
    "CASE WHEN strpos(line, ',') = 0 THEN NULL "
    "ELSE right(line, strpos(reverse(line), ',') - 1) END AS value FROM s), "
    "h AS (SELECT key, min(value) AS value, min(pos) AS pos FROM kv "
    "WHERE value IS NOT NULL AND value <> '' GROUP BY key) "
    "SELECT k.key, h.value, h.pos FROM "
    "(SELECT DISTINCT source_title AS key FROM path_requests WHERE source_title IS NOT NULL) k "
    "LEFT JOIN h ON h.key = k.key"
)

ROW_AT_SQL = (
    "WITH s AS (SELECT row_number() OVER (ORDER BY line) - 1 AS pos, line FROM kv_lines), "
    "n AS (SELECT count(*) AS n FROM s), "
    "req AS (SELECT CAST(unnest([0, 1, -1, -2, 1000000000]) AS BIGINT) AS requested) "
    "SELECT r.requested, s.pos, s.line, "
    "CASE WHEN strpos(s.line, ',') = 0 THEN s.line "
    "ELSE left(s.line, length(s.line) - strpos(reverse(s.line), ',')) END AS key, "
    "CASE WHEN strpos(s.line, ',') = 0 THEN NULL "
    "ELSE right(s.line, strpos(reverse(s.line), ',') - 1) END AS value "
    "FROM req r CROSS JOIN n JOIN s "
    "ON s.pos = CASE WHEN r.requested >= 0 THEN r.requested ELSE n.n + r.requested END"
)
LOOKUP_KEY_SQL = resolve.with_resolve_ctes(
    "SELECT t.title, t.page_id, t.pos FROM "
    "(SELECT title, page_id, row_number() OVER (ORDER BY title) - 1 AS pos FROM title_lookup) t "
    "WHERE t.title = (SELECT source_title FROM path_requests ORDER BY request_id LIMIT 1)"
)
