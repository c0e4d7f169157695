"""Checks of key/value exports (``title,page_id`` lines) against each other and the graph.

Exports written at different times can disagree: one title may carry different
ids in different lines, and ids go stale as pages are moved or deleted. Both
reports are grouped aggregations or joins against the one-row-per-title lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.operators import resolve, skew
from linkweave.sources import kv

UNKNOWN_TITLE = "unknown_title"
BAD_VALUE = "bad_value"
OTHER_ID = "other_id"


def kv_conflicts(kv_lines: DataFrame) -> DataFrame:
    """Keys that carry more than one distinct non-empty value, with the values ascending."""
    split = kv.kv_scan(kv_lines).where(F.col("value").isNotNull() & (F.col("value") != ""))
    per_value = split.groupBy("key", "value").agg(F.count("*").alias("n"))
    return (
        per_value.groupBy("key")
        .agg(
            F.count("*").alias("distinct_values"),
            F.sort_array(F.collect_list("value")).alias("values"),
            F.sum("n").alias("lines"),
        )
        .where(F.col("distinct_values") > 1)
        .select("key", "values", F.col("lines").cast("long").alias("lines"))
    )


def stale_kv_ids(kv_lines: DataFrame, page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Key/value lines whose value is not the id the current title map gives their key.

    ``reason``: ``unknown_title`` when the title map lacks the key, ``bad_value``
    when the value is missing or not a whole number, ``other_id`` otherwise.
    """
    lookup = resolve.title_lookup(resolve.title_map(page, redirect)).select(
        F.col("title").alias("key"), F.col("page_id").alias("current_id")
    )
    split = kv.kv_scan(kv_lines).withColumn("_id", F.col("value").try_cast("long"))
    joined = skew.lookup_join(split, lookup, "key", "left")
    reason = (
        F.when(F.col("current_id").isNull(), F.lit(UNKNOWN_TITLE))
        .when(F.col("_id").isNull(), F.lit(BAD_VALUE))
        .when(F.col("_id") != F.col("current_id"), F.lit(OTHER_ID))
    )
    return (
        joined.select("file", "line_no", "key", "value", "current_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


_KV_SPLIT = (
    "SELECT file, line_no, "
    "CASE WHEN strpos(line, ',') = 0 THEN line "
    "ELSE left(line, length(line) - strpos(reverse(line), ',')) END AS key, "
    "CASE WHEN strpos(line, ',') = 0 THEN NULL "
    "ELSE right(line, strpos(reverse(line), ',') - 1) END AS value FROM kv_lines"
)
KV_CONFLICTS_SQL = (
    f"WITH kv AS ({_KV_SPLIT}), v AS (SELECT key, value, count(*) AS n FROM kv "
    "WHERE value IS NOT NULL AND value <> '' GROUP BY key, value) "
    "SELECT key, list_sort(list(value)) AS values, CAST(sum(n) AS BIGINT) AS lines "
    "FROM v GROUP BY key HAVING count(*) > 1"
)
STALE_KV_IDS_SQL = resolve.with_resolve_ctes(
    f", kv AS ({_KV_SPLIT}) "
    "SELECT kv.file, kv.line_no, kv.key, kv.value, t.page_id AS current_id, "
    "CASE WHEN t.page_id IS NULL THEN 'unknown_title' "
    "WHEN try_cast(kv.value AS BIGINT) IS NULL THEN 'bad_value' "
    "ELSE 'other_id' END AS reason "
    "FROM kv LEFT JOIN title_lookup t ON t.title = kv.key "
    "WHERE t.page_id IS NULL OR try_cast(kv.value AS BIGINT) IS NULL "
    "OR try_cast(kv.value AS BIGINT) <> t.page_id"
)
