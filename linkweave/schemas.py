"""Typed schemas of the wiki tables, in the column order of the database dumps."""

from __future__ import annotations

from pyspark.sql import types as T

PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("page_namespace", T.IntegerType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("page_restrictions", T.StringType()),
        T.StructField("page_is_redirect", T.IntegerType()),
        T.StructField("page_is_new", T.IntegerType()),
        T.StructField("page_random", T.DoubleType()),
        T.StructField("page_touched", T.StringType()),
        T.StructField("page_links_updated", T.StringType()),
        T.StructField("page_latest", T.LongType()),
        T.StructField("page_len", T.LongType()),
        T.StructField("page_content_model", T.StringType()),
        T.StructField("page_lang", T.StringType()),
    ]
)

REDIRECT = T.StructType(
    [
        T.StructField("rd_from", T.LongType()),
        T.StructField("rd_namespace", T.IntegerType()),
        T.StructField("rd_title", T.StringType()),
        T.StructField("rd_interwiki", T.StringType()),
        T.StructField("rd_fragment", T.StringType()),
    ]
)

PAGELINKS = T.StructType(
    [
        T.StructField("pl_from", T.LongType()),
        T.StructField("pl_namespace", T.IntegerType()),
        T.StructField("pl_title", T.StringType()),
        T.StructField("pl_from_namespace", T.IntegerType()),
    ]
)

DUMP_LINES = T.StructType(
    [
        T.StructField("dump_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

KV_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PATH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("source_title", T.StringType()),
        T.StructField("target_title", T.StringType()),
        T.StructField("max_hops", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

NS_NAMES = T.StructType(
    [
        T.StructField("ns_id", T.IntegerType()),
        T.StructField("ns_name", T.StringType()),
        T.StructField("is_content", T.BooleanType()),
    ]
)

# The tables a dump file can hold, keyed by the table part of its file name.
DUMP_TABLES = {"page": PAGE, "redirect": REDIRECT, "pagelinks": PAGELINKS}

TABLES = {
    "page": PAGE,
    "redirect": REDIRECT,
    "pagelinks": PAGELINKS,
    "dump_lines": DUMP_LINES,
    "kv_lines": KV_LINES,
    "path_requests": PATH_REQUESTS,
    "ns_names": NS_NAMES,
}
