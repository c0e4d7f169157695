"""Readers for the typed wiki tables stored as Parquet.

Each reader applies the table's fixed schema, so columns are matched by name and
typed explicitly instead of inferred. Parquet lets Catalyst prune columns and push
filters such as the namespace tests into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linkweave import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    schema = schemas.TABLES[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def page(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page")


def redirect(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "redirect")


def pagelinks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pagelinks")


def dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines")


def kv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kv_lines")


def path_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "path_requests")


def ns_names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ns_names")


def read_headerless_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless comma-separated rows into ``schema``'s columns, by position.

    Quotes are double quotes doubled inside a value; spaces are kept; ``\\N`` is
    null. Rows that do not fit the schema fail the read instead of passing silently.
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\\N")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
