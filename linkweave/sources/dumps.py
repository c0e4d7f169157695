"""MySQL dump files as DataFrames: scan, split statements into tuples, decode tuples.

A dump is named ``<wiki>-<date>-<table>.sql.gz``, with a date such as ``20190301`` or
``latest``, and held either as raw gzip
text (read with :func:`read_dump_files`) or as a table of lines with columns
``dump_file``, ``line_no`` and ``line``. Only lines starting with ``INSERT INTO``
carry data. Each such line holds many tuples; they are split with one anchored
regular expression per line and exploded, so the work spreads over all tasks
that hold statement lines, and no line or file passes through the driver.

A tuple is valid when it has exactly as many fields as its table's schema and
every field fits its column type. Invalid tuples are kept with a reason:
``incomplete`` (cut off by the end of the line), ``field_count`` or ``bad_value``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave import schemas
from linkweave.functions import mysql

FILE_NAME = r"^(.+)-([0-9A-Za-z]+)-([A-Za-z_]+)\.sql\.gz$"

INCOMPLETE = "incomplete"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def with_file_parts(df: DataFrame, file_col: str = "dump_file") -> DataFrame:
    """Add ``wiki``, ``dump_date`` and ``table_name`` parsed from the dump file name."""
    name = F.col(file_col)

    def part(i: int):
        value = F.regexp_extract(name, FILE_NAME, i)
        return F.when(value != "", value)

    return df.withColumn("wiki", part(1)).withColumn("dump_date", part(2)).withColumn(
        "table_name", part(3)
    )


def dump_file_name(wiki: str, date: str, table: str) -> str:
    return f"{wiki}-{date}-{table}.sql.gz"


def _placed_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(dump_file, line, _row)``: within a file, ``_row`` rises by one from line to line."""
    text = spark.read.text(list(paths) if not isinstance(paths, str) else paths)
    return text.select(
        F.regexp_extract("_metadata.file_path", r"([^/]+)$", 1).alias("dump_file"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_row"),
    )


def _numbered(lines: DataFrame) -> DataFrame:
    """Replace ``_row`` by the line number, counted from 1 in each file.

    The first rows are one small row per file, joined back by broadcast.
    """
    firsts = lines.groupBy("dump_file").agg(F.min("_row").alias("_first"))
    return lines.join(F.broadcast(firsts), "dump_file").withColumn("line_no", F.col("_row") - F.col("_first") + 1)


def read_dump_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read raw gzip dump files into ``(dump_file, line_no, line)``.

    Spark decompresses ``.gz`` itself. A gzip file cannot be split, so each file is
    read in order by one task, and a line's number is its place in that task, counted from the
    file's first row. Finding the first rows reads the files once more; a job
    on many or large dumps is better off with :func:`store_dump_files`.
    """
    return _numbered(_placed_lines(spark, paths)).select("dump_file", "line_no", "line")


def store_dump_files(spark: SparkSession, paths: str | Sequence[str], out: str) -> DataFrame:
    """Read gzip dumps once and store their lines under the new folder ``out``, by table.

    One task has to unzip a whole file, but not to decode it: the lines are spread over
    all tasks, and a job on one table reads that table's lines only. Lines are stored with
    their place in the task that read them, and numbered from the stored places.
    """
    lines = with_file_parts(_placed_lines(spark, paths)).drop("wiki", "dump_date")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines.repartition(tasks, "dump_file", "_row").write.partitionBy("table_name").parquet(out)
    return _numbered(spark.read.parquet(out)).select("dump_file", "line_no", "line", "table_name")


def dump_scan(dump_lines: DataFrame, wiki: str, date: str, table: str) -> DataFrame:
    """The lines of one dump file, found by wiki, date and table, unchanged.

    Raises ``FileNotFoundError`` when no line belongs to the named file.
    """
    name = dump_file_name(wiki, date, table)
    lines = dump_lines.where(F.col("dump_file") == name).select("dump_file", "line_no", "line")
    if lines.isEmpty():
        raise FileNotFoundError(f"no dump file named {name}")
    return lines


def statement_lines(dump_lines: DataFrame) -> DataFrame:
    """Lines that start with ``INSERT INTO`` (case-sensitive)."""
    return dump_lines.where(F.col("line").startswith(mysql.INSERT_PREFIX))


def _tuples_with_cut(dump_lines: DataFrame, fields: bool = False) -> DataFrame:
    """Every complete tuple of every statement, plus one row per cut-off tuple.

    Columns: dump_file, line_no, tuple_no, tuple (null for a cut-off tuple), cut, and
    ``fields`` if asked for. Fields are split before the tuples become rows, so that each is
    split once, however many filters and columns later use them.
    """
    lines = statement_lines(dump_lines).select(
        "dump_file", "line_no", mysql.values_text(F.col("line")).alias("_values")
    )
    matched = lines.select(
        "dump_file",
        "line_no",
        mysql.tuple_matches(F.col("_values")).alias("_matches"),
        "_values",
    ).select(
        "dump_file",
        "line_no",
        "_matches",
        mysql.has_cut_tuple(F.col("_values"), F.col("_matches")).alias("_cut"),
    )
    split = (lambda body: [mysql.split_fields(body).alias("fields")]) if fields else (lambda body: [])
    row = lambda body, cut: F.struct(body.alias("tuple"), F.lit(cut).alias("cut"), *split(body))
    bodies = F.transform(F.transform("_matches", mysql.tuple_body), lambda body: row(body, False))
    cut_row = F.array(row(F.lit(None).cast("string"), True))
    every = F.when(F.col("_cut"), F.concat(bodies, cut_row)).otherwise(bodies)
    return matched.select("dump_file", "line_no", F.posexplode(every).alias("_i", "_t")).select(
        "dump_file",
        "line_no",
        (F.col("_i") + 1).cast("int").alias("tuple_no"),
        *[F.col(f"_t.{name}") for name in ("tuple", "cut", *(["fields"] if fields else []))],
    )


def dump_to_rows(dump_lines: DataFrame) -> DataFrame:
    """One row per complete tuple: dump_file, line_no, tuple_no (1-based), tuple text."""
    return _tuples_with_cut(dump_lines).where(~F.col("cut")).select(
        "dump_file", "line_no", "tuple_no", "tuple"
    )


def _decoded(tuples: DataFrame, schema: T.StructType) -> DataFrame:
    """Decode tuple text into ``schema``'s columns and a ``reason`` (null when valid)."""
    values, fits = [], []
    for i, field in enumerate(schema.fields):
        value, ok = mysql.decode_field(F.get(F.col("fields"), i), field.dataType)
        values.append(value.alias(field.name))
        fits.append(ok)
    all_fit = fits[0]
    for ok in fits[1:]:
        all_fit = all_fit & ok
    reason = (
        F.when(F.col("cut"), F.lit(INCOMPLETE))
        .when(F.size("fields") != len(schema.fields), F.lit(FIELD_COUNT))
        .when(~mysql.fields_cover(F.col("tuple"), F.col("fields")) | ~all_fit, F.lit(BAD_VALUE))
    )
    keep = [c for c in tuples.columns if c not in ("tuple", "cut", "fields")]
    return tuples.select(*keep, *values, reason.alias("reason"))


def decoded_tuples(dump_lines: DataFrame, table: str) -> DataFrame:
    """All tuples of ``table``'s dump files, decoded, with wiki and ``reason``."""
    schema = schemas.DUMP_TABLES[table]
    # Keep only this table's files before any statement is split.
    stored_by_table = "table_name" in dump_lines.columns
    name = F.col("table_name") if stored_by_table else F.regexp_extract("dump_file", FILE_NAME, 3)
    own = dump_lines.where(name == table)
    tuples = with_file_parts(_tuples_with_cut(own, fields=True))
    return _decoded(tuples, schema)


def dump_rows(dump_lines: DataFrame, table: str) -> DataFrame:
    """Typed rows of every valid tuple of ``table`` (page, redirect or pagelinks), with wiki."""
    schema = schemas.DUMP_TABLES[table]
    return decoded_tuples(dump_lines, table).where(F.col("reason").isNull()).select(
        "wiki", *schema.fieldNames()
    )


def dump_page_rows(dump_lines: DataFrame) -> DataFrame:
    return dump_rows(dump_lines, "page")


def dump_redirect_rows(dump_lines: DataFrame) -> DataFrame:
    return dump_rows(dump_lines, "redirect")


def dump_link_rows(dump_lines: DataFrame) -> DataFrame:
    return dump_rows(dump_lines, "pagelinks")


def dump_quarantine(dump_lines: DataFrame) -> DataFrame:
    """Every tuple of the three tables that cannot become a typed row, with the reason."""
    rejected = None
    for table in schemas.DUMP_TABLES:
        bad = decoded_tuples(dump_lines, table).where(F.col("reason").isNotNull()).select(
            "dump_file", "line_no", "tuple_no", "reason"
        )
        rejected = bad if rejected is None else rejected.unionByName(bad)
    return rejected
