"""Column handling shared by the corpus operators.

Corpora come with any extra columns. Columns are therefore picked by exact name and
position, so an extra ``TEXT`` beside ``text`` is no ambiguity, and a result column
takes the place of an input column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def pick(df: DataFrame, *names: str) -> DataFrame:
    """The columns of exactly these names; the first one where a name comes twice."""
    have = df.columns
    numbered = df.toDF(*[f"_{i}" for i in range(len(have))])
    return numbered.select(*[F.col(f"_{have.index(n)}").alias(n) for n in names])


def set_aside(df: DataFrame, *inputs: str) -> DataFrame:
    """``df`` with all columns but ``inputs`` under hidden names, so that results can't clash."""
    first = {df.columns.index(n) for n in inputs}
    return df.toDF(*[n if i in first else f"_col_{i}" for i, n in enumerate(df.columns)])


def brought_back(df: DataFrame, like: DataFrame, *inputs: str) -> DataFrame:
    """The columns of ``like`` again, after ``set_aside(like, *inputs)``."""
    return df.select(*set_aside(like, *inputs).columns).toDF(*like.columns)


def with_results(
    df: DataFrame, results: Callable[[DataFrame], dict[str, Column]], inputs: Sequence[str]
) -> DataFrame:
    """``df`` and named result columns, computed from its ``inputs``.

    ``results`` gets a DataFrame that holds the inputs under their own names, beside
    numbered copies of all columns.
    """
    have = df.columns
    numbered = df.toDF(*[f"_{i}" for i in range(len(have))])
    open_ = numbered.select("*", *[F.col(f"_{have.index(n)}").alias(n) for n in inputs])
    new = results(open_)
    taken = {n.lower() for n in new}
    kept = [F.col(f"_{i}").alias(n) for i, n in enumerate(have) if n.lower() not in taken]
    return open_.select(*kept, *[c.alias(n) for n, c in new.items()])


def map_column(
    df: DataFrame,
    names: str | Sequence[str],
    fields: str,
    start: Callable[[], Callable[..., Sequence]],
    keep_inputs: bool = True,
) -> DataFrame:
    """``df`` with result columns that Python computes from the named columns, batch by batch.

    ``fields`` declares the results as a DDL string. ``start`` runs once per task and
    returns the function from a batch's columns to one sequence per result. Rows keep
    their number and all other columns. Without ``keep_inputs`` the named columns are left
    out, which saves sending long texts back from Python.
    """
    have = df.columns
    new = T.StructType.fromDDL(fields)
    taken = {n.lower() for n in new.names}
    at = [have.index(n) for n in ([names] if isinstance(names, str) else names)]
    numbered = df.toDF(*[f"_{i}" for i in range(len(have))])
    kinds = [to_arrow_type(f.dataType) for f in new]
    kept = [i for i in range(len(have)) if keep_inputs or i not in at]
    out = [*[f"_{i}" for i in kept], *[f"r{i}" for i in range(len(new))]]
    schema = T.StructType(
        [*[numbered.schema[i] for i in kept], *[T.StructField(f"r{i}", f.dataType) for i, f in enumerate(new)]]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            made = compute(*[batch.column(i) for i in at])
            arrays = [
                x if isinstance(x, pa.Array) else pa.array(x, type=k)
                for x, k in zip(made, kinds, strict=True)
            ]
            result = pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], *arrays], names=out)
            del batch, made, arrays
            yield result
            del result
            # Workers outlive their tasks and would keep the memory of the largest batch.
            pa.default_memory_pool().release_unused()

    mapped = numbered.mapInArrow(run, schema)
    return mapped.select(
        *[F.col(f"_{i}").alias(have[i]) for i in kept if have[i].lower() not in taken],
        *[F.col(f"r{i}").alias(n) for i, n in enumerate(new.names)],
    )


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null reads as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def chunks(texts: Sequence[bytes | str], limit: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes or characters, so that working memory follows the limit, not the batch."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
