"""Global sort positions without a single-partition window.

``Window.orderBy`` with no partitioning would pull every row into one task. Here
the rows are range-partitioned on the sort key and sorted within each partition;
each row's index inside its partition is read from ``monotonically_increasing_id``
(partition index in the upper bits, row index in the lower 33). One aggregate of
one row per partition gives each partition's size, and a running sum over those
rows gives each partition's offset. Position = offset + index.

Range bounds come from sampling, so the partitioned data is checkpointed to the
shared checkpoint folder before the sizes are counted: both passes then read the
same partitions, and a lost executor cannot re-sample different bounds.

With ``group_cols`` positions restart at 0 in every group (for example per wiki).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkweave.session import cut_lineage

_ROW_BITS = 33


def sorted_partitions(
    df: DataFrame, order: Sequence[str], group_cols: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` by (groups, order); add ``_part`` and ``_local`` indexes."""
    # A per-row id as the last key lets the range bounds fall inside a long run of
    # equal rows, so one very frequent value cannot fill one partition; equal rows
    # may take their consecutive positions in any order.
    keys = [*group_cols, *order, "_tie"]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = tied.repartitionByRange(n, *keys).sortWithinPartitions(*keys).drop("_tie")
    mono = F.monotonically_increasing_id()
    return ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", mono - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)
    )


def add_positions(
    ordered: DataFrame, group_cols: Sequence[str] = (), pos_col: str = "pos"
) -> DataFrame:
    """Positions for rows from :func:`sorted_partitions` that were already materialized."""
    groups = list(group_cols)
    sizes = ordered.groupBy(*groups, "_part").agg(
        F.count("*").alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *groups, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    pos: Column = F.col("_offset") + F.col("_local") - F.col("_first")
    return (
        ordered.join(F.broadcast(offsets), [*groups, "_part"])
        .withColumn(pos_col, pos.cast("long"))
        .drop("_part", "_local", "_first", "_offset")
    )


def with_positions(
    df: DataFrame,
    order: Sequence[str],
    group_cols: Sequence[str] = (),
    pos_col: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with a 0-based position in ascending (binary) order of ``order``.

    Rows equal in every sort column take consecutive positions in any order. The
    offsets table has one row per (group, partition), so the broadcast is bounded
    by the partition count, not by the data.
    """
    ordered = cut_lineage(sorted_partitions(df, order, group_cols, partitions))
    return add_positions(ordered, group_cols, pos_col)
