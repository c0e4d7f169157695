"""Joins and counts that stay balanced when a few keys carry most of the rows.

Many-to-one joins leave hot keys to adaptive execution, see :func:`lookup_join`. Stored
arcs, which are bucketed once and joined often, split hot sources by a count: a key is
*hot* when it alone holds at least a quarter of an average partition. The counts add up to
the row total, so at most ``4 * partitions`` keys can be hot, however large the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.session import cut_lineage

HOT_SHARE_OF_PARTITION = 0.25
SHARES_OF_PARTITION = 4


def _key_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def hot_keys(
    df: DataFrame,
    keys: str | Sequence[str],
    partitions: int | None = None,
    share_of_partition: float = HOT_SHARE_OF_PARTITION,
) -> DataFrame:
    """Non-null keys of ``df`` that hold at least ``share_of_partition`` of an average partition.

    ``share`` tells how many times that many rows a key has. At most
    ``partitions / share_of_partition`` keys qualify. The result is checkpointed, so its
    uses do not recount.
    """
    cols = _key_list(keys)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = df.count()
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    counts = df.where(present).groupBy(*cols).agg(F.count("*").alias("_rows"))
    share = F.col("_rows") / F.lit(max(total, 1) * share_of_partition / n)
    return cut_lineage(counts.select(*cols, share.alias("share")).where("share >= 1"))


def lookup_join(
    big: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``big`` with ``lookup`` (unique on ``keys``) so that Spark can split a hot key.

    Adaptive execution splits the large partitions of a join, but not where one side comes
    straight from an aggregation, as a lookup does. The hint puts a shuffle of its own
    under the lookup, which leaves the join's sides free to be split. The lookup's part is
    held as a hash table and the other side streams past it, so that a task with a hot key
    needs no memory for that key's rows.
    """
    return big.join(lookup.hint("rebalance").hint("shuffle_hash"), _key_list(keys), how)


def dealt_out(df: DataFrame, *keys: str | Column) -> DataFrame:
    """``df`` dealt out evenly by ``keys``, for aggregations with nearly one group per row.

    Combining such rows before the shuffle saves little, and holds all groups of a task in
    memory: those of a hot key, where the rows come from a join. Here a task gets its share
    of the groups only, whichever keys are hot. As it holds them all, before and after they
    are combined, the shares are a quarter of a usual partition.
    """
    return df.repartition(SHARES_OF_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
