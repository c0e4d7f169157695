"""URL filters by a sort-merge range join.

A rule allows or blocks the pages of a host and its subdomains whose path starts with the
rule's path; the longest rule that fits a page wins. Hosts are written in reverse, so a
page of ``a.example.org`` lies under the keys ``org``, ``org.example`` and
``org.example.a``. Under one key, a rule's path is an interval of the sorted paths, and
intervals are nested or apart. Rules and pages are sorted together, and one sweep keeps a
stack of the rules that are open: the top one is the longest that fits.

Keys without rules are dropped before the sort. A key with many pages is dealt out over
several tasks in proportion to its pages, each with that key's rules.

Defined cases: a url that is null or has no ``://`` has an empty host and path; a page that
no rule fits gets ``DEFAULT``; of two rules for the same place the blocking one holds; of
rules of equal length for different hosts the one that sorts last; repeated rows get the
same answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.llm.columns import set_aside, with_results

DEFAULT = "allow"
PAGES_PER_TASK = 100_000
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The host in lower case: what follows the first ``://`` up to a ``/``, ``?`` or ``#``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), upper, upper.lower())


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page the last rule still open, from rows sorted by key, share and path."""
    place, open_ = None, []
    for batch in batches:
        hosts, paths, rules, verdicts = [], [], [], []
        rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
        for key, share, path, host, rule, verdict in rows:
            if (key, share) != place:
                place, open_ = (key, share), []
            while open_ and not path.startswith(open_[-1][0]):
                open_.pop()
            if rule is not None:
                open_.append((path, rule, verdict))
            elif open_:
                hosts.append(host)
                paths.append(path)
                rules.append(open_[-1][1])
                verdicts.append(open_[-1][2])
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.string()) for x in (hosts, paths, rules, verdicts)], names=["host", "path", "rule", "verdict"]
        )


def matched_rules(places: DataFrame, rules: DataFrame, pages_per_task: int = PAGES_PER_TASK) -> DataFrame:
    """``(host, path, rule, verdict)`` for the distinct ``places`` (host, path) that a rule fits."""
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    keyed = rules.select(
        _reversed(F.col("host")).alias("key"), "path", F.concat("host", "path").alias("rule"), "verdict"
    )
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    labels = F.slice(F.reverse(F.split("host", r"\.")), 1, deepest)
    keys = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, F.lit(1), i + 1), "."))
    pages = places.select("host", "path", F.explode(keys).alias("key"))
    shares = (
        pages.groupBy("key")
        .agg(F.ceil(F.count("*") / pages_per_task).cast("int").alias("shares"))
        .join(keyed.select("key").distinct(), "key", "left_semi")
    )
    share = F.pmod(F.xxhash64("host", "path"), F.col("shares")).cast("int")
    none = F.lit(None).cast("string")
    under = pages.join(shares.hint("rebalance"), "key").select(
        "key", share.alias("share"), "path", "host", none.alias("rule"), none.alias("verdict")
    )
    copies = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    opened = keyed.join(shares, "key").select("key", copies, "path", none.alias("host"), "rule", "verdict")
    ordered = (
        under.unionByName(opened)
        .repartition("key", "share")
        .sortWithinPartitions("key", "share", "path", F.col("rule").isNull())
    )
    found = ordered.mapInArrow(_sweep, "host string, path string, rule string, verdict string")
    longest = F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best")
    return found.groupBy("host", "path").agg(longest).select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``pages`` has a ``url``; ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).
    """
    hidden = set_aside(pages, "url")
    split = with_results(hidden, lambda df: {"host": url_host(df["url"]), "path": url_path(df["url"])}, ["url"])
    found = matched_rules(split.select("host", "path").where("host != ''").distinct(), rules)
    results = ["host", "path", "rule", "verdict"]
    kept = {h: n for h, n in zip(hidden.columns, pages.columns, strict=True) if n.lower() not in results}
    return (
        split.join(found.hint("rebalance"), ["host", "path"], "left")
        .withColumn("verdict", F.coalesce("verdict", F.lit(DEFAULT)))
        .select(*kept, *results)
        .toDF(*kept.values(), *results)
    )
