"""Quality classifier by importance resampling.

Two generative models of hashed word and word-pair counts describe target text (what
labels call good and not toxic) and the raw corpus. A document's importance weight is
the ratio of its probabilities under both. Documents are then drawn without
replacement in proportion to their weights: Gumbel noise is added to each log weight
and the k largest sums stay (Xie, Santurkar, Ma and Liang, "Data Selection for Language
Models via Importance Resampling", 2023).

The target model is fitted on at most ``MAX_LABELS`` labelled documents; half of them set
the model, the other half tell which weight separates target text from the rest, and k is
the number of documents in the corpus at or above that weight. The raw model counts every
document. It holds a count, under its own hash, for each n-gram that tells labelled target
text from other labelled text, and the number of all n-grams: others can't add to a weight. Tasks look n-grams up
in sorted blocks of ``GRAMS_AT_ONCE``, with one pass over the documents for each block,
usually a single one.

Defined cases: a null or empty text has no n-grams and weight 0; without labels for
both kinds of text nothing is rejected; repeated documents get equal keys and stay or
go together; a document labelled twice counts as target only if all its labels say so.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.llm.columns import as_bytes, brought_back, chunks, map_column, pick, set_aside
from linkweave.llm.hashing import WordHashes, distinct, kth_largest, mixed
from linkweave.session import cut_lineage, work_dir

MAX_LABELS = 50_000
GRAMS_AT_ONCE = 4_000_000  # at most 64 MB in a task
GRAMS_HELD = 1_000_000  # counted together in a task before they go to the shuffle
TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|[!-/:-@\[-`{-~]+")


def _grams(texts: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams, and the document (by position) of each.

    A word or pair counts once per document, so that one document's repetitions don't set
    its rate. Repetition has n-grams of its own: one for each tenth of a document's
    three-word runs that occurred before in it.
    """
    words, starts = hashes.of([TOKEN.findall(t.lower()) for t in texts])
    of = np.repeat(np.arange(len(texts)), np.diff(starts))
    pairs = words[:-1] * np.uint64(3) + words[1:]
    triples = pairs[:-1] * np.uint64(3) + words[2:]
    in_two, in_three = of[:-1] == of[1:], of[:-2] == of[2:]

    def once(values: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = np.uint64(40)
        both = distinct((docs.astype(np.uint64) << low) | (mixed(values) >> np.uint64(24)))
        return both & np.uint64((1 << 40) - 1), (both >> low).astype(np.int64)

    grams, of_grams = once(np.concatenate([words, pairs[in_two]]), np.concatenate([of, of[:-1][in_two]]))
    of_triples = of[:-2][in_three]
    all_runs = np.bincount(of_triples, minlength=len(texts))
    new_runs = np.bincount(once(triples[in_three], of_triples)[1], minlength=len(texts))
    tenths = 10 * (all_runs - new_runs) // np.maximum(all_runs, 1)
    repeats = np.concatenate([np.arange(n) for n in tenths]).astype(np.uint64)
    return np.concatenate([grams, repeats]), np.concatenate([of_grams, np.repeat(np.arange(len(texts)), tenths)])


def _count_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many labelled documents hold each n-gram, by the kind of document.

    ``key`` is twice the n-gram's hash, plus 1 for target text. Counts are partial: an
    n-gram comes again after ``GRAMS_HELD`` others.
    """
    hashes, held = WordHashes(), []

    def counted() -> Iterator[pa.RecordBatch]:
        keys = np.sort(np.concatenate(held))
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        n = np.diff(np.append(first, len(keys)))
        yield from _in_slices(key=keys[first].astype(np.int64), n=n)
        held.clear()

    for batch in batches:
        texts, target = as_bytes(batch.column(0)), np.array(batch.column(1).to_pylist(), np.uint64)
        for a, b in chunks(texts):
            grams, of = _grams(texts[a:b], hashes)
            held.append((grams << np.uint64(1)) | target[a:b][of])
            if sum(map(len, held)) >= GRAMS_HELD:
                yield from counted()
        pa.default_memory_pool().release_unused()
    if held:
        yield from counted()


def _in_slices(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    whole = pa.RecordBatch.from_pydict(columns)
    for at in range(0, len(whole), 1 << 16):
        yield whole.slice(at, 1 << 16)


def _places(known: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``grams`` are in the sorted ``known``, and where those stand in it."""
    if not len(known):
        return np.zeros(len(grams), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    found = known[at] == grams
    return found, at[found]


def _blocks(grams: DataFrame) -> Iterator[tuple[np.ndarray, ...]]:
    """The rows in blocks of about ``GRAMS_AT_ONCE``, as arrays, each sorted by ``gram``. One at least."""
    n = max(1, -(-grams.count() // GRAMS_AT_ONCE))
    for block in range(n):
        table = grams.where(F.col("gram") % n == block).orderBy("gram").toArrow()
        own, *others = [column.to_numpy() for column in table.columns]
        yield own.astype(np.uint64), *others


def count_known(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """``(gram, raw)``: how many of all ``docs`` hold each of ``grams``; the sum for all n-grams is under -1."""
    texts, counts = pick(docs, "text"), None
    for (known,) in _blocks(grams):
        shared = docs.sparkSession.sparkContext.broadcast(known)

        def count(batches, shared=shared, with_sum=counts is None):
            hashes, own, every = WordHashes(), shared.value, 0
            held = np.zeros(len(own), np.int64)
            for batch in batches:
                column = as_bytes(batch.column(0))
                for a, b in chunks(column):
                    found = _grams(column[a:b], hashes)[0]
                    held += np.bincount(_places(own, found)[1], minlength=len(own))
                    every += len(found)
                pa.default_memory_pool().release_unused()
            used = np.flatnonzero(held)
            yield from _in_slices(gram=own[used].astype(np.int64), raw=held[used])
            if with_sum:
                yield from _in_slices(gram=np.array([-1]), raw=np.array([every]))

        part = texts.mapInArrow(count, "gram long, raw long")
        counts = part if counts is None else counts.unionByName(part)
    return counts.groupBy("gram").agg(F.sum("raw").alias("raw"))


def label_sample(labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """At most ``max_labels`` rows ``(doc_id, is_target, fits)``, chosen by a hash of the id."""
    own = pick(labels, "doc_id", "quality", "toxic").where(
        "doc_id is not null and quality is not null and toxic is not null"
    )
    one = own.groupBy("doc_id").agg(((F.min("quality") > 0) & (F.max("toxic") == 0)).alias("is_target"))
    picked = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    return picked.withColumn("fits", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(2)) == 0)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fit(docs: DataFrame, sample: DataFrame, prior: float = 3.0, least: float = 1.0) -> DataFrame:
    """``(gram, log_ratio)``: log of target over raw probability of the n-grams that tell texts apart.

    The raw model covers all ``docs``, the target model those that ``fits`` marks.
    ``prior`` is a number of extra target occurrences at the raw rate. Ratios are taken
    relative to the typical one of target text among all labelled text, so that ordinary
    text of any length weighs about 0. An n-gram counts only if its rates in labelled target and other text differ by
    ``least`` (as a log) and by 2.5 standard errors: groups of copies that happen to have
    no label say nothing about quality.
    """
    of_kind = lambda kind: F.sum(F.when(F.col("key") % 2 == kind, F.col("n")).otherwise(0))
    labelled = _stored(
        pick(docs, "doc_id", "text")
        .join(F.broadcast(sample.where("fits").select("doc_id", "is_target")), "doc_id")
        .select("text", "is_target")
        .mapInArrow(_count_labelled, "key long, n long")
        .groupBy(F.shiftright("key", 1).alias("gram"))
        .agg(of_kind(1).alias("target"), of_kind(0).alias("other")),
        "labelled_ngrams",
    )
    target, other = labelled.agg(F.sum("target"), F.sum("other")).first()
    if not target or not other:
        return labelled.select("gram", F.lit(0.0).alias("log_ratio")).limit(0)
    in_target = F.col("target") + prior
    in_other = F.col("other") * (target / other) + prior
    noise = 2.5 * F.sqrt(1 / in_target + 1 / in_other)
    telling = F.abs(F.log(in_target / in_other)) >= F.greatest(F.lit(least), noise)
    in_both = (F.col("target") + F.col("other")) * (target / (target + other)) + prior
    typical = labelled.agg(F.sum(F.log(in_target / in_both) * F.col("target"))).first()[0] / target
    weighed = cut_lineage(labelled.where(telling))
    counts = cut_lineage(count_known(docs, weighed.select("gram")))
    raw = counts.where("gram = -1").first()["raw"]
    ratio = F.log(in_target / (F.col("raw") * (target / raw) + prior)) - typical
    return cut_lineage(weighed.join(counts, "gram").select("gram", ratio.alias("log_ratio")))


def _add_weights(docs: DataFrame, block: tuple[np.ndarray, ...], add: bool, keep_text: bool) -> DataFrame:
    """``docs`` weighed by these n-grams, on top of the ``log_weight`` they have if ``add``."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def start():
        hashes, (telling, ratio) = WordHashes(), shared.value

        def weigh(column: pa.Array, before: pa.Array | None = None):
            texts = as_bytes(column)
            n = np.zeros(len(texts), np.int64)
            weight = np.zeros(len(texts)) if before is None else np.array(before)
            for a, b in chunks(texts):
                grams, of = _grams(texts[a:b], hashes)
                found, at = _places(telling, grams)
                n[a:b] = np.bincount(of, minlength=b - a)
                weight[a:b] += np.bincount(of[found], weights=ratio[at], minlength=b - a)
            return n, weight

        return weigh

    inputs = ["text", "log_weight"] if add else ["text"]
    return map_column(docs, inputs, "n_grams long, log_weight double", start, keep_text)


def add_log_weights(docs: DataFrame, ratios: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_grams`` and ``log_weight``, and without their text if it isn't to be kept."""
    blocks, add = _blocks(ratios), False
    block = next(blocks)
    while block:
        following = next(blocks, None)
        docs = _add_weights(docs, block, add, keep_text or following is not None)
        if following:
            docs = cut_lineage(docs)
        block, add = following, True
    return docs


def best_cut(scored: list[tuple[float, bool]], least_kept: float = 0.99) -> float | None:
    """The weight from which on text counts as target.

    Of the weights that keep at least ``least_kept`` of the target documents, it is the one
    that best tells both kinds apart.
    """
    weights = np.array([w for w, _ in scored])
    good = np.array([t for _, t in scored], bool)
    if good.all() or not good.any():
        return None
    cuts = np.unique(weights)
    kept_good = 1 - np.searchsorted(np.sort(weights[good]), cuts) / good.sum()
    kept_bad = 1 - np.searchsorted(np.sort(weights[~good]), cuts) / (~good).sum()
    return float(cuts[np.argmax(np.where(kept_good >= least_kept, kept_good - kept_bad, -1))])


def _with_keys(docs: DataFrame, ratios: DataFrame, seed: int, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_grams``, ``log_weight`` and ``sample_key``: the weight with Gumbel noise."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    noisy = docs.withColumn("sample_key", -F.log(-F.log(uniform)))
    return add_log_weights(noisy, ratios, keep_text).withColumn("sample_key", F.col("log_weight") + F.col("sample_key"))


def _sample(
    docs: DataFrame, labels: DataFrame, max_labels: int, seed: int
) -> tuple[DataFrame, DataFrame, Column]:
    """The keys of all ``docs``, the ratios behind them, and the test that a sampled key passes."""
    sample = cut_lineage(label_sample(labels, max_labels))
    ratios = fit(docs, sample)
    keyed = _with_keys(docs, ratios, seed, keep_text=False)
    keys = cut_lineage(keyed.select("doc_id", "n_grams", "log_weight", "sample_key"))
    held_out = keys.join(F.broadcast(sample.where("not fits")), "doc_id").select("log_weight", "is_target")
    cut = best_cut([tuple(r) for r in held_out.limit(max_labels).collect()])
    lowest = None
    if cut is not None:
        k = keys.where(F.col("log_weight") >= cut).count()
        lowest = kth_largest(keys.select("sample_key"), k)
    return keys, ratios, F.lit(True) if lowest is None else F.col("sample_key") >= lowest


def resample(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS, seed: int = 0) -> DataFrame:
    """``(doc_id, n_grams, log_weight, sample_key, kept)``, one row per row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` (0 or 1)
    and ``toxic`` (0 or 1).
    """
    keys, _, is_kept = _sample(pick(docs, "doc_id", "text"), labels, max_labels, seed)
    return keys.withColumn("kept", is_kept)


def keep_quality(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS, seed: int = 0) -> DataFrame:
    """The documents that resampling keeps, with the columns of ``docs``.

    Texts are weighed once more here, which is cheaper than to store or shuffle them.
    """
    _, ratios, is_kept = _sample(pick(docs, "doc_id", "text"), labels, max_labels, seed)
    keyed = _with_keys(set_aside(docs, "doc_id", "text"), ratios, seed)
    return brought_back(keyed.where(is_kept), docs, "doc_id", "text")
