"""Byte pairs against the tiktoken library, runs against a search of all periods, whitening against numpy."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from linkweave.llm import byte_pairs, periodic_runs, whitening

ODD = [None, "", " \n ", "one", "é\u2028🙂 \x00 ½² \x1c\x85x <|endoftext|>", "word " * 20_000]


def rows_by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_byte_pairs_equal_the_library_and_round_trip(documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = byte_pairs.read_ranks(f.read())
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    own = random.Random(2)
    letters = "".join(own.choice("etaoinshrdlu") for _ in range(5000))
    texts = ["Hello,  world's\n\tdef f(x): return x + 12345", letters[:199], letters, "東京" * 300, "=" * 3000 + "a" * 999, *ODD]
    encoded = byte_pairs.encode_bytes(documents(*texts, texts[0]))
    got = rows_by_id(byte_pairs.decode_bytes(encoded))
    assert {"TEXT2", "kept"} <= set(encoded.columns)
    for i, text in enumerate([*texts, texts[0]]):
        assert np.frombuffer(got[i]["tokens"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(got[i]["decoded"]).decode() == (text or "")
    assert byte_pairs.encode_bytes(documents()).count() == 0
    missing = encoded.limit(1).withColumn("tokens", F.lit(None).cast("binary"))
    assert bytes(byte_pairs.decode_bytes(missing).first()["decoded"]) == b""


def all_runs(words, least_words=6, least_rounds=4):
    """``(start, length, period)`` by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // least_rounds + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_words, least_rounds * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_a_search_of_all_periods(documents):
    own, texts = random.Random(4), []
    for _ in range(400):
        words = [own.choice("a b c d é"[: 2 * own.randrange(1, 6)].split()) for _ in range(own.randrange(1, 80))]
        start, period = own.randrange(len(words)), own.randrange(1, 9)
        texts.append(" ".join(words[:start] + [words[start + (i % period) % (len(words) - start)] for i in range(own.randrange(60))]))
    texts += ["x y " * 3000, *ODD]
    found = periodic_runs.find_runs(documents(*texts, texts[-1])).withColumn("best", periodic_runs.strongest(F.col("runs")))
    for i, row in rows_by_id(found).items():
        words = (row["text"] or "").encode().split()
        runs = all_runs(words) if len(words) < 5000 else [(0, len(words), 1 + (b"y" in words))]
        assert [tuple(r) for r in row["runs"]] == runs, texts[i]
        gone = {w for s, n, p in runs for w in range(s + p, s + n)}
        assert row["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (row["best"] and (row["best"]["start"], row["best"]["length"], row["best"]["period"])) == best
    assert periodic_runs.find_runs(documents()).count() == 0


def test_whitened_vectors_have_unit_covariance(spark):
    own = np.random.default_rng(3)
    vectors = own.normal(size=(300, 8)) * [9, 5, 5, 3, 2, 1, 1, 0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(300, None, "x"), (301, [1.0] * 7 + [None], "x"), (302, [float("nan")] * 8, "x"), (303, [float("inf")] * 8, "x")]
    rows += [rows[0], (None, [1.0] * 8, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, N string")
    got = whitening.whiten(table, components=7).toPandas()
    x = np.floor(64 * np.array([*vectors, vectors[0], [1.0] * 8])) + 1_000_000
    n = len(x)
    assert len(got) == 7 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    for k in range(7):
        part = got[got.component == k + 1]
        assert np.allclose(np.sort(np.abs(part.whitened)), np.sort(np.abs(want[:, k])), atol=1e-9)
        assert np.allclose(part.explained, values[7 - k] / values.sum())
    whole = (n * x - x.sum(axis=0)).astype(int)
    assert sorted(got[got.component == 1].deviation) == sorted((whole**2).sum(axis=1).tolist())
    assert whitening.whiten(table.limit(0)).count() == 0 and whitening.whiten(table.where("vec_id = 5")).count() == 0
    with pytest.raises(Exception, match="length"):
        whitening.whiten(table.unionByName(spark.createDataFrame([(9, [1.0], "x")], table.schema))).collect()


@pytest.mark.parametrize("gap", [1e-3, 1e-8, 1e-12, 0.0])
def test_close_eigenvalues_are_told_apart(gap):
    own = np.random.default_rng(5)
    basis = np.linalg.qr(own.normal(size=(40, 40)))[0]
    values = np.linspace(100, 1, 40)
    values[5:8] = values[6] * np.array([1 + gap, 1, 1 - gap])
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refined_eigenvectors(matrix)
    assert np.abs(found - values).max() < 1e-12 * 100
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * 100


def test_a_merge_step_looks_at_its_rows_once():
    # Every window over the tokens is worked out again in each step.
    assert byte_pairs.MERGE.count(" OVER ") == 1
    assert "WINDOW" not in byte_pairs.MERGE
