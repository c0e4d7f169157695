"""Corpus operators against plain Python on made-up texts, and on empty tables and clashing columns."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from linkweave.llm import (
    byte_pairs,
    contamination,
    main_text,
    near_duplicates,
    periodic_runs,
    personal_data,
    pieces,
    quality_rules,
    resampling,
    secret_strings,
    token_counts,
    url_rules,
)

WORD = r"[^\x20\x09-\x0D]+"


def test_quality_measures(documents):
    own = random.Random(1)
    parts = ["a", "b", "Cé", "DD", "#*", "x|y", " ", "\x1c", " ", " ", "\t", "\n", "\n", "\r\n"]
    texts = ["".join(own.choice(parts) for _ in range(own.randrange(120))) for _ in range(300)]
    for row in quality_rules.rule_ledger(documents(*texts, None)).collect():
        text = row["text"] or ""
        words = re.findall(WORD, text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        measures = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == measures


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_tokens(documents, rule):
    own = random.Random(2)
    parts = ["word", " and", "\n", "\n\n", "  ", "é", "東京", "🙂", "    x", ".\n", "123"]
    texts = ["".join(own.choice(parts) for _ in range(own.randrange(1, 40))) for _ in range(150)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encoding, _ = token_counts._encoding(f.read())
    got = {}
    for r in token_counts.section_tokens(documents(*texts), rule=rule).collect():
        got.setdefault(r["doc_id"], {})[r["section"]] = r["n_tokens"], r["n_crossing"]
    for i, text in enumerate(texts):
        sections = re.findall(r"[^\n]*\n+|[^\n]+", text)
        of_byte = [n for n, section in enumerate(sections) for _ in section.encode()]
        counts, crossing, at = Counter(), Counter(), 0
        for token in encoding.encode_ordinary(text):
            size = len(encoding.decode_single_token_bytes(token))
            touched = of_byte[at : at + size]
            share = Counter(touched)
            owner = {"first": touched[0], "last": touched[-1], "most": min(share, key=lambda s: (-share[s], s))}[rule]
            counts[owner] += 1
            crossing[owner] += len(share) > 1
            at += size
        assert got[i] == {n: (counts[n], crossing[n]) for n in range(len(sections))}


@pytest.mark.parametrize("at_once", [resampling.GRAMS_AT_ONCE, 4])
def test_importance_weights(spark, documents, monkeypatch, at_once):
    monkeypatch.setattr(resampling, "GRAMS_AT_ONCE", at_once)
    own = random.Random(3)
    vocabulary = "ba ce di fo gu ha je ki".split()
    texts = [" ".join(own.choices(vocabulary[: 4 + 4 * (i % 2)], k=own.randrange(3, 40))) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(300)], "doc_id long, quality int, toxic int")
    sample = resampling.label_sample(labels)
    docs = documents(*texts)
    got = {r["doc_id"]: r for r in resampling.add_log_weights(docs, resampling.fit(docs, sample)).collect()}

    def grams(text):
        words = text.split()
        triples = list(zip(words, words[1:], words[2:]))
        tenths = 10 * (len(triples) - len(set(triples))) // max(1, len(triples))
        return {*words, *zip(words, words[1:]), *range(tenths)}

    held = [grams(t) for t in texts]
    fits = {r["doc_id"]: r["is_target"] for r in sample.where("fits").collect()}
    count = lambda ids: Counter(g for i in ids for g in held[i])
    raw, target, other = count(range(400)), count(i for i in fits if fits[i]), count(i for i in fits if not fits[i])
    all_raw, all_target, all_other = (sum(c.values()) for c in (raw, target, other))
    ratio = {g: math.log((target[g] + 3) / (raw[g] * all_target / all_raw + 3)) for g in raw}
    share = all_target / (all_target + all_other)
    typical = sum(n * math.log((n + 3) / ((n + other[g]) * share + 3)) for g, n in target.items()) / all_target

    def weight(g):
        clear = abs(math.log((target[g] + 3) / (other[g] * all_target / all_other + 3)))
        noise = 2.5 * math.sqrt(1 / (target[g] + 3) + 1 / (other[g] * all_target / all_other + 3))
        return 0 if clear < max(1, noise) else ratio[g] - typical

    weights = [sum(map(weight, own)) for own in held]
    assert any(weights) and [got[i]["n_grams"] for i in range(400)] == [len(h) for h in held]
    assert [got[i]["log_weight"] for i in range(400)] == pytest.approx(weights, abs=1e-3)


def test_partial_ngram_counts_add_up(monkeypatch):
    texts = [f"ba ce di{i % 7} fo gu{i % 3}" for i in range(50)]
    batches = [pa.RecordBatch.from_pydict({"text": [t], "is_target": [i % 2 == 0]}) for i, t in enumerate(texts)]

    def counted():
        sums, rows = Counter(), 0
        for part in resampling._count_labelled(iter(batches)):
            sums.update(dict(zip(*part.to_pydict().values())))
            rows += len(part)
        return sums, rows

    whole, rows = counted()
    assert rows == len(whole)
    monkeypatch.setattr(resampling, "GRAMS_HELD", 30)
    in_parts, more_rows = counted()
    assert in_parts == whole and more_rows > rows


def test_templates_are_what_recurs_on_ten_pages_of_a_host(spark):
    own = random.Random(4)
    blocks = [[n for n in range(40) if own.random() < (n + 1) / 80] for _ in range(60)]
    hosts = [f"{own.choice('ab')}.example" for _ in blocks]
    page = lambda i: "".join(f"<div><p>Block {n}</p></div>" for n in blocks[i]) + f"<p>Story {i}</p>"
    rows = [(i, f"https://{hosts[i]}/{i}", f"<html><body>{page(i)}</body></html>") for i in range(60)]
    rows += [(60 + i, *rows[0][1:]) for i in range(12)]  # copies of one page count once
    hosts, blocks = hosts + 12 * hosts[:1], blocks + 12 * blocks[:1]
    times = Counter((hosts[i], n) for i in range(60) for n in blocks[i])
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert 0 < sum(n >= 10 for n in times.values()) < len(times)
    for r in main_text.extract_main_text(pages).collect():
        i = r["page_id"]
        left = [f"Block {n}" for n in blocks[i] if times[hosts[i], n] < 10]
        assert r["text"] == " ".join([*left, f"Story {i if i < 60 else 0}"]) and r["n_chars"] == len(r["text"])


def operators(spark):
    benchmark = spark.createDataFrame([("a", "one two three")], "item_id string, text string")
    labels = spark.createDataFrame([(0, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int")
    rules = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    return {
        "contamination": lambda d: contamination.find_contamination(d, benchmark),
        "clean": lambda d: contamination.remove_contaminated(d, benchmark),
        "resampling": lambda d: resampling.resample(d, labels),
        "quality": lambda d: resampling.keep_quality(d, labels),
        "near copies": near_duplicates.find_near_duplicates,
        "without near copies": near_duplicates.drop_near_duplicates,
        "personal data": personal_data.find_personal_data,
        "token counts": token_counts.count_section_tokens,
        "secrets": secret_strings.find_secrets,
        "pieces": pieces.encode_pieces,
        "main text": main_text.extract_main_text,
        "rules": quality_rules.rule_ledger,
        "addresses": lambda d: url_rules.judge_urls(d, rules),
        "byte pairs": byte_pairs.encode_bytes,
        "runs": periodic_runs.find_runs,
    }


def test_empty_tables_and_clashing_columns(spark):
    schema = "doc_id long, text string, page_id long, url string, html string"
    extra = ["TEXT", "Doc_Id", "URL", "n_words", "Host", "verdict", "kept", "key", "id", "x", "x"]
    rows = [(i, t, i, u, t) for i, (t, u) in enumerate([("one two three", "http://a.org/"), ("four", None), (None, "http://b.com/"), ("", "")])]
    plain = spark.createDataFrame(rows, schema)
    wide = plain.selectExpr("*", *["'e'"] * len(extra)).toDF(*plain.columns, *extra)
    failed = {}
    for name, operator in operators(spark).items():
        for docs, n in ((plain.limit(0), 0), (wide, 3 if name == "clean" else 4)):
            try:
                got = len(operator(docs).collect())
            except Exception as error:
                got = str(error)[:200]
            if got != n:
                failed[name, n] = got
    assert failed == {}
