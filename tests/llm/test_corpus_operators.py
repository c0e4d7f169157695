"""The corpus operators against brute force, exact round trips and held-out labels, on made-up texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkweave.llm import (
    contamination,
    main_text,
    near_duplicates,
    personal_data,
    pieces,
    quality_rules,
    resampling,
    secret_strings,
    token_counts,
    url_rules,
)

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "n r s t l m nd st ck sh".split()]
ODD = [None, "", " \n ", "one", "é\u2028🙂 \x00 ▁", "word " * 20_000]


def prose(seed: int, n: int) -> str:
    own = random.Random(seed)
    return " ".join(own.choice(WORDS) for _ in range(n))


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 150])
def test_contamination_equals_brute_force(spark, documents, block_bytes):
    items = [("a", prose(1, 20)), ("b", prose(2, 13)), ("c", "short item é"), ("d", None), (None, prose(3, 15)), ("a", prose(4, 14)), ("e", prose(1, 17))]
    texts = [prose(9, 30) + " " + items[0][1].upper() + "! " + prose(8, 9), prose(7, 50), "x short, ITEM é y", items[4][1], *ODD, prose(5, 500) + " " + items[1][1]]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = contamination.find_contamination(documents(*texts, texts[0]), benchmark, block_bytes)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row in found.collect():
        words, hit, ids = split(row["text"]), set(), set()
        for item, text in items:
            own = split(text)
            n = min(13, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
            at = [i for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in windows]
            hit.update(i + k for i in at for k in range(n))
            ids |= {item} if at and item else set()
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(words), len(hit), sorted(ids))
    docs = documents(*texts)
    assert contamination.remove_contaminated(docs, benchmark).count() == len(texts) - 3
    cut = contamination.remove_contaminated(docs, benchmark, spans=True)
    assert by_id(cut, "text")[0].startswith(prose(9, 30) + " ! ") and cut.columns == docs.columns


def test_resampling_keeps_good_text_held_out(spark, documents):
    texts = [prose(i, 80) + (" nasty stupid" * 3 if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)] + [(None, None, None)], "doc_id long, quality int, toxic int")
    kept = by_id(resampling.resample(documents(*texts, *ODD), labels), "kept")
    held_out = range(300, 400)
    assert np.mean([kept[i] for i in held_out if i % 4]) > 0.95
    assert np.mean([kept[i] for i in held_out if i % 4 == 0]) < 0.1
    assert all(by_id(resampling.resample(documents(*ODD), labels.limit(0)), "kept").values())
    assert resampling.keep_quality(documents(), labels).count() == 0


@pytest.mark.parametrize("block_bytes", [near_duplicates.BLOCK_BYTES, 700])
def test_near_duplicates_equal_all_pairs(spark, documents, monkeypatch, block_bytes):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    own = random.Random(5)
    texts = [None, "", "one", "one", *ODD[3:]]
    for group in range(12):
        base = prose(group, 60).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(own.choice([0, 1, 2, 3, 6])):
                copy[own.randrange(60)] = own.choice(WORDS)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(near_duplicates.find_near_duplicates(documents(*texts)), "n_shingles", "component_id", "kept")
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    assert near_duplicates.drop_near_duplicates(documents()).count() == 0


def test_no_task_takes_all_searchers_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 1000)
    near = spark.range(300).selectExpr("0L as hub", "id", "if(id < 100, 0L, id) as group", "id >= 100 as asks")
    sizes = spark.range(300).selectExpr("id", "50L as size")
    tiles = {}
    for r in near_duplicates._tiles(near.union(near.selectExpr("1000L", "id", "1000L", "false")), sizes).collect():
        tiles.setdefault((r["hub"], r["block"], r["share"]), ([], []))[r["asks"]].append(r["id"])
    met = [(asker, member) for members, askers in tiles.values() for asker in askers for member in members]
    assert sorted(met) == [(asker, member) for asker in range(100, 300) for member in range(300)]
    assert len(tiles) == 15 * 10 and max(len(m) + len(a) for m, a in tiles.values()) < 90


def test_no_task_makes_the_table_keys_of_many_documents(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "KEYS_AT_ONCE", 5000)
    sides = F.transform(F.sequence(F.lit(1), F.lit(2 * near_duplicates.PER_SIDE)), lambda i: F.xxhash64("id", i))
    vertices = spark.range(0, 1000, 1, 1).select("id", sides.alias("keys"))
    keyed = near_duplicates._table_keys(vertices, 1000).groupBy(F.spark_partition_id()).count()
    made = [r["count"] for r in keyed.collect()]
    assert sum(made) == 1000 * near_duplicates.PER_SIDE**2 and max(made) < 2 * 5000


def test_one_row_of_a_repeated_document_stays(spark):
    rows = [(1, "b one two"), (1, "a three four"), (1, "b one two"), (2, "c five six"), (None, "d"), (None, "d"), (3, None), (3, None)]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [rows[1], *rows[3:7]]))


def test_personal_data_and_contexts(documents):
    # Made-up contact data for the test.
    known = [f"{prose(i, 5)} please call +1 555 010 {i:04d} today" for i in range(30)]
    texts = ["mail a@b.com_x@y.org now, 1.2.3.4.5.6.7.8 or 300.1.1.1", "4111 1111 1111 1111 and 4111 1111 1111 1112", "please call 555-010-7777 soon", *known, *ODD]
    found = personal_data.find_personal_data(documents(*texts))
    got = by_id(found, "pattern_spans", "context_spans")
    spans = lambda i, k: [(s["kind"], texts[i][s["start"] : s["end"]]) for s in got[i][k]]
    assert spans(0, 0) == [("email", "a@b.com"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert spans(1, 0) == [("card", "4111 1111 1111 1111")]
    assert spans(2, 1) == [("phone", "555-010-7777")]
    assert not any(got[i][0] or got[i][1] for i in range(len(texts) - len(ODD), len(texts)))
    assert by_id(personal_data.redact_personal_data(documents(*texts)), "text")[2] == "please call [personal data] soon"


def test_every_reliable_context_counts(documents):
    # Made-up phone numbers for the test.
    lead = [f"{a} {b}" for a in WORDS[:40] for b in WORDS[40:70]]
    known = ["; ".join(f"{c} +1 555 {i:04d} {k:03d}" for k in range(9)) for i, c in enumerate(lead)]
    texts = [*known, *[f"{c} 555-{i:04d}" for i, c in enumerate(lead)]]
    found = by_id(personal_data.find_personal_data(documents(*texts, texts[-1])), "context_spans")
    assert [i for i in range(len(lead), len(texts) + 1) if [s["kind"] for s in found[i]] != ["phone"]] == []


def test_secrets_and_random_strings(documents):
    # Made-up secrets for the test.
    own = random.Random(3)
    draw = lambda n: "".join(own.choice(secret_strings.BASE_64[:62]) for _ in range(n))
    plain = [" ".join("".join(own.choice(WORDS) for _ in range(8)) for _ in range(20)) for _ in range(40)]
    texts = [f"x {draw(40)} y" for _ in range(40)] + plain + ['Token = "abcdefghijkl" AKIA' + "Q" * 16 + " 0123456789abcdef", "token=short", *ODD]
    got = by_id(secret_strings.find_secrets(documents(*texts)), "known_spans", "random_spans")
    assert sum(len(got[i][1]) for i in range(40)) >= 32
    assert sum(len(got[i][1]) for i in range(40, 80)) == 0
    assert [(s["kind"], s["start"]) for s in got[80][0]] == [("assign", 0), ("access", 23), ("hex", 44)]
    assert not any(got[i][0] or got[i][1] for i in range(81, len(texts)))
    assert by_id(secret_strings.redact_secrets(documents(texts[80])), "text")[0] == '[secret]" [secret] [secret]'


def test_p_values_of_random_strings_are_uniform(spark):
    # Made-up random strings for the test.
    own = random.Random(8)
    for alphabet, n in [(secret_strings.BASE_64, 20), (secret_strings.BASE_64, 64), (secret_strings.BASE_16, 32)]:
        rows = [("".join(own.choice(alphabet) for _ in range(n)),) for _ in range(4000)]
        tested = spark.createDataFrame(rows, "s string").select(secret_strings._tested(F.col("s"))["p"].alias("p"))
        p = np.array([r["p"] for r in tested.collect()])
        for level in (0.01, 0.1, 0.5, 0.9):
            assert abs((p <= level).mean() - level) < 4 * (level * (1 - level) / len(p)) ** 0.5 + 0.01


def test_many_spans_equal_plain_python(spark, documents):
    # Made-up addresses for the test.
    own = random.Random(9)
    pieces = ["é", "a@b.co", "12.3.4.5", "token=abcdefghijklmn", " ", "\n", "AKIA" + "Q" * 16, "0123456789abcdef", "x"]
    texts = ["".join(own.choice(pieces) for _ in range(n)) for n in (0, 1, 127, 128, 129, 3000)]
    mails = lambda t: [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
    found = by_id(personal_data.find_personal_data(documents(*texts)), "pattern_spans")
    secrets = by_id(secret_strings.find_secrets(documents(*texts)), "known_spans")
    left = by_id(secret_strings.redact_secrets(documents(*texts), "#"), "text")
    hidden = by_id(secret_strings.find_secrets(documents(*texts)), "random_spans")
    for i, text in enumerate(texts):
        assert [(s["start"], s["end"]) for s in found[i] if s["kind"] == "email"] == mails(text)
        spans = sorted((s["start"], s["end"]) for s in [*secrets[i], *hidden[i]])
        out, at = [], 0
        for a, b in spans:
            out += [text[at:a], "#"] if a >= at else []
            at = max(at, b)
        assert left[i] == "".join(out) + text[at:]
        known = [(s["start"], s["end"]) for s in secrets[i]]
        assert not any(a["start"] < e and s < a["end"] for a in hidden[i] for s, e in known)


def test_rare_random_strings_need_no_plain_words(documents):
    # Made-up secrets among made-up slugs and names for the test.
    own = random.Random(5)
    slugs = [own.choice("-_/").join(prose(i, 6).split()) + f"-{i}" for i in range(1000)]
    names = ["".join(w.capitalize() for w in prose(i, 6).split()) + str(i) for i in range(1000)]
    secrets = ["".join(own.choice(secret_strings.BASE_64) for _ in range(40)) for _ in range(2)]
    texts = [*secrets, *slugs, *names, "x1" * 20, "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx"]
    got = by_id(secret_strings.find_secrets(documents(*texts)), "random_spans")
    assert [i for i in range(len(texts)) if got[i]] == [0, 1]


def test_token_counts_add_up(documents):
    texts = ["a line\nand another\n\n  indented", "\n\n", *ODD[:-1]]
    encoding, _ = token_counts._encoding(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read())
    for rule in token_counts.RULES:
        rows = token_counts.section_tokens(documents(*texts), rule=rule).collect()
        for i, text in enumerate(texts):
            own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["section"])
            assert sum(r["n_tokens"] for r in own) == len(encoding.encode_ordinary(text or ""))
            assert own[-1]["end"] == len(text or "")
    ends, bounds = np.array([3, 7, 10]), np.array([4, 10])
    assert [token_counts.attribute(ends, bounds, r)[0].tolist() for r in token_counts.RULES] == [[2, 1], [1, 2], [1, 2]]


def test_pieces_equal_the_library_and_round_trip(documents):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["Hello,  world!\n\tdef f(x): return x + 12345", "aaaaaaa bbbb", "ñandú 東京 Ａ", prose(1, 300), *ODD]
    got = by_id(pieces.encode_pieces(documents(*texts)), "pieces", "exact")
    for i, text in enumerate(texts):
        assert got[i] == (model.encode(text or ""), "▁" not in (text or ""))


def test_main_text_leaves_templates_out(spark):
    page = "<html><head><title>t</title></head><body><nav>menu</nav><div class='box'><p>Site news</p></div>{}<footer>f</footer></body></html>"
    rows = [(i, f"http://h.example/{i}", page.format(f"<div><p>Story {i} &amp; <b>mo</b>re<br>x</div>")) for i in range(20)]
    rows += [(20, None, None), (21, "http://h.example/a", "<article><h1>T</h1><p>one <p>two<div class='comments'>no</div></article>after"), (22, "x", "a < b <!-- open")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert [got[i] for i in range(20)] == [f"Story {i} & more x" for i in range(20)]
    assert (got[20], got[21], got[22]) == ("", "T one two", "a < b")


def test_main_text_keeps_articles_whole(spark):
    shared = "<ul><li>one shared list</li></ul>"
    cases = {
        '<div class="content no-sidebar"><p>Story</p></div>': "Story",
        '<div class="layout-with-sidebar"><p>Story</p><div class="site-sidebar">no</div></div>': "Story",
        '<article><h2 id="related-work">Related work</h2><p id="share">It is.</p></article>': "Related work It is.",
        '<article><h2 class="related">no</h2><p>Text<!-- draft note': "Text",
        **{f"<article><p>Item {i}</p>{shared}</article>": f"Item {i} one shared list" for i in range(12)},
    }
    rows = [(i, "http://h.example/x", page) for i, page in enumerate(cases)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert [got[i] for i in range(len(rows))] == list(cases.values())


def test_main_text_knows_templates_of_sections_on_large_hosts(spark):
    box = "<div><p>About section {}</p></div><div><p>Story {}</p></div>"
    rows = [(i, f"http://h.example/{i % 10}/{i}", box.format(i % 10, i)) for i in range(200)]
    rows += [(200 + i, f"http://{i}.example/", box.format(0, i)) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert [got[i] for i in range(200)] == [f"Story {i}" for i in range(200)]
    assert [got[200 + i] for i in range(20)] == [f"About section 0 Story {i}" for i in range(20)]


def test_quality_ledger(documents):
    good, repeated = prose(1, 100), "same three words " * 40
    ledger = quality_rules.rule_ledger(documents(good, repeated, "### " * 60 + good, *ODD))
    got = by_id(ledger.withColumn("ok", quality_rules.passes("v1")), "n_words", "n_repeat_words", "n_symbols", "ok")
    assert got[0] == (100, 0, 0, True) and got[1] == (120, 120, 0, False) and got[2][2:] == (180, False)
    assert all(not got[i][3] for i in range(3, 9))
    alone = {r["rule"]: r["failed_alone"] for r in quality_rules.ablations(ledger, "v1").collect()}
    assert alone["repeated_words"] == 2 and alone["symbols"] == 1


def test_url_rules_equal_brute_force(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/ok/", "allow"), ("com", "/de/", "block")]
    own = random.Random(1)
    hosts = ["org", "example.org", "a.Example.org", "notexample.org", "b.com", "com.net"]
    paths = ["", "/", "/es/", "/es/ok/1", "/es/x", "/de/a?b", "/d#/de/"]
    urls = [f"http://{own.choice(hosts)}{own.choice(paths)}" for _ in range(300)] + [None, "", "org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for row in url_rules.judge_urls(pages, table).collect():
        m = re.match(r".*?://([^/?#]*)([^?#]*)", row["url"] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (row["host"], row["path"]) == (host, path)
        assert (row["rule"], row["verdict"]) == (max(fits)[1:] if fits else (None, "allow"))
    assert url_rules.judge_urls(pages, table.limit(0)).where("verdict = 'allow'").count() == len(urls)
