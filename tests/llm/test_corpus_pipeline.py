"""All stages of the corpus pipeline over a small made-up folder."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from linkweave.llm import pieces

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "n r s t l m nd st ck sh".split()]


def prose(seed: int, n: int = 80) -> str:
    own = random.Random(seed)
    return " ".join(own.choice(WORDS) for _ in range(n))


def test_each_stage_does_its_part_and_clean_documents_stay(spark, tmp_path):
    # Made-up texts for the test, among them a made-up secret and made-up abuse.
    secret = "".join(random.Random(1).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    texts = {i: prose(i) for i in range(200)}
    toxic = {i: prose(i) + " nasty stupid" * 8 for i in range(200, 280)}
    special = {
        300: texts[5],  # an exact copy
        301: " ".join([*texts[6].split()[:-1], "other"]),  # a near copy
        302: prose(302, 40) + " " + prose(900, 20) + " " + prose(303, 20),  # holds a benchmark item
        303: f"{prose(304)} password = {secret} {prose(305)}",
        304: None,
        305: "",
    }
    every = {**texts, **toxic, **special}
    rows = [(i, text, "en", len(text or ""), "x") for i, text in every.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, n_chars long, TEXT2 string"),
        "labels": ([(i, 1, int(i in toxic)) for i in every if i < 260], "doc_id long, quality int, toxic int"),
        "benchmark": ([("item", prose(900, 20))], "item_id string, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / f"stage-{name}")
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        before, docs = docs, spark.read.parquet(path)
        left[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert name == "encoding" or docs.columns == before.columns
        if name == "secrets":
            redacted = {r["doc_id"]: r for r in docs.collect()}
    assert len(left["quality"] & texts.keys()) > 190 and not left["quality"] & set(range(260, 280))
    assert left["quality"] - left["near_duplicates"] == {300, 301} & left["quality"]
    assert left["near_duplicates"] - left["decontamination"] == {302} & left["quality"]
    assert left["encoding"] == left["secrets"] == left["decontamination"]
    row = redacted[303]
    assert secret not in row["text"] and "[secret]" in row["text"] and row["n_chars"] == len(row["text"])
    model = pieces.PieceCodec(pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    for r in docs.collect():
        assert r["n_pieces"] == len(r["pieces"]) and model.decode(r["pieces"]) == (redacted[r["doc_id"]]["text"] or "")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(left["encoding"])
