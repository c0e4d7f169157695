"""Cleans a corpus and encodes it for training.

Each stage takes the documents that its predecessor kept and returns those it keeps, with
the same columns; the last one returns the encoded documents. ``run`` stores every stage's
result in the session's checkpoint folder, so a lost executor never costs more than one
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm import contamination, near_duplicates, pieces, resampling, secret_strings
from linkweave.llm.columns import brought_back, pick, set_aside
from linkweave.session import work_dir
from linkweave.sources.tables import table_path


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resampling towards good, non-toxic text keeps."""
    return resampling.keep_quality(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't hold benchmark passages to a telling share."""
    return contamination.remove_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced; ``n_chars`` follows the new text."""
    if "n_chars" not in docs.columns:
        return secret_strings.redact_secrets(docs)
    hidden = set_aside(docs, "text", "n_chars")
    before = F.length("text") - F.col("n_chars")
    redacted = secret_strings.redact_secrets(hidden.withColumn("_off", before))
    kind = docs.schema["n_chars"].dataType
    return brought_back(
        redacted.withColumn("n_chars", (F.length("text") - F.col("_off")).cast(kind)), docs, "text", "n_chars"
    )


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, pieces, n_pieces)``: each document's SentencePiece ids."""
    return pieces.encode_pieces(pick(docs, "doc_id", "text")).select("doc_id", "pieces", "n_pieces")


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        out = work_dir(spark, name)
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
