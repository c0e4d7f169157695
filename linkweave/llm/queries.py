"""The corpus operators over the tables of a folder: ``documents``, ``benchmark``, ``labels``, ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm import (
    byte_pairs,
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
    whitening,
)
from linkweave.llm.columns import pick
from linkweave.llm.spans import span_list
from linkweave.sources.tables import table_path

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return pick(_read(spark, folder, "documents"), "doc_id", "text")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it is benchmark text and from which items."""
    found = contamination.find_contamination(_texts(spark, folder), _read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its importance weight and whether the sample of good text keeps it."""
    return resampling.resample(_texts(spark, folder), _read(spark, folder, "labels"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of near copies that it belongs to."""
    return near_duplicates.find_near_duplicates(_texts(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the places of personal data."""
    found = personal_data.find_personal_data(_texts(spark, folder))
    kinds = personal_data.KINDS
    return found.select(
        "doc_id",
        *[_count("pattern_spans", kind) for kind in kinds],
        F.sha2(span_list(F.col("pattern_spans"), kinds), 256).alias("base_sha256"),
        span_list(F.concat("pattern_spans", "context_spans"), kinds).alias("spans"),
    )


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document and section."""
    return token_counts.section_tokens(_texts(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the places of secrets."""
    found = secret_strings.find_secrets(_texts(spark, folder))
    kinds = secret_strings.KINDS
    return found.select(
        "doc_id",
        *[_count("known_spans", kind) for kind in kinds[:3]],
        F.sha2(span_list(F.col("known_spans"), kinds, by_start=True), 256).alias("base_sha256"),
        span_list(F.concat("known_spans", "random_spans"), kinds, by_start=True).alias("spans"),
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SentencePiece ids and whether they decode to the same text."""
    return pieces.encode_pieces(_texts(spark, folder)).select("doc_id", "pieces", "n_pieces", "exact")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, its main text."""
    return main_text.extract_main_text(_read(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the measures behind the quality rules and the current policy's verdict."""
    ledger = quality_rules.rule_ledger(_texts(spark, folder))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select(
        "doc_id",
        *measures,
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("v1").alias("kept"),
        "failed_rules",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, the longest rule that fits its address and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    found = url_rules.judge_urls(pick(_read(spark, folder, "pages"), "page_id", "url"), rules)
    return found.select("page_id", "host", "path", "rule", "verdict")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number and digest of its byte-pair tokens, and the digest of what they decode to."""
    encoded = byte_pairs.encode_bytes(_texts(spark, folder), keep_text=False)
    digests = encoded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long")).withColumn(
        "ids_sha256", F.sha2("tokens", 256)
    )
    decoded = byte_pairs.decode_bytes(digests, keep_tokens=False)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding and component, its whitened value."""
    return whitening.whiten(_read(spark, folder, "embeddings"))
