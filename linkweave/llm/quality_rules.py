"""Quality rules as a ledger of bits.

Every document is measured once. Each rule then sets one bit where it fails, and policies
are masks over these bits: a document is kept if none of its failures is in the mask. A new
policy version, or the question what a rule alone removes, needs no second look at the
texts.

Defined cases: a null or empty text has no words and fails ``few_words``; repeated rows
get the same ledger.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.llm.columns import as_bytes, chunks, map_column, with_results
from linkweave.llm.hashing import WordHashes, mixed

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long,"
    " n_upper_words long"
)
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"

# Each rule's place is its bit; new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "shouting": "2 * n_upper_words > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)",
}
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_words"],
    "v1": ["few_words", "repeated_words", "symbols", "shouting", "repeated_lines", "word_length"],
}


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _repeated(words: list[list[bytes]], hashes: WordHashes) -> np.ndarray:
    """Words per document that lie in a run of three found twice or more in it."""
    values, starts = hashes.of(words)
    of = np.repeat(np.arange(len(words), dtype=np.uint64), np.diff(starts))
    inside = np.flatnonzero(of[:-2] == of[2:])
    runs = mixed(values[inside] * np.uint64(3) + values[inside + 1]) * np.uint64(5) + values[inside + 2]
    _, which, counts = np.unique(mixed(runs + mixed(of[inside])), return_inverse=True, return_counts=True)
    again = inside[counts[which] > 1]
    hit = np.zeros(len(values), bool)
    for i in range(3):
        hit[again + i] = True
    return np.bincount(of[hit].astype(np.int64), minlength=len(words))


def _start_measures():
    hashes = WordHashes()

    def measure(column: pa.Array):
        texts = as_bytes(column)
        n_chars = pc.fill_null(pc.utf8_length(column), 0).to_pylist()
        rows = []
        for a, b in chunks(texts):
            words = [t.split() for t in texts[a:b]]
            repeated = _repeated(words, hashes)
            for text, own, chars, again in zip(texts[a:b], words, n_chars[a:b], repeated, strict=True):
                lines = [line for line in text.split(b"\n") if line.strip()]
                rows.append(
                    (
                        len(own),
                        chars - len(text) + len(text.translate(None, SPACES)),
                        len(text) - len(text.translate(None, SYMBOLS)),
                        len(lines),
                        len(lines) - len(set(lines)),
                        int(again),
                        sum(map(bytes.isupper, own)),
                    )
                )
        return list(zip(*rows, strict=True)) if rows else [[]] * 7

    return measure


def _bits(rules: dict[str, str]) -> Column:
    return sum((F.when(F.expr(test), F.lit(1 << i)).otherwise(0) for i, test in enumerate(rules.values())), F.lit(0)).cast("long")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with its measures and ``failed_rules``, the bits of the rules that it fails."""
    measured = map_column(docs, "text", MEASURES, _start_measures)
    names = [field.split()[0] for field in MEASURES.split(",")]
    return with_results(measured, lambda df: {"failed_rules": _bits(RULES)}, names)


def passes(policy: str, failed: str = "failed_rules") -> Column:
    """True for documents without a failure that counts in the policy."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """``(rule, failed, failed_alone)``: documents each rule of a policy removes, and removes alone.

    The ledger is first counted by its bits, so the rest works on a few rows.
    """
    failed = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)))
    counts = ledger.groupBy(failed.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in POLICIES[policy]])
    each = counts.select("bits", "n", F.explode(rules).alias("r"))
    total = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    return each.groupBy("r.rule").agg(
        total(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("failed"),
        total(F.col("bits") == F.col("r.bit")).alias("failed_alone"),
    )
