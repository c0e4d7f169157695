r"""Personal data by bootstrapped contextual extraction, in DataFrame operations only.

Patterns with checks find e-mail addresses, IP addresses, payment cards and phone
numbers. These seed a graph of contexts (the two words before an identifier) and
identifiers. In each round a context is scored by the share of its identifiers that are
known; every reliable context makes its other identifiers known, which in turn score
further contexts, until a round adds none. A last pass over the texts marks the identifiers that follow a reliable
context although no pattern fits them, such as a phone number without its country code.

Contexts grow with the corpus, so they stay a table that is joined to the identifiers, and
nothing is collected. The graph is aggregated before it is shuffled, and rounds are stored
in the shared checkpoint folder.

The patterns below use possessive repeats and start at the first character of a run, or
where the last match ended. They match what the plain forms match, in linear time on any
text.

Defined cases: a null or empty text holds nothing; repeated texts get the same spans and
count as one identifier in the graph; spans found by context never overlap those found by
pattern, which always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.llm.columns import brought_back, pick, set_aside, with_results
from linkweave.llm.spans import SPAN, covered, find_spans, outside, replace_spans
from linkweave.session import cut_lineage

KINDS = ["email", "ip", "card", "phone"]
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IDENTIFIER = r"(?<!\S)(?=\S*[0-9@])\S++(?: (?=\S*[0-9])\S++)*+"

LEAST_KNOWN = 4
CONFIDENCE = 0.8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(c: Column, i: Column) -> Column:
        d = c.cast("int") * (1 + i % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), add), F.lit(0), lambda a, d: a + d) % 10 == 0


def _is_byte(part: Column) -> Column:
    value = F.regexp_replace(part, "^0+(?=[0-9])", "")
    return (F.length(value) <= 3) & (F.left(value, F.lit(3)).cast("int") <= 255)


def pattern_spans(text: Column) -> Column:
    """Spans that fit a pattern and its check, kind by kind."""
    text = F.coalesce(text, F.lit(""))
    ips = F.filter(find_spans(text, IP, "ip"), lambda s: F.forall(F.split(s["value"], r"\."), _is_byte))
    cards = F.filter(
        find_spans(text, CARD, "card"),
        lambda s: F.length(_digits(s["value"])).between(13, 19) & _passes_luhn(_digits(s["value"])),
    )
    phones = F.filter(
        find_spans(text, PHONE, "phone"), lambda s: F.length(_digits(s["value"])).between(9, 15)
    )
    return F.concat(find_spans(text, EMAIL, "email"), ips, cards, phones)


def _identifiers(text: Column) -> Column:
    """Identifiers with four digits or an @, without outer punctuation, and the context of each."""

    def trimmed(s: Column) -> Column:
        lead = F.length(F.regexp_extract(s["value"], r"^[\"'(\[<{]*", 0))
        tail = F.length(F.regexp_extract(s["value"], r"[.,;:!?)\"'\]>}]*$", 0))
        size = F.length(s["value"])
        return F.struct(
            (s["start"] + lead).alias("start"),
            (s["end"] - tail).alias("end"),
            F.substring(s["value"], lead + 1, F.greatest(F.lit(0), size - lead - tail)).alias("value"),
            F.lower(s["before"]).alias("context"),
        )

    found = F.transform(find_spans(F.coalesce(text, F.lit("")), IDENTIFIER, "", context=2), trimmed)
    return F.filter(
        found, lambda s: (s["context"] != "") & s["value"].rlike("@|[0-9](?:[^0-9]*+[0-9]){3}") & (s["start"] < s["end"])
    )


def _of_no_kind(found: Column) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"], s["end"], F.lit("").alias("kind"), s["value"], s["context"]))


def reliable_contexts(docs: DataFrame) -> DataFrame:
    """``(context, common)``: contexts that mostly precede personal data, each with its commonest kind."""
    both = docs.select(pattern_spans(F.col("text")).alias("known"), _identifiers(F.col("text")).alias("found"))
    # Kinds are found before identifiers become rows, which then needn't carry a text's spans.
    marked = F.arrays_zip(F.col("found").alias("one"), covered(_of_no_kind(F.col("found")), F.col("known")).alias("kind"))
    each = both.where(F.size("found") > 0).select(F.explode(marked).alias("m"))
    graph = cut_lineage(
        each.select("m.one.context", "m.one.value", "m.kind")
        .groupBy("context", "value")
        .agg(F.max("kind").alias("kind"))
    )
    chosen = None
    while True:
        known = graph.select("value", "kind")
        if chosen is not None:
            led = graph.join(chosen.hint("rebalance"), "context").select("value", F.col("common").alias("kind"))
            known = known.unionByName(led)
        known = known.where("kind is not null").groupBy("value").agg(F.max("kind").alias("known_as"))
        scores = (
            graph.join(known.hint("rebalance"), "value", "left")
            .groupBy("context")
            .agg(
                F.count("*").alias("n"),
                F.count("known_as").alias("hits"),
                *[F.count(F.when(F.col("known_as") == k, 1)).alias(k) for k in KINDS],
            )
            .where((F.col("hits") >= LEAST_KNOWN) & (F.col("hits") >= CONFIDENCE * (F.col("n") + 1)))
        )
        most = F.greatest(*KINDS)
        common = F.coalesce(*[F.when(F.col(k) == most, F.lit(k)) for k in KINDS])
        if chosen is not None:
            # What was reliable once stays so; known identifiers only become more.
            scores = scores.join(chosen.hint("rebalance"), "context", "left_anti")
        new = cut_lineage(scores.select("context", common.alias("common")))
        if new.isEmpty():
            return new if chosen is None else chosen
        chosen = new if chosen is None else chosen.unionByName(new)


def _text_key(text: Column) -> Column:
    return F.sha2(text, 256)


def spans_by_context(docs: DataFrame) -> DataFrame:
    """``(text_key, context_spans)`` for each distinct text with identifiers that only their context gives away."""
    both = docs.select(
        _text_key(F.col("text")).alias("text_key"),
        pattern_spans(F.col("text")).alias("known"),
        _identifiers(F.col("text")).alias("found"),
    )
    new = outside(_of_no_kind(F.col("found")), F.col("known"))
    each = both.where(F.size("found") > 0).select("text_key", F.explode(new).alias("one")).select("text_key", "one.start", "one.end", "one.value", "one.context")
    led = each.join(reliable_contexts(docs).hint("rebalance"), "context")
    spans = F.array_sort(F.collect_set(F.struct("start", "end", "value", "common", "context")))
    ordered = F.transform(
        spans,
        lambda s: F.struct(s["common"].alias("kind"), s["start"], s["end"], s["value"], s["context"].alias("before")),
    )
    return led.groupBy("text_key").agg(ordered.alias("context_spans"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``context_spans``: kind, start, end and value, in code points."""
    keyed = with_results(
        docs,
        lambda df: {"pattern_spans": pattern_spans(df["text"]), "context_spans": _text_key(df["text"])},
        ["text"],
    )
    hidden = set_aside(keyed, "context_spans").withColumnRenamed("context_spans", "text_key")
    found = hidden.join(spans_by_context(pick(docs, "text")).hint("rebalance"), "text_key", "left")
    spans = F.coalesce("context_spans", F.array().cast(SPAN))
    return brought_back(found.withColumn("context_spans", spans), keyed, "context_spans")


def redact_personal_data(docs: DataFrame, mark: str = "[personal data]") -> DataFrame:
    """``docs`` with each span found replaced by ``mark`` in ``text``."""
    found = find_personal_data(set_aside(docs, "text"))
    text = replace_spans(F.col("text"), F.concat("pattern_spans", "context_spans"), mark)
    return brought_back(found.withColumn("text", text), docs, "text")
