r"""Secrets in texts, in DataFrame operations only: known forms and a randomness test battery.

Known forms are assignments to a telling name, access key ids and long hexadecimal
strings. Other strings of ``LEAST_CHARS`` or more characters that mix letter cases or
digits are tested for randomness in the alphabet of their encoding (hexadecimal, base 32
or base 64), by three statistics:

- chi-squared for the uniform use of the alphabet,
- the number of runs above and below the alphabet's middle,
- the correlation of neighbouring characters.

Each is brought to a standard normal form from its known mean and variance at the string's
length, and the squares of the three (the second without what it shares with the third) add up to
a chi-squared value. Its tail is the string's p-value, uniform for random strings of any
length and close to 0 for most names, slugs and paths.

For each class of lengths, the Benjamini-Hochberg rule sets the p-value up to which
strings are dismissed as not random, so that of those dismissed at most ``FALSE_SHARE`` are random
ones. P-values are counted in bins, so the rule works on a few hundred counts, whatever
the corpus's size.

Some short names and slugs use their letters evenly enough to pass. What is left is therefore
weighed against a fixed model of ordinary strings: letters are used as in words, kinds of
characters change rarely, and vowels seldom follow each other. An ordinary string is
exp(e) times likelier under the random model with a probability of at most exp(-e) (Markov's
inequality), and strings below ``LEAST_EVIDENCE`` are dismissed too. This step only dismisses.

Defined cases: a null or empty text holds nothing; plain words are never called secret;
repeated texts get the same spans, and repeated strings count once in the rule.
Spans found by tests never overlap those of known forms, which always stay.
"""

from __future__ import annotations

from math import exp, log, pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.llm.columns import brought_back, pick, set_aside, with_results
from linkweave.llm.spans import bound, find_spans, outside, replace_spans

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"

LEAST_CHARS = 20
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
PLAIN_WORD = "^(?:[A-Z]?[a-z]+|[A-Z]+)$"
BASE_16 = "0123456789abcdef"
BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE_64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
LENGTHS = [24, 32, 48, 64]
BINS = 400
FALSE_SHARE = 0.01
LEAST_EVIDENCE = 12.0

# Ordinary strings: letters in 1000 of English, German, French and Spanish text (rounded),
# the chance of each change of the kind of character (a capital often starts a word), and
# that of a vowel after each kind of letter.
LETTERS = dict(
    a=85, b=15, c=32, d=43, e=145, f=14, g=17, h=30, i=72, j=4, k=7, l=45, m=28,
    n=77, o=58, p=23, q=6, r=67, s=70, t=68, u=46, v=12, w=11, x=3, y=9, z=7,
)
SAME_KIND = 0.75
CHANGES = {
    "(?<=[A-Z])[a-z]": 0.4,
    "(?<=[A-Z])[A-Z]": 0.5,
    "(?<=[A-Z])[^A-Za-z]": 0.05,
    "(?<=[a-z])[^a-z]|(?<=[0-9])[^0-9]|(?<=[+/])[^+/]": (1 - SAME_KIND) / 3,
}
VOWEL, CONSONANT = "[aeiou]", "[b-df-hj-np-tv-z]"
VOWEL_AFTER = {f"(?<={VOWEL})": 0.15, f"(?<={CONSONANT})": 0.5, "(?<![a-z])": 0.4}


def known_spans(text: Column) -> Column:
    """Spans of the known forms."""
    text = F.coalesce(text, F.lit(""))
    named = F.filter(find_spans(text, ASSIGN, "assign", group=1), lambda s: F.length(s["value"]) >= 12)
    return F.concat(named, find_spans(text, ACCESS, "access"), find_spans(text, HEX, "hex"))


def _ordinary(chars: Column) -> Column:
    """The log probability of an ordinary string."""
    n, lower = F.length(chars), F.lower(chars)
    count = lambda pattern: F.regexp_count(lower, F.lit(pattern))
    # Each change counts by its own chance, all other characters as of the same kind.
    changes = [F.regexp_count(chars, F.lit(k)) * log(chance / SAME_KIND) for k, chance in CHANGES.items()]
    kinds = sum(changes, log(1 / 4) + (n - 1) * log(SAME_KIND))
    order = [
        count(after + kind) * log(chance)
        for after, vowel in VOWEL_AFTER.items()
        for kind, chance in ((VOWEL, vowel), (CONSONANT, 1 - vowel))
    ]
    vowels = sum(LETTERS[c] for c in "aeiou")
    others = sum(LETTERS.values()) - vowels
    use = [
        (n - F.length(F.replace(lower, F.lit(c), F.lit("")))) * log(k / (vowels if c in "aeiou" else others))
        for c, k in LETTERS.items()
    ]
    return sum([*order, *use], kinds) + count("[0-9]") * log(1 / 10) + count("[+/]") * log(1 / 2)


def _tail(squares: Column) -> Column:
    """The chance that three standard normal values have squares that add up to more.

    The complementary error function in it is a rational approximation, right to 1.5e-7.
    """
    x = F.sqrt(squares / 2)
    t = 1 / (1 + 0.3275911 * x)
    series = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return F.least(F.lit(1.0), (series + x * 2 / sqrt(pi)) * F.exp(-squares / 2))


def _battery(x: Column) -> Column:
    """The p-value of ``x.chars`` as a random string over ``x.alphabet``; 0 where a test has no value."""
    size, n = F.length(x["alphabet"]).cast("double"), F.length(x["chars"]).cast("double")
    squares = F.aggregate(
        F.split(x["alphabet"], ""),
        F.lit(0.0),
        lambda acc, c: acc + F.pow(n - F.length(F.replace(x["chars"], c, F.lit(""))), F.lit(2.0)),
    )
    # The cube root of chi-squared over its mean is nearly normal, with this variance.
    spread = (n - 1) / n * 2 / 9 / (size - 1)
    uniform = (F.pow((size * squares / n - n) / (size - 1), F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread)
    # Places in the alphabet, counted from its middle, and each one with the next.
    at = F.transform(F.split(x["chars"], ""), lambda c: F.instr(x["alphabet"], c) - 0.5 - size / 2)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    one = lambda test: F.when(test, 1.0).otherwise(0.0)

    def sequence(y: Column) -> Column:
        ahead = F.slice(y, 2, F.greatest(F.size(y) - 1, F.lit(0)))
        here = F.slice(y, 1, F.greatest(F.size(y) - 1, F.lit(0)))
        high = total(F.transform(y, lambda v: one(v > 0)))
        both = 2 * high * (n - high)
        runs = 1 + total(F.zip_with(here, ahead, lambda v, w: one((v > 0) != (w > 0))))
        runs_off = F.try_divide(runs - 1 - both / n, F.sqrt(both * (both - n) / (n * n * (n - 1))))
        mean = total(y) / n
        joint = total(F.zip_with(here, ahead, lambda v, w: (v - mean) * (w - mean)))
        own = total(F.transform(y, lambda v: (v - mean) * (v - mean)))
        serial = (F.try_divide(joint, own) * n + 1) / F.sqrt(n - 2)
        # For evenly used letters, runs and serial correlation are correlated by -3/4.
        both_off = F.struct(serial.alias("serial"), ((runs_off + 0.75 * serial) / sqrt(1 - 0.75**2)).alias("runs"))
        return bound(both_off, lambda z: z["serial"] * z["serial"] + z["runs"] * z["runs"])

    far = F.lit(1e4)  # also for a test without a value, as of a string that stays on one side of the middle
    return bound(F.least(F.coalesce(F.nanvl(uniform * uniform + bound(at, sequence), far), far), far), _tail)


def _tested(value: Column) -> Column:
    """A string's p-value as a random one in its encoding's alphabet, and its evidence against an ordinary one.

    Evidence is the log of how much likelier the string is as a random one.
    """
    is_hex = value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")
    is_32 = value.rlike("^[A-Z2-7]*[2-7][A-Z2-7]*=*$")
    alphabet = F.when(is_hex, BASE_16).when(is_32, BASE_32).otherwise(BASE_64)
    chars = F.translate(F.regexp_replace(value, "=+$", ""), "-_=", "+//")
    chars = F.when(is_hex, F.lower(chars)).otherwise(chars)

    def weighed(x: Column) -> Column:
        # The alphabet is chosen among three by the string itself, which costs log(3).
        evidence = -F.length(x["chars"]) * F.log(F.length(x["alphabet"]).cast("double")) - log(3) - _ordinary(x["chars"])
        return F.struct(_battery(x).alias("p"), evidence.alias("evidence"))

    return bound(F.struct(alphabet.alias("alphabet"), chars.alias("chars")), weighed)


def _length_class(value: Column) -> Column:
    return sum((F.when(F.length(value) >= n, 1).otherwise(0) for n in LENGTHS), F.lit(0))


def _strings(text: Column) -> Column:
    """Long strings with their length class, p-value and evidence; plain words are marked."""
    found = F.filter(
        find_spans(F.coalesce(text, F.lit("")), STRING, "random"), lambda s: s["value"].rlike("[A-Za-z]")
    )
    return F.transform(
        found,
        lambda s: F.struct(
            s["kind"], s["start"], s["end"], s["value"], s["before"],
            _length_class(s["value"]).alias("long"),
            _tested(s["value"]).alias("tested"),
            s["value"].rlike(PLAIN_WORD).alias("plain"),
        ),
    )


def dismissed_up_to(docs: DataFrame, false_share: float = FALSE_SHARE) -> list[float]:
    """For each length class, the p-value up to which strings count as not random; 0 for none."""
    each = docs.select(F.explode(_strings(F.col("text"))).alias("s")).where("not s.plain")
    p = F.col("s.tested.p")
    p_bin = F.when(p > 0, F.least(F.floor(-F.log(p) * 4), F.lit(BINS))).otherwise(F.lit(BINS))
    once = each.select(F.col("s.long").alias("long"), p_bin.alias("bin"), F.xxhash64("s.value")).distinct()
    # One row for each class and bin.
    counts = once.groupBy("long", "bin").agg(F.count("*").alias("n")).collect()
    limits = []
    for long in range(len(LENGTHS) + 1):
        own = sorted(((r["bin"], r["n"]) for r in counts if r["long"] == long), reverse=True)
        tested, found, limit = sum(n for _, n in own), 0, 0.0
        for at, n in own:
            found += n
            if exp(-at / 4) * tested <= false_share * found:
                limit = exp(-at / 4)
        limits.append(limit)
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``known_spans`` and ``random_spans``: kind, start, end and value, in code points."""
    limits = dismissed_up_to(pick(docs, "text"))
    found = with_results(docs, lambda df: {"known_spans": known_spans(df["text"])}, ["text"])

    def by_tests(df: DataFrame) -> dict[str, Column]:
        limit = F.array(*[F.lit(x) for x in limits])
        new = F.filter(
            _strings(df["text"]),
            lambda s: ~s["plain"]
            & (s["tested"]["p"] > F.element_at(limit, s["long"] + 1))
            & (s["tested"]["evidence"] >= LEAST_EVIDENCE),
        )
        parts = ["kind", "start", "end", "value", "before"]
        spans = F.transform(new, lambda s: F.struct(*[s[p].alias(p) for p in parts]))
        return {"random_spans": outside(spans, df["known_spans"])}

    return with_results(found, by_tests, ["text", "known_spans"])


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret found replaced by ``mark`` in ``text``; the columns stay as they are."""
    hidden = set_aside(docs, "text")
    found = find_secrets(hidden)
    text = replace_spans(F.col("text"), F.concat("known_spans", "random_spans"), mark)
    return brought_back(found.withColumn("text", text), docs, "text")
