"""Spans of regular-expression matches as SQL expressions, in code points.

Spark's functions return the matches of a pattern and the text between them, but no
positions. Both lists together give them: a match starts after all that precedes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"
BLOCK = 128  # spans gone through at a time
FAR = 2**31 - 1


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used: an array of one binds it to a name."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """The results of going through ``items`` with a state: ``step(state, item)`` gives the next state and a result.

    Every step copies the results so far, so they are gathered in blocks and joined once. They
    should be numbers or short strings; structs take long to copy.
    """
    none = F.array().cast(f"array<{kind}>")

    def one(acc: Column, item: Column) -> Column:
        state, result = step(acc["state"], item)
        return F.struct(state.alias("state"), F.concat(acc["out"], F.array(result)).alias("out"))

    def block(acc: Column, part: Column) -> Column:
        inner = F.aggregate(part, F.struct(acc["state"].alias("state"), none.alias("out")), one)
        joined = lambda a, r: F.struct(r["state"].alias("state"), F.concat(a["out"], F.array(r["out"])).alias("out"))
        return F.aggregate(F.array(inner), acc, joined)

    first = F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    through = lambda every: F.aggregate(_blocks(every), first, block, lambda acc: F.flatten(acc["out"]))
    return bound(items, lambda every: F.when(F.size(every) > 0, through(every)).otherwise(none))


def _blocks(items: Column) -> Column:
    last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda n: F.slice(items, n * BLOCK + 1, F.lit(BLOCK)))


def _last_words(gap: Column, count: int) -> Column:
    """The last words of a text, joined by spaces, found from its end."""
    turned = F.regexp_extract(F.reverse(gap), rf"^\s*+((?:\S++\s*+){{0,{count}}})", 1)
    return F.trim(F.regexp_replace(F.reverse(turned), r"\s+", " "))


def find_spans(text: Column, pattern: str, kind: str, group: int = 0, context: int = 0) -> Column:
    """Leftmost non-overlapping matches, in order.

    ``value`` is the given group; ``before`` holds the last ``context`` words, joined by spaces,
    between the previous match and this one.
    """
    length = lambda m: F.length(m["gap"]) + F.length(m["whole"])

    def span(m: Column, end: Column) -> Column:
        before = _last_words(m["gap"], context) if context else F.lit("")
        start = end - F.length(m["whole"])
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), m["value"].alias("value"), before.alias("before"))

    def located(lists: Column) -> Column:
        gaps = F.slice(lists["between"], F.lit(1), F.size(lists["whole"]))
        matches = F.arrays_zip(lists["whole"].alias("whole"), gaps.alias("gap"), lists["value"].alias("value"))
        ends = lambda every: running(every, F.lit(0), lambda at, m: (at + length(m), at + length(m)), "int")
        return bound(matches, lambda every: F.zip_with(every, ends(every), span))

    lists = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.split(text, pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    none = F.array().cast(SPAN)
    return F.when(F.coalesce(text.rlike(pattern), F.lit(False)), bound(lists, located)).otherwise(none)


def span_list(spans: Column, kinds: list[str], by_start: bool = False) -> Column:
    """``kind:start:end`` entries, comma-joined: by kind as listed and start, or by start first."""
    order = F.array(*[F.lit(k) for k in kinds])

    def key(s: Column) -> Column:
        rank = F.array_position(order, s["kind"]).cast("int")
        first, second = (s["start"], rank) if by_start else (rank, s["start"])
        name = F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        return F.struct(first.alias("a"), second.alias("b"), s["end"].alias("c"), name.alias("name"))

    return F.concat_ws(",", F.transform(F.array_sort(F.transform(spans, key)), lambda s: s["name"]))


def covered(spans: Column, others: Column) -> Column:
    """For each of ``spans``, the kind of one of ``others`` that overlaps it, or null.

    Both are gone through once in the order of their starts, and once backwards, so that time
    grows with their number and not with the number of pairs.
    """
    none = F.lit(None).cast("string")

    def place(own: int) -> Callable[[Column, Column], Column]:
        return lambda s, i: F.struct(
            s["start"].alias("start"), F.lit(own).alias("own"), s["end"].alias("end"), s["kind"].alias("kind"), i.alias("at")
        )

    def look(reach: str, meets: Callable[[Column, Column], Column], further: Callable[[Column, Column], Column]):
        def step(state: Column, p: Column) -> tuple[Column, Column]:
            mark = F.struct(p[reach].alias("edge"), p["kind"].alias("kind"))
            over = F.when((p["own"] == 1) & meets(p, state["edge"]), state["kind"])
            return F.when((p["own"] == 0) & further(p[reach], state["edge"]), mark).otherwise(state), over

        return step

    edge = lambda value: F.struct(F.lit(value).alias("edge"), none.alias("kind"))

    def marked(both: Column) -> Column:
        onward = running(both, edge(-1), look("end", lambda p, e: p["start"] < e, lambda x, e: x > e), "string")
        back = running(F.reverse(both), edge(FAR), look("start", lambda p, e: e < p["end"], lambda x, e: x < e), "string")
        over = F.zip_with(onward, F.reverse(back), lambda a, b: F.coalesce(a, b))
        own = F.zip_with(both, over, lambda p, o: F.struct(p["own"].alias("own"), p["at"].alias("at"), o.alias("over")))
        return F.transform(F.array_sort(F.filter(own, lambda p: p["own"] == 1)), lambda p: p["over"])

    both = F.array_sort(F.concat(F.transform(others, place(0)), F.transform(spans, place(1))))
    return F.when((F.size(others) > 0) & (F.size(spans) > 0), bound(both, marked)).otherwise(F.transform(spans, lambda _: none))


def outside(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that none of ``others`` overlaps."""
    marked = F.arrays_zip(spans.alias("span"), covered(spans, others).alias("over"))
    return F.transform(F.filter(marked, lambda m: m["over"].isNull()), lambda m: m["span"])


def replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``mark``.

    Finding a place in a text means walking there, so each block of spans first takes its own
    part of the text.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def gap(s: Column, at: Column) -> Column:
        return F.struct(at.alias("start"), F.greatest(at, s["start"]).alias("end"), (s["start"] >= at).alias("marked"))

    done_up_to = lambda every: running(every, F.lit(0), lambda at, s: (F.greatest(at, s["end"]), at), "int")
    gaps = bound(ordered, lambda every: F.zip_with(every, done_up_to(every), gap))

    def parts(block: Column) -> Column:
        first = F.element_at(block, 1)["start"]
        own = F.substring(text, first + 1, F.element_at(block, -1)["end"] - first)
        piece = lambda t, g: F.concat(
            F.substring(t, g["start"] - first + 1, g["end"] - g["start"]), F.when(g["marked"], F.lit(mark)).otherwise(F.lit(""))
        )
        return bound(own, lambda t: F.array_join(F.transform(block, lambda g: piece(t, g)), ""))

    end = F.array_max(F.transform(spans, lambda s: s["end"]))
    done = F.concat(
        F.array_join(bound(gaps, lambda g: F.transform(_blocks(g), parts)), ""), F.substring(text, end + 1, F.length(text))
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)
