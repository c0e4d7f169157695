"""Main text of web pages: site templates and page furniture are removed, the article stays.

Every page is read into a tree once to hash its container elements (with all that is in
them). Spark counts on how many pages of a host each hash occurs. A container that recurs
on ``LEAST_PAGES`` pages belongs to the site's template and is deleted there, however many
pages the host has, so the templates of single sections or languages count too. Copies of
a whole page count as one page, and headings, paragraphs and the elements that mark the
article are never taken for template, so repeated articles keep their text.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments
are also known by their tag or class. If a page marks its article, only text within it
counts, and lists and tables in it are not taken for template.

Defined cases: null or empty html gives an empty text; a page without a host is only
cleaned by tag and class; unclosed tags end with their parent, and an unclosed comment or
script hides the rest of the page, as in a browser.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Set

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64, xxh3_64_intdigest

from linkweave.llm.columns import map_column, pick
from linkweave.llm.url_rules import url_host

LEAST_PAGES = 10

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr img".split()
)
CONTAINERS = frozenset("aside details div dl fieldset figure footer form header nav ol section table ul".split())
FURNITURE = frozenset("aside button dialog footer form head menu nav select svg".split())
FURNITURE_NAME = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav"
    r"|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe)(?:$|[_-])",
    re.I,
)
LAYOUT_NAME = re.compile(r"(?:^|[_-])(?:no|not|has|with|without)[_-]", re.I)  # says what stands beside an element


def is_furniture(tag: str, attributes: list[tuple[str, str]]) -> bool:
    """Whether one of an element's names says that it isn't part of the article.

    The id of a heading or paragraph is a mark for links, made from its text, and says nothing.
    """
    text_block = tag == "p" or (len(tag) == 2 and tag[0] == "h" and tag[1].isdigit())
    names = (n for kind, value in attributes if kind != "id" or not text_block for n in value.split())
    return any(FURNITURE_NAME.search(n) and not LAYOUT_NAME.search(n) for n in names)


class Element:
    __slots__ = ("tag", "start", "hasher", "hidden", "article")

    def __init__(self, tag: str, start: int, hidden: bool, article: bool, site: int):
        self.tag, self.start, self.hidden, self.article = tag, start, hidden, article
        self.hasher = xxh3_64(tag, seed=site)


def read_page(page: str, template: Set[int] = frozenset(), site: int = 0) -> tuple[str, set[int]]:
    """The main text of a page, and the hashes of its container elements.

    Containers whose hash is in ``template`` are left out of the text. ``site`` seeds the
    hashes, so that equal containers of two sites differ.
    """
    parts: list[tuple[str, bool]] = []  # text, and whether it lies in the article
    hashes: set[int] = set()
    open_ = [Element("", 0, False, False, site)]

    def close(depth: int) -> None:
        while len(open_) > depth:
            done = open_.pop()
            value = done.hasher.intdigest()
            open_[-1].hasher.update(value.to_bytes(8, "little"))
            if done.tag in CONTAINERS:
                signed = value - (1 << 64) if value >> 63 else value
                hashes.add(signed)
                if signed in template and not done.article:
                    del parts[done.start :]
            if done.tag not in INLINE:
                parts.append((" ", done.article))

    def text(piece: str) -> None:
        if piece:
            open_[-1].hasher.update(piece)
            if not open_[-1].hidden:
                parts.append((html.unescape(piece), open_[-1].article))

    at, stop = 0, page.rfind(">") + 1
    while at < stop and (m := MARKUP.search(page, at)):
        text(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if m["close"]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), 0)
            if depth:
                close(depth)
            continue
        if tag not in INLINE:
            parts.append((" ", open_[-1].article))
            # A new block ends an open paragraph, a new item the one before it.
            ends = {"p", tag} if tag in ("li", "tr", "td", "th", "dt", "dd", "option") else {"p"}
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth].tag in ends:
                    if tag != "br":
                        close(depth)
                    break
                if open_[depth].tag in CONTAINERS or open_[depth].tag == "article":
                    break
        if tag in EMPTY or m["more"].endswith("/"):
            continue
        parent = open_[-1]
        attributes = [(n[0].lower(), "".join(n[1:])) for n in NAMES.findall(m["more"])]
        article = parent.article or tag in ("article", "main") or [v for _, v in attributes] == ["main"]
        furniture = tag in FURNITURE or (tag == "header" and not parent.article)
        named = tag not in ("html", "body", "article", "main") and is_furniture(tag, attributes)
        open_.append(Element(tag, len(parts), parent.hidden or furniture or named, article, site))
    text(page[at:].partition("<!--")[0])
    close(1)
    marked = any(article and piece.strip() for piece, article in parts)
    main = "".join(piece if article or not marked else " " for piece, article in parts)
    return " ".join(main.split()), hashes


def _container_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages, found = [], []
        for key, host, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            own = read_page(page or "", site=xxh3_64_intdigest(host))[1]
            pages += [key] * len(own)
            found += own
        yield pa.RecordBatch.from_pydict({"page": pa.array(pages, pa.int64()), "hash": pa.array(found, pa.int64())})


def site_templates(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(page, template)``: for each distinct page, the hashes of its containers that recur across its host.

    ``pages`` has ``page``, a key of host and html, beside both.
    """
    hosted = pages.select("page", "host", "html").where("host != ''")
    hashes = hosted.mapInArrow(_container_hashes, "page long, hash long").distinct()
    recurring = hashes.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages).select("hash")
    return hashes.join(recurring.hint("rebalance"), "hash").groupBy("page").agg(F.collect_list("hash").alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``, one row per row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``.
    """
    own = pick(pages, "page_id", "url", "html").withColumn("host", url_host(F.col("url")))
    keyed = own.withColumn("page", F.xxhash64("host", "html"))

    def start():
        def extract(documents: pa.Array, hosts: pa.Array, templates: pa.Array):
            rows = zip(documents.to_pylist(), hosts.to_pylist(), templates.to_pylist(), strict=True)
            texts = [
                read_page(page or "", frozenset(template or ()), xxh3_64_intdigest(host or ""))[0]
                for page, host, template in rows
            ]
            return texts, [len(t) for t in texts]

        return extract

    marked = keyed.join(site_templates(keyed).hint("rebalance"), "page", "left")
    found = map_column(marked, ["html", "host", "template"], "text string, n_chars long", start, keep_inputs=False)
    return found.select("page_id", "url", "text", "n_chars")
