"""Extracts the main text of web pages by wrappers inferred from the pages of each host.

A wrapper tells the fixed slots of a host's pages from the varying ones: it
lists the blocks of text that stand in the same place on most of its pages.
Every page is matched against the wrapper of its host.  Its article is the
smallest element that holds all varying slots; text that recurs inside it, such
as a subheading, belongs to the article, and text that recurs around it doesn't.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import source_table, text_slices
from starforge.llm.url_filters import url_host
from starforge.session import cut_lineage

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that hold others; a block's place in a page is named by them.
HOLDERS = frozenset("html head body main article section div nav header footer aside form table td figure blockquote menu dialog ul ol dl".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end a block of text.
BLOCKS = HOLDERS | HEADINGS | frozenset("p li dt dd tr th pre hr figcaption title caption address option".split())
#: Elements that never hold the article, and words in a class or id that mark what is seldom part of it.
NOISE = frozenset("head nav header footer aside menu dialog".split())
NOISE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|nav\w*|menu|header|footer|notices?|cookies?|consent"
    r"|breadcrumbs?|share|social|related|newsletter|subscribe|popup|modal|widget|(comments?|respond|disqus))(?=$|[\s_-])", re.I)
#: How firmly an element is marked as noise.  One marked by a word, or a form, may still hold the whole page.
CLEAR, WORD, COMMENTS, FIRM = range(4)


class Element(NamedTuple):
    name: str
    mark: int
    place: str


class Block(NamedTuple):
    """A run of text, the numbers of the elements around it, and its characters outside links."""

    text: str
    path: tuple[int, ...]
    running: int
    heading: str
    slot: int


def _key(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _mark(name: str, said: str, around: list[str]) -> int:
    """How firmly an element with the class and id ``said`` is marked as noise."""
    if name in ("html", "body", "main", "article"):
        return CLEAR
    titled = "article" in around or "main" in around  # a header in there holds the title
    if name in NOISE and not (name == "header" and titled):
        return FIRM
    words = [m for m in NOISE_WORDS.finditer(said) if not (titled and m[0].strip(" _-").lower() == "header")]
    if any(m[1] for m in words):
        return COMMENTS
    return WORD if words or name == "form" else CLEAR


def _parse(page: str) -> tuple[list[Block], list[Element]]:
    """All blocks of a page in order, and its elements."""
    elements: list[Element] = []
    blocks: list[Block] = []
    stack: list[tuple[str, int, str]] = []
    path: tuple[int, ...] = ()
    held: list[str] = []
    running, linked, heading = 0, False, ""

    def hold(value: str) -> None:
        nonlocal running
        held.append(value)
        running += 0 if linked else len(value.strip())

    def flush() -> None:
        nonlocal running
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            place = stack[-1][2] if stack else ""
            blocks.append(Block(text, path, running, heading, _key(place, text)))
        held.clear()
        running = 0

    at = 0
    for match in _TOKEN.finditer(page):
        if match.start() > at:
            hold(page[at:match.start()])
        at = match.end()
        name, closing = (match[3] or "").lower(), bool(match[2])
        if name == "a":
            linked = not closing
        elif name == "br":
            held.append(" ")
        elif name in BLOCKS:
            flush()
            linked, heading = False, "" if closing or name not in HEADINGS else name
            said = "" if closing else " ".join(next(filter(None, m), "") for m in _NAMED.findall(match[4]))
            if name in HOLDERS:
                if closing:
                    depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), len(stack))
                    del stack[depth:]
                else:
                    if name == "body":  # the end tag of the head may be left out
                        stack = [s for s in stack if s[0] != "head"]
                    place = ".".join([name, *re.sub(r"\d+", "", said).split()[:1]])
                    stack.append((name, len(elements), place))
                    elements.append(Element(name, _mark(name, said, [s[0] for s in stack]), place))
            path = tuple(s[1] for s in stack)
            if said and name not in HOLDERS and name not in HEADINGS and (mark := _mark(name, said, [s[0] for s in stack])):
                path = (*path, len(elements))  # a marked paragraph lasts until the next block
                elements.append(Element(name, mark, f"{name}.{said}"))
    if at < len(page):
        hold(page[at:])
    flush()
    return blocks, elements


def main_holders(blocks: list[Block], elements: list[Element]) -> set[int]:
    """Elements that hold most of a page's running text; comments count only if there is nothing else."""
    inside: Counter = Counter()
    for least in (COMMENTS, FIRM):
        for block in blocks:
            if all(elements[e].mark < least for e in block.path):
                inside.update(dict.fromkeys((-1, *block.path), block.running))
        if inside[-1]:
            break
    return {e for e, size in inside.items() if 2 * size > inside[-1]}


def article_blocks(blocks: list[Block], elements: list[Element], wrapper: frozenset[int]) -> list[Block]:
    """The blocks of the smallest element that holds all running text and headings in varying slots, without noise.

    An element marked by a word, or a form, is no noise if the wrapper says that
    it usually holds most of a page's running text.  Without a wrapper, or if
    nothing would be left, the page decides.
    """
    kept: list[Block] = []
    for known in (True, False) if wrapper else (False,):
        holders = set() if known else main_holders(blocks, elements)
        noise = {i for i, e in enumerate(elements) if e.mark == FIRM or e.mark and not (_key(e.place) in wrapper if known else i in holders)}
        firm = {e for e in noise if elements[e].mark > WORD}
        kept = [b for b in blocks if (firm if b.heading == "h1" else noise).isdisjoint(b.path)]
        if any(b.running and not b.heading for b in kept):
            break
    slots = [b.path for b in kept if b.slot not in wrapper and (b.running or b.heading)]
    if not slots:
        return kept
    shared = [a for a, b in zip(min(slots), max(slots), strict=False) if a == b]
    while shared and elements[shared[-1]].name not in ("html", "body", "main", "article", "section", "div", "td"):
        shared.pop()
    whole = next((i for i, e in enumerate(shared) if elements[e].name in ("main", "article")), len(shared) - 1)
    root = tuple(shared[:whole + 1])
    return [b for b in kept if b.path[:len(root)] == root]


def main_text(page: str, wrapper: frozenset[int] = frozenset()) -> str:
    """Blocks of the article in page order, joined by blank lines; ``wrapper`` is that of the page's host.

    A page with most of its text in fixed slots is a copy of others, so its
    slots don't show where the article is.
    """
    blocks, elements = _parse(page)
    article = article_blocks(blocks, elements, wrapper)
    varying = sum(len(b.text) for b in article if b.slot not in wrapper)
    if wrapper and 2 * varying < sum(len(b.text) for b in article):
        article = article_blocks(blocks, elements, wrapper.difference(b.slot for b in blocks))
    return "\n\n".join(b.text for b in article)


def infer_wrappers(pages: DataFrame, least: int = 3, most: int = 1_000_000) -> DataFrame:
    """``host`` and ``wrapper`` from all pages of each host; ``pages`` has ``host`` and ``html``.

    A wrapper lists keys: of the slots with the same text on over half of the
    host's pages, ``least`` or more, and of the marked elements that hold most
    of the running text on over half of the pages that have them.  Every task
    counts up to ``most`` keys before it passes them on, and the sums are spread
    by key, so a host with a third of all pages is no burden.
    """
    schema = pa.schema([("host", pa.string()), ("kind", pa.string()), ("key", pa.int64()), ("n", pa.int64())])

    def told(counts: Counter) -> pa.RecordBatch:
        columns = [*zip(*counts, strict=True), counts.values()]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            hosts = batch.column("host").to_pylist()
            for first, texts in text_slices(batch, "html"):
                for host, page in zip(hosts[first:], texts, strict=False):
                    blocks, elements = _parse(page)
                    holders = main_holders(blocks, elements)
                    marked = {e.place for e in elements if CLEAR < e.mark < FIRM}
                    holding = {elements[e].place for e in holders if e >= 0}
                    counts.update({(host, "page", 0), *((host, "slot", b.slot) for b in blocks)})
                    counts.update({(host, "element", _key(place)): 1 if place in holding else -1 for place in marked})
                    if len(counts) >= most:
                        yield told(counts)
                        counts.clear()
        if counts:
            yield told(counts)

    counted = pages.select("host", "html").mapInArrow(count, "host string, kind string, key long, n long").groupBy("host", "kind", "key").agg(F.sum("n").alias("n"))
    counted = cut_lineage(counted.where(F.when(F.col("kind") == "slot", F.col("n") >= least).otherwise(F.col("n") > 0)))
    totals = counted.where("kind = 'page'").select("host", F.col("n").alias("pages"))
    return counted.join(totals, "host").where("kind <> 'slot' OR 2 * n > pages").groupBy("host").agg(F.collect_list("key").alias("wrapper"))


def extract_text(pages: DataFrame, small: int = 500_000) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row's article.

    Null and empty pages, and pages without an article, have an empty text.
    Pages with a null URL are read without a wrapper.  Repeated rows stay, and
    other columns are not read.  The wrappers of up to ``small`` hosts are
    broadcast to their pages; more are joined by a shuffle.
    """
    hosts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), "html")
    wrappers = cut_lineage(infer_wrappers(hosts.where("host IS NOT NULL")))
    matched = hosts.join(F.broadcast(wrappers) if wrappers.count() <= small else wrappers, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("wrapper")
            texts = [main_text(page, frozenset(known[first + i].as_py() or ())) for first, run in text_slices(batch, "html") for i, page in enumerate(run)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return matched.select(F.col("page_id").cast("long"), "url", "html", "wrapper").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(source_table(spark, source_dir, "pages"))
