"""Main text of web pages, with site templates removed.

What a site repeats is found by counting.  A first pass reads every page and hashes the subtree of
each element around its text.  Spark counts the hashes per host, and an element found in many
different articles of a host is a template.  A second pass reads the pages again and leaves
out the text inside templates.  Only hashes are written between the passes, never text.

Menus, adverts and footers differ in words from page to page, so outside the article elements are
hashed by their structure alone.  Inside it a template has to repeat word for word, and paragraphs
and headings are never one, however often they recur.  Pages with the same text count as one article,
so copies of a page don't make its text a template.

On sites with too few pages for counting, the parts that are no article text are recognised by
their elements (``nav``, ``footer``, ``form``) and by words in their classes.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.storage import stored, text_groups
from orderlake.sources.tables import read_table

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>""", re.S)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
           "time", "tt", "u", "var", "wbr"}
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "ul", "ol", "dl", "dt", "dd",
          "table", "tbody", "thead", "tfoot", "tr", "td", "th", "figure", "figcaption", "caption"}
_DROPPED = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "head", "menu"}
#: Words in class, id or role that mark a part as no article text.
_DROPPED_MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                  "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "footer",
                  "header", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
                  "pagination", "popup", "promo", "promoted", "related", "replies", "search", "share", "sharing",
                  "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
#: Which open elements a start tag ends, and the elements that protect those outside them.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}

#: Share of a page's text that its innermost part must hold to be the article, where none is marked as such.
ARTICLE_SHARE = 0.9


class Block(NamedTuple):
    text: str
    within: list[int]  # hashes of the elements around it that may be templates
    dropped: bool  # recognised as no article text by elements or classes


class _Element:
    __slots__ = ("tag", "hidden", "dropped", "marked", "article", "main", "parts", "shapes", "size", "key", "shape")

    def __init__(self, tag: str, hidden: bool = False, dropped: bool = False, marked: bool = False, article: bool = False,
                 main: bool = False):
        self.tag, self.hidden, self.dropped, self.main = tag, hidden, dropped, main
        self.marked = marked  # dropped too, unless the page's article proves to be inside
        self.article = article  # an article or main element, or around one that has ended
        self.parts: list[str] = []  # tags and text inside, for the hash of the contents
        self.shapes: set[int] = set()  # structures inside, for the hash of the structure
        self.size = 0  # characters inside
        self.key = self.shape = 0


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _is_marked(attributes: str, in_main: bool) -> bool:
    for match in _MARKS.finditer(attributes) if "=" in attributes else ():
        words = re.sub(r"([a-z])([A-Z])", r"\1 \2", match[1] or match[2] or match[3] or "").lower()
        if not _DROPPED_MARKS.isdisjoint(re.split(r"[^a-z]+", words)) and not (in_main and words == "header"):
            return True
    return False


def text_blocks(page: str, marks: bool = True) -> list[Block]:
    """All text blocks in page order.

    The page's article is the article or main element with most text of its own, else the innermost element
    with nearly all text.  Marks on elements around it describe the page's layout and drop nothing.
    Without ``marks`` no block counts as dropped.
    """
    root = _Element("")
    open_: list[_Element] = [root]
    blocks: list[tuple[str, tuple, bool, bool]] = []  # text, elements around it, in a main element, dropped
    pending: list[str] = []
    articles: set[_Element] = set()

    def flush() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            blocks.append((text, tuple(open_[1:]), open_[-1].main, open_[-1].dropped))
            open_[-1].size += len(text)

    def close(depth: int) -> None:
        while len(open_) > depth:
            element = open_[-1]
            if element.tag not in _INLINE:
                flush()
            open_.pop()
            outer = open_[-1]
            element.key = _hash(f"<{element.tag}>{''.join(element.parts)}")
            element.parts = []
            if element.article or not (element.marked or element.dropped):
                outer.parts.append(f"<{element.tag} {element.key}>")
            if element.tag not in _INLINE:
                element.shape = _hash(f"{element.tag} {sorted(element.shapes)}")
                outer.shapes.add(element.shape)
            outer.size += element.size
            outer.article |= element.article

    def say(text: str) -> None:
        if text and not open_[-1].hidden:
            pending.append(text)
            open_[-1].parts.append(text)

    at, size = 0, len(page)
    while at < size:
        match = _TAG.search(page, at)
        if match is None:
            say(page[at:])
            break
        say(page[at:match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), 0)
            if depth:
                close(depth)
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
            continue
        if tag not in _INLINE:
            flush()
            ends, fence = _ENDS.get(tag, ({"p"}, set(_PROSE) - {"p"} | {"div", "section", "article"}))
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag in ends | fence), 0)
            if depth and open_[depth].tag in ends:
                close(depth)
        if tag in _VOID:
            if tag == "br":
                say(" ")
            continue
        outer = open_[-1]
        article = tag in ("article", "main") or bool(re.search(r"""role\s*=\s*["']?main\b""", match[3]))
        marked = marks and not article and tag not in ("html", "body") and _is_marked(match[3], outer.main)
        dropped = marks and tag in _DROPPED and not (tag == "header" and outer.main)  # an article's header holds its title
        open_.append(_Element(tag, outer.hidden or marked and tag in _INLINE, outer.dropped or dropped, marked, article,
                              outer.main or article))
        if article:
            articles.add(open_[-1])
    close(1)
    flush()
    sizes: dict[_Element, int] = {}
    for text, around, main, dropped in blocks:
        if main and not dropped:
            own = next(e for e in reversed(around) if e in articles)
            sizes[own] = sizes.get(own, 0) + len(text)
    if sizes:
        own = max(sizes, key=sizes.get)
        layout = next(around[:around.index(own)] for _, around, _, _ in blocks if own in around)
    else:
        large = lambda e: e.size >= ARTICLE_SHARE * root.size and e.tag not in _PROSE | _INLINE
        layout = max((tuple(filter(large, around)) for _, around, _, _ in blocks), default=(), key=len)
        own = layout[-1] if layout else root

    def may_recur(element: _Element) -> bool:
        return element.tag not in _INLINE and element.tag not in ("html", "body", "article", "main")

    result = []
    for text, around, main, dropped in blocks:
        if own is root or own in around:
            within = [e.key for e in around if may_recur(e) and not (e.main and e.tag in _PROSE)]
        else:
            within = [e.shape for e in around if may_recur(e) and e not in layout]
        dropped |= marks and (bool(sizes) and not main or any(e.marked and e not in layout for e in around))
        result.append(Block(text, within, dropped))
    return result


def _host(urls: pd.Series) -> pd.Series:
    return urls.str.extract(r"^[a-zA-Z][^:/]*://(?:[^/?#@]*@)?([^/?#:]*)", expand=False).str.lower()


def page_elements(pages: DataFrame, marks: bool = True) -> DataFrame:
    """What the first pass keeps of each page with a host (key, url, html): key, host and article (both as
    hashes), and the hashes of the elements around its text."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in text_groups(batch, "html"):
                found = []
                for key, host, page in zip(rows["key"], _host(rows["url"]), rows["html"].fillna("")):
                    if isinstance(host, str):
                        blocks = text_blocks(page, marks)
                        article = _hash("\n".join(b.text for b in blocks if not b.dropped))
                        found.append((key, _hash(host), article, sorted({e for b in blocks for e in b.within})))
                yield pd.DataFrame(found, columns=["key", "host", "article", "elements"])

    return pages.select("key", "url", "html").mapInPandas(parse, "key binary, host long, article long, elements array<long>")


def extract_text(pages: DataFrame, min_pages: int = 10, marks: bool = True) -> DataFrame:
    """Main text of every page: page_id, url, text (blocks joined by an empty line); null html has none.

    An element is a template when at least ``min_pages`` different articles of its host have
    it, whatever the host's size.  Pages without a host have no templates.  Without
    ``marks`` nothing but templates is left out.
    """
    keyed = pages.select("page_id", "url", "html", F.unhex(F.md5(F.concat_ws("\n", "url", "html"))).alias("key"))
    elements = stored(page_elements(keyed, marks), "page-elements").select(
        "key", "host", "article", F.explode("elements").alias("element"))
    templates = (elements.groupBy("host", "element").agg(F.count_distinct("article").alias("found"))
                 .where(F.col("found") >= min_pages).select("host", "element"))
    found = elements.join(templates, ["host", "element"]).groupBy("key").agg(F.collect_set("element").alias("templates"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in text_groups(batch, "html"):
                texts = []
                for page, known in zip(rows["html"].fillna(""), rows["templates"]):
                    known = frozenset() if known is None else frozenset(known.tolist())
                    texts.append("\n\n".join(b.text for b in text_blocks(page, marks)
                                             if not b.dropped and known.isdisjoint(b.within)))
                yield rows[["page_id", "url"]].assign(text=texts)

    return keyed.join(found, "key", "left").select("page_id", "url", "html", "templates").mapInPandas(
        read, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages`` and its length in characters."""
    return extract_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
