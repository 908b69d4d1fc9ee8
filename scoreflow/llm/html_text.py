"""Extract the main text of web pages and drop what a site repeats on its pages.

Menus, adverts, forms and the like are known by their element names, roles and
classes. What a site adds under other names is found by counting: subtrees of
the main content are hashed, counted per host in Spark, and those that recur
on many of the host's pages are deleted.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm.tables import read, stored
from scoreflow.llm.url_rules import host_of

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S
)
_RAW = {t: re.compile(rf"</{t}\b[^>]*(?:>|\Z)", re.I) for t in ("script", "style", "textarea", "title", "noscript", "iframe", "template")}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_DROPPED = set("nav footer aside form menu dialog button select svg canvas audio video object head".split())
_ROLES = set("navigation banner contentinfo complementary search form menu menubar dialog alert".split())
_CLASSES = set(
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer ad ads advert advertisement adverts sponsored banner cookie cookies "
    "consent notice popup modal newsletter subscribe share social comment comments respond related promo widget".split()
)
# Words that may stand beside those in a class name, as in site-footer; others, as in with-sidebar, make it another name.
_BESIDE = set("site page main top bottom left right primary secondary list box bar block section area buttons links".split())
_COMMENTS = {"comment", "comments"}
_MAIN = ("article", "main")
_PRIME, _BASE = (1 << 61) - 1, 1_000_003
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that end an open element of the same kind, as their end tags may be left out.
_ALIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


def _named(value: str) -> set[str]:
    """The telling words of a class or id attribute."""
    found = set()
    for name in value.lower().split():
        parts = set(re.split(r"[_-]+", name))
        if parts <= _CLASSES | _BESIDE | {"header"}:
            found |= parts
    return found


def _dropped(tag: str, attributes: str, in_main: bool) -> int:
    """2 for an element that never belongs to the content, 1 if only its name says so, else 0."""
    hints, roles = set(), set()
    for kind, *value in _NAMES.findall(attributes) if attributes else ():
        if kind.lower() == "role":
            roles |= set("".join(value).lower().split())
        else:
            hints |= _named("".join(value))
    if hints & _COMMENTS:
        return 2
    if tag in ("article", "main", "body", "html"):
        return 0
    if tag in _DROPPED or roles & _ROLES or tag == "header" and not in_main:
        return 2
    return int(bool(hints & _CLASSES) or "header" in hints and not in_main)


class Page:
    """The text blocks of a page's main content, and the element subtrees that they lie in."""

    def __init__(self, source: str) -> None:
        self.blocks: list[tuple[str, int]] = []  # text; 2 in an article, 1 in a main element, else 0
        self.subtrees: list[tuple[str, int, int]] = []  # tag, first block, block behind the last
        self._doubted: list[tuple[int, int]] = []  # blocks of elements that their names alone would drop
        self._open: list[tuple[str, int, int, int]] = []  # tag, first block, dropped, content rank
        self._count: Counter[str] = Counter()  # open elements by tag
        self._text: list[str] = []
        self._read(source)
        self.kept = self._content()

    def _content(self) -> list[bool]:
        """Which blocks belong to the articles, else the main element, else the page.

        An element that holds most of a page's text is its content, whatever
        its name; articles that hold less than half of the main element's
        text are teasers within it.
        """
        behind = [0, *accumulate(len(t) for t, _ in self.blocks)]
        named = [True] * len(self.blocks)
        for first, end in self._doubted:
            if 2 * (behind[end] - behind[first]) <= behind[-1]:
                named[first:end] = [False] * (end - first)
        sizes = [sum(len(t) for (t, rank), n in zip(self.blocks, named) if n and rank >= least) for least in range(3)]
        least = 2 if sizes[2] and 2 * sizes[2] >= sizes[1] else 1 if sizes[1] else 0
        return [n and rank >= least for (_, rank), n in zip(self.blocks, named)]

    def _state(self) -> tuple[int, int]:
        return self._open[-1][2:] if self._open else (0, 0)

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.blocks.append((text, self._state()[1]))

    def _close(self, at: int) -> None:
        """Close the open elements from ``at`` on."""
        while len(self._open) > at:
            self._end_block()
            tag, first, dropped, _ = self._open.pop()
            self._count[tag] -= 1
            if dropped == 1 and first < len(self.blocks) and self._state()[0] == 0:
                self._doubted.append((first, len(self.blocks)))
            if dropped < 2 and first < len(self.blocks) and tag not in ("article", "main", "body", "html"):
                self.subtrees.append((tag, first, len(self.blocks)))

    def _last(self, tag: str) -> int:
        return next(k for k in range(len(self._open) - 1, -1, -1) if self._open[k][0] == tag)

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE:
            self._end_block()
            if self._count["p"]:
                self._close(self._last("p"))
            elif self._open and self._open[-1][0] in _ALIKE.get(tag, ()):
                self._close(len(self._open) - 1)
        dropped, rank = self._state()
        found = _dropped(tag, attributes, rank > 0)
        now = max(dropped, 2 if found and tag in _INLINE else found)
        if tag in _VOID or tag in _INLINE and now == dropped:
            return
        if tag in _MAIN:
            rank = max(rank, 2 - _MAIN.index(tag))
        self._open.append((tag, len(self.blocks), now, rank))
        self._count[tag] += 1

    def _read(self, source: str) -> None:
        at = 0
        while at < len(source):
            m = _TOKEN.search(source, at)
            text = source[at : m.start() if m else len(source)]
            if text and self._state()[0] < 2:
                self._text.append(html.unescape(text))
            if not m:
                break
            at, tag = m.end(), (m[2] or "").lower()
            if tag in ("br", "td", "th"):
                self._text.append(" ")
            if tag in _RAW and not m[1]:
                end = _RAW[tag].search(source, at)
                at = end.end() if end else len(source)
            elif tag and m[1]:
                if self._count[tag]:
                    self._close(self._last(tag))
                elif tag not in _INLINE:
                    self._end_block()
            elif tag and tag != "br":
                self._start(tag, m[3])
        self._close(0)
        self._end_block()

    def hashes(self) -> list[tuple[int, int, int]]:
        """(hash, first block, block behind the last) of every subtree of the main content."""
        # Hashes of all beginnings of the page give that of any stretch, however deep elements are nested.
        begun, power = [0], [1]
        for text, _ in self.blocks:
            begun.append((begun[-1] * _BASE + xxhash.xxh64_intdigest(text)) % _PRIME)
            power.append(power[-1] * _BASE % _PRIME)
        out = []
        for tag, first, end in self.subtrees:
            if self.kept[first]:
                inside = (begun[end] - begun[first] * power[end - first]) % _PRIME
                out.append((xxhash.xxh64_intdigest(f"{tag} {end - first} {inside}") - (1 << 63), first, end))
        return out

    def text(self, templates: set[int] = frozenset()) -> str:
        kept = list(self.kept)
        for found, first, end in self.hashes() if templates else ():
            if found in templates:
                kept[first:end] = [False] * (end - first)
        return "\n".join(t for (t, _), k in zip(self.blocks, kept) if k)


def site_templates(pages: DataFrame, least_pages: int, least_share: float) -> DataFrame:
    """(row, templates): per page, the hashes of its subtrees that recur on its host's pages.

    Pages of equal main text count once, so an article that is stored many
    times isn't taken for a template.
    """

    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for id_, host, source in zip(b["row"], b["host"], b["html"]):
                page = Page(source)
                whole = xxhash.xxh64_intdigest(page.text()) - (1 << 63)
                out += [(id_, host, whole, h) for h in {h for h, _, _ in page.hashes()}]
            yield pd.DataFrame(out, columns=["row", "host", "page", "subtree"])

    seen = stored(pages.mapInPandas(subtrees, "row bigint, host string, page bigint, subtree bigint"), "subtrees")
    different = seen.select("host", "page", "subtree").distinct()
    total = different.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    found = different.groupBy("host", "subtree").agg(F.count("*").alias("on")).where(F.col("on") >= least_pages)
    found = found.join(total, "host").where(F.col("on") >= least_share * F.col("pages")).select("host", "subtree")
    return seen.join(found, ["host", "subtree"]).groupBy("row").agg(F.collect_set("subtree").alias("templates"))


def main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_pages: int = 10,
    least_share: float = 0.5,
) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``.

    The text is that of the page's articles, else of its main element, else of
    its body. Blocks stand in page order on lines of their own. A subtree is a
    site template from ``least_pages`` different pages and ``least_share`` of
    its host's pages on. A repeated row gives its text again. Null html is empty, pages without text give an empty
    text, html that is cut off is read as far as it goes.
    """
    rows = pages.select(
        F.col(id_col).cast("bigint").cast("string").alias("id"),  # as text, a null doesn't turn its batch into floats
        F.col(url_col).alias("url"),
        host_of(F.col(url_col)).alias("host"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    ).withColumn("row", F.xxhash64("id", "url", "html"))
    templates = stored(site_templates(rows, least_pages, least_share), "templates")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            text = [Page(h).text(set() if t is None else set(t)) for h, t in zip(b["html"], b["templates"])]
            yield pd.DataFrame({"page_id": b["id"], "url": b["url"], "text": text})

    # The stored table tells its size, so Spark sends it to all tasks only while it is small.
    found = rows.join(templates, "row", "left").select("id", "url", "html", "templates").mapInPandas(
        extract, "page_id string, url string, text string"
    )
    return found.withColumn("page_id", F.col("page_id").cast("bigint"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages`` and its length in characters."""
    return main_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
