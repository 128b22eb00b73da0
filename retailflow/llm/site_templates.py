"""Main text of web pages, without what a site repeats from page to page.

Menus, notices and teasers are the same element on many pages of a host.  One
pass hashes the element subtrees of every page and Spark counts them by host; a
subtree found on at least ``MIN_PAGES`` pages of a host, however large the host is,
is part of the site's template.  Pages with the same content count as one there, so
a story under several addresses is none.  A second pass drops template subtrees and elements
that say what they are (``nav``, ``footer``, ``class="ad"``), and returns the
rest block by block.  A name such as ``has-sidebar`` can also be on the wrapper of
the whole page, so no element goes by its name if it holds most of the page's prose,
or an ``article`` or ``main`` element; only short cards, beside a longer article
elsewhere on the page, don't count as such.  Paragraph-long prose and anything inside an ``article`` or
``main`` element is never taken for a template, so articles that a site
publishes more than once keep their text.  Text outside these elements stays too,
because on some sites only the cards of other stories are ``article`` elements.
Where templates would leave nothing of a page with that much text, they don't apply.

Each page gets only the templates that it holds, so no list grows with the host.

Null or empty pages give an empty text; pages without a host share one.
Repeated rows each get the same text; other columns pass through.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StringType

from ..session import run_folder, ship_package
from .columns import read_table, spare_name

MIN_PAGES = 3
PROSE_WORDS = 40

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z|(?=[\"']))",
    re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)

RAW = frozenset("script style template noscript textarea title svg annotation iframe object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var br wbr img math semantics mi mn mo ms mtext mspace "
    "mrow mfrac msqrt mroot msub msup msubsup munder mover munderover mtable mtr mtd".split())
JUNK_TAGS = frozenset("nav footer aside form head button select dialog menu".split())
JUNK_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments "
    "consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter "
    "notice notices popup promo related replies share sharing sidebar social sponsor sponsored "
    "subscribe teaser toolbar widget complementary".split())
CONTENT_TAGS = frozenset(("article", "main"))


def _is_junk(tag: str, rest: str, inside: bool) -> bool:
    return bool(tag in JUNK_TAGS or tag == "header" and not inside or _HIDDEN.search(rest))


def _has_junk_name(tag: str, rest: str) -> bool:
    if tag in CONTENT_TAGS and "comment" not in rest.lower() or tag in ("body", "html"):
        return False
    return any(word in JUNK_NAMES for found in _NAMES.finditer(rest)
               for word in re.split(r"[^a-z]+", "".join(filter(None, found.groups())).lower()))


class Page:
    """One walk over a page: its text blocks, and hashes of subtrees that may be template."""

    def __init__(self, html: str | None, templates: frozenset[int] = frozenset()):
        self.html, self.templates = html or "", templates
        self.blocks: list[tuple[str, bool]] = []  # text, and whether it is in a content element
        # Words of the blocks so far, and how many blocks are in content elements.
        self._words, self._content = [0], [0]
        self.hashes: set[int] = set()
        self._text: list[str] = []
        # Open elements: tag, where it starts, its first block, junk, inside content, junk by name.
        self._open: list[tuple[str, int, int, bool, bool, bool]] = [("", 0, 0, False, False, False)]
        # By open element, the words of the longest content element in it.
        self._longest = [0]
        # Elements with a junk name: first block, end, words of the longest content element.
        self._named: list[tuple[int, int, int]] = []
        self._walk()
        self._drop_named()

    def _flush(self) -> None:
        text = " ".join(unescape("".join(self._text)).split())
        self._text.clear()
        if text:
            self.blocks.append((text, self._open[-1][4]))
            self._words.append(self._words[-1] + len(text.split()))
            self._content.append(self._content[-1] + self._open[-1][4])

    def _close(self, end: int) -> None:
        tag, start, first, junk, inside, named = self._open[-1]
        if tag not in INLINE or junk or named:
            self._flush()
        self._open.pop()
        longest = self._longest.pop()
        if junk:
            self._drop_from(first)
            return
        if tag in CONTENT_TAGS and not named:
            longest = max(longest, self._words[-1] - self._words[first])
        self._longest[-1] = max(self._longest[-1], longest)
        if named:
            self._named.append((first, len(self.blocks), longest))
        elif tag not in INLINE and tag not in ("html", "body") and not inside \
                and len(self.blocks) > first:
            if self._words[-1] - self._words[first] < PROSE_WORDS and self._content[-1] == self._content[first]:
                found = xxhash.xxh3_64_intdigest(self.html[start:end].strip()) - 2**63
                self.hashes.add(found)
                if found in self.templates:
                    self._drop_from(first)

    def _drop_from(self, first: int) -> None:
        del self.blocks[first:], self._words[first + 1:], self._content[first + 1:]
        while self._named and self._named[-1][1] > first:
            self._named.pop()

    def _drop_named(self) -> None:
        """Drop elements with a junk name, unless they hold the main text."""
        # Squares, because prose has long blocks and menus have many short ones.
        words = [len(text.split()) for text, _ in self.blocks]
        total, prose = [0, *accumulate(words)], [0, *accumulate(n * n for n in words)]
        story = max(1, min(PROSE_WORDS, self._longest[0]))
        # Beside an article, however short, a few words are an advert and not the story.
        least = PROSE_WORDS if self._longest[0] else 1
        depth = [0] * (len(self.blocks) + 1)
        for first, end, longest in self._named:
            if longest < story and (total[end] - total[first] < least
                                    or 2 * (prose[end] - prose[first]) <= prose[-1]):
                depth[first] += 1
                depth[end] -= 1
        self.blocks = [block for block, dropped in zip(self.blocks, accumulate(depth)) if not dropped]

    def _start(self, tag: str, rest: str, at: int) -> None:
        if tag not in INLINE:
            self._flush()
            # A block ends an open paragraph, and a list item or cell ends the one before it.
            implied = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",),
                       "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}.get(tag, ("p",))
            for depth in range(len(self._open) - 1, 0, -1):
                name = self._open[depth][0]
                if name in implied:
                    while len(self._open) > depth:
                        self._close(at)
                    break
                if name not in INLINE and name != "p":
                    break
        inside = self._open[-1][4]
        junk, named = _is_junk(tag, rest, inside), _has_junk_name(tag, rest)
        if junk or named:
            self._flush()
        self._open.append((tag, at, len(self.blocks), junk,
                           (inside or tag in CONTENT_TAGS and not named) and not junk, named))
        self._longest.append(0)

    def _end(self, tag: str, end: int) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                while len(self._open) > depth:
                    self._close(end)
                return

    def _walk(self) -> None:
        html, at = self.html, 0
        while token := _TOKEN.search(html, at):
            self._text.append(html[at:token.start()])
            at = max(token.end(), token.start() + 1)
            tag = (token["tag"] or "").lower()
            if not tag:
                continue
            if token["end"]:
                self._end(tag, at)
            elif tag in RAW:
                closing = re.compile(rf"</{re.escape(tag)}[^>]*(?:>|\Z)", re.I).search(html, at)
                at = closing.end() if closing else len(html)
            elif tag in VOID:
                if tag in INLINE:
                    self._text.append("" if tag == "wbr" else " ")
                else:
                    self._flush()
            else:
                self._start(tag, token["rest"], token.start())
        # A page cut off inside a tag or a comment ends there.
        self._text.append(html[at:])
        while len(self._open) > 1:
            self._close(len(html))
        self._flush()

    def text(self) -> str:
        return "\n\n".join(text for text, _ in self.blocks)


@pandas_udf(ArrayType(LongType()))
def _subtrees(pages: pd.Series) -> pd.Series:
    return pd.Series([sorted(Page(html).hashes) for html in pages], dtype=object)


def main_text(html: str | None, templates: frozenset[int]) -> str:
    text = Page(html, templates).text()
    if not text and templates:
        whole = Page(html).text()
        return whole if len(whole.split()) >= PROSE_WORDS else ""
    return text


@pandas_udf(StringType())
def _main_text(pages: pd.Series, templates: pd.Series) -> pd.Series:
    return pd.Series([main_text(html, frozenset(() if known is None else known))
                      for html, known in zip(pages, templates)], dtype=object)


def host_of(url: str) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^\w+://([^/?#:]*)", 1))


def page_key(url: str, html: str) -> F.Column:
    """Identifies a page by two hashes of 64 bits; copies on one host share it."""
    page = (host_of(url), F.col(html))
    return F.struct(F.xxhash64(*page).alias("a"), F.xxhash64(F.lit(1), *page).alias("b"))


def page_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """By ``page``, as ``page_key`` gives it, the hashes of its subtrees that recur on its host."""
    spark = pages.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "site_templates")
    pages.select(host_of(url).alias("host"), page_key(url, html).alias("page"), F.explode(
        _subtrees(F.col(html))).alias("subtree")).write.parquet(f"{folder}/subtrees")
    subtrees = spark.read.parquet(f"{folder}/subtrees")
    # Written as tables, both results have a known size: Spark sends them to all
    # tasks if they are small and otherwise joins by key, splitting frequent keys.
    subtrees.distinct().groupBy("host", "subtree").agg(F.count("*").alias("pages")).where(
        F.col("pages") >= MIN_PAGES).drop("pages").write.parquet(f"{folder}/templates")
    subtrees.join(spark.read.parquet(f"{folder}/templates"), ["host", "subtree"]).groupBy("page").agg(
        F.collect_set("subtree").alias("templates")).write.parquet(f"{folder}/pages")
    return spark.read.parquet(f"{folder}/pages")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html",
                      name: str = "text") -> DataFrame:
    """Add each page's main text as ``name``, blocks separated by an empty line.

    A column called ``name`` is replaced.
    """
    key, templates = spare_name(pages, "page_key"), spare_name(pages, "page_templates")
    known = page_templates(pages, url, html).select(
        F.col("page").alias(key), F.col("templates").alias(templates))
    return pages.withColumn(key, page_key(url, html)).join(known, key, "left").withColumn(
        name, _main_text.asNondeterministic()(F.col(html), F.col(templates))).drop(key, templates)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of the ``pages`` table, and its length in code points."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
