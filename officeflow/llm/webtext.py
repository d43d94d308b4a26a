"""The main text of web pages, by agreement among the pages of a host.

Pages of one host share a template.  Each page's containers are scored by the
text in their paragraphs and named by their path of tags and classes, digits
left out.  The votes of all pages of a host elect the path that holds the main
text there, and each page's text is then taken from the containers on that path,
or from its own best container where the page has none.

NULL and empty pages have an empty text.  A page without a host votes with the
other such pages.  Rows with the same ``page_id`` are separate pages.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from officeflow.llm import tables

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements without text of the page's own.
SKIPPED = frozenset("script style head nav footer aside form noscript template svg iframe object "
                    "button select textarea dialog menu canvas audio video map math".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var br img wbr script style template "
                   "button select".split())
#: Words in a class, id or role that mark what is not the main text.
NOISE = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
                  "consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter "
                  "notice popup promo promoted related reply replies share sharing sidebar signup skip social "
                  "sponsor sponsored subscribe toolbar widget".split())

#: First words of a class that tell what its element has or lacks, as ``with-sidebar`` does.
MODIFIERS = frozenset("with without has have no not".split())
#: Longer paths are written as a digest, so that deep nesting takes no more room.
LONGEST_PATH = 500

_WORD = re.compile(r"[a-z]+")
_MAIN = ("article", "main")


class Node:
    """An element: its path, its text blocks, and what stands above it."""

    __slots__ = ("tag", "path", "skipped", "start", "end", "own", "parent", "main", "holder", "block", "noisy")

    def __init__(self, tag: str, path: str, skipped: bool, start: int, parent: Node | None, depth: int,
                 noisy: tuple | None = None):
        self.tag, self.path, self.skipped, self.start, self.parent = tag, path, skipped, start, parent
        self.end, self.own = start, 0
        # The nearest article, the nearest container of text, and the depth of the nearest block.
        self.main = self if tag in _MAIN else parent and parent.main
        inline = tag in INLINE and parent is not None
        self.holder = parent.holder if inline or tag == "p" and parent is not None else self
        self.block = parent.block if inline else depth
        self.noisy = noisy  # the elements above that are skipped for their class, linked by pairs


class Page(HTMLParser):
    """Text blocks in page order, and the containers that span them.

    Elements in ``trusted``, counted by their start tags, are not skipped for their class.
    """

    def __init__(self, html: str, trusted: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.trusted, self.seen = trusted, 0
        # Elements whose class hides the page's main part, or an article.
        self.hiding: dict[str, set[int]] = {tag: set() for tag in _MAIN}
        self.blocks: list[str] = []
        self.words: list[str] = []
        self.linked = 0  # characters of links in the current block
        root = Node("", "", False, 0, None, 0)
        self.open, self.nodes = [root], [root]
        self.tags: Counter[str] = Counter()
        self.feed(html)
        self.close()
        while self.open:
            self._leave()

    def _break(self) -> None:
        """End the current block."""
        text = " ".join("".join(self.words).split())
        linked, self.words, self.linked = self.linked, [], 0
        if text:
            self.blocks.append(text)
            self.open[-1].holder.own += max(0, len(text) - 2 * linked)

    def _leave(self) -> None:
        node = self.open[-1]
        if node.tag not in INLINE:
            self._break()
        self.open.pop()
        self.tags[node.tag] -= 1
        node.end = len(self.blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.seen += 1
        if tag in VOID:
            if tag == "hr":
                self._break()
            elif tag == "br":
                self.words.append(" ")
            return
        if tag not in INLINE:
            # A block element ends an open paragraph, and an item the item before it.
            ends = {"p", tag} if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else {"p"}
            last = self.open[-1].block
            if last and self.open[last].tag in ends:
                while len(self.open) > last:
                    self._leave()
            self._break()
        above = self.open[-1]
        values = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        named = [_WORD.findall(name) for k in ("class", "id", "role") for name in values.get(k, "").lower().split()]
        names = {word for words in named if words and words[0] not in MODIFIERS for word in words}
        noisy = (tag not in ("html", "body", *_MAIN) and not NOISE.isdisjoint(names)
                 and self.seen not in self.trusted)
        skipped = (above.skipped or noisy or tag in SKIPPED or "hidden" in values
                   or tag == "header" and above.main is None
                   or tag in _MAIN and not {"comment", "comments", "ad", "related"}.isdisjoint(names))
        hidden = above.noisy
        if noisy and (hidden or not above.skipped):
            hidden = (self.seen, hidden)
        elif skipped and not above.skipped:
            hidden = None
        if tag in _MAIN and above.main is None:
            while hidden:
                self.hiding[tag].add(hidden[0])
                hidden = hidden[1]
        style = ".".join(_WORD.findall(values.get("class", "").lower()))
        path = above.path
        if len(path) > LONGEST_PATH:
            path = "#" + hashlib.md5(path.encode()).hexdigest()
        node = Node(tag, f"{path}/{tag}.{style}" if style else f"{path}/{tag}", skipped,
                    len(self.blocks), above, len(self.open), hidden)
        self.open.append(node)
        self.tags[tag] += 1
        if tag not in INLINE and tag != "p" and not skipped:
            self.nodes.append(node)

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag]:
            while self.open[-1].tag != tag:
                self._leave()
            self._leave()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.words.append(data)
            if self.tags["a"]:
                self.linked += len(data)

    def scores(self) -> dict[str, float]:
        """The score of each path: text of its own blocks, and half of that one level down."""
        out: dict[str, float] = {}
        for node in self.nodes:
            main = node.main or node
            for holder, part in ((main, 1.0), (main.parent, 0.5)):
                if holder is not None and node.own:
                    out[holder.path] = out.get(holder.path, 0.0) + part * node.own
        return out

    def text(self, path: str | None) -> str:
        """The text in the containers on ``path``, else in the page's best one."""
        found = [n for n in self.nodes if n.path == path]
        if not any(n.end > n.start for n in found):
            scores = self.scores()
            best = max(scores, key=lambda p: (scores[p], p), default="")
            found = [n for n in self.nodes if n.path == best]
        out, done = [], 0
        for node in sorted(found, key=lambda n: n.start):
            out += self.blocks[max(node.start, done):node.end]
            done = max(done, node.end)
        return "\n".join(out)


def read_page(html: str | None) -> Page:
    """Parse a page; a class that would hide its main part, or all of its text, is not trusted."""
    page = Page(html or "")
    hiding = page.hiding["main"] or not page.blocks and page.hiding["article"]
    return Page(html or "", frozenset(hiding)) if hiding else page


def host_of(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))


def elect_paths(pages: DataFrame) -> DataFrame:
    """The winning path of each ``host``, by the scores of all its pages."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes = []
            for host, html in zip(batch["host"], batch["html"], strict=True):
                scores = read_page(html).scores()
                # Every page has one vote to share out, so that a long one does not outvote many.
                votes += [(host, path, score / sum(scores.values())) for path, score in scores.items()]
            yield pd.DataFrame(votes, columns=["host", "path", "score"])

    return (pages.select(host_of("url").alias("host"), "html")
            .mapInPandas(vote, "host string, path string, score double")
            .groupBy("host", "path").agg(F.sum("score").alias("score"))
            .groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path")))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each row of ``pages`` (``page_id``, ``url``, ``html``)."""

    @F.pandas_udf("string")
    def main_text(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([read_page(h).text(p) for h, p in zip(html, path, strict=True)], dtype="object")

    winners = tables.stored(elect_paths(pages), "host-paths")
    return (pages.select("page_id", "url", "html", host_of("url").alias("host"))
            .join(winners, "host", "left").select("page_id", "url", main_text("html", "path").alias("text")))


def webtext_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(tables.read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
