"""The main text of web pages by text-to-tag ratios.

Python's HTML parser streams a page's tags and texts; each block of text is a line.  A line's ratio
is its text outside links over its number of tags.  Ratios are smoothed with a Gaussian, since article
lines stand together, and split into two clusters.  Lines of one container form a region, which is
content if it reaches the upper cluster, so its short paragraphs stay, and so do short lists, tables,
quotes and sections inside it or between its parts.  Containers whose tag or class says that they hold
menus, adverts, forms, notices or comments are left out before that, unless the class only describes
the layout of a wrapper around the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tags that never hold article text.
BOILERPLATE = frozenset("head script style noscript template nav footer aside form button select textarea iframe svg object dialog menu".split())
# Tags that hold other blocks and bound a region.
CONTAINERS = frozenset("html body main article section div header table ul ol dl figure blockquote".split()) | BOILERPLATE
# Tags inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strong sub sup "
                   "time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words of a class or id that mark a container as no part of the article.
MARKED = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|"
                    r"navigation|newsletter|notices?|pagination|popup|promo|related|repl(?:y|ies)|share|sharing|sidebar|signup|social|sponsored|"
                    r"subscribe|widget)(?:$|[\s_-])", re.IGNORECASE)
# Marks that wrappers of whole pages have too, as in "content-sidebar-wrap"; and words on what a page has, as in "has-sidebar".
LAYOUT = re.compile(r"ads?|banner|breadcrumbs?|footer|masthead|menu|nav|navbar|navigation|pagination|share|sharing|sidebar|social|widget", re.IGNORECASE)
STATE = re.compile(r"(?<![^\s])(?:has|with|without|no)[_-]\S+", re.IGNORECASE)
# Containers that belong to the text around them.
PARTS = frozenset("table ul ol dl figure blockquote".split())
KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class _Open(NamedTuple):
    """An open container."""

    tag: str
    out: bool  # left out for its tag or one around it
    region: int
    mark: int  # the innermost marked container around it or itself, 0 if there is none
    article: bool  # inside an article or main


class _Line(NamedTuple):
    text: str
    linked: int
    tags: int
    place: _Open


def _marked(marks: str) -> list[str]:
    """The words of a class or id that mark a container."""
    return [word for word in re.split(r"[\s_-]+", STATE.sub(" ", marks)) if MARKED.search(word)]


class _Lines(HTMLParser):
    """Collects a page's lines: their text, link text, tags and container."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", False, 0, 0, False)]
        self.depth = Counter()  # of each tag, how many containers are open
        self.regions = [("", 0)]  # tag and region around it
        self.marked = [(True, 0)]  # whether a container's marks may only describe a layout, and the marked container around it
        self.links = 0
        self.lines: list[_Line] = []
        self.parts: list[str] = []
        self.linked = self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and not self.open[-1].out:
            self.lines.append(_Line(text, self.linked, self.tags, self.open[-1]))
        self.parts, self.linked, self.tags = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        self.links += tag == "a"
        if tag == "body":  # also closes a head that was left open
            self._close(1)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        words = _marked(names) if names and tag not in INLINE | VOID else []
        if tag in CONTAINERS or words:
            around = self.open[-1]
            out = around.out or tag in BOILERPLATE or (tag == "header" and not around.article)
            mark, region = around.mark, around.region
            if tag == "main":  # a page has one, whatever its wrappers are called
                mark = 0
            elif words and tag not in ("html", "body", "article"):
                self.marked.append((all(LAYOUT.fullmatch(word) for word in words), mark))
                mark = len(self.marked) - 1
            if not around.article and tag not in ("html", "body"):
                region = len(self.regions)
                self.regions.append((tag, around.region))
            self.open.append(_Open(tag, out, region, mark, around.article or tag in ("article", "main")))
            self.depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        self.links = max(0, self.links - (tag == "a"))
        if self.depth[tag]:
            at = len(self.open) - 1
            while self.open[at].tag != tag:
                at -= 1
            self._close(at)

    def _close(self, at: int) -> None:
        """Closes the open containers from number ``at`` on."""
        self.depth.subtract(place.tag for place in self.open[at:])
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        self.linked += len(data) if self.links else 0

    def unmarked(self) -> list[_Line]:
        """The lines outside marked containers; wrappers around the article do not count as marked."""
        plain = [line for line in self.lines if not line.place.mark]
        if len(plain) == len(self.lines) or any(line.place.article for line in plain):
            return plain
        sizes = [0] * len(self.marked)
        for line in self.lines:
            sizes[line.place.mark] += len(line.text) - line.linked
        total = sum(sizes)
        for at in range(len(self.marked) - 1, 0, -1):  # a container comes after the one around it
            around = self.marked[at][1]
            sizes[around] += sizes[at] if around else 0
        layouts = [True]  # whether a container and all marked ones around it may only be layout
        for layout, around in self.marked[1:]:
            layouts.append(layout and layouts[around])
        wrappers = {at for at, (layout, _) in enumerate(self.marked) if at == 0 or (layout and 2 * sizes[at] > total)}
        around_articles = {0}
        for at in {line.place.region: line.place.mark for line in reversed(self.lines) if line.place.article}.values():
            while layouts[at] and at not in around_articles:
                around_articles.add(at)
                at = self.marked[at][1]
        wrappers |= around_articles
        unmarked = [True]
        for at, (_, around) in enumerate(self.marked[1:], 1):
            unmarked.append(at in wrappers and unmarked[around])
        return [line for line in self.lines if unmarked[line.place.mark]]


def _with_parts(content: set[int], lines: list[_Line], regions: list[tuple[str, int]]) -> set[int]:
    """Adds short regions that belong to the content: those inside it, and those between two parts of it."""
    text, linked, ends = Counter(), Counter(), {}
    for line in lines:
        text[line.place.region] += len(line.text)
        linked[line.place.region] += line.linked
    holding = set(content)
    for region in range(len(regions) - 1, 0, -1):  # a region comes after the one around it
        if region in holding:
            around = regions[region][1]
            holding.add(around)
            ends[around] = region, ends.get(around, (0, region))[1]
    kept = set(content)
    for region, (tag, around) in enumerate(regions[1:], 1):
        menu = 2 * linked[region] > text[region]
        first, last = ends.get(around, (region, region))
        if (around in kept and (not menu if around == 0 else tag in PARTS or not menu) and (around or tag in PARTS)) or (first < region < last and not menu):
            kept.add(region)
    return kept


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if it has none."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.unmarked()
    if not lines:
        return ""
    ratio = np.array([max(len(line.text) - line.linked, 0) / (1 + line.tags) for line in lines])
    ratio = np.convolve(np.pad(ratio, 2), KERNEL, "valid") / np.convolve(np.pad(np.ones(len(ratio)), 2), KERNEL, "valid")
    low, high = ratio.min(), ratio.max()
    for _ in range(10):
        upper = ratio >= (low + high) / 2
        low, high = ratio[~upper].mean() if not upper.all() else low, ratio[upper].mean()
    content = _with_parts({line.place.region for line, u in zip(lines, upper, strict=True) if u}, lines, page.regions)
    return " ".join(line.text for line in lines if line.place.region in content)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row; null or empty pages have an empty text."""
    kinds = [pages.schema[c].dataType.simpleString() for c in (id_col, url_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).mapInArrow(
        extract, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars bigint")
