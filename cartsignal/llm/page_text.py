"""The main text of web pages, by text density.

The standard library's parser streams a page's events into lines: the text between two block
elements. Each line has a ratio of text to tags, which a Gaussian smooths over its neighbours,
and a threshold parts the lines into two clusters, dense and sparse. The decision falls for
whole regions of the page, so a one-word paragraph of an article stays and a long advert goes.
Lists, tables, quotes and nested sections go with the region of main text around them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements that never hold main text.
SKIPPED = set("""script style noscript template head title nav footer aside form button select option textarea
    iframe object svg canvas audio video dialog menu""".split())
# Words in a class, id or role that mark an element as something other than main text.
MARKS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner popup modal
    cookie cookies consent gdpr notice notification alert sidebar aside menu nav navbar navigation breadcrumb
    breadcrumbs toolbar footer comment comments disqus discussion replies respond share sharing social related
    recommended recommendations newsletter subscribe subscription signup login search pagination pager widget
    complementary contentinfo toc""".split())
# Those of them that also head sections of articles. A section with such an id is left out only with a form in it or
# if it is mostly links.
TOPICS = set("""alert discussion login notice notification promotion recommendations recommended related search share
    sharing signup social subscription""".split())
#: An element with such a word in a compound name ("with-sidebar") is main text if it holds this share of the page's text.
MOST = 2 / 3
# Elements that a head can hold; any other one ends it, as </head> may be left out.
HEAD = set("base link meta title style script noscript template".split())
# Elements that begin a new line.
BLOCKS = set("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2
    h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# An element of these ends an open one before it, up to the list or table around both.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    **dict.fromkeys(("tr", "tbody", "thead", "tfoot"), ({"tr"}, {"table"})),
}
HEADINGS, GROUPS = set("h1 h2 h3 h4 h5 h6".split()), set("ul ol div section details".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES, REGIONS = {"article", "main"}, {"section", "div", "td", "body"}
#: Standard deviation of the smoothing, in lines.
SPREAD = 1.0


@dataclass
class _Doubt:
    """An element that may have to go with all it holds, which only the whole page can tell.

    ``reason`` is ``name`` if a part of its name marks it, ``topic`` if it may be a section of the article,
    and ``list`` for groups, which go if they mostly link to places on their page.
    """

    around: int
    reason: str
    has_form: bool = False


class _Lines(HTMLParser):
    """Lines of a page as (region, doubt, text, tags, skipped, characters in links, in links to this page), in page order.

    ``regions`` has the region around each and its element.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, int, str, int, bool, int, int]] = []
        self.doubts, self.regions = [_Doubt(0, "page")], [(0, "body")]
        self._open: list[tuple[str, int, int, bool]] = []  # element, region, doubt, skipped
        self._text: list[str] = []
        self._names: Counter[str] = Counter()  # of the open elements
        self._tags = self._linked = self._local = 0
        self._in_link = self._in_local = False

    def _state(self) -> tuple[int, int, bool]:
        return self._open[-1][1:] if self._open else (0, 0, False)

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            region, doubt, skipped = self._state()
            self.lines.append((region, doubt, text, self._tags, skipped, self._linked, self._local))
            self._tags = 0
        self._linked = self._local = 0
        self._text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in HEAD and self._open and self._open[-1][0] == "head":
            self._end_head()
        if tag in VOID:
            self._text.append(" ")
            self._tags += 1
            if tag == "hr":
                self._end_line()
            return
        self._end_sibling(tag)
        within = any(self._names[t] for t in ARTICLES)
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        marked = tag not in ("html", "body") and tag not in HEADINGS and not MARKS.isdisjoint(re.split(r"[^a-z]+", named))
        whole = marked and not MARKS.isdisjoint(named.split())
        topic = whole and tag == "section" and MARKS.isdisjoint(set(named.split()) - TOPICS)
        doubtful = whole if tag in ARTICLES else marked and not whole or topic
        if tag == "form":
            self._has_form()
        skips = tag in SKIPPED or tag == "header" and not within or whole and not doubtful
        if tag in BLOCKS or (skips or doubtful) and not self._state()[2]:
            self._end_line()
            while tag in BLOCKS and self._open and self._open[-1][0] == "p":
                self._close(len(self._open) - 1)  # a block ends an open paragraph
        region, doubt, skipped = self._state()
        self._tags += 1
        if tag == "a":
            self._in_link, self._in_local = True, (dict(attrs).get("href") or "").startswith("#")
        if (tag in ARTICLES or tag in REGIONS) and not within:
            self.regions.append((region, tag))
            region = len(self.regions) - 1
        inline = doubt and self._open[-1][0] not in BLOCKS
        if doubtful or tag in GROUPS:
            self.doubts.append(_Doubt(doubt, "topic" if topic else "name" if doubtful else "list"))
            doubt = len(self.doubts) - 1
        if tag in BLOCKS or skips or doubtful or skipped or inline:
            self._open.append((tag, region, doubt, skipped or skips))
            self._names[tag] += 1

    def _has_form(self) -> None:
        doubt = self._state()[1]
        while doubt and not self.doubts[doubt].has_form:
            self.doubts[doubt].has_form = True
            doubt = self.doubts[doubt].around

    def _end_sibling(self, tag: str) -> None:
        """List items, rows and cells may be left open; the next one ends them."""
        ends, around = SIBLINGS.get(tag, ((), ()))
        if not any(self._names[t] for t in ends):
            return
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place][0] in around:
                return
            if self._open[place][0] in ends:
                return self._close(place)

    def _end_head(self) -> None:
        for place, (tag, *_) in enumerate(self._open):
            if tag == "head":
                return self._close(place)

    def _close(self, place: int) -> None:
        self._end_line()
        self._names.subtract(t for t, *_ in self._open[place:])
        del self._open[place:]

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag == "a":
            self._in_link = self._in_local = False
        if tag in BLOCKS:
            self._end_line()
        if not self._names[tag]:
            return
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place][0] == tag:
                return self._close(place)
            if self._open[place][0] in ARTICLES and tag not in ("body", "html", "main", "article"):
                return  # a stray end tag doesn't end the article around it

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1][0] == "head" and data.strip():
            self._end_head()
        self._text.append(data)
        self._linked += self._in_link * len(data.strip())
        self._local += self._in_local * len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_line()


def _threshold(values: np.ndarray) -> float:
    """Halfway between the means of the two clusters that it parts."""
    limit = values.mean()
    for _ in range(50):
        low, high = values[values < limit], values[values >= limit]
        new = (low.mean() + high.mean()) / 2 if len(low) and len(high) else limit
        if abs(new - limit) < 1e-9:
            break
        limit = new
    return float(limit)


def _left_out(doubts: list[_Doubt], sizes: np.ndarray, linked: np.ndarray, local: np.ndarray) -> np.ndarray:
    """Which doubts to leave out, given the characters right in each: all, those in links, and those in links to the page."""
    held = np.array([sizes, linked, local])
    for k in range(len(doubts) - 1, 0, -1):
        held[:, doubts[k].around] += held[:, k]
    held, linked, local = held
    out = np.zeros(len(doubts), bool)
    for k in range(1, len(doubts)):
        d = doubts[k]
        if d.reason == "list":
            out[k] = 2 * local[k] > held[k]
        elif d.reason == "topic":
            out[k] = d.has_form or 2 * linked[k] > held[k]
        else:  # such as a wrapper named "with-sidebar", which holds most of the page
            out[k] = held[k] <= MOST * held[0]
        out[k] |= out[d.around]
    return out


def _with_inner_regions(dense: np.ndarray, tree: list[tuple[int, str]], regions: np.ndarray, weight: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The dense regions, and those that belong to the main text around them.

    What is nested in a dense region belongs to it. So does what lies beside dense regions in the
    smallest block that holds nearly all of them, but not groups of links. The body holds the
    page's surroundings too, so there only what lies between dense regions belongs to the text.
    """
    held = np.where(dense, weight, 0.0)
    for k in range(len(tree) - 1, 0, -1):
        held[tree[k][0]] += held[k]
    block, inside = 0, np.zeros(len(tree), bool)
    for k in range(1, len(tree)):
        if tree[k][0] == block and held[k] >= 0.9 * held[0]:
            block = k
    for k in range(block, len(tree)):
        inside[k] = k == block or inside[tree[k][0]]
    places = np.flatnonzero((dense & inside)[regions])
    present, starts = np.unique(regions, return_index=True)
    between = np.zeros(len(tree), bool)
    between[present] = (starts > places.min(initial=len(regions))) & (starts < places.max(initial=-1))
    kept = dense.copy()
    for k in range(1, len(tree)):
        around, tag = tree[k]
        if kept[around] and tree[around][1] != "body":
            kept[k] = True
        elif weight[k] and (kept[around] or inside[around]) and (tag == "td" or not links[k]):
            kept[k] |= between[k] or "body" not in (tree[around][1], tree[block][1])
    return kept


def main_text(html: str | None) -> str:
    """Blocks of the page's main regions, joined by empty lines."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    if not parser.lines:
        return ""
    regions, doubts, texts, tags, skipped, linked, local = zip(*parser.lines)
    regions, skipped, sizes = np.array(regions), np.array(skipped), np.array([len(t) for t in texts], float)
    doubts = np.array(doubts)
    within = [np.bincount(doubts, np.where(skipped, 0.0, x), len(parser.doubts)) for x in (sizes, linked, local)]
    skipped |= _left_out(parser.doubts, *within)[doubts]
    ratios = np.where(skipped, 0.0, sizes / np.maximum(tags, 1))
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / SPREAD) ** 2)
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), kernel / kernel.sum(), "valid")
    # A region is as dense as the average character in it.
    kept = np.where(skipped, 0.0, sizes)
    n_regions = len(parser.regions)
    weight = np.bincount(regions, kept, n_regions)
    density = np.bincount(regions, kept * smooth, n_regions) / np.maximum(weight, 1)
    limit = min(_threshold(smooth), density.max())
    links = np.bincount(regions, np.where(skipped, 0, linked), n_regions) > weight / 2
    chosen = _with_inner_regions((density >= limit) & (weight > 0), parser.regions, regions, weight, links)[regions] & ~skipped
    return "\n\n".join(t for t, c in zip(texts, chosen) if c)


def main_text_column(html: Column) -> Column:
    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in pages:
            yield part.map(main_text, na_action=None)

    return extract(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page (page_id, url, html).

    Null, empty and text-free pages give an empty text. Unclosed and stray tags are tolerated;
    repeated rows stay repeated, and an empty table stays empty.
    """
    texts = pages.select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
