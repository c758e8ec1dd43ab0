"""Main text of web pages, from parser events and the ratio of text to tags.

A page is read once as a stream of events and becomes lines, one for each
block of text. What markup declares to be something else than the article is
left out; where a name is unclear, the ratio of its text to its tags decides.
End tags that HTML lets authors leave out are implied. Of the remaining lines, the ratio of characters to tags is smoothed
along the page; lines that stay above a threshold cluster in the article. The
element that holds most of them is widened to the whole article, so that
headings, introductions and last sections outside of it are kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements that can hold the article.
REGIONS = frozenset("article body div main section table td".split())
#: Elements that never belong to it.
ASIDES = frozenset(
    "aside button canvas dialog footer form head iframe nav noscript object script select style svg template textarea title".split()
)
#: Words in a class, id or role that mark a region as something else.
OTHER = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*|newsletter|"
    r"notices?|popup|sidebar|sponsor\w*|subscribe|toolbar)(?:$|[\s_-])", re.IGNORECASE
)
#: Words that can name such a region as well as a part of the article; its ratio of text to tags decides.
UNCLEAR = re.compile(r"(?:^|[\s_-])(?:banner|promo\w*|related|share|social|widget)(?:$|[\s_-])", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TABLE = frozenset("table tbody td tfoot th thead tr".split())
CELLS = frozenset("table td th".split())
LISTS = frozenset("dl ol ul".split())
#: Elements whose end tag may be left out: a start tag on the right ends an open one, but not beyond the elements in the last column.
IMPLIED_ENDS = (
    ("p", BLOCKS - TABLE - {"body", "head", "html", "li", "dd", "dt", "summary", "title"} | {"table"}, CELLS | {"button"}),
    ("li", frozenset({"li"}), CELLS | LISTS),
    ("dd", frozenset({"dd", "dt"}), CELLS | LISTS),
    ("dt", frozenset({"dd", "dt"}), CELLS | LISTS),
    ("td", TABLE - {"table"}, frozenset({"table"})),
    ("th", TABLE - {"table"}, frozenset({"table"})),
    ("tr", TABLE - {"table", "td", "th"}, frozenset({"table"})),
    ("option", frozenset({"option", "optgroup"}), frozenset({"select"})),
)
ENDED_BY = {tag: tuple((open_tag, within) for open_tag, starts, within in IMPLIED_ENDS if tag in starts) for tag in BLOCKS | {"option", "optgroup"}}
SMOOTHING = 2.0


class Line(NamedTuple):
    """A block of text, the tags since the last one, the numbers of the regions around it and its characters inside links."""

    text: str
    tags: int
    path: tuple[int, ...]
    linked: int


class _Lines(HTMLParser):
    """Collects a line for each block outside of asides."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        #: Open elements: tag, number if it is a region, whether it is an aside.
        self.open: list[tuple[str, int, bool]] = []
        #: Where in ``open`` the elements of each tag are, and the numbers of the open regions.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.path: list[int] = []
        self.text: list[str] = []
        self.kinds: dict[int, str] = {}
        self.unclear: set[int] = set()
        self.tags = self.regions = self.aside = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(Line(text, self.tags, tuple(self.path), self.linked))
            self.tags = 0
        self.text, self.linked = [], 0

    def close_element(self, tag: str, within: frozenset[str]) -> None:
        """End the innermost open ``tag`` and all that is in it, unless an element of ``within`` lies between."""
        if not self.places[tag]:
            return
        at = self.places[tag][-1]
        if any(self.places[other] and self.places[other][-1] > at for other in within):
            return
        while len(self.open) > at:
            name, number, aside = self.open.pop()
            self.places[name].pop()
            self.aside -= aside
            if number:
                self.path.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        for open_tag, within in ENDED_BY.get(tag, ()):
            self.close_element(open_tag, within)
        if tag in VOID:
            return
        names = [value for key, value in attrs if value and key in ("class", "id", "role")] if tag not in ("html", "body", "article", "main") else []
        named = any(OTHER.search(value) for value in names)
        unclear = any(UNCLEAR.search(value) for value in names)
        aside = tag in ASIDES or named or (tag == "header" and not self.places["article"])
        region = tag in REGIONS or unclear
        if region:
            self.regions += 1
            self.kinds[self.regions] = tag
            self.path.append(self.regions)
            if unclear:
                self.unclear.add(self.regions)
        self.places[tag].append(len(self.open))
        self.open.append((tag, self.regions if region else 0, aside))
        self.aside += aside

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        within = frozenset() if tag in TABLE or tag in REGIONS or tag in ASIDES else CELLS if tag in BLOCKS else BLOCKS
        self.close_element(tag, within)

    def handle_data(self, data: str) -> None:
        if not self.aside:
            self.text.append(data)
            if self.places["a"]:
                self.linked += len(data)


def _ratios(lines: list[Line]) -> tuple[np.ndarray, np.ndarray, float]:
    """Characters for each tag of the lines, the same smoothed along the page, and the threshold that dense lines reach."""
    ratio = np.array([len(line.text) / max(line.tags, 1) for line in lines])
    reach = np.arange(-int(3 * SMOOTHING), int(3 * SMOOTHING) + 1)
    bell = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    smooth = np.convolve(np.pad(ratio, len(reach) // 2), bell / bell.sum(), "valid")
    return ratio, smooth, min(smooth.std(), smooth.max())


def _without_sparse(parser: _Lines) -> list[Line]:
    """Lines without those in sparse regions.

    A region with an unclear name is sparse if it holds less text for each tag
    than dense lines do. Outside of article elements one without a name is
    sparse if it has no dense line and is mostly links.
    """
    if not parser.lines:
        return []
    ratio, _, threshold = _ratios(parser.lines)
    size: dict[int, np.ndarray] = {}
    dense = set()
    for line, own in zip(parser.lines, ratio):
        for region in line.path:
            size[region] = size.get(region, 0) + np.array([len(line.text), max(line.tags, 1), line.linked])
        if own >= threshold or any(parser.kinds[region] == "article" for region in line.path):
            dense.update(line.path)
    sparse = {region for region, (chars, tags, linked) in size.items()
              if (region in parser.unclear and chars < threshold * tags) or (region not in dense and 2 * linked > chars)}
    return [line for line in parser.lines if sparse.isdisjoint(line.path)]


def _whole(region: int, lines: list[Line], dense: np.ndarray, kinds: dict[int, str]) -> int:
    """The region of the whole article around ``region``; 0 is the page.

    This is the main element around it, or the article element if the main
    element holds other articles as well. Without either it is the smallest
    region with all ``dense`` lines.
    """
    path = next(line.path for line in lines if region in line.path)
    path = path[: path.index(region) + 1]
    main, article = (next((r for r in path if kinds[r] == kind), 0) for kind in ("main", "article"))
    if main:
        articles = {next((r for r in other if kinds[r] == "article"), 0) for other in (line.path for line in lines) if main in other} - {0}
        if not article or len(articles) == 1:
            return min(main, article or main)
    return article or max(set.intersection(*(set(lines[at].path) for at in dense)), default=0)


def main_text(html: str) -> str:
    """The article of a page: its blocks, white space inside each made one space, joined by line breaks."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = _without_sparse(parser)
    if not lines:
        return ""
    _, smooth, threshold = _ratios(lines)
    dense = np.flatnonzero(smooth >= threshold)
    weight: dict[int, int] = {}
    for at in dense:
        for region in lines[at].path:
            weight[region] = weight.get(region, 0) + len(lines[at].text)
    most = max(weight.values(), default=0)
    region = max((r for r, w in weight.items() if w >= 0.8 * most), default=0)
    region = region and _whole(region, lines, dense, parser.kinds)
    return "\n".join(line.text for line in lines if not region or region in line.path)


def extract(html: str | Column) -> Column:
    """Main text of each page; empty for null or empty pages and for pages without an article."""
    return F.arrow_udf(lambda pages: pa.array([main_text(page.as_py() or "") for page in pages], pa.string()), "string")(html)
