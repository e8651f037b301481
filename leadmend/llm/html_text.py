"""Main text of web pages from streaming parser events.

The parser splits a page into blocks and counts the tags of each.  The ratio of
text to tags, smoothed over neighbouring blocks with a Gaussian, separates
content from the rest by a threshold.  The article is the article or main element
around all content blocks, with every block in it, so short paragraphs stay.  On a
page without one it is the innermost section that holds them, together with the
sections beside it, and beside those around it, where they hold running text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that never hold article text.
SKIPPED = frozenset(
    "head title script style noscript template iframe object svg canvas nav header footer aside form button select "
    "textarea input dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SECTIONS = frozenset("html body main article section div td".split())
BLOCKS = SECTIONS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr th thead tbody tfoot caption blockquote pre figure figcaption hr "
    "address details summary fieldset".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Whole names in class, id or role that mark page furniture; a longer name such as has-sidebar or related-work says nothing.
FURNITURE = re.compile(
    r"(?:site|page|main|top|global|primary|secondary)?[_-]?(?:ads?|advert\w*|banner|breadcrumbs?|footer|menu|nav|navbar|navigation|sidebar)"
    r"|(?:ad|advert|sidebar|footer|nav|menu)[_-](?:box|banner|slot|unit|container|wrapper|bar|links?|menu|list|items?|widgets?)"
    r"|(?:site|page|global)[_-]header|header|comments?(?:[_-](?:list|section|area|form))?|complementary|contentinfo|disqus(?:_thread)?"
    r"|(?:cookies?|consent)(?:[_-](?:notice|banner|bar|consent|popup))?|newsletter(?:[_-](?:signup|form|box))?|notice|popup|promo\w*"
    r"|related(?:[_-](?:posts?|articles?|links?|stories|content))?|(?:social[_-])?(?:share|sharing)(?:[_-](?:buttons?|links?|bar))?"
    r"|social(?:[_-](?:links?|icons?|media|buttons?))?|sponsor\w*|subscribe|widget", re.IGNORECASE)
#: Elements that a start tag ends when they are open, as HTML lets their end tags be left out.
_ROWS = frozenset("tr td th".split())
ENDED_BY = {"li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "td": frozenset(["td", "th"]),
            "th": frozenset(["td", "th"]), "tr": _ROWS | {"caption"}, "body": frozenset(["head"]),
            **dict.fromkeys(["thead", "tbody", "tfoot"], _ROWS | {"thead", "tbody", "tfoot", "caption"})}
#: Elements that stay inside an open paragraph.
INLINE_SKIPPED = frozenset("script style noscript template iframe object svg canvas button select textarea input".split())
STRUCTURE = BLOCKS | SKIPPED
LIST_WALLS = STRUCTURE - {"div", "address", "p"}
TABLE_PARTS = frozenset("table thead tbody tfoot tr td th caption".split())
SIGMA = 1.5
#: Words outside links from which a section counts as running text, if they are most of its words.
RUNNING_WORDS = 12


class _Blocks(HTMLParser):
    """Collects (text, tags, path of enclosing sections, words in links) per block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, tuple[int, ...], int]] = []
        self.articles: dict[str, set[int]] = {"article": set(), "main": set()}  # numbers of these sections
        self._text: list[str] = []
        self._tags, self._sections = 1, 0
        self._in_link, self._linked = False, 0
        self._open: list[tuple[str, int]] = []  # open elements, and the numbers of sections (0 for others)
        self._skipped: int | None = None  # position in _open of the element that is skipped

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((text, self._tags, tuple(n for _, n in self._open if n), self._linked))
        self._text, self._tags, self._linked = [], 1, 0

    def _close(self, at: int) -> None:
        """End the open elements from position ``at`` on."""
        if self._skipped is None or at < self._skipped:
            self.end_block()
        del self._open[at:]
        if self._skipped is not None and at <= self._skipped:
            self._skipped = None

    def _close_implied(self, tag: str) -> None:
        """End the elements that HTML closes without an end tag before a ``tag`` begins."""
        if tag in BLOCKS or tag in SKIPPED - INLINE_SKIPPED:
            for at in range(len(self._open) - 1, -1, -1):
                if self._open[at][0] == "p":
                    self._close(at)
                if at >= len(self._open) or self._open[at][0] in STRUCTURE:
                    break
        ended, outermost = ENDED_BY.get(tag, frozenset()), None
        stops = frozenset(["table"]) if tag in TABLE_PARTS else LIST_WALLS
        for at in range(len(self._open) - 1, -1, -1) if ended else ():
            if self._open[at][0] in ended:
                outermost = at
                if tag not in TABLE_PARTS:
                    break
            elif self._open[at][0] in stops:
                break
        if outermost is not None:
            self._close(outermost)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._close_implied(tag)
        if self._skipped is not None:
            if tag not in VOID:
                self._open.append((tag, 0))
            return
        names = [n for name, value in attrs if name in ("class", "role") or name == "id" and tag not in HEADINGS
                 for n in (value or "").split()]
        hidden = any(name == "hidden" for name, _ in attrs)
        furniture = tag not in ("html", "body", "main", "article") and (hidden or any(map(FURNITURE.fullmatch, names)))
        if tag in BLOCKS or tag in SKIPPED:
            self.end_block()
        if tag in VOID:
            self._text.append(" " if tag == "br" else "")
        elif tag in SKIPPED or furniture:
            self._skipped = len(self._open)
            self._open.append((tag, 0))
        elif tag in SECTIONS:
            self._sections += 1
            self._open.append((tag, self._sections))
            if tag in self.articles:
                self.articles[tag].add(self._sections)
        elif tag in BLOCKS:
            self._open.append((tag, 0))
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        self._tags += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS and self._skipped is None:
            self.end_block()
        if tag == "a" and self._skipped is None:
            self._in_link = False
        # An end tag inside a table or a cell does not reach the elements around it.
        walls = {"table", "template", "object"} | (set() if tag in TABLE_PARTS else {"td", "th", "caption"})
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._close(at)
                break
            if self._open[at][0] in walls:
                break

    def handle_data(self, data: str) -> None:
        if self._skipped is None:
            self._text.append(data)
            self._linked += len(data.split()) if self._in_link else 0


def _with_running_text(blocks: list[tuple[str, int, tuple[int, ...], int]], chosen: tuple[int, ...]) -> list[int]:
    """Positions of the blocks in the ``chosen`` section and in the running text beside it and its ancestors."""
    kept = {i for i, (_, _, path, _) in enumerate(blocks) if path[:len(chosen)] == chosen}
    for depth in range(len(chosen) - 1, -1, -1):
        beside: dict[tuple[int, ...], list[int]] = {}  # blocks per section beside; those in no section of their own together
        for i, (_, _, path, _) in enumerate(blocks):
            if path[:depth] == chosen[:depth] and path[:depth + 1] != chosen[:depth + 1]:
                beside.setdefault(path[depth:depth + 1], []).append(i)
        words = {key: (sum(len(blocks[i][0].split()) for i in part), sum(blocks[i][3] for i in part)) for key, part in beside.items()}
        if any(n - linked >= RUNNING_WORDS and n > 2 * linked for n, linked in words.values()):
            kept.update(i for key, part in beside.items() if words[key][0] > 2 * words[key][1] for i in part)
    return sorted(kept)


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for null, for an empty page and for one without text."""
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    if not blocks:
        return ""
    ratio = np.array([len(text) / tags for text, tags, *_ in blocks])
    reach = np.arange(-4, 5)
    kernel = np.exp(-(reach / SIGMA) ** 2 / 2)
    smooth = np.convolve(ratio, kernel, "full")[4:-4] / np.convolve(np.ones(len(ratio)), kernel, "full")[4:-4]
    # Two clusters: blocks on the upper side of the midpoint between the lower and the upper mean.
    cut = smooth.mean()
    for _ in range(10):
        upper, lower = smooth[smooth >= cut], smooth[smooth < cut]
        cut = (upper.mean() + lower.mean()) / 2 if len(lower) and len(upper) else cut
    paths = [path for (_, _, path, _), value in zip(blocks, smooth, strict=True) if value >= cut] or [blocks[0][2]]
    depth = 0
    while all(len(p) > depth and p[depth] == paths[0][depth:depth + 1][0] for p in paths if paths[0][depth:]) and paths[0][depth:]:
        depth += 1
    shared = paths[0][:depth]
    for numbers in parser.articles.values():
        around = [at for at, number in enumerate(shared) if number in numbers]
        if around:
            return "\n".join(text for text, _, path, _ in blocks if path[:around[0] + 1] == shared[:around[0] + 1])
    return "\n".join(blocks[i][0] for i in _with_running_text(blocks, shared))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html); repeated rows are each returned."""
    pages = pages.select("page_id", "url", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(html.as_py()) for html in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.mapInArrow(run, pages.select("page_id", "url").schema.add("text", "string").add("n_chars", "long"))
