"""Extract the main text of web pages by tag-path ratios.

A page is read into blocks of text, each with its tag path from the root. Text
length and punctuation are summed per path; the two ratios are smoothed over
neighbouring blocks, multiplied, and paths above a threshold hold the content.
All blocks of the element that contains those paths make up the article, apart
from navigation, forms, notices, adverts, comments and similar elements.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold article text.
ASIDE = frozenset("head title script style noscript template svg math iframe object canvas audio video nav header footer aside form button select textarea dialog menu".split())
#: Words of class, id or role that mark such elements.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus"
    " footer form gdpr header masthead menu modal nav navbar navigation newsletter notice notices notification pagination pager popup promo"
    " promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: Words that say nothing about what a compound name like comment-list marks.
NEUTRAL_NAMES = frozenset("area articles bar block box button buttons container content inner item items links list outer panel posts section wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose marks are not judged: they hold the article itself.
ROOTS = frozenset("html body main article".split())
CLOSES_P = frozenset("address article blockquote div dl fieldset figure h1 h2 h3 h4 h5 h6 hr main ol p pre section table ul".split())
SPACE = re.compile(r"\s+")
PUNCTUATION = re.compile(r"[.,;:!?、。]")


def marks_aside(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element is no part of the text around it.

    Inside an article, headings and its own header belong to it, and a name has
    to speak of nothing else: ``comment-list`` marks comments, ``market-share`` nothing.
    """
    if any(k == "hidden" for k, _ in attrs) or tag in ASIDE and not (in_article and tag == "header"):
        return True
    names = [re.findall("[a-z]+", name) for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()]
    if not in_article:
        return any(not ASIDE_NAMES.isdisjoint(words) for words in names)
    if tag in HEADINGS:
        return False
    own = ASIDE_NAMES - {"header", "footer"}
    return any(not own.isdisjoint(words) and own.union(NEUTRAL_NAMES).issuperset(words) for words in names)


class PageBlocks(HTMLParser):
    """Collects (path, text, characters in links) of a page's blocks; paths are numbers with a parent each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, int]] = []
        self.parents, self.depths, self.tags = [0], [0], [""]
        self._paths: dict[tuple[int, str], int] = {}
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]
        self._counts: dict[str, int] = {}
        self._text: list[str] = []
        self._path = self._linked = 0

    def flush(self) -> None:
        text = SPACE.sub(" ", "".join(self._text)).strip()
        if text:
            self.blocks.append((self._path, text, self._linked))
        self._text, self._linked = [], 0

    def _close_through(self, tag: str) -> None:
        while self._counts.get(tag):
            name = self._open.pop()[0]
            self._counts[name] -= 1
            if name == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
        elif tag == "br":
            self._text.append(" ")
        if tag in CLOSES_P:
            self._close_through("p")
        if tag in ("li", "tr", "td", "th", "dt", "dd", "option") and self._open[-1][0] == tag:
            self._close_through(tag)
        if tag in VOID:
            return
        _, parent, hidden = self._open[-1]
        if not hidden and tag not in ROOTS:
            hidden = marks_aside(tag, attrs, bool(self._counts.get("article")))
        path = parent
        if tag not in INLINE:
            path = self._paths.setdefault((parent, tag), len(self.parents))
            if path == len(self.parents):
                self.parents.append(parent)
                self.depths.append(self.depths[parent] + 1)
                self.tags.append(tag)
        self._open.append((tag, path, hidden))
        self._counts[tag] = self._counts.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self._close_through(tag)

    def handle_data(self, data: str) -> None:
        _, path, hidden = self._open[-1]
        if not hidden:
            if not self._text:
                self._path = path
            self._text.append(data)
            if self._counts.get("a"):
                self._linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self.flush()


def main_text(html: str, threshold: float = 0.25) -> str:
    """The article of one page, blocks joined by an empty line; empty if the page has none."""
    page = PageBlocks()
    page.feed(html)
    page.close()
    if not page.blocks:
        return ""
    paths = np.array([b[0] for b in page.blocks])
    n = np.bincount(paths)
    length = np.array([len(b[1]) - b[2] for b in page.blocks], float).clip(0)
    marks = np.array([len(PUNCTUATION.findall(b[1])) for b in page.blocks], float)
    ratio = lambda v: np.bincount(paths, v)[paths] / n[paths]

    def smooth(v: np.ndarray) -> np.ndarray:
        padded = np.concatenate([v[:1], v, v[-1:]])
        return (padded[:-2] + 2 * v + padded[2:]) / 4

    score = np.sqrt(smooth(ratio(length)) * (1 + smooth(ratio(marks))))
    score = np.bincount(paths, score)[paths] / n[paths]
    content = set(paths[(score >= threshold * score.max()) & (length > 0)].tolist())
    if not content:
        return ""
    heaviest = paths[np.argmax(np.bincount(paths, length)[paths])]
    top = page.parents[heaviest] or heaviest
    inside: dict[int, bool] = {0: top == 0}
    for path in range(1, len(page.parents)):
        inside[path] = path == top or inside[page.parents[path]]
    # menus are links as a whole; a paragraph among others may be one
    around = np.array(page.parents)[paths]
    linked = np.bincount(around, [b[2] for b in page.blocks]) >= 0.8 * np.bincount(around, [len(b[1]) for b in page.blocks])
    return "\n\n".join(text for path, text, _ in page.blocks if (path in content or inside[path]) and not linked[page.parents[path]])


def extract_main_text(pages: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    A null or empty page, or one without an article, gives an empty text.
    Broken markup is read as far as it goes; repeated rows are pages of their
    own, and other columns are ignored.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(html, threshold) for html in batch.pop("html")]
            yield batch.assign(text=text, n_chars=[len(t) for t in text])

    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")
