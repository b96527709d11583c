"""The main text of web pages, by the distribution of text over lines.

Markup is stripped so that every block element becomes a line. Each line weighs as much as its text is
long; lines of links only, and lines outside the article where a page marks one, weigh nothing. Weights
are summed over a sliding window of lines. The article begins where that sum surges and ends where it
dives for the last time, and all lines between are kept. Short lines right above, such as a title, and all
that follow are kept too, unless they are links only or worded like a page's closing lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from faultline.llm.storage import by_text

WINDOW = 3
# Characters in a window from which on it counts as text, on pages that don't mark their article.
SURGE = 40

# Elements that never hold article text.
_SKIPPED = frozenset("script style noscript template head nav aside footer form button select textarea "
                     "iframe object svg canvas audio video dialog menu".split())
_BLOCKS = frozenset("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody "
                    "tfoot tr caption blockquote pre address figure figcaption hr header details summary".split())
_SPACED = frozenset("br td th img input".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_KEPT = frozenset("html body main article".split())
# Words in a class or id that mark menus, notices, adverts, reader comments and the like.
_BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|"
    r"newsletter|subscribe|subscription|signup|login|search|comments?|replies|discussion|disqus|sidebar|side|aside|"
    r"widget|menu|nav\w*|breadcrumbs?|pagination|pager|toc|footer|topbar|masthead|toolbar|share|sharing|social|"
    r"related|recommended|recommendations|teasers?|copyright|legal)(?:$|[\s_-])", re.IGNORECASE)
# Words that go with them in an id. Inside an article, an id with any other word names a section of its text.
_GENERIC = re.compile(r"section|area|list|block|box|wrapper|container|form|thread|posts?|bars?|links?|buttons?|main|\d*", re.IGNORECASE)
# Classes such as "has-sidebar" describe a page that has the part or lacks it, not the part itself.
_DESCRIBED = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with)[_-]\w+", re.IGNORECASE)
# Parts with these words may hold articles of their own, but never the page's.
_OTHER_ARTICLES = re.compile(r"comment|repl(?:y|ies)|discussion|disqus|related|recommend|teaser", re.IGNORECASE)
# How the lines below an article begin that belong to the page.
_CLOSING = re.compile(
    r"©|\(c\)|copyright\b|all rights reserved|powered by\b|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)|"
    r"back to top|share (?:this|on)\b|follow us\b|contact us\b|subscribe\b|sign up\b|leave a (?:comment|reply)", re.IGNORECASE)
_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())


class _Lines(HTMLParser):
    """Collects (text, characters that are links, inside the article) by block element.

    ``wrapped`` tells whether an element that was skipped for its class or id holds an article. With
    ``unwrap`` such an element is skipped only up to there.
    """

    def __init__(self, unwrap: bool = False):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, bool]] = []
        self._parts: list[str] = []
        self._linked = self._links = self._articles = 0
        self._skipping, self._depth = "", 0
        self._unwrap, self._may_wrap, self.wrapped = unwrap, False, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipping:
            if tag in ("article", "main") and self._may_wrap:
                self.wrapped = True
            if self.wrapped and self._unwrap and self._may_wrap:
                self._skipping = ""
            elif tag == self._skipping and tag in ("p", "li"):
                self._skipping = ""  # such elements end where the next one begins
            else:
                self._depth += tag == self._skipping
                return
        if tag in _SPACED:
            self._parts.append(" ")
        if tag in _VOID:
            if tag in _BLOCKS:
                self._end_line()
            return
        if tag in _BLOCKS or tag in _SKIPPED:
            self._end_line()
        if tag in _SKIPPED or (tag == "header" and not self._articles) or (tag not in _KEPT and self._marked(self._naming(attrs))):
            self._skipping, self._depth = tag, 1
            self._may_wrap = tag not in _SKIPPED and tag != "header" and not self._articles and self._only_named(attrs)
        elif tag in ("article", "main"):
            self._articles += 1
        elif tag == "a":
            self._links += 1

    def _naming(self, attrs: list[tuple[str, str | None]]) -> list[tuple[str, str | None]]:
        """``attrs`` without an id that names a section of the article, such as "related-work"."""
        if not self._articles:
            return attrs
        return [(name, value) for name, value in attrs if name != "id" or all(
            _GENERIC.fullmatch(word) or _BOILERPLATE.fullmatch(word) for word in re.split(r"[\s_-]+", value or ""))]

    @staticmethod
    def _marked(attrs: list[tuple[str, str | None]]) -> bool:
        return any(value and (name in ("class", "id") and _BOILERPLATE.search(value)
                              and _BOILERPLATE.search(_DESCRIBED.sub("", value))
                              or name == "role" and value in _ROLES or name == "aria-hidden" and value == "true")
                   or name == "hidden" for name, value in attrs)

    @classmethod
    def _only_named(cls, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether an element is skipped for its class or id alone, and these don't rule out the page's article."""
        names = [(name, value) for name, value in attrs if name in ("class", "id")]
        return (not cls._marked([a for a in attrs if a not in names])
                and not any(_OTHER_ARTICLES.search(value or "") for _, value in names))

    def handle_endtag(self, tag: str) -> None:
        if self._skipping:
            self._depth -= tag == self._skipping
            if not self._depth or tag in ("body", "html"):
                self._skipping = ""
            return
        if tag in _BLOCKS:
            self._end_line()
        if tag in ("article", "main"):
            self._articles = max(0, self._articles - 1)
        elif tag == "a":
            self._links = max(0, self._links - 1)

    def handle_data(self, data: str) -> None:
        if not self._skipping:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._links else 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append((text, self._linked, self._articles > 0))
        self._parts, self._linked = [], 0

    def close(self) -> None:
        super().close()
        self._end_line()


def main_text(html: str | None, window: int = WINDOW, surge: int = SURGE) -> str:
    """The article of a page: its blocks joined by line feeds, or the empty text if it has none."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    if parser.wrapped and not any(inside for _, _, inside in parser.lines):
        parser = _Lines(unwrap=True)
        parser.feed(html)
        parser.close()
    lines = parser.lines
    if not lines:
        return ""
    marked = any(inside for _, _, inside in lines)
    outside = np.array([marked and not inside for _, _, inside in lines])
    lengths = np.array([len(text) for text, _, _ in lines])
    menu = np.array([linked >= 0.9 * len(text) for text, linked, _ in lines]) & (not marked)
    weights = np.where(outside | menu, 0, lengths)
    sums = np.convolve(weights, np.ones(window, int))[window - 1:]  # of a line and those after it
    level = 1 if marked else min(surge, int(sums.max()) or 1)
    above = np.flatnonzero((sums >= level) & (weights > 0))
    if not len(above):
        return ""
    first = above[0]
    while first and weights[first - 1] and not _CLOSING.match(lines[first - 1][0]):
        first -= 1  # a title and the like right above the text
    ending = [i for i in range(above[-1] + 1, len(lines)) if not _CLOSING.match(lines[i][0])]
    return "\n".join(lines[i][0] for i in [*range(first, above[-1] + 1), *ending] if not (outside[i] or menu[i]))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row, from its whole ``html``.

    Character references are decoded and white space inside a block becomes one space. A null or empty
    page, and one without an article, has an empty text. Other columns are ignored; no rows give no rows.
    """
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html).encode("utf-8", "replace").decode() for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])
    return by_text(pages).select("page_id", "url", "html").mapInArrow(
        extracted, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
