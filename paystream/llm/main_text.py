"""The main text of web pages, by scoring their element tree.

Every paragraph earns points for its length and its commas and passes them on to the elements around
it, halved at each level. An element's points are discounted by the share of its text that is links.
The element with most points lies in the article. An ``article`` element around it tells where the article
ends. On a page without one, all of the best element belongs to it, and so does what stands around that element and reads
like a part of an article; rows of links, short lines outside paragraphs, what precedes the title, bylines and
copyright lines don't. Elements that by tag, role or name are menus, adverts and the like take no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>""", re.S)
_NAME = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "xmp", "noembed", "noframes"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_BLOCK = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: An element of these kinds ends where the next of its group begins.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDERS = {"ul", "ol", "dl", "table"}

_UNWANTED_TAGS = set("aside button dialog footer form head menu nav search select svg math template object canvas audio video".split())
_UNWANTED_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in the class or id of elements around an article that are not part of it.
_UNWANTED_NAMES = set(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pager pagination"
    " popup promo promotion recommended related replies reply respond share sharing sidebar signup skip social sponsor sponsored"
    " subscribe subscription toolbar widget".split()
)
#: Elements whose text is part of a running text, however short it is.
_TEXT = set("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
#: A line outside these elements, or above the title, is part of the article only from this length on.
_SENTENCE = 80
#: How lines about a page begin that are not part of its article.
_ABOUT_PAGE = re.compile(r"\s*(?:©|\(c\)|copyright\b|all rights reserved|(?:posted|published|filed|written) (?:in|by|on|under)\b)", re.I)
#: So many links in a row, with less text between them than in them, are a menu.
_MENU_LINKS = 3


def _unwanted(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _UNWANTED_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes.strip() or tag in ("html", "body", "article", "main") and not _HIDDEN.search(attributes):
        return "comment" in attributes.lower() and tag == "article"
    for kind, *values in _NAME.findall(attributes):
        value = "".join(values)
        words = {w.lower() for w in _WORD.findall(value)}
        if words & (_UNWANTED_ROLES if kind.lower() == "role" else _UNWANTED_NAMES) or ("header" in words and not in_article):
            return True
    return bool(_HIDDEN.search(attributes))


class _Page:
    """The element tree in arrays, parents before children, and the pieces of text in page order."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.unwanted, self.in_article = ["html"], [-1], [False], [False]
        self.pieces: list[tuple[int, int, str]] = []  # element, block, text
        self.stack, self.open, self.block = [0], {"html": 1}, 0
        at = 0
        while found := _TAG.search(html, at):
            self._text(html[at : found.start()])
            at, tag = found.end(), (found[2] or "").lower()
            if tag in _BLOCK:
                self.block += 1
            if tag and found[1]:
                self._close(tag)
            elif tag == "br":
                self._text(" ")
            elif tag in _RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif tag and tag not in _EMPTY:
                self._start(tag, found[3])
        self._text(html[at:])

    def _text(self, text: str) -> None:
        if text and not self.unwanted[self.stack[-1]]:
            self.pieces.append((self.stack[-1], self.block, text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK:
            self._close("p")
        if tag in _SIBLINGS:
            for i in range(len(self.stack) - 1, 0, -1):
                if self.tags[self.stack[i]] in _HOLDERS:
                    break
                if self.tags[self.stack[i]] in _SIBLINGS[tag]:
                    self._cut(i)
        parent = self.stack[-1]
        inside = self.in_article[parent]
        self.tags.append(tag)
        self.parents.append(parent)
        self.unwanted.append(self.unwanted[parent] or _unwanted(tag, attributes, inside))
        self.in_article.append(inside or tag in ("article", "main"))
        self.stack.append(len(self.tags) - 1)
        self.open[tag] = self.open.get(tag, 0) + 1

    def _close(self, tag: str) -> None:
        if self.open.get(tag, 0) and tag != "html":
            self._cut(next(i for i in range(len(self.stack) - 1, 0, -1) if self.tags[self.stack[i]] == tag))

    def _cut(self, depth: int) -> None:
        for element in self.stack[depth:]:
            self.open[self.tags[element]] -= 1
        del self.stack[depth:]


def _menus(page: _Page) -> set[int]:
    """The blocks that are menus by their links: blocks in a row that consist mostly of links."""
    link = [0] * len(page.tags)  # the link around each element
    for i in range(1, len(page.tags)):
        link[i] = i if page.tags[i] == "a" else link[page.parents[i]]
    blocks: dict[int, list] = {}
    for element, block, text in page.pieces:
        if size := len(text.strip()):
            own = blocks.setdefault(block, [0, 0, set()])
            own[0] += size
            if link[element]:
                own[1] += size
                own[2].add(link[element])
    menus, row, links = set(), [], set()
    for block, (size, linked, own) in [*blocks.items(), (0, (1, 0, set()))]:
        if linked > size / 2:
            row.append(block)
            links |= own
        else:
            if len(links) >= _MENU_LINKS:
                menus.update(row)
            row, links = [], set()
    return menus


def _surroundings(page: _Page, best: int) -> set[int]:
    """The blocks outside the element ``best`` that don't read like parts of an article."""
    inside = [False] * len(page.tags)
    for i, parent in enumerate(page.parents):
        inside[i] = i == best or (parent >= 0 and inside[parent])
    title, outside = 0, {}
    for element, block, text in page.pieces:
        holder = element
        while page.tags[holder] not in _BLOCK and holder:
            holder = page.parents[holder]
        if page.tags[holder] == "h1" and text.strip():
            title = title or block
        if not inside[element]:
            outside.setdefault(block, (page.tags[holder], []))[1].append(text)
    found = set()
    for block, (tag, texts) in outside.items():
        line = unescape("".join(texts)).strip()
        if _ABOUT_PAGE.match(line) or (len(line) < _SENTENCE and (tag not in _TEXT or block < title)):
            found.add(block)
    return found


def _article(page: _Page) -> tuple[int, set[int]] | None:
    """The element that holds the whole article, and the blocks in it that are not part of it."""
    n = len(page.tags)
    length, linked, points = [0] * n, [0] * n, [0.0] * n
    blocks: dict[int, list] = {}
    for element, block, text in page.pieces:
        size = len(text.strip())
        length[element] += size
        own = blocks.setdefault(block, [element, 0, 0])
        own[0] = min(own[0], element)
        own[1] += size
        own[2] += text.count(",")
    for element, size, commas in blocks.values():
        while page.tags[element] not in _BLOCK and element:  # inline elements are no containers
            element = page.parents[element]
        holder = page.parents[element] if page.tags[element] in ("p", "pre", "blockquote", "li", "td") else element
        share = (min(size / 100, 3.0) + commas + 1) if size else 0.0
        while holder >= 0 and share > 0.05:
            points[holder] += share
            holder, share = page.parents[holder], share / 2
    for i in range(n - 1, 0, -1):
        if page.tags[i] == "a":
            linked[i] = length[i]
        length[page.parents[i]] += length[i]
        linked[page.parents[i]] += linked[i]
    scores = [p * (1 - k / s) if s else 0.0 for p, k, s in zip(points, linked, length)]
    best = max(range(n), key=scores.__getitem__)
    if not scores[best]:
        return None
    around = [best]
    while around[-1] > 0:
        around.append(page.parents[around[-1]])
    for holder in around:
        if page.tags[holder] == "article":  # the page itself says where the article begins and ends
            return holder, set()
    return next((i for i in around if page.tags[i] == "main"), 0), _menus(page) | _surroundings(page, best)


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty for a null or empty page or one without text.

    Inside a block, character references are decoded and white space becomes one space.
    """
    page = _Page(html or "")
    holder, others = _article(page) or (-1, set())
    kept = [False] * len(page.tags)
    for i, parent in enumerate(page.parents):
        kept[i] = i == holder or (parent >= 0 and kept[parent])
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.pieces:
        if kept[element] and block not in others:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(unescape("".join(texts)).split()) for texts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of each page as ``out``; a column of this name is replaced, all others stay."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    return pages.withColumn(out, extract(F.col(html)))
