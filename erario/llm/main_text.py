"""Main text of web pages by scoring their element tree.

Every paragraph earns points for its length and its commas, less the share of
its letters inside links, and passes them to its parent and, halved, to the
element above. The element with most points is the container of the article; an
``article`` or ``main`` element around it takes its place. Siblings that score
like text are kept as well; without an ``article`` or ``main`` element these
include headings and short texts that are not links. Scripts and other unseen
parts are never read. Elements that usually stand around the article (menus,
headers, footers, forms, adverts, notices, comments) are left out by their tag,
role, class or id before scoring, unless the article is inside: they hold an
``article`` or ``main`` element or most of the points of the page's paragraphs,
and no ``article`` or ``main`` element with text stands clear of them. A class or
id counts only as a whole: ``share-buttons`` marks an element, ``market-share`` does
not. Headings and paragraphs are never judged by their id, which names their topic.

Character references are decoded, white space inside a block becomes one space,
and blocks are joined in page order by one space.

Defined cases: NULL or empty html, and pages without text, give an empty
string. Unclosed and stray tags are repaired the way browsers do for
paragraphs and list items, and malformed declarations are read as comments. The
time for a page grows with its length, however deep its elements stand. Rows are read one by one, so repeated rows, NULL
urls and NULL ids stay as they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from erario.llm.common import text_pieces

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
NEVER_TEXT = frozenset("head script style noscript template iframe object svg canvas button select textarea".split())
AROUND_TAGS = frozenset("nav header footer aside form menu dialog".split())
ARTICLE = ("article", "main")
# Words of a class, id or role that mark an element as something around the article.
AROUND = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo related replies share sharing sidebar "
    "social sponsor sponsored subscribe widget".split())
# Words that may stand beside those in a name without changing its meaning.
NEUTRAL = frozenset(
    "area articles bar block bottom box button buttons column container form global group holder icons inner items left links list main news "
    "outer page panel posts primary right secondary signup site slot stories top unit wrap wrapper".split())
# Elements that hold text of their own: their id names a topic, and only a plain class marks them.
TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd blockquote pre td th tr table caption figcaption".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A new element of the first kind closes an open one of the second.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class _Element:
    """``number`` counts elements in page order, so those inside are the next ``size - 1``.
    ``paragraph`` and ``article`` are the innermost ones around this place, itself included."""

    __slots__ = ("tag", "parent", "number", "size", "skipped", "around", "paragraph", "article", "children",
                 "points", "inside", "has_text", "holds_article", "clear", "kept_with")

    def __init__(self, tag: str, parent: "_Element | None", number: int, skipped: bool, around: bool = False):
        self.tag, self.parent, self.number, self.size, self.skipped, self.around = tag, parent, number, 1, skipped, around
        self.paragraph = self if tag == "p" else parent.paragraph if parent and tag not in ("td", "th", "button", "object") else None
        self.article = self if tag in ARTICLE else parent.article if parent else None
        self.children: list[_Element] = []
        self.points = self.inside = 0.0  # score; paragraph points of all that it holds
        self.has_text = self.holds_article = self.clear = False
        self.kept_with: _Element | None = None

    def within(self, other: "_Element") -> bool:
        return other.number <= self.number < other.number + other.size


class _Page(HTMLParser):
    """Collects the blocks of text with the element that holds each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = _Element("", None, 0, False)
        self.elements = [self.at]  # parents before their children
        self._open: Counter = Counter()
        self.blocks: list[tuple[_Element, str, int]] = []
        self._parts: list[str] = []
        self._holder, self._links, self._linked = self.at, 0, 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append((self._holder, text, self._linked))
        self._parts, self._linked = [], 0

    def _leave(self, element: _Element) -> None:
        """Close an open element and all inside it."""
        while self.at is not element.parent:
            self._open[self.at.tag] -= 1
            self.at = self.at.parent

    def _close(self, tag: str, barrier: tuple[str, ...] = ()) -> None:
        if not self._open[tag]:
            return
        element = self.at
        while element.parent is not None and element.tag not in barrier:
            if element.tag == tag:
                return self._leave(element)
            element = element.parent

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Marks such as ``<![if x]>`` end at the next ``>``, whatever they say."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._links += 1
        if tag in INLINE:
            return
        if tag in VOID:
            if tag in ("br", "hr") and self._parts:
                self._parts.append(" ")
            return
        self._end_block()
        if self.at.paragraph:
            self._leave(self.at.paragraph)
        for open_tag in CLOSES.get(tag, ()):
            self._close(open_tag, ("ul", "ol", "dl", "table", "select"))
        if tag in ARTICLE:  # an unclosed menu does not swallow the article
            while self.at.tag in ("nav", "ul", "ol", "li", "header"):
                self._leave(self.at)
        element = _Element(tag, self.at, len(self.elements), self.at.skipped or tag in NEVER_TEXT or _is_hidden(tag, attrs), _is_around(tag, attrs))
        self.at.children.append(element)
        self.elements.append(element)
        self._open[tag] += 1
        self.at = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "a":
            self._links = max(0, self._links - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = max(0, self._links - 1)
        if tag in INLINE or tag in VOID:
            return
        self._end_block()
        self._links = 0
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.at.skipped:
            return
        if not self._parts:
            self._holder = self.at
        self._parts.append(data)
        if self._links:
            self._linked += len(data)


def _is_hidden(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    return tag not in ("html", "body", *ARTICLE) and any(k == "hidden" for k, _ in attrs)


def _is_around(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in AROUND_TAGS:
        return True
    if tag in ("html", "body", *ARTICLE):
        return False
    names = [name for k, v in attrs if v and k in ("class", "id", "role") and not (k == "id" and tag in TEXT_TAGS) for name in v.split()]
    if tag in TEXT_TAGS:
        return any(name.lower() in AROUND for name in names)
    words = [{w.lower() for w in _NAME_WORDS.findall(name)} for name in names]
    return any(w & AROUND and w <= AROUND | NEUTRAL for w in words)


def _points(text: str, linked: int) -> float:
    commas = text.count(",") + text.count("，") + text.count("、")
    return (1 + commas + len(text) / 100) * (1 - min(1.0, linked / len(text)))


def _mark_clear(page: _Page) -> None:
    """Mark the elements outside everything around the article. An element that turns
    out to hold the article is no longer one of those around it."""
    holders = {holder for holder, _, _ in page.blocks}
    total = 0.0
    for holder, text, linked in page.blocks:
        holder.has_text = True
        if holder.tag == "p" or len(text) > 80:
            holder.inside += _points(text, linked)
            total += _points(text, linked)
    for element in reversed(page.elements[1:]):  # children before their parents
        parent = element.parent
        parent.size += element.size
        parent.inside += element.inside
        parent.has_text |= element.has_text
        parent.holds_article |= element.holds_article or element.has_text and element.tag in ARTICLE

    innermost: _Element | None = None  # of the articles with clear text
    nested = True  # whether each of them stands in the next

    def clear(start: _Element) -> None:
        nonlocal innermost, nested
        waiting = [start]
        while waiting:
            element = waiting.pop()
            element.clear = True
            waiting += [c for c in element.children if not c.around]
            found = element.article if element in holders else None
            if found and (innermost is None or found.within(innermost)):
                innermost = found
            elif found:
                nested &= innermost.within(found)

    clear(page.elements[0])
    # The fullest first; of two that hold the same, the outer one.
    for element in sorted((e for e in page.elements if e.around and e.has_text), key=lambda e: (-e.inside, e.number)):
        holds = element.holds_article or 2 * element.inside > total
        if holds and nested and (innermost is None or element.within(innermost)):
            element.around = False
            if element.parent.clear:
                clear(element)


def main_text(html: str) -> str:
    """The text of the best-scored container and of its siblings that read like text."""
    page = _Page()
    end = html.rfind(">") + 1  # beyond it no tag is complete, and looking for its end would be slow
    page.feed(html[:end])
    page.close()
    if end < len(html):
        page.handle_data(unescape(html[end:]))
    page._end_block()
    _mark_clear(page)
    blocks = [b for b in page.blocks if b[0].clear]
    if not blocks:
        return ""
    for holder, text, linked in blocks:
        points = _points(text, linked)
        parent = holder.parent or holder
        parent.points += points
        if parent.parent is not None:
            parent.parent.points += points / 2
    best = max((e for holder, _, _ in blocks for e in (holder.parent or holder, (holder.parent or holder).parent) if e), key=lambda e: e.points)
    while best.article and best.article is not best or best.parent and best.parent.article:
        best = best.parent.article if best.article is best else best.article  # the outermost article
    for element in page.elements[best.parent.number if best.parent else 0:]:  # the container, its siblings, and all inside them
        if element is best or element.parent and element.parent is best.parent:
            element.kept_with = element
        elif element.parent:
            element.kept_with = element.parent.kept_with

    def kept(holder: _Element, text: str, linked: int) -> bool:
        beside = holder.kept_with
        if beside is None or beside is best:
            return beside is best
        prose = linked < len(text) / 4 and (best.tag not in ARTICLE or beside.tag == "p" and len(text) > 80)
        return prose or beside.points >= max(10.0, best.points / 5)

    return " ".join(text for holder, text, linked in blocks if kept(holder, text, linked))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page."""
    kept = pages.select("page_id", "url", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            texts = [main_text(h or "") for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    page_id = kept.schema["page_id"].dataType.simpleString()
    return kept.mapInArrow(run, f"page_id {page_id}, url string, text string, n_chars long")
