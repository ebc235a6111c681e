"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered by the share of
them that lies in links.  Prose is dense; menus and teasers are not.  The
element whose children have the highest densities in sum holds the article.
The lowest density between it and the body is the threshold above which
other elements outside it count as text, too.  An <article> around it is taken
whole, and a <main> bounds the search for more.

Names such as "sidebar" mark what surrounds the article.  They also stand on
elements around the whole page, so they don't count on one that holds most text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Elements that hold no article text, whatever they contain.
SKIPPED = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object script select style svg template "
    "textarea title".split()
)
SKIPPED_ROLES = frozenset("alert banner complementary contentinfo dialog menu navigation search".split())
# First or last parts of class names and ids that mark text around the article.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising breadcrumb breadcrumbs card comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo promoted "
    "related share sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar".split()
)
# Names that also describe the layout of a page or post.
LAYOUT_NAMES = frozenset("card footer menu nav navbar share sharing sidebar social toolbar".split())
# On pages without landmarks, a marked element that holds more of the text than this is a frame around the article.
FRAME_SHARE = 0.9
LAYOUT_FRAME_SHARE = 0.5
LANDMARKS = frozenset(["article", "main"])
# An article beside the main one is another part of it, unless links hold more of its text: those are teasers.
PART_LINKS = 0.1
# Starting one of these ends an open element of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
# Where a page breaks off inside a tag.
CUT_TAG = re.compile("<[a-zA-Z/!?]")


class Element:
    """One element with its content and the figures for its whole subtree."""

    __slots__ = ("tag", "parent", "content", "skipped", "named", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Element | None, skipped: bool = False, named: float = 0.0) -> None:
        self.tag, self.parent, self.skipped, self.named = tag, parent, skipped, named
        self.content: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0

    def blocks(self) -> list[Element]:
        """The block elements directly inside."""
        return [c for c in self.content if isinstance(c, Element) and c.tag not in INLINE and not c.skipped]


def _frame_share(tag: str, attributes: dict[str, str | None]) -> float:
    """Up to what share of the page's text an element counts as surroundings by its name; 0 for other elements."""
    share = LAYOUT_FRAME_SHARE if tag == "form" else 0.0
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split():
        parts = name.replace("_", "-").split("-")
        if parts[0] not in ("has", "no", "with", "without") and not SKIPPED_NAMES.isdisjoint((parts[0], parts[-1])):
            layout = SKIPPED_NAMES.intersection((parts[0], parts[-1])) <= LAYOUT_NAMES
            share = max(share, LAYOUT_FRAME_SHARE if layout else FRAME_SHARE)
    return share


class PageParser(HTMLParser):
    """Builds the element tree of a page and lists its elements in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)
        self.elements = [self.root]
        self.opened: dict[str, int] = {}

    def _close(self, element: Element) -> None:
        while True:
            closed, self.open = self.open, self.open.parent
            self.opened[closed.tag] -= 1
            if closed is element:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            ended = SIBLINGS.get(tag, ())
            above = self.open
            while above.tag in INLINE or above.tag in ("p", *ended):
                if above.tag not in INLINE:
                    self._close(above)
                    above = self.open
                else:
                    above = above.parent
        attributes = dict(attrs)
        skipped = (
            tag in SKIPPED or "hidden" in attributes or attributes.get("aria-hidden") == "true"
            or attributes.get("role") in SKIPPED_ROLES
        )
        element = Element(tag, self.open, skipped, _frame_share(tag, attributes))
        self.open.content.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.open = element
            self.opened[tag] = self.opened.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if self.opened.get(tag):
            above = self.open
            while above.tag != tag:
                above = above.parent
            self._close(above)

    def handle_data(self, data: str) -> None:
        self.open.content.append(data)


def _measure(elements: list[Element]) -> None:
    """Skip what surrounds the article and set the density of every other element."""
    holds_landmark = set()
    held: dict[Element, int] = {}
    for element in reversed(elements):
        element.chars = sum(len("".join(c.split())) for c in element.content if isinstance(c, str))
        held[element] = element.chars + sum(held[c] for c in element.content if isinstance(c, Element) and not c.skipped)
    for element in reversed(elements):
        landmark = element.tag in LANDMARKS and not element.named
        if element.parent and (landmark or element in holds_landmark):
            holds_landmark.add(element.parent)
    for element in elements:
        if element.named and element not in holds_landmark:
            element.skipped |= elements[0] in holds_landmark or held[element] <= element.named * held[elements[0]]
        if element.tag == "header":
            above = element.parent
            while above and above.tag not in LANDMARKS:
                above = above.parent
            element.skipped |= above is None and element not in holds_landmark
    for element in reversed(elements):
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.tags + 1
        if element.parent and not element.skipped:
            above = element.parent
            above.chars += element.chars
            above.tags += element.tags + 1
            above.link_chars += element.link_chars
            above.link_tags += element.link_tags
    body = elements[0]
    body_links = body.link_chars / max(body.chars, 1)
    for e in elements:
        if e.chars:
            linked = e.chars * e.link_chars / max(e.chars - e.link_chars, 1) + body_links * e.chars
            base = math.log(math.log(linked + math.e**2))
            share = e.chars / max(e.link_chars, 1) * max(e.tags, 1) / max(e.link_tags, 1)
            e.density = e.chars / max(e.tags, 1) * math.log(max(share, 1)) / base


def _article(elements: list[Element]) -> list[Element]:
    """The elements that hold the main text, in page order."""

    def total(element: Element) -> float:
        return sum(b.density for b in element.blocks()) or element.density

    shown = [elements[0]]
    for element in shown:
        shown.extend(element.blocks())
    best = max(shown, key=total)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    mains = [i for i, element in enumerate(path) if element.tag == "main"]
    if mains:
        path = path[:mains[-1] + 1]
    # The outermost article, or else the main element, is text as a whole; articles beside it are its other parts.
    best = next((e for tag in ("article", "main") for e in reversed(path) if e.tag == tag), best)
    threshold = min(e.density for e in path)
    found, waiting, above = [], [path[-1]], set(path)
    while waiting:
        element = waiting.pop()
        part = (element.tag == best.tag == "article" and element.parent is best.parent
                and element.link_chars <= PART_LINKS * element.chars)
        if element is best or element not in above and (part or element.density >= threshold or element.tag == "h1"):
            found.append(element)
        else:
            waiting.extend(reversed(element.blocks()))
    return found


def _blocks(element: Element) -> Iterator[str]:
    """The text of each block below an element, with single spaces."""
    pieces: list[str] = []
    waiting: list[Element | str | None] = [element]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            pieces.append(item)
            continue
        if item is None or item.tag not in INLINE:
            if text := " ".join("".join(pieces).split()):
                yield text
            pieces = []
        if item is not None and not item.skipped:
            if item.tag == "br":
                pieces.append(" ")
            if item.tag not in INLINE:
                waiting.append(None)
            waiting.extend(reversed(item.content))
    if text := " ".join("".join(pieces).split()):
        yield text


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by blank lines; empty if there is none."""
    html = html or ""
    end = html.rfind(">") + 1
    parser = PageParser()
    parser.feed(html[:end])
    parser.close()
    parser.handle_data(unescape(CUT_TAG.split(html[end:], maxsplit=1)[0]))
    _measure(parser.elements)
    return "\n\n".join(text for element in _article(parser.elements) for text in _blocks(element))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  NULL, empty and text-free pages give empty text; a page without
    markup is one block.  Broken markup is read as browsers do, roughly.
    Repeated rows give equal rows, and an empty table stays empty.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint"
    )
