"""Main text of web pages by scoring the element tree.

Every block of text gives points to the elements around it: one for being there,
one per comma and up to three for its length; the parent gets all of them, elements
further up ever smaller parts. An element's points are discounted by the share of
its text that is in links. The best element holds the article, with those siblings
that score well too. Elements that never hold an article's text, by tag or by the
words of their class, id or role, are left out from the start. Some of these words also
stand on elements around a whole page, so an element with nearly all of the page's text stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from carrierlake.llm.stored import with_tasks_importing

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp".split())
LEFT_OUT = frozenset("head script style noscript template iframe object svg canvas nav footer aside button "
                     "select textarea dialog menu".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td "
                   "tfoot th thead tr ul".split())
#: Elements that a new element of the same group ends, if no element of the second set is between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
        "option": ({"option"}, {"select"})}
#: Words in a class, id or role that mark menus, notices, adverts and the like.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice notification pagination popup promo recommended related search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())
#: Those of them that also describe the layout of a whole page.
LAYOUT_WORDS = frozenset("banner header masthead menu modal nav navbar navigation search sidebar toolbar widget".split())
#: An element marked by its layout stays if it has this share of the page's unlinked text and so many characters.
MOST_TEXT = 0.8
LEAST_TEXT = 200

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)"
                     r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)>?", re.S)
_NAMES = re.compile(r"""(?i)(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_ARTICLE_PART = re.compile(r"\b(?:entry|post|article|story|has|with|no|without)[-_](?:header|banner|sidebar)\b")
_HIDDEN = re.compile(r"(?i)(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|style\s*=\s*[\"'][^\"']*display\s*:\s*none)")


class Element:
    __slots__ = ("tag", "parent", "block", "in_article", "link", "left_out", "layout", "points", "higher_points", "length",
                 "link_length")

    def __init__(self, tag: str, parent: Element | None):
        self.tag, self.parent = tag, parent
        self.block = self if tag in BLOCKS or parent is None else parent.block
        self.in_article = tag in ("article", "main") or (parent is not None and parent.in_article)
        self.link = tag == "a" or (parent is not None and parent.link)
        self.left_out = parent is not None and parent.left_out
        self.layout = False  # left out unless it holds most of the text
        self.points = self.higher_points = 0.0
        self.length = self.link_length = 0

    def above(self) -> Iterator[Element]:
        """The element and all those around it, from the inside out."""
        at: Element | None = self
        while at is not None:
            yield at
            at = at.parent


Block = tuple[Element, str, int]


def blocks(page: str) -> tuple[list[Element], list[Block]]:
    """All elements, outer ones first, and element, text and length of linked text of each block, in page order."""
    found: list[Block] = []
    pieces: list[tuple[str, bool]] = []
    at = home = Element("html", None)
    elements, opened = [at], Counter()

    def close() -> None:
        text = " ".join(html.unescape("".join(t for t, _ in pieces)).split())
        if text and not home.left_out:
            found.append((home, text, sum(len(t.strip()) for t, linked in pieces if linked)))
        pieces.clear()

    def leave_to(outer: Element) -> Element:
        inner = at
        while inner is not outer:
            opened[inner.tag] -= 1
            inner = inner.parent
        return outer

    place = 0
    while place < len(page):
        mark = _MARKUP.search(page, place)
        if not at.left_out:
            pieces.append((page[place:mark.start() if mark else len(page)], at.link))
        if not mark:
            break
        place = mark.end()
        tag = (mark[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close()
        elif tag == "br":
            pieces.append((" ", False))
        if mark[1]:
            for other in at.above() if opened[tag] else ():
                if other.tag == tag:
                    at = leave_to(other.parent)
                    break
                if other.tag in BLOCKS and tag not in BLOCKS:
                    break
        elif tag not in VOID:
            at = Element(tag, leave_to(_parent(at, tag)))
            opened[tag] += 1
            elements.append(at)
            _mark_side(at, mark[3])
            if tag in RAW and not mark[3].endswith("/"):
                end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, place)
                if tag != "title" and not at.left_out:
                    pieces.append((page[place:end.start() if end else len(page)], at.link))
                place = end.start() if end else len(page)
        if tag in BLOCKS:
            home = at.block
    close()
    return elements, found


def _parent(at: Element, tag: str) -> Element:
    """Where a new element goes, once those that it ends are closed."""
    ended, limits = ENDS.get(tag, ({"p"}, BLOCKS - {"p"}) if tag in BLOCKS else (set(), set()))
    parent = at
    for other in at.above() if ended else ():
        if other.tag in limits or other.parent is None:
            break
        if other.tag in ended:
            parent = other.parent
    return parent


def _mark_side(element: Element, attributes: str) -> None:
    """Mark an element that holds no article by its tag, class, id or role."""
    tag = element.tag
    if tag in LEFT_OUT:
        element.left_out = True
    elif tag == "form" or (tag == "header" and not element.in_article):
        element.layout = True
    if not attributes or tag in ("html", "body", "article", "main"):
        return
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
    words = SIDE_WORDS.intersection(re.split(r"[\s_-]+", _ARTICLE_PART.sub(" ", names)))
    element.layout |= bool(words)
    element.left_out |= not words <= LAYOUT_WORDS or bool(_HIDDEN.search(attributes))


def _measure(elements: list[Element], found: list[Block]) -> None:
    """Lengths of all and of linked text within every element."""
    for element in elements:
        element.length = element.link_length = 0
    for element, text, linked in found:
        element.length += len(text)
        element.link_length += linked
    for element in reversed(elements[1:]):
        element.parent.length += element.length
        element.parent.link_length += element.link_length


def main_text(page: str | None) -> str:
    """The article's blocks in page order, parted by an empty line; empty if there are none."""
    elements, found = blocks(page or "")
    _measure(elements, found)
    most = max(MOST_TEXT * (elements[0].length - elements[0].link_length), LEAST_TEXT)
    for element in elements[1:]:
        element.left_out |= element.parent.left_out or (element.layout and element.length - element.link_length < most)
    found = [block for block in found if not block[0].left_out]
    if not found:
        return ""
    _measure(elements, found)
    for element, text, _ in found:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        other = element.parent if element.tag in ("p", "pre", "blockquote", "li", "td") and element.parent else element
        for part in (1, 2, 6):
            if other is not None:
                other.points += points / part
                other = other.parent
        if other is not None:
            other.higher_points += points / 12  # for this element and all around it
    for element in reversed(elements):
        element.points += element.higher_points
        if element.parent is not None:
            element.parent.higher_points += element.higher_points
    value = lambda e: e.points * (1 - min(1, e.link_length / max(e.length, 1)))
    holders = dict.fromkeys(element for element, *_ in found)  # elements with text, inner ones first
    for element in list(holders):
        while element.parent is not None and element.parent not in holders:
            element = element.parent
            holders[element] = None
    best = max(holders, key=value)
    article = [e for e in best.above() if e.tag in ("article", "main")]
    if article:
        chosen = {article[-1]}
    else:
        chosen = {best} | {e for e in holders if e.parent is best.parent and (value(e) >= 0.2 * value(best) or (
            e.tag in ("p", "h1", "h2", "h3") and e.link_length < 0.25 * e.length))}
    for element in elements:
        if element.parent in chosen:
            chosen.add(element)
    return "\n\n".join(text for element, text, _ in found if element in chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page, or one without an article, has an empty text. Pages of any
    length and depth are read whole. Repeated rows each get theirs, an empty table gives an
    empty result, and further columns are ignored.
    """
    def scan(batches):
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return (with_tasks_importing(pages).select("page_id", "url", "html")
            .mapInArrow(scan, "page_id long, url string, text string, n_chars long"))
