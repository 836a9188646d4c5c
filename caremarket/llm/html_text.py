"""Main text of web pages by scoring the containers of their paragraphs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end a block of text where they start and end.
BLOCK = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
            "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary "
            "table tbody td tfoot th thead tr ul".split())
#: Elements that hold one paragraph; its points go to their parents.
PARAGRAPH = set("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split())
#: Elements whose text is never part of an article.
DROPPED = set("aside button canvas dialog footer head iframe menu nav noscript object script select style svg "
              "template textarea title".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
#: Words in a class or id that mark menus, adverts, notices, side matter and reader comments.
MARKS = set("ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
            "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related respond share "
            "sharing sidebar social sponsor sponsored subscribe widget".split())
#: Marks of what can be longer than a short article: adverts, notices and reader comments.
LONG_SIDES = set("ad ads adsense advert advertisement adverts banner comment comments consent cookie cookies disqus modal "
                 "newsletter notice popup promo related respond sponsor sponsored subscribe".split())
#: Words that say where or in what such matter stands: "site-footer" and "comment-list" mark it, "related-work" doesn't.
PLACES = set("area bar block bottom box container global header inner item left links list main page post posts right site top "
             "wrap wrapper".split())
#: Elements that such names can mark; a heading, paragraph or stretch inside a line is never side matter for its name.
CONTAINERS = BLOCK - PARAGRAPH - {"hr"} | {"li", "td", "th"}
#: A new element of the first kind ends an open one of the second, unless one of the third lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"})}
#: Deepest nesting; elements below it become siblings, as in browsers, so a page takes time by its length.
DEPTH = 512
_NAME = re.compile(r"[a-z]+").findall


@dataclass
class Element:
    tag: str
    parent: Element | None
    dropped: bool = False
    marks: set[str] = field(default_factory=set)  # signs of side matter that a whole page can carry too
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    depth: int = 0

    def up(self) -> Iterator[Element]:
        at = self
        while at is not None:
            yield at
            at = at.parent

    @property
    def score(self) -> float:
        """Points less the share of the text that lies in links."""
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0


@dataclass
class Block:
    """A stretch of text that no block element interrupts."""
    element: Element
    text: str
    link_chars: int


@dataclass
class Part:
    """Text directly in one element."""
    element: Element
    text: str
    in_link: bool = False


class PageParser(HTMLParser):
    """Collects the text of a page by blocks, in order, with the elements that hold it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.found: list[tuple[Element, list[Part]]] = []
        self.open: list[Part] = []

    def _end_block(self) -> None:
        if self.open:
            self.found.append((next(e for e in self.at.up() if e.tag in BLOCK), self.open))
            self.open = []

    def blocks(self) -> list[Block]:
        """The blocks with text outside side matter."""
        sides, out = _side_matter([part for _, parts in self.found for part in parts]), []
        for holder, parts in self.found:
            if sides:
                parts = [p for p in parts if not any(id(e) in sides for e in p.element.up())]
            if text := " ".join("".join(p.text for p in parts).split()):
                links = sum(len(p.text.strip()) for p in parts if p.in_link)
                out.append(Block(holder, text, min(len(text), links)))
        return out

    def _close(self, tags: set[str], barrier: set[str]) -> None:
        for element in self.at.up():
            if element.tag in tags and element.parent:
                self.at = element.parent
                return
            if element.tag in barrier:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.open.append(Part(self.at, " "))
        if tag in BLOCK:
            self._end_block()
            self._close({"p"}, BLOCK - {"p"})
            if tag in ENDS:
                self._close(*ENDS[tag])
        if tag not in VOID:
            own = dict(attrs)
            dropped = self.at.dropped or self._is_dropped(tag, own)
            parent = self.at if self.at.depth < DEPTH else self.at.parent
            self.at = Element(tag, parent, dropped, set() if dropped else self._marks(tag, own), depth=parent.depth + 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an HTML element

    def _in_article(self) -> bool:
        return any(e.tag in ("article", "main") for e in self.at.up())

    def _is_dropped(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        return (tag in DROPPED or "hidden" in attrs or (attrs.get("role") or "").lower() in ROLES
                or tag == "header" and not self._in_article())

    def _marks(self, tag: str, attrs: dict[str, str | None]) -> set[str]:
        if tag not in CONTAINERS or tag == "main":
            return set()
        names = (set(_NAME(name)) for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split())
        words = set().union(*(name for name in names if name <= MARKS | PLACES))
        marks = words & MARKS
        if tag == "form" or (attrs.get("role") or "").lower() == "form":
            marks.add("form")
        if "header" in words and not self._in_article():
            marks.add("header")
        return marks

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self._end_block()
        if tag == "p" or tag not in BLOCK:
            self._close({tag}, BLOCK - {tag})
        else:
            self._close({tag}, {"table"} - {tag} if tag in ENDS else set())

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.open.append(Part(self.at, data, any(e.tag == "a" for e in self.at.up())))

    def close(self) -> None:
        super().close()
        self._end_block()


def _side_matter(parts: list[Part]) -> set[int]:
    """Ids of the marked elements that are side matter.

    Themes also put such words on the article or on a container of the whole
    page, and some sites wrap each page in a form. So a marked element stays
    when it is an article, holds the page's main article, or holds most of the
    text outside links. Adverts, notices and comments can be longer than the
    article: theirs stay only with the page's title or when no other text is left.
    """
    held: dict[int, int] = {}
    elements: dict[int, Element] = {}
    titled: set[int] = set()
    texts = []
    for part in parts:
        size = 0 if part.in_link else len(part.text.strip())
        around = list(part.element.up())
        title = any(e.tag == "h1" for e in around)
        heading = title or any(e.tag in ("h2", "h3") for e in around)
        keys = {id(e) for e in around if e.marks or e.tag in ("article", "main")}
        elements.update((id(e), e) for e in around if id(e) in keys)
        for key in keys:
            held[key] = held.get(key, 0) + size
        if title:
            titled |= keys
        if size and not heading:
            texts.append((keys, size))
    marked = {key for key, e in elements.items() if e.marks}
    if not marked:
        return set()
    articles = [e for e in elements.values() if e.tag == "article"]
    main = max(articles, key=lambda e: (not e.marks & LONG_SIDES, held[id(e)]), default=None)
    stay = {id(above) for e in elements.values() if e is main or e.tag == "main" for above in e.up()}
    stay |= {id(e) for e in articles if not e.marks & LONG_SIDES}
    sides: set[int] = set()
    for long in (True, False):  # the first kind's text doesn't count when the others are judged
        total, own = 0, dict.fromkeys(marked, 0)
        for keys, size in texts:
            if not keys & sides:
                total += size
                for key in keys & marked:
                    own[key] += size
        sides |= {key for key in marked - stay if bool(elements[key].marks & LONG_SIDES) == long
                  and (2 * own[key] <= total or long and own[key] < total and key not in titled)}
    return sides


def _pass_points(block: Block) -> None:
    """Give a paragraph's points to the elements around it: all to the nearest, half, then a third and less."""
    points = 1 + sum(map(block.text.count, ",،、，")) + min(len(block.text) / 100, 3)
    for element in block.element.up():
        element.chars += len(block.text)
        element.link_chars += block.link_chars
    holder = block.element.parent if block.element.tag in PARAGRAPH and block.element.parent else block.element
    for level, element in enumerate(holder.up()):
        element.points += points / (1, 2)[level] if level < 2 else points / (3 * level)


def _belongs(block: Block, best: Element) -> bool:
    """Whether a block outside the best container lies in a sibling that reads like the article."""
    side = next((e for e in block.element.up() if e.parent is best.parent), None)
    if side is None or best.parent is None:
        return False
    density = side.link_chars / side.chars
    if side.tag in PARAGRAPH:
        return side.tag in ("h1", "h2", "h3") or density < 0.25 and (side.chars > 80 or density == 0)
    return side.score >= 0.2 * best.score


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, two line ends between them.

    Every paragraph passes points for its length and commas to the elements
    around it; the share of link text lowers an element's score. The element
    with the most points is kept, widened to the article it is part of, with
    siblings that score like it. Menus, page headers, footers, side matter,
    notices, adverts, forms, scripts and reader comments are left out, but not an
    article or a whole page in a form or under a class named like them. A page
    that is NULL, empty or has no such text gives an empty string.
    """
    parser = PageParser()
    parser.feed((html or "").replace("\0", ""))
    parser.close()
    blocks = parser.blocks()
    for block in blocks:
        _pass_points(block)
    holders = list({id(e): e for b in blocks for e in b.element.up()}.values())
    if not holders:
        return ""
    best = max(holders, key=lambda e: e.score)
    best = next((e for e in best.up() if e.tag in ("article", "main")), best)
    return "\n\n".join(b.text for b in blocks if any(e is best for e in b.element.up()) or _belongs(b, best))


def extract_main_text(html: Column) -> Column:
    """:func:`main_text` of a string column, over Arrow batches."""
    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(h.as_py()) for h in batch], pa.string())
    return extract.asNondeterministic()(html)
