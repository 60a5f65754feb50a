"""Link extraction from an HTML page. Real pages are not well-formed XML, so this step alone needs a lenient parser."""

from collections import Counter
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from html.parser import HTMLParser

# CSS classes that the source sites use for a file card and its title.
CARD_CLASS = "posts-files__item"
CARD_TITLE_CLASS = "posts-files__title"

# HTML elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

LINK_FIELDS = "in_card boolean, link_pos int, href string, text string, plain boolean"


@dataclass
class _Link:
    href: str | None
    pieces: list[str] = field(default_factory=list)
    plain: bool = True


@dataclass
class _Element:
    tag: str
    in_title: bool = False
    cards: tuple[int, ...] = ()
    links: tuple[_Link, ...] = ()
    children: int = 0
    ends_in_text: bool = False


class _LinkParser(HTMLParser):
    """Keeps only a stack of open elements, each tracking its enclosing links and enclosing cards with no link yet."""

    def __init__(self) -> None:
        super().__init__()
        self.links: list[_Link] = []
        self.card_links: list[_Link | None] = []
        self._open = [_Element("")]
        self._open_tags: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self._add_child()
        if tag in VOID_TAGS:
            return
        unlinked_cards = tuple(
            card_index
            for card_index in parent.cards
            if self.card_links[card_index] is None
        )
        element = _Element(tag, parent.in_title, unlinked_cards, parent.links)
        if tag == "div":
            classes = (dict(attrs).get("class") or "").split()
            element.in_title |= CARD_TITLE_CLASS in classes
            if CARD_CLASS in classes:
                element.cards += (len(self.card_links),)
                self.card_links.append(None)
        elif tag == "a":
            link = _Link(dict(attrs).get("href"))
            self.links.append(link)
            element.links += (link,)
            for card_index in unlinked_cards if element.in_title else ():
                self.card_links[card_index] = link
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        # An end tag also closes any unclosed descendants. Unmatched end tags are ignored.
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        parent = self._add_child(is_text=True)
        if parent.tag not in ("script", "style"):
            for link in parent.links:
                link.pieces.append(data)

    def handle_comment(self, data: str) -> None:
        self._add_child()

    def _add_child(self, is_text: bool = False) -> _Element:
        parent = self._open[-1]
        parent.children += not (is_text and parent.ends_in_text)
        parent.ends_in_text = is_text
        if parent.children > 1:
            for link in parent.links:
                link.plain = False
        return parent


def page_links(html: str | None) -> Iterator[tuple]:
    """Yield ``LINK_FIELDS`` records: each ``a`` element with its position, then each card link with its card's position.

    A link is ``plain`` if neither it nor any of its descendants has more than one child.
    """
    parser = _LinkParser()
    # The parser raises on some kinds of malformed markup; keep the links parsed up to that point.
    with suppress(AssertionError, ValueError):
        parser.feed(html or "")
        parser.close()
    for in_card, links in ((False, parser.links), (True, parser.card_links)):
        for position, link in enumerate(links):
            if link:
                yield in_card, position, link.href, "".join(link.pieces), link.plain
