"""Cutting an HTML page into its leaf blocks of text."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol option p pre
    search section select summary table tbody td textarea tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Of a formula, browsers show all but its annotations, which repeat it in another notation.
HIDDEN_TAGS = frozenset("annotation annotation-xml canvas head iframe noscript object script style svg template title".split())
#: All that can stand in a head; any other start tag, and any text, ends it.
HEAD_TAGS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements of other languages than HTML: in them, a slash closes a start tag.
FOREIGN_TAGS = frozenset(("math", "svg"))
#: A start tag ends an open element of these kinds, unless an element of the second set lies between.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"}), "body": ({"head"}, set())}
WHITE_SPACE = re.compile(r"\s+")


@dataclass
class Element:
    """An open element: its tag, the words of its class, id and role, and whether it is marked as main text."""

    tag: str
    names: tuple[str, ...] = ()
    marked: bool = False


@dataclass
class Block:
    """A run of text without a block boundary, and what surrounds it."""

    text: str
    ancestors: tuple[Element, ...]
    link_chars: int


@dataclass
class BlockParser(HTMLParser):
    """Collects the blocks of one page, tolerating unclosed, misplaced and broken tags."""

    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.hidden = self.links = self.link_chars = 0
        self.texts: list[str] = []

    def end_block(self) -> None:
        text = WHITE_SPACE.sub(" ", "".join(self.texts)).strip()
        if text:
            self.blocks.append(Block(text, tuple(self.open), self.link_chars))
        self.texts, self.link_chars = [], 0

    def close_to(self, place: int) -> None:
        if any(e.tag in BLOCK_TAGS for e in self.open[place:]):
            self.end_block()
        for element in self.open[place:]:
            self.hidden -= element.tag in HIDDEN_TAGS
            self.links -= element.tag == "a"
        del self.open[place:]

    def close_open(self, tags: set[str], within: set[str]) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place].tag in tags:
                return self.close_to(place)
            if self.open[place].tag in within:
                return None
        return None

    def end_head(self) -> None:
        if self.open and self.open[-1].tag == "head":
            self.close_to(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag == "br":
            self.texts.append(" ")
        if tag in BLOCK_TAGS:
            self.close_open({"p"}, {"table", "td", "th", "button"})
            self.end_block()
        if tag in CLOSES:
            self.close_open(*CLOSES[tag])
        if tag in VOID_TAGS:
            return
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        self.open.append(Element(tag, tuple(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())),
                                 any(name == "data-main" for name, _ in attrs)))
        self.hidden += tag in HIDDEN_TAGS
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if any(element.tag in FOREIGN_TAGS for element in self.open):  # elsewhere, a slash closes nothing
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place].tag == tag:
                self.close_to(place)
                break

    def handle_data(self, data: str) -> None:
        if self.hidden and not data.isspace():
            self.end_head()
        if not self.hidden:
            self.texts.append(data)
            self.link_chars += len(data) if self.links else 0


def blocks_of(html: str | None) -> list[Block]:
    """The blocks of visible text in page order; none for a null or empty page."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks
