"""Parse possibly malformed HTML into visible text blocks and their positions in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their effect on visible text.
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_NON_STRUCTURAL_TAGS = frozenset(
    "b big body code em font head html i s small strike strong tt u".split()
)
# Open elements that each start tag implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"(?<=&#)0*(\d{8})\d+")


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. ``names`` holds its class, id, role and itemprop attribute values."""

    tag: str
    parent: "Element | None" = None
    names: str = ""
    depth: int = 0
    hidden: bool = False
    linked: bool = False
    box: "Element | None" = None


class Block(NamedTuple):
    """Text between two block boundaries. ``steps`` is the tree distance from the previous block."""

    text: str
    element: Element
    link_share: float
    steps: int


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the page's text blocks and all its elements, with parents ordered before their children.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` counts as whitespace,
    and two in a row end a block.
    """
    parser = _BlockParser()
    # Sanitise marked sections and overlong numeric character references, the two inputs that can break HTMLParser.
    parser.feed(_OVERLONG_CHAR_REF.sub(r"\1", html.replace("<![", "<!-[")))
    parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._current = Element("")
        self._current.box = self._current
        self.blocks: list[Block] = []
        self.elements = [self._current]
        self._open: Counter[str] = Counter()
        self._parts: list[tuple[str, Element]] = []
        self._after_break = False
        self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _NON_STRUCTURAL_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
            if self._current.box.tag == "p":
                self.handle_endtag("p")
        elif tag == "br":
            self._break_line()
        while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        if tag not in _VOID_TAGS:
            self._start(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._current.box.tag in HEADING_TAGS:
            tag = self._current.box.tag
        for _ in range(self._current.depth if self._open[tag] else 0):
            if self._close() == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._current.hidden:
            self._parts.append((data, self._current))
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        """Flush buffered text as a block, assigning it to an inline element only if that element holds all of it."""
        parts, self._parts = self._parts, []
        if parts and (text := " ".join("".join(data for data, _ in parts).split())):
            containers = {element for data, element in parts if data.strip()}
            element = containers.pop() if len(containers) == 1 else self._current.box
            link_chars = sum(
                len(data.strip()) for data, container in parts if container.linked
            )
            prev_depth = self.blocks[-1].element.box.depth if self.blocks else 0
            distance = (
                prev_depth
                + element.box.depth
                - 2 * min(self._shallowest, prev_depth, element.box.depth)
            )
            self.blocks.append(
                Block(text, element, min(1.0, link_chars / len(text)), distance)
            )
            self._shallowest = self._current.depth

    def _break_line(self) -> None:
        if self._after_break:
            self.end_block()
        self.handle_data(" ")
        self._after_break = True

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._current
        element = Element(
            tag,
            parent,
            "",
            parent.depth + 1,
            parent.hidden or tag in _NON_TEXT_TAGS,
            parent.linked,
        )
        element.box = element if tag in _BLOCK_TAGS else parent.box
        if attributes:
            element.names = " ".join(
                attributes[name]
                for name in ("class", "id", "role", "itemprop")
                if name in attributes
            )
            element.linked |= tag == "a" and "href" in attributes
            element.hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style", ""))
            )
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _close(self) -> str:
        element = self._current
        if element.tag in _BLOCK_TAGS:
            self.end_block()
        self._open[element.tag] -= 1
        self._current = element.parent
        self._shallowest = min(self._shallowest, self._current.depth)
        return element.tag
