"""Parse HTML into leaf blocks (text between block-level tags) and their ancestor elements."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by their role in the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output "
    "picture q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
_IMPLIED_END_TAGS = {
    "body": ("head",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(slots=True)
class Element:
    """A block-level element, or a hidden inline element inside a `block_tag`.

    Elements are indexed in document order, so parents precede their children.
    """

    tag: str
    names: str
    parent: int
    is_unseen: bool = False
    block_tag: str = ""


@dataclass(slots=True)
class Block:
    """A run of text directly inside `element`.

    `hops` counts the elements opened or closed since the previous block.
    """

    text: str
    link_chars: int
    element: int
    hops: int


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden"
        or (name == "style" and "display:none" in (value or "").replace(" ", ""))
        for name, value in attrs
    )


class _BlockCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", "", 0)]
        self.blocks = []
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._link_chars = 0
        self._link_depth = 0
        self._hops = 0

    def _current(self) -> Element:
        return self.elements[self._open[-1]]

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            while self.elements[element].is_unseen:
                element = self.elements[element].parent
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), element, self._hops)
            )
            self._hops = 0
        self._pieces, self._link_chars = [], 0

    def _close(self) -> str:
        element = self._current()
        if not element.is_unseen:
            self.end_block()
            self._hops += 1
        self._open.pop()
        self._open_tags[element.tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return element.tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._current().is_unseen:
                self.end_block()
            return
        is_hidden = tag in _IGNORED_TAGS or _is_hidden(attrs)
        if tag in _INLINE_TAGS and not is_hidden and not self._open_tags[tag]:
            if tag == "a" and any(name == "href" for name, _ in attrs):
                self._link_depth = len(self._open)
            return
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._current().block_tag in tags_to_close:
                self._close()
        is_unseen = is_hidden or self._current().is_unseen
        if not is_unseen:
            self.end_block()
            self._hops += 1
        names = " ".join(
            value or "" for name, value in attrs if name in ("class", "id", "role")
        )
        block_tag = self._current().block_tag if tag in _INLINE_TAGS else tag
        self.elements.append(Element(tag, names, self._open[-1], is_unseen, block_tag))
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._close() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._current().is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._link_depth else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do; the standard parser may raise on it."""
        return self.parse_bogus_comment(start, report)


def extract_leaf_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible blocks in document order and the elements they reference.

    Character references are decoded and whitespace is collapsed. Missing end tags are inferred,
    and unmatched ones are ignored.
    """
    collector = _BlockCollector()
    collector.feed(html)
    collector.close()
    collector.end_block()
    return collector.blocks, collector.elements
