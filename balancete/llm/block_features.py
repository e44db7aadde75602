"""Ancestor, text and position features of HTML leaf blocks for main-content extraction."""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

from balancete.llm.crf import Position
from balancete.llm.html_blocks import Block, Element

# An edge's type is determined by how many elements open or close between two blocks.
NUM_EDGE_TYPES = 7

# Tag names and class, id and role keywords, grouped by the page section they indicate. The weight
# of each hint is learned during training.
HINT_WORDS = {
    "advert": "ad ads adsense advert advertisement advertising promo promotion sponsor sponsored",
    "comments": "comment comments commentlist discussion disqus replies reply responses thread",
    "content": "article content entry main post prose story",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "form": "button fieldset form login newsletter search signup subscribe",
    "header": "brand head header logo masthead top topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination",
    "meta": "author byline meta share sharing social tags",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice popup",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
}

_HINT_BY_WORD = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as `has-sidebar` or `tag-ads` do not describe the element's own role.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S+")
_SECTION_TAGS = frozenset(
    "article aside blockquote dl figure footer form header main nav ol section table ul".split()
)
_TEXT_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
_MAX_WRAPPERS = 4
_TITLE_TAGS = ("h1", "h2")
_MIN_BODY_CHARS = 60
_WORD_COUNT_BINS = (2, 4, 8, 16, 32, 64)
_LINK_DENSITY_BINS = (0.001, 0.25, 0.6)


def _extract_hints(tag: str, names: str) -> frozenset[str]:
    words = (
        map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", names))) if names else ()
    )
    return frozenset(
        _HINT_BY_WORD[word] for word in (tag, *words) if word in _HINT_BY_WORD
    )


class _PageTree:
    """A page's DOM tree, stored with every parent before its children."""

    def __init__(self, blocks: Sequence[Block], elements: Sequence[Element]) -> None:
        self.blocks, self.elements = blocks, elements
        self.own_hints = [
            _extract_hints(element.tag, element.names) for element in elements
        ]
        self.chars = self._with_descendants(
            self._per_element(lambda block: len(block.text))
        )
        self.links = self._with_descendants(
            self._per_element(lambda block: block.link_chars)
        )
        self.counts = self._with_descendants(self._per_element(lambda block: 1))
        self.hints = self._inherited_hints()
        self.is_plain = [hints <= {"content", "heading"} for hints in self.hints]

    def _per_element(self, metric: Callable[[Block], float]) -> list[float]:
        sums = [0.0] * len(self.elements)
        for block in self.blocks:
            sums[block.element] += metric(block)
        return sums

    def _with_descendants(self, values: list[float]) -> list[float]:
        for index in range(len(self.elements) - 1, 0, -1):
            values[self.elements[index].parent] += values[index]
        return values

    def _ancestors(self, index: int) -> Iterator[int]:
        while index:
            yield index
            index = self.elements[index].parent

    def _inside(self, root: int) -> list[bool]:
        in_subtree = [root == 0]
        for index, element in enumerate(self.elements[1:], 1):
            in_subtree.append(index == root or in_subtree[element.parent])
        return in_subtree

    def _inherited_hints(self) -> list[frozenset[str]]:
        """Return each element's own and inherited hints. Page wrappers contribute only `content`.

        A header inside the content belongs to the article, not the site, so it becomes `heading`.
        """
        tags = [element.tag for element in self.elements]
        landmark_counts = self._with_descendants(
            [tag in ("h1", "main") for tag in tags]
        )
        hints = [frozenset()]
        in_article = ["article" not in tags]
        for index, element in enumerate(self.elements[1:], 1):
            own_hints = self.own_hints[index]
            inherited = hints[element.parent]
            if self.chars[index] > self.chars[0] * (
                0.4 if landmark_counts[index] else 0.95
            ):
                own_hints &= {"content"}
            in_article.append(in_article[element.parent] or element.tag == "article")
            if (
                "header" in own_hints
                and in_article[index]
                and "content" in inherited | own_hints
            ):
                own_hints = own_hints - {"header"} | {"heading"}
            hints.append(inherited | own_hints)
        return hints

    def _prose(self, block: Block) -> int:
        is_body = (
            self.is_plain[block.element]
            and self.elements[block.element].tag not in _TITLE_TAGS
        )
        return is_body * (len(block.text) - block.link_chars)

    def _richest(self) -> int:
        """Find the container with the most body text, skipping lists and single-block wrappers."""
        containers = [0]
        body_chars = [0] * len(self.elements)
        for index, element in enumerate(self.elements[1:], 1):
            is_container = self.counts[index] > 1 and element.tag not in _TEXT_TAGS
            containers.append(index if is_container else containers[element.parent])
        for block in self.blocks:
            body_chars[containers[block.element]] += self._prose(block)
        return body_chars.index(max(body_chars))

    def _titled(self, top_container: int) -> int | None:
        """Find the smallest element containing the title and enough body text.

        Return None if there is none, or if it holds all body text and is not `top_container`.
        """
        candidates = (
            block.element for block in self.blocks if self.is_plain[block.element]
        )
        titles = [
            index for index in candidates if self.elements[index].tag in _TITLE_TAGS
        ]
        body_chars = self._with_descendants(self._per_element(self._prose))
        for node in self._ancestors(
            min(titles, key=lambda i: self.elements[i].tag, default=0)
        ):
            if body_chars[node] >= min(_MIN_BODY_CHARS, body_chars[0] / 4):
                return (
                    node
                    if body_chars[node] < body_chars[0] or node == top_container
                    else None
                )
        return None

    def _declared(self, in_region: Sequence[bool]) -> int | None:
        """Find the nearest article, or else content element, around the region's longest block."""
        blocks = [block for block in self.blocks if in_region[block.element]]
        ancestors = (
            list(self._ancestors(max(blocks, key=self._prose).element))
            if blocks
            else []
        )
        article_nodes = [
            index for index in ancestors if self.elements[index].tag == "article"
        ]
        content_nodes = [
            index for index in ancestors if "content" in self.own_hints[index]
        ]
        return next(iter(article_nodes + content_nodes), None)

    def setting(self, block: Block) -> list[str]:
        """Return tag path and link density features for the nearest multi-block ancestor."""
        path = []
        for node in (*islice(self._ancestors(block.element), _MAX_WRAPPERS), 0):
            path.append(self.elements[node].tag or "body")
            if self.counts[node] > 1:
                density_bin = bisect(
                    _LINK_DENSITY_BINS, self.links[node] / self.chars[node]
                )
                return [f"path={'<'.join(path)}", f"group-links={density_bin}"]
        return ["alone"]

    def regions(self) -> dict[str, list[bool]]:
        """Return an element membership mask for each candidate article region."""
        top_container = self._richest()
        title_container = self._titled(top_container)
        roots = {
            "richest": top_container,
            "around": self.elements[top_container].parent,
            "titled": title_container,
            "declared": self._declared(self._inside(title_container or top_container)),
        }
        return {
            name: self._inside(root) for name, root in roots.items() if root is not None
        }


def extract_block_features(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> list[Position]:
    """Return each block's features and the type of the edge from the previous block."""
    page = _PageTree(blocks, elements)
    hints = page.hints
    is_plain = page.is_plain
    regions = page.regions()
    sections = [frozenset()]
    for element in elements[1:]:
        sections.append(sections[element.parent] | {element.tag} & _SECTION_TAGS)
    has_marked = any(
        hints[block.element] and is_plain[block.element] for block in blocks
    )
    num_hint_sets = len(
        {hints[block.element] for block in blocks if not is_plain[block.element]}
    )
    fallback = (
        "beside-marked"
        if has_marked
        else "beside-hinted" if num_hint_sets > 1 else "plain"
    )

    in_region = regions.get("titled", regions["richest"])
    positions, location = [], "before"
    for block in blocks:
        index, element = block.element, elements[block.element]
        link_feature = (
            f"links={bisect(_LINK_DENSITY_BINS, block.link_chars / len(block.text))}"
        )
        region_flags = [f"{name}={mask[index]}" for name, mask in regions.items()]
        location = (
            "within"
            if in_region[index]
            else "before" if location == "before" else "after"
        )
        kind = ("marked" if hints[index] else fallback) if is_plain[index] else "hinted"
        section_features = [f"under={tag}" for tag in sorted(sections[index])]
        context = [
            location,
            f"last={block is blocks[-1]}",
            link_feature,
            element.tag,
            *region_flags,
        ]
        context += page.setting(block)
        features = [
            "bias",
            kind,
            link_feature,
            f"words={bisect(_WORD_COUNT_BINS, block.text.count(' ') + 1)}",
            f"sentence={block.text[-1] in '.!?…。'}",
            f"copyright={'©' in block.text}",
            f"tag={element.tag}",
            *section_features,
            *region_flags,
            *(f"hint={hint}" for hint in sorted(hints[index])),
            *(f"{kind}&{feature}" for feature in context),
            "&".join([kind, *region_flags]),
            f"{kind}&{region_flags[-1]}&article={'article' in sections[index]}",
        ]
        positions.append((features, min(block.hops, NUM_EDGE_TYPES - 1)))
    return positions
