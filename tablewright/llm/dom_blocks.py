"""Split an HTML page into leaf text blocks and extract features for each block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_IGNORED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
# The open elements that each start tag implicitly closes. Any block-level tag also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a tag name, class, id or role that commonly mark an element as a type of
# boilerplate or as main content.
_BOILERPLATE_KEYWORDS = {
    "comments": "comment comments disqus discussion feedback replies reply respond responses",
    "advert": "ad ads adsbygoogle advert advertisement advertising banner promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "form": "form login newsletter search signup subscribe subscription",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar",
    "aside": "aside complementary popular recommended related share side sidebar social widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "byline head header logo masthead meta top topbar",
}
_CONTENT_KEYWORDS = frozenset("article content entry main post prose story".split())
_ROLE_BY_KEYWORD = {
    word: role
    for role, words in _BOILERPLATE_KEYWORDS.items()
    for word in words.split()
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None
    role: str = ""
    is_content: bool = False
    unseen: bool = False
    prose: int = 0
    has_headline: bool = False
    ancestors: frozenset[str] = frozenset()
    furniture: frozenset[str] = frozenset()
    in_content: bool = False
    in_densest: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags or line breaks, with whitespace collapsed."""

    text: str
    element: _Element
    link_share: float
    features: tuple[str, ...] = ()
    follows_sibling: bool = False


def leaf_blocks(html: str | None) -> list[Block]:
    """Return a page's visible text blocks in document order.

    Tolerates malformed HTML and returns an empty list for null input.
    """
    page = _PageParser()
    page.feed(html or "")
    page.close()
    page.end_block()
    _add_features(page)
    return page.blocks


@lru_cache(maxsize=1 << 14)
def _classify_names(names: str) -> tuple[str, bool]:
    """Return the boilerplate role matching ``names``, if any, and whether a content keyword does."""
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
    matched_roles = set(map(_ROLE_BY_KEYWORD.get, words))
    return next(
        (role for role in _BOILERPLATE_KEYWORDS if role in matched_roles), ""
    ), bool(words & _CONTENT_KEYWORDS)


class _PageParser(HTMLParser):
    """Builds the tree of block-level elements. Inline tags contribute only their text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", None)]
        self.blocks = []
        self.title = []
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_ignored = is_hidden or tag in _IGNORED_TAGS
        if tag in _INLINE_TAGS and not is_ignored and not self._current.unseen:
            self._in_link |= tag == "a" and "href" in attributes
            return
        if not is_ignored and not self._current.unseen:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        keeps_parent_open = tag in _IGNORED_TAGS or tag in _INLINE_TAGS
        while not keeps_parent_open and self._current.tag in (
            "p",
            "head",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close()
        names = " ".join(
            [tag, *(attributes.get(key) or "" for key in ("class", "id", "role"))]
        )
        classification = _classify_names("" if tag in ("html", "body") else names)
        self._current = _Element(
            tag, self._current, *classification, is_ignored or self._current.unseen
        )
        self._open[tag] += 1
        self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        while self._open[tag] and self._close() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._pieces.append(data)
            self._linked += self._in_link * len(data.strip())
        elif self._current.tag == "title":
            self.title.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do, because the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._current, min(self._linked / len(text), 1))
            )
        self._pieces, self._linked = [], 0

    def _close(self) -> str:
        closed = self._current
        if not closed.unseen:
            self.end_block()
            self._in_link = False
        self._current = closed.parent
        self._open[closed.tag] -= 1
        return closed.tag


def _add_ancestor_context(page: _PageParser) -> None:
    """Annotate each element with context from its ancestors, in time linear in the page size."""
    for block in page.blocks:
        block.element.prose += int(len(block.text) * (1 - block.link_share))
    for element in page.elements[:0:-1]:
        element.parent.prose += element.prose
        element.parent.has_headline |= element.has_headline or element.tag == "h1"
    for element in page.elements[1:]:
        parent = element.parent
        # Some layouts wrap the whole page in an element such as <form> or <div class="with-sidebar">.
        is_large = 2 * element.prose > page.elements[0].prose
        wraps_content = element.has_headline and (is_large or element.is_content)
        is_boilerplate = element.role and not wraps_content
        element.furniture = (
            parent.furniture | {element.role} if is_boilerplate else parent.furniture
        )
        element.in_content = parent.in_content or (
            element.is_content and not is_boilerplate
        )
        parent_tag_seen = parent.tag in parent.ancestors
        element.ancestors = (
            parent.ancestors if parent_tag_seen else parent.ancestors | {parent.tag}
        )

    density = Counter()
    for block in page.blocks:
        if not block.element.furniture:
            density[block.element.parent] += len(block.text) * (1 - block.link_share)
    densest = max(density, key=density.get, default=None) or page.elements[0]
    densest.in_densest = True
    for element in page.elements[1:]:
        element.in_densest |= element.parent.in_densest


def _add_features(page: _PageParser) -> None:
    _add_ancestor_context(page)
    title = " ".join("".join(page.title).split())
    has_content_markup = any(
        block.element.in_content and not block.element.furniture
        for block in page.blocks
    )
    has_article = any(
        node.tag == "article" and not node.furniture for node in page.elements
    )
    previous = None
    headline_state = "ahead" if page.elements[0].has_headline else "none"
    for block in page.blocks:
        element, text = block.element, block.text
        headline_state = "passed" if element.tag == "h1" else headline_state
        # Text length and link density mean different things on pages with and without content markup.
        zone = (
            "furniture"
            if element.furniture
            else f"{has_content_markup:d}{element.in_content:d}"
        )
        zone += f"{has_article:d}{'article' in element.ancestors or element.tag == 'article':d}"
        role_context = f"{element.in_content:d}{element.tag == 'h1':d}"
        base_features = (
            "any",
            f"tag={element.tag}",
            f"length={min(len(text).bit_length(), 10)}",
            f"links={int(block.link_share * 3.99)}",
            f"densest={element.in_densest:d}",
        )
        block.features = (
            *base_features,
            *(f"{zone}:{feature}" for feature in base_features),
            *(f"in={tag}" for tag in sorted(element.ancestors)),
            *(f"role={role}:{role_context}" for role in sorted(element.furniture)),
            f"sentence={text[-1] in '.!?':d}",
            f"copyright={'©' in text:d}",
            f"headline={headline_state}",
            f"title={element.tag in ('h1', 'h2') and title.startswith(text):d}",
        )
        block.follows_sibling = (
            previous is not None and previous.parent is element.parent
        )
        previous = element
