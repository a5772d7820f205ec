"""Split possibly malformed HTML into text blocks annotated with structural metadata."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Page zones, from least to most likely to be main content. FURNITURE is boilerplate. BURIED_ARTICLE
# is an article nested in boilerplate or another article: a comment, unless a tag was left unclosed.
FURNITURE, BURIED_ARTICLE, UNMARKED, MAIN, ARTICLE = range(5)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe|noframes)(?=[\s>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LABEL = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_CLASS = re.compile(r"""\sclass\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I)
_HIDDEN = re.compile(
    r"""display\s*:\s*none|aria-hidden\s*=\s*.?true|^(?:[^"]|"[^"]*")*?\shidden\b"""
)

# Inline, void and boilerplate HTML elements.
_INLINE = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
# Paragraph-level elements, which belong to the parent container instead of starting a new one.
_HEADINGS = {f"h{level}" for level in range(1, 7)}
_PARAGRAPHS = _HEADINGS | set("blockquote dd dl dt li ol p pre ul".split())
# Keywords in a class, id or role that indicate menus, notices, ads and comments.
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor
    sponsored subscribe""".split()
)
# Class names that describe the surrounding layout or a topic, such as "has-sidebar" and "tag-ads".
_DESCRIPTIVE = re.compile(r"(?<![\w-])(?:has|no|with|without|tag|category)[-_]\S*")


class Container(NamedTuple):
    """An element that contains paragraphs. An article and its descendants form one container."""

    number: int
    depth: int
    path: int  # Checksum of the tag names and classes of the element and its ancestors.


class Block(NamedTuple):
    """The text between two block-level tags."""

    text: str
    zone: int
    container: Container
    is_link: bool  # Whether most of the text is inside links.
    tags: str  # Tag tokens seen since the previous block.
    floor: int  # Minimum stack depth since the previous block.


class _Element(NamedTuple):
    name: str
    zone: int
    container: Container


def split_blocks(html: str | None) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parts = _MARKUP.split(html or "")
    state = _PageState()
    state.add_text(parts[0])
    for i in range(2, len(parts), 5):
        closing, name, attributes, text = parts[i : i + 4]
        name = name and name.lower()
        if name == "a":
            state.in_link = not closing
        elif name and name not in _INLINE:
            state.end_block()
            if closing:
                state.close(name)
            elif name not in _VOID and not attributes.endswith("/"):
                state.open(name, attributes, i)
        state.add_text(text)
    state.end_block()
    return state.blocks


class _PageState:
    """Parser state: the stack of open elements and the blocks emitted so far."""

    def __init__(self):
        self.blocks, self.in_link = [], False
        self._stack = [_Element("", UNMARKED, Container(0, 1, 0))]
        self._open = Counter()
        self._texts = []
        self._tags = []
        self._linked = 0
        self._floor = 1

    def add_text(self, text: str) -> None:
        self._texts.append(text)
        self._linked += self.in_link and len(text.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(map(unescape, self._texts)).split()):
            _, zone, container = self._stack[-1]
            is_link = self._linked > 0.7 * len(text)
            tags = " ".join(self._tags)
            self.blocks.append(Block(text, zone, container, is_link, tags, self._floor))
            self._tags, self._floor = [], len(self._stack)
        self._texts, self._linked = [], 0

    def open(self, name: str, attributes: str, element_id: int) -> None:
        current_tag = self._stack[-1].name
        if current_tag == "p" or (
            current_tag == name and name in ("li", "dd", "dt", "td", "tr")
        ):
            self.close(current_tag)
        token = "".join(f"<{name}{''.join(_CLASS.findall(attributes))}>".split())
        _, parent_zone, container = self._stack[-1]
        if name not in _PARAGRAPHS and parent_zone not in (ARTICLE, BURIED_ARTICLE):
            container = Container(
                element_id, len(self._stack) + 1, crc32(token.encode(), container.path)
            )
        self._stack.append(
            _Element(name, _classify_zone(name, attributes, self._stack), container)
        )
        self._open[name] += 1
        self._tags.append(token)

    def close(self, name: str) -> None:
        while self._open[name]:
            self._open[closed_tag := self._stack.pop().name] -= 1
            self._tags.append(f"</{closed_tag}>")
            self._floor, self.in_link = min(self._floor, len(self._stack)), False
            if closed_tag == name:
                break


def _classify_zone(name: str, attributes: str, stack: list[_Element]) -> int:
    parent_zone = stack[-1].zone
    if name in ("html", "body"):
        return parent_zone
    labels = " ".join(label.strip("\"'") for label in _LABEL.findall(attributes))
    words = set(
        map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", _DESCRIPTIVE.sub("", labels)))
    )
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
        or _HIDDEN.search(attributes)
    )
    if name == "article":
        return (
            ARTICLE
            if parent_zone in (UNMARKED, MAIN) and not is_boilerplate
            else BURIED_ARTICLE
        )
    if name == "main" or labels == "main":
        return max(parent_zone, MAIN)
    if name in _HEADINGS and stack[-1].name == "header" and stack[-2].zone >= MAIN:
        return stack[-2].zone
    return FURNITURE if is_boilerplate else parent_zone
