"""Parse a web page into a tree of block elements and the text blocks they contain.

Malformed markup is handled as in browsers: unclosed paragraphs and list items end where the next
block starts, unmatched end tags are ignored, and any remaining elements end with the page.

Inline elements do not become nodes. Hidden or boilerplate ones are excluded from their block.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main "
    "menu nav ol section table tbody td tfoot th thead tr ul button select".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# These elements are void or wrap the whole page, so their names do not help classify text.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select video".split()
)
_BOILERPLATE_NAMES = re.compile(
    r"(?<![a-z])(?<!has.)(?<!with.)(?<!no.)(?<!tag.)(?<!category.)"
    r"(?:ad|advert|advertisement|alert|banner|breadcrumb|comment|complementary|consent"
    r"|contentinfo|cookie|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice"
    r"|pagination|popup|promo|related|share|sidebar|social|sponsor|sponsored|subscribe)s?(?![a-z])"
    r"(?![-_](?:open|closed|enabled|disabled|free)(?![a-z]))"
)
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)"""
    r"""|(script|style|title|textarea|noscript|template|iframe|svg(?![^<>]*/>))(?=[\s/>])"""
    r""".*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"""
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"""|[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_DIGITS = re.compile(r"[0-9]+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Role(IntEnum):
    """An element's role, inferred from markup. In a form, all but articles count as boilerplate."""

    PLAIN = 0
    ARTICLE = 1
    FORM = 2
    FURNITURE = 3


@dataclass(slots=True)
class Node:
    """All elements of a page that share a DOM path. ``key`` is the path's site-scoped hash."""

    key: int
    parent: int
    role: Role
    children: list[int] = field(default_factory=list)
    contents: set[int] = field(default_factory=set)
    characters: int = 0
    linked_characters: int = 0


class _OpenElement(NamedTuple):
    tag: str
    node: int
    anonymous_children: dict[str, int]


@dataclass(slots=True)
class _SkippedElement:
    """An inline element whose text is skipped, nested in ``depth`` open block elements."""

    tag: str
    depth: int
    unclosed: int = 1


class Outline:
    """A parsed page: its ``nodes``, parents first, and its ``blocks`` as (node index, text)."""

    def __init__(self, site: str, markup: str):
        self.nodes = [Node(hash_text(site), -1, Role.PLAIN)]
        self.blocks: list[tuple[int, str]] = []
        self._numbers: dict[int, int] = {}
        self._open = [_OpenElement("", 0, {})]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._in_link = False
        self._skipped: _SkippedElement | None = None

        parts = _MARKUP.split(markup)
        slashes, all_attributes = parts[2::5], parts[4::5]
        tags = [tag and tag.lower() for tag in parts[3::5]]
        # Ancestor layout classes like ``sidebar-left`` must not mark this article as boilerplate.
        if (main_index := _find_main_article(tags, slashes)) is not None:
            all_attributes[main_index] = f"role=main {all_attributes[main_index]}"
        self._text(parts[0])
        for slash, tag, attributes, text in zip(
            slashes, tags, all_attributes, parts[5::5]
        ):
            if tag:
                self._tag(tag, bool(slash), attributes)
            if text:
                self._text(text)
        self._end_block()

    def _text(self, text: str) -> None:
        if self._skipped:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
        self._pending.append(text)
        if self._in_link:
            self.nodes[self._open[-1].node].linked_characters += len(text.strip())

    def _tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._pending.append(" ")
        elif tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
            if not is_end:
                self._start(tag, attributes)
            elif self._open_tags[tag]:
                self._in_link = False
                while self._close() != tag:
                    pass
        elif tag not in _IGNORED_TAGS:
            self._inline(tag, is_end, attributes)

    def _inline(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        role = self.nodes[self._open[-1].node].role
        if self._skipped:
            if tag == self._skipped.tag:
                self._skipped.unclosed += -1 if is_end else 1
                if not self._skipped.unclosed:
                    self._skipped = None
        elif not (is_end or role == Role.FURNITURE or attributes.endswith("/")):
            # In a code block, classes like ``comment`` are only syntax highlighting.
            if (
                not self._open_tags["pre"]
                and _classify_element(tag, attributes, role)[1] == Role.FURNITURE
            ):
                self._skipped = _SkippedElement(tag, len(self._open))

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        _, node_index, anonymous_counts = self._open[-1]
        parent = self.nodes[node_index]
        name, role = _classify_element(tag, attributes, parent.role)
        # An article's paragraphs, lists and tables are content, not separate site layout nodes.
        if name or not role == parent.role == Role.ARTICLE or tag in ("div", "section"):
            if not name and tag in _CONTAINER_TAGS:
                anonymous_counts[tag] = anonymous_counts.get(tag, 0) + 1
                name = f"[{anonymous_counts[tag]}]"
            key = hash_text(f"{parent.key}/{tag}{name}:{role:d}")
            if key not in self._numbers:
                self._numbers[key] = len(self.nodes)
                self.nodes.append(Node(key, node_index, role))
            parent.children.append(key)
            node_index = self._numbers[key]
        self._open.append(_OpenElement(tag, node_index, {}))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if self._skipped and len(self._open) < self._skipped.depth:
            self._skipped = None
        return tag

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            node_index = self._open[-1].node
            self.blocks.append((node_index, text))
            # Ignore digits so that texts differing only in dates or counters hash the same.
            self.nodes[node_index].contents.add(hash_text(text, ignore=b"0123456789"))
            self.nodes[node_index].characters += len(text)
        self._pending.clear()


def hash_text(text: str, ignore: bytes = b"") -> int:
    """Return a 63-bit hash of the text, excluding the ASCII characters in ``ignore``."""
    return xxh3_64_intdigest(text.encode().translate(None, ignore)) >> 1


def _find_main_article(tags: list[str | None], slashes: list[str | None]) -> int | None:
    """Return the start tag index of the article containing the page's only ``h1``, if any."""
    open_articles, h1_articles = [], []
    for index, (tag, is_end) in enumerate(zip(tags, slashes)):
        if tag == "h1" and not is_end:
            h1_articles.append(open_articles[-1] if open_articles else None)
        elif tag == "article" and not is_end:
            open_articles.append(index)
        elif tag == "article" and open_articles:
            open_articles.pop()
    return h1_articles[0] if len(h1_articles) == 1 else None


@lru_cache(4096)
def _classify_element(tag: str, attributes: str, outer: Role) -> tuple[str, Role]:
    """Return an element's name (id and first class) and role, given its parent's role ``outer``."""
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    element_id, classes, landmark = (
        attrs.get(name, "") for name in ("id", "class", "role")
    )
    name = _DIGITS.sub("", " ".join([element_id, *classes.split()[:1]])).rstrip()
    # Skip heading ids, which derive from the heading text. Include the tag for custom elements.
    names = f"{'' if tag in _HEADING_TAGS else element_id} {classes} {landmark} {tag}"
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_header = tag == "header" or "header" in re.split("[^a-z]", names)

    if not is_hidden and "main" in (tag, landmark):
        return name, Role.ARTICLE
    if is_hidden or outer == Role.FURNITURE or _BOILERPLATE_NAMES.search(names):
        return name, Role.FURNITURE
    if tag == "article" or attrs.get("itemprop") == "articlebody":
        return name, Role.ARTICLE
    # Keep an article's header because it contains the headline.
    if is_header and outer == Role.ARTICLE:
        return name, outer
    if is_header or tag in _BOILERPLATE_TAGS:
        return name, Role.FURNITURE
    return name, Role.FORM if tag == "form" else outer
