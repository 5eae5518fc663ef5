"""Parse a possibly malformed HTML page into block elements and their text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import batched
from typing import NamedTuple

from xxhash import xxh64_intdigest

CONTAINER_TAGS = frozenset(
    "html body main article section div td center nav aside header footer form dialog menu".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address figure figcaption table "
    "caption thead tbody tfoot tr th details summary fieldset".split()
)

# Open tags that each start tag implicitly closes. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    "button select label svg template object audio video canvas".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
       | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
       | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
       | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])"""
    r"|display\s*:\s*none|visibility\s*:\s*hidden"
    r"""|class\s*=\s*["']?(?:ad|ads|advert|advertisement|sponsored)(?![\w-])""",
    re.IGNORECASE,
)
_DIGITS_PATTERN = re.compile(r"\d+")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"(?:(?<=[-_])|(?<=[A-Za-z]{3}))\d+")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``token`` is a hash of the tags and names on its path from the root.

    Unnamed ``div`` and ``td`` elements with the same path can serve different purposes, so their
    tokens also include the tag of their first child.
    """

    tag: str
    names: str
    hidden: bool
    parent: Element | None
    token: int


class Block(NamedTuple):
    """A run of text directly inside an element. ``prose`` is its non-link character count."""

    element: Element
    text: str
    prose: int
    token: int


class Page(NamedTuple):
    """Elements and blocks in document order. The first element is a synthetic root."""

    elements: list[Element]
    blocks: list[Block]


def _hash_path_token(label: str, parent: Element) -> int:
    return xxh64_intdigest(label.encode(), parent.token) >> 1


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    if not attributes or tag in ("html", "body"):
        return Element(tag, "", False, parent, _hash_path_token(f"<{tag}>", parent))
    name_attrs = sorted(
        (name.lower(), "".join(value))
        for name, *value in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
    )
    names = " ".join(value for _, value in name_attrs)
    primary_name = "".join(names.split()[:1])
    # Strip instance numbers from ids and from classes like "post-17" or "row2", but keep the digits
    # in classes like "c17", where they identify the class.
    primary_name = (
        _NUMERIC_SUFFIX_PATTERN
        if name_attrs and name_attrs[0][0] == "class"
        else _DIGITS_PATTERN
    ).sub("", primary_name)
    is_hidden = bool(_HIDDEN_PATTERN.search(attributes))
    return Element(
        tag,
        names,
        is_hidden,
        parent,
        _hash_path_token(f"<{tag}>{primary_name}", parent),
    )


class _PageParser:
    """Single-pass parser state: the stack of open elements and the current block's text buffer."""

    def __init__(self) -> None:
        root = Element("", "", False, None, 0)
        self.page = Page([root], [])
        self.path = [root]
        self.open_tags = Counter()
        self.pieces: list[str] = []
        self.linked_chars = 0
        # An unclosed link or control is implicitly closed along with the block at this depth.
        self.link_depth = self.control_depth = 0
        self.controls: list[str] = []
        self.unnamed: Element | None = None

    def _holder_of(self, tag: str) -> Element:
        """Return the innermost open element. If unnamed, hash its first child's tag into its token."""
        parent = self.path[-1]
        if parent is self.unnamed:
            parent.token, self.unnamed = _hash_path_token(f">{tag}", parent), None
        return parent

    def text(self, raw_text: str) -> None:
        if not self.controls:
            self.pieces.append(unescape(raw_text))
            self.linked_chars += len(self.pieces[-1]) if self.link_depth else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            parent = self._holder_of("")
            prose_chars = max(0, len(text) - self.linked_chars)
            self.page.blocks.append(
                Block(parent, text, prose_chars, _hash_path_token(f" {text}", parent))
            )
        self.pieces, self.linked_chars = [], 0

    def _leave(self) -> None:
        self.open_tags[self.path.pop().tag] -= 1
        if len(self.path) < self.link_depth:
            self.link_depth = 0
        if len(self.path) < self.control_depth:
            self.controls.clear()

    def block_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if self.pieces:
            self.end_block()
        if is_closing:
            open_count = self.open_tags[tag]
            while open_count and self.open_tags[tag] == open_count:
                self._leave()
            return
        while self.path[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._leave()
        element = _build_element(tag, attributes, self._holder_of(tag))
        self.unnamed = element if tag in ("div", "td") and not element.names else None
        self.path.append(element)
        self.page.elements.append(element)
        self.open_tags[tag] += 1

    def inline_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if self.controls and tag != self.controls[0]:
            return
        if tag in ("br", "hr"):
            self.end_block()
        elif is_closing and self.controls:
            self.controls.pop()
        elif is_closing:
            self.link_depth = 0 if tag == "a" else self.link_depth
        elif tag in _VOID_TAGS or attributes.endswith(('"/', " /")):
            return
        elif (
            self.controls
            or tag in _CONTROL_TAGS
            or (attributes and _HIDDEN_PATTERN.search(attributes))
        ):
            self.control_depth = self.control_depth if self.controls else len(self.path)
            self.controls.append(tag)
        elif tag == "a" and "href" in attributes.lower():
            self.link_depth = len(self.path)


def parse_page(html: bytes) -> Page:
    """Parse a UTF-8 page in one pass, ignoring text in scripts, styles, comments and form controls."""
    source = _OVERSIZED_CHARREF_PATTERN.sub(
        "\N{REPLACEMENT CHARACTER}", html.decode(errors="replace")
    )
    parser, (leading_text, *parts) = _PageParser(), _MARKUP_PATTERN.split(source)
    parser.text(leading_text)
    for _, closing_slash, tag, attributes, text in batched(parts, 5):
        if tag := tag and tag.lower():
            handle_tag = (
                parser.block_tag
                if tag in BLOCK_TAGS or "-" in tag
                else parser.inline_tag
            )
            handle_tag(tag, bool(closing_slash), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.page
