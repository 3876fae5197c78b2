"""Parse HTML into a sequence of visible text blocks, each with its ancestor tag path.

Like a browser, the parser tolerates unclosed tags, duplicate closing tags and truncated markup. It runs in
linear time without recursion.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags encoded in a path. Tags in the same entry share a bit.
PATH_TAGS = (
    "article",
    "main",
    "section",
    "div",
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dt dd",
    "table",
    "td th",
    "blockquote",
    "pre",
    "figure figcaption",
    "a",
    "small",
    "nav menu",
    "header",
    "footer address",
    "aside",
    "form fieldset",
    "label button legend",
    "dialog",
)

# Keywords in class, id and role attributes that hint at an element's purpose.
CUES = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toolbar",
    "header": "banner hdr head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adv advert advertisement advertising adverts promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "cmt comment comments discussion feedback replies reply respond responses thread",
    "extras": "author byline meta share sharing social tags",
}

# A path is a bitmask with one bit per PATH_TAGS entry, followed by one bit per CUES entry.
PATH_BITS = len(PATH_TAGS) + len(CUES)
_TAG_BIT = {tag: 1 << bit for bit, tags in enumerate(PATH_TAGS) for tag in tags.split()}
_CUE_BIT = {cue: 1 << bit for bit, cue in enumerate(CUES, start=len(PATH_TAGS))}
_WORD_BIT = {
    word: _CUE_BIT[cue] for cue, words in CUES.items() for word in words.split()
}

# Element categories from the HTML standard.
_BLOCK = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE = frozenset("audio canvas datalist object select svg template video".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK - {"br", "button", "label"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    **dict.fromkeys(_HEADINGS, _HEADINGS | {"p"}),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*+>?
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


def path_of(tags: str = "", cues: str = "") -> int:
    """Build a path bitmask from space-separated tags and space-separated ``CUES`` keys."""
    return sum(
        {_TAG_BIT[tag] for tag in tags.split()}
        | {_CUE_BIT[cue] for cue in cues.split()}
    )


_CONTAINER = path_of("article main", "content")
BOILERPLATE = path_of(
    "nav header footer aside form label dialog", " ".join(CUES.keys() - {"content"})
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning blocks ``first:end``. ``path`` is the bitmask of the element and all its
    ancestors; ``inner_path`` only goes up to and including the nearest content container.
    """

    tag: str
    holder: Element | None
    depth: int
    path: int
    inner_path: int
    hidden: bool
    first: int
    end: int = 0


class Block(NamedTuple):
    """The text between two block boundaries, with its nearest enclosing block-level element."""

    text: str
    element: Element
    path: int
    inner_path: int
    link_share: float


def parse_blocks(html: str | None) -> list[Block]:
    """Return visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _Parser()
    parts = _MARKUP.split(html or "")
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(parts[-1])
    return parser.finish()


@lru_cache(maxsize=1024)
def _read_attributes(attributes: str) -> tuple[int, bool]:
    """Parse a tag's attributes and return its cue bitmask and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    hidden = (
        "hidden" in values or _HIDING_STYLE.search(values.get("style", "")) is not None
    )
    return (
        sum({_WORD_BIT.get(word.lower(), 0) for word in _NAME_PART.findall(names)}),
        hidden,
    )


@dataclass
class _Parser:
    stack: list[Element] = field(
        default_factory=lambda: [Element("html", None, 0, 0, 0, False, 0)]
    )
    open_tags: Counter = field(default_factory=Counter)
    pieces: list[tuple[str, Element]] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def add_text(self, text: str) -> None:
        if not self.stack[-1].hidden:
            decoded = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.pieces.append((decoded, self.stack[-1]))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._holder().tag, ()):
                self._pop_through(self._holder().tag)
        if (
            tag in _VOID
            or tag in ("html", "head", "body")
            or (tag in _INVISIBLE and attributes.endswith("/"))
        ):
            return
        cues, hidden = _read_attributes(attributes) if attributes else (0, False)
        bits = cues | _TAG_BIT.get(tag, 0)
        parent = self.stack[-1]
        block_parent = self._holder()
        inner_path = bits if bits & _CONTAINER else bits | parent.inner_path
        hidden = hidden or parent.hidden or tag in _INVISIBLE
        element = Element(
            tag,
            block_parent,
            block_parent.depth + 1,
            bits | parent.path,
            inner_path,
            hidden,
            len(self.blocks),
        )
        self.stack.append(element)
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK:
            self._end_block()
        if self.open_tags[tag]:
            self._pop_through(tag)

    def finish(self) -> list[Block]:
        self._end_block()
        for element in self.stack:
            element.end = len(self.blocks)
        return self.blocks

    def _is_inline(self) -> bool:
        return self.stack[-1].tag not in _BLOCK

    def _holder(self) -> Element:
        return self.stack[-1].holder if self._is_inline() else self.stack[-1]

    def _pop_through(self, tag: str) -> None:
        while True:
            if not self._is_inline():
                self._end_block()
            element = self.stack.pop()
            element.end = len(self.blocks)
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if not self.pieces:
            return
        path = -1
        inner_path = -1
        link_chars = 0
        total_chars = 0
        for text, element in self.pieces:
            if size := len(text.strip()):
                path = path & element.path
                inner_path = inner_path & element.inner_path
                total_chars = total_chars + size
                link_chars += size if element.path & _TAG_BIT["a"] else 0
        if total_chars:
            text = "".join([text for text, _ in self.pieces]).strip()
            # isprintable() is false for every whitespace character except the space.
            if "  " in text or not text.isprintable():
                text = " ".join(text.split())
            self.blocks.append(
                Block(text, self._holder(), path, inner_path, link_chars / total_chars)
            )
        self.pieces.clear()
