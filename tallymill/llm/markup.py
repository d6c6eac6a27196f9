"""Parse an HTML page into a token sequence of block-level tags and the text blocks between them.

Each token is a hash of its DOM path (the tags and classes leading to it), so the same tag or text
at two different paths gives different tokens. Unbalanced tags are closed as a browser would.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

from xxhash import xxh3_64_intdigest

# Token types, stored in a token's two lowest bits. A container is an element that can hold an article.
TEXT, CLOSE, OPEN, OPEN_CONTAINER = range(4)
ROOT = OPEN_CONTAINER

_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup"
        " hr li menu nav ol p pre summary table th tr ul".split()
    )
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS | {"p"}, HEADING_TAGS
)

# Tags and class, id or role names that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z0-9])(?<!has-)(?<!with-)(?<!no-)(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent"
    r"|contentinfo|cookies?|footer|header|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup"
    r"|promo|related|share|sidebar|social|sponsor\w*|subscribe)(?![a-z0-9])"
)
_NON_BOILERPLATE_TAGS = frozenset("body html main".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?"""
)
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# The number in a name such as "post-17" changes from page to page.
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_][0-9]+|[0-9]{3,}")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``first`` and ``last`` are the token indices of its start and end tags."""

    tag: str
    token: int
    parent: Element | None
    is_furniture: bool
    first: int
    last: int = 0


@dataclass(slots=True)
class Block:
    """A text block. ``place`` is its token index and ``prose`` is its non-link character count."""

    text: str
    token: int
    element: Element
    place: int
    prose: int


class Page:
    """A parsed page: ``tokens``, ``elements`` and non-boilerplate text ``blocks``, all in document order."""

    def __init__(self, source: str) -> None:
        self._open = Element("html", ROOT, None, False, 0)
        self._open_tags: Counter[str] = Counter()
        self._doubtful: list[Element] = []
        self.tokens, self.elements = [ROOT], [self._open]
        self.blocks: list[Block] = []
        self._read(source)
        while self._open:
            self._close()
        for element in self.elements[1:]:
            element.is_furniture |= element.parent.is_furniture
        self.blocks = [block for block in self.blocks if not block.element.is_furniture]

    def _read(self, source: str) -> None:
        parts = _MARKUP_PATTERN.split(
            _LONG_CHAR_REF_PATTERN.sub(
                r"&#\1", source.removeprefix("\N{BYTE ORDER MARK}")
            )
        )
        fragments = parts[:1]
        n_link_chars = 0
        in_link = False
        skipped_tag = None
        skip_depth = 0
        for is_end_tag, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            tag = tag and tag.lower()
            if tag in _BLOCK_TAGS:
                if fragments:
                    self._add_text(fragments, n_link_chars)
                fragments, n_link_chars, skipped_tag = [], 0, None
                if is_end_tag:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            elif tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            elif tag == "br":
                fragments.append(" ")
            elif skipped_tag and tag == skipped_tag:
                skip_depth += -1 if is_end_tag else 1
                skipped_tag = skipped_tag if skip_depth else None
            elif tag in ("span", "button", "label", "select", "svg") and not (
                is_end_tag or skipped_tag
            ):
                if self._describe(tag, attributes)[1] and not attributes.endswith("/"):
                    skipped_tag, skip_depth = tag, 1
            if text and not skipped_tag:
                fragments.append(text)
                n_link_chars += in_link * len(text)
        self._add_text(fragments, n_link_chars)

    def _add_text(self, fragments: list[str], n_link_chars: int) -> None:
        if text := " ".join("".join(map(html.unescape, fragments)).split()):
            token = _hash_element_path(self._open, text) | TEXT
            self.blocks.append(
                Block(
                    text,
                    token,
                    self._open,
                    len(self.tokens),
                    max(len(text) - n_link_chars, 1),
                )
            )
            self.tokens.append(token)

    def _start(self, tag: str, attributes: str) -> None:
        while self._open.tag == "p" or self._open.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        if tag == "hr":
            return
        while tag in ("h1", "main") and self._doubtful:
            self._doubtful.pop().is_furniture = False
        path_segment, is_boilerplate, is_certain = self._describe(tag, attributes)
        token = _hash_element_path(self._open, path_segment) | (
            OPEN_CONTAINER if tag in _CONTAINER_TAGS else OPEN
        )
        self._open = Element(tag, token, self._open, is_boilerplate, len(self.tokens))
        self._open_tags[tag] += 1
        if is_boilerplate and not is_certain:
            self._doubtful.append(self._open)
        self.elements.append(self._open)
        self.tokens.append(token)

    def _end(self, tag: str) -> None:
        n_open = self._open_tags[tag]
        while n_open and self._open_tags[tag] == n_open:
            self._close()

    def _close(self) -> None:
        element, self._open = self._open, self._open.parent
        self._open_tags[element.tag] -= 1
        if self._doubtful and self._doubtful[-1] is element:
            self._doubtful.pop()
        element.last = len(self.tokens)
        self.tokens.append(element.token & ~3 | CLOSE)

    def _describe(self, tag: str, attributes: str) -> tuple[str, bool, bool]:
        """Return an element's DOM path segment, whether it is boilerplate, and whether that is certain.

        A form or an element flagged only by a secondary class may wrap the whole article, so a nested
        ``<h1>`` or ``<main>`` clears its boilerplate flag.
        """
        markers = {tag} & _BOILERPLATE_TAGS
        weak_markers = set()
        path_segment = tag
        if attributes and tag not in _NON_BOILERPLATE_TAGS:
            attrs = {
                name: value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
            }
            primary_name, *secondary_names = " ".join(
                attrs.get(name, "") for name in ("class", "id", "role")
            ).split() or [""]
            markers.update(_BOILERPLATE_NAME_PATTERN.findall(primary_name))
            weak_markers.update(
                _BOILERPLATE_NAME_PATTERN.findall(
                    " ".join(secondary_names) if tag != "article" else ""
                )
            )
            if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
                " ", ""
            ):
                markers.add("hidden")
            path_segment = (
                f"{tag}.{_SERIAL_NUMBER_PATTERN.sub('', primary_name)}".rstrip(".")
            )
        if self._open_tags["article"] or self._open_tags["main"]:
            markers = markers - {"header"}
            weak_markers = weak_markers - {"header"}
        return path_segment, bool(markers or weak_markers), bool(markers - {"form"})


def kind(token: int) -> int:
    """Return the token type: TEXT, CLOSE, OPEN or OPEN_CONTAINER."""
    return token & 3


def _hash_element_path(parent: Element, path_segment: str) -> int:
    return xxh3_64_intdigest(path_segment.encode(), parent.token) >> 3 << 2
