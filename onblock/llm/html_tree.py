"""Parse HTML, including malformed markup, into a tree of block elements and their text blocks."""

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    |<[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Tag names, grouped by their parsing and rendering rules in the HTML standard.
_RAW_TEXT_TAGS = "script style title textarea noscript noframes noembed iframe".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
HEADINGS = {f"h{level}" for level in range(1, 7)}
_BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}


@dataclass(eq=False, slots=True)
class Element:
    """A block element, or an inline element whose attributes may help classify its text."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = field(repr=False)
    hidden: bool = False


class Block(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    text: str
    link_chars: int
    element: Element


def _tokenize(source: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag name, raw attributes) for each tag."""
    pos = 0
    while match := _MARKUP.search(source, pos):
        closing_slash, tag, attributes = match.groups("")
        text = source[pos : match.start()]
        tag = tag.lower()
        pos = match.end()
        if tag in _RAW_TEXT_ENDS:
            if not closing_slash and not attributes.endswith("/"):
                pos = _RAW_TEXT_ENDS[tag].search(source, pos).end()
            tag = ""
        yield text, bool(closing_slash), tag, attributes
    yield source[pos:], False, "", ""


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(source)
    }


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attributes.get("style", "")))
    )


class Page:
    """A parsed page with its `elements` (parents first) and visible `blocks` in document order.

    Inline elements that match the `is_boilerplate` predicate are treated as hidden, like scripts.
    """

    def __init__(self, source: str, is_boilerplate: Callable[[Element], bool]) -> None:
        self.elements = [Element("body", {}, None)]
        self.blocks: list[Block] = []
        self._is_noise = is_boilerplate
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._link_within = None
        for text, is_end_tag, tag, attributes in _tokenize(
            _OVERLONG_REFERENCE.sub("\ufffd", source)
        ):
            if text and not self._open.hidden:
                self._add_text(html.unescape(text))
            if tag in ("br", "hr"):
                self._end_block()
            elif is_end_tag:
                self._end_tag(tag)
            elif tag and tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
                self._start_tag(tag, attributes)
        while self._open.parent:
            self._close()
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._pieces.append(text)
        if self._link_within:
            self._link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if self._pieces and not self._open.hidden:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._link_chars, self._open))
            self._pieces, self._link_chars = [], 0

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_implied_by(tag)
        elif raw_attributes.endswith("/") and tag != "a":
            return
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        element = Element(tag, attributes, self._open)
        element.hidden = self._open.hidden or _is_hidden(tag, attributes)
        if is_block:
            self._end_block()
        elif element.hidden or self._is_noise(element):
            element.hidden = True
        else:
            if tag == "a":
                self._link_within = self._open if "href" in attributes else None
            return
        self.elements.append(element)
        self._open = element
        self._open_tags[tag] += 1

    def _end_implied_by(self, tag: str) -> None:
        if self._open_tags["p"] and (tag == "p" or not self._open.hidden):
            self._end_tag("p")
        while self._open.tag in _CLOSED_BY_SIBLING.get(tag, ()):
            self._close()

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "a":
            self._link_within = None
        elif tag == "p":
            self._end_block()

    def _close(self) -> str:
        self._end_block()
        element, self._open = self._open, self._open.parent
        self._open_tags[element.tag] -= 1
        if self._link_within is element:
            self._link_within = None
        return element.tag
