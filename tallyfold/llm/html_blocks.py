"""Parse HTML into visible text blocks, each linked to its node in the element tree. Tolerates malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

CONTENT, BOILERPLATE = 1, -1

# Element categories and implicit closing rules, based on the HTML standard.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist math object select svg template video".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY_SIBLING |= {"tr": {"td", "th", "tr"}, "option": {"option"}}

# Tags and class, id or role keywords that identify an element as boilerplate or content.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion foot footer gdpr header legal login masthead menu menubar modal nav navbar navigation newsletter "
    "notice pager pagination popup promo promoted recommended related replies reply respond search share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
_CONTENT_TAGS = {"article", "main"}
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|is|tag|category)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Generated names such as "x3ad9" can cause false keyword matches.
_GENERATED_NAME_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*+"
)


class Element:
    """An HTML element. ``mark`` is the label from its own tag and attributes: ``CONTENT``, ``BOILERPLATE`` or 0."""

    __slots__ = ("classes", "hidden", "mark", "parent", "tag")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag = tag
        self.parent = parent
        self.classes = ""
        self.hidden = tag in _IGNORED_TAGS or parent is not None and parent.hidden
        self.mark = (
            BOILERPLATE
            if tag in _BOILERPLATE_TAGS
            else CONTENT if tag in _CONTENT_TAGS else 0
        )
        if attributes:
            self._read(
                {
                    name.lower(): "".join(value)
                    for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
                }
            )

    def _read(self, attributes: dict[str, str]) -> None:
        self.classes = attributes.get("class", "")
        self.hidden |= "hidden" in attributes or attributes.get("aria-hidden") == "true"
        self.hidden |= "style" in attributes and bool(
            _HIDDEN_STYLE_PATTERN.search(attributes["style"])
        )
        identifiers = " ".join(
            attributes[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attributes
        )
        if identifiers:
            tokens = set(
                map(
                    str.lower,
                    _NAME_WORD_PATTERN.findall(
                        _GENERATED_NAME_PATTERN.sub(
                            "", _MODIFIER_CLASS_PATTERN.sub("", identifiers)
                        )
                    ),
                )
            )
            if tokens & _BOILERPLATE_WORDS:
                self.mark = BOILERPLATE
            elif tokens & _CONTENT_WORDS:
                self.mark = self.mark or CONTENT


class TextBlock(NamedTuple):
    """A block of text with character references decoded and whitespace collapsed.

    ``link_share`` is the link density: the fraction of the text that is inside links.
    """

    text: str
    link_share: float
    element: Element


class Page:
    """A parsed HTML page. ``elements`` and ``blocks`` are in document order, so parents precede their children."""

    def __init__(self, source: str):
        self.elements = [Element("body", "", None)]
        self.blocks = []
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._link_length = 0
        self._in_link = False
        self._after_break = False
        position = 0
        for match in _MARKUP_PATTERN.finditer(source):
            if match.start() > position:
                self._add_text(source[position : match.start()])
            position = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._current.hidden:
            self._pieces.append(
                html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._after_break &= text.isspace()
            if self._in_link:
                self._link_length += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self.blocks.append(
                    TextBlock(
                        text, min(self._link_length / len(text), 1), self._current
                    )
                )
            self._pieces, self._link_length = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        if tag == "br" and self._after_break:
            self._end_block()
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag in _IGNORED_TAGS
            and attributes.endswith("/")
        ):
            if tag not in _INLINE_TAGS:
                self._add_text(" ")
            self._after_break = tag == "br" and not self._current.hidden
        elif tag not in _INLINE_TAGS:
            while self._current.tag in _CLOSED_BY_SIBLING.get(
                tag, ()
            ) or self._closes_paragraph(tag):
                self._pop()
            self._push(Element(tag, attributes, self._current))
        elif attributes or self._open[tag]:
            # Plain inline elements are omitted from the tree. In code blocks, classes are for syntax highlighting
            # and do not indicate boilerplate.
            element = Element(tag, attributes, self._current)
            if (
                element.hidden
                or self._open[tag]
                or element.mark == BOILERPLATE
                and not self._open["pre"]
            ):
                self._push(element)

    def _closes_paragraph(self, tag: str) -> bool:
        return self._current.tag == "p" and tag not in _IGNORED_TAGS

    def _end(self, tag: str) -> None:
        if tag == "a" or tag == "li":
            self._in_link = False
        if self._open[tag]:
            while self._pop().tag != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self._add_text(" ")

    def _push(self, element: Element) -> None:
        if not element.hidden:
            self._end_block()
        elif element.tag not in _INLINE_TAGS:
            self._add_text(" ")
        self.elements.append(element)
        self._current, self._after_break = element, False
        self._open[element.tag] += 1

    def _pop(self) -> Element:
        element = self._current
        if not element.hidden:
            self._end_block()
        self._current = element.parent
        self._open[element.tag] -= 1
        return element
