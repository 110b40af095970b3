"""Parse a web page into visible text blocks, each with its containing element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag names, grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SECTION_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section".split()
)
_BLOCK_TAGS = (
    HEADING_TAGS
    | SECTION_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr li ol p pre summary table tbody "
        "td tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object option script select style svg "
    "template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate adverts or other boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo "
    "cookie cookies copyright dialog disqus foot footer gdpr masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup recommended related replies reply respond search share sharing sidebar "
    "signup social subscribe toolbar topbar widget".split()
)

# Keywords that indicate article content.
ARTICLE_WORDS = frozenset("article entry post story".split())

# Modifier names such as "has-sidebar" or "tag-cookies", which don't describe the element's own role.
_MODIFIER_NAME_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Numeric character references that are far outside the Unicode range and too long for Python to convert.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{1000,};?")


@dataclass(eq=False)
class Element:
    """An HTML element. ``suspect`` is true if its tag or names suggest that it is boilerplate."""

    tag: str
    parent: Element | None = None
    names: tuple[str, ...] = ()
    suspect: bool = False
    hidden: bool = False
    linked: bool = False


@dataclass
class TextBlock:
    """A run of text between block boundaries, with the number of characters inside links."""

    holder: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the root and block-level elements (parents first) and the text blocks in document order."""
    parser = _PageParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _PageParser(HTMLParser):
    """HTML parser that tracks the stack of open elements, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body")]
        self.blocks: list[TextBlock] = []
        self._open = self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._inside_sentence = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._boundary()
            while (
                self._holder().tag in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
                and not self._inside_widget()
            ):
                self.handle_endtag(self._holder().tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self.elements.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            current = self._open[-1]
            if current.tag in _BLOCK_TAGS:
                self._boundary()
            self._open_tags[self._open.pop().tag] -= 1
            if current.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.hidden:
            self._pieces.append(data)
            if text := data.strip():
                self._link_chars += len(text) if current.linked else 0
                self._inside_sentence = text[-1] not in ".!?。"

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(self._holder(), text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars, self._inside_sentence = [], 0, False

    def _boundary(self) -> None:
        if self._pieces and not self._open[-1].hidden:
            self.end_block()

    def _holder(self) -> Element:
        current = self._open[-1]
        return current if current.tag in _BLOCK_TAGS else current.parent or current

    def _inside_widget(self) -> bool:
        return self._open[-1].tag in _NON_PROSE_TAGS

    def _element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        enclosing = self._open[-1]
        element = Element(
            tag,
            self._holder(),
            linked=enclosing.linked or tag == "a" and "href" in attributes,
        )
        element.hidden = (
            enclosing.hidden or tag in _NON_PROSE_TAGS or tag in _BOILERPLATE_TAGS
        )
        # By HTML convention, a nested <article> marks a user comment.
        element.suspect = (
            tag == "form" or tag == "article" and self._open_tags["article"] > 0
        )
        if attributes:
            attr_text = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            )
            element.names = tuple(
                word.lower()
                for word in _NAME_WORD_PATTERN.findall(
                    _MODIFIER_NAME_PATTERN.sub("", attr_text)
                )
            )
            element.suspect |= (
                tag not in HEADING_TAGS
                and not _BOILERPLATE_WORDS.isdisjoint(element.names)
            )
            element.hidden |= (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            element.hidden |= bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
            # Hide inline boilerplate, except in code, where syntax highlighters label spans as "comment".
            # In the middle of a sentence, hide only adverts, since other boilerplate doesn't appear there.
            if (
                element.suspect
                and tag not in _BLOCK_TAGS
                and not (self._open_tags["pre"] or self._open_tags["code"])
            ):
                element.hidden |= not (
                    self._inside_sentence and _ADVERT_WORDS.isdisjoint(element.names)
                )
        is_header = tag == "header" or tag == "div" and "header" in element.names
        if (
            is_header
            and not self._open_tags["article"]
            and element.parent.tag != "main"
        ):
            element.suspect |= ARTICLE_WORDS.isdisjoint(
                (*element.names, *element.parent.names)
            )
        return element
