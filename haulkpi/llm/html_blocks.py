"""Parse a web page into blocks of visible text, each linked to its node in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Class and id tokens that identify adverts.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts sponsor sponsored".split()
)

# HTML tags, grouped by their effect on text extraction.
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style "
    "svg template textarea title video".split()
)

# Maps a start tag to the open tags it implicitly closes. Any block-level tag also closes a <p>.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Used to truncate numeric character references: Python refuses to parse integers with thousands
# of digits, and eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """A block-level element. Elements are indexed in document order, with the root at index 0.

    ``names`` holds its class, id and role, and ``last`` is the index of its last descendant. It
    contains the text blocks from ``start`` (inclusive) to ``end`` (exclusive).
    """

    tag: str
    names: str
    parent: int
    start: int
    end: int = 0
    last: int = 0

    @property
    def span(self) -> tuple[int, int]:
        return self.start, self.end


@dataclass(slots=True)
class TextBlock:
    """A block of whitespace-normalized text and its link density."""

    text: str
    element: int
    link_share: float

    @property
    def is_link(self) -> bool:
        return self.link_share > 0.8

    @property
    def prose(self) -> float:
        """The length of the text outside links."""
        return len(self.text) * (1 - self.link_share)


def name_words(name: str) -> set[str]:
    """Split a class or id into lowercase tokens, regardless of its naming convention."""
    return {word.lower() for word in _NAME_WORD.findall(name)}


def parse_blocks(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Parse a page into block-level elements and text blocks, tolerating malformed markup."""
    parser = _BlockParser()
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", "", 0, 0)]
        self.blocks: list[TextBlock] = []
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._link_depth: int | None = None
        # Tag, nesting count and tree depth of the element whose content is being skipped.
        self._skipped_tag = ""
        self._skipped_nesting = 0
        self._skipped_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._end_block()
            if tag not in _VOID_TAGS:
                self._open_element(tag, attributes)
        if self._skipped_nesting:
            self._skipped_nesting += tag == self._skipped_tag
        elif tag in _NON_TEXT_TAGS or (
            tag not in _VOID_TAGS and _should_skip(tag, attributes)
        ):
            self._skipped_tag, self._skipped_nesting, self._skipped_depth = (
                tag,
                1,
                len(self._open),
            )
        elif (
            tag == "a"
            and "href" in attributes
            and not self._is_own_anchor(attributes["href"])
        ):
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if self._skipped_nesting and tag == self._skipped_tag:
            self._skipped_nesting -= 1
        if tag == "a":
            self._link_depth = None
        elif self._open_tags[tag]:
            self._end_block()
            while self._close_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._skipped_nesting:
            self._pieces.append(data)
            if self._link_depth is not None:
                self._link_length += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._open:
            self._close_element()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, instead of failing on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def _is_own_anchor(self, href: str) -> bool:
        """Return whether this is a fragment link in a heading, usually the heading's permalink."""
        in_heading = self.elements[self._open[-1]].tag in HEADINGS
        return in_heading and href.startswith("#") and len(href) > 1

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        tags_to_close = _IMPLICIT_CLOSE_RULES.get(tag, ())
        while (innermost_tag := self.elements[self._open[-1]].tag) in (
            "p",
            "head",
            *tags_to_close,
        ):
            self._close_element()
            if innermost_tag == tag:
                break
        names = _extract_names(tag, attributes)
        self.elements.append(Element(tag, names, self._open[-1], len(self.blocks)))
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1

    def _close_element(self) -> str:
        """Close the innermost element, along with any unclosed link or skipped element inside it."""
        element = self.elements[self._open.pop()]
        element.end, element.last = len(self.blocks), len(self.elements) - 1
        self._open_tags[element.tag] -= 1
        if len(self._open) < self._skipped_depth:
            self._skipped_nesting = 0
        if len(self._open) < (self._link_depth or 0):
            self._link_depth = None
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(text, self._open[-1], min(self._link_length / len(text), 1))
            )
        self._pieces, self._link_length = [], 0


def _extract_names(tag: str, attributes: dict[str, str]) -> str:
    """Join an element's class, role, itemprop, id and aria-label into one string.

    Heading ids and multi-word labels are excluded because they describe the topic, not the layout.
    """
    if not attributes:
        return ""
    names = [attributes.get(key) for key in ("class", "role", "itemprop")]
    if tag not in HEADINGS:
        names.append(attributes.get("id"))
    if " " not in (label := attributes.get("aria-label", "")):
        names.append(label)
    return " ".join(filter(None, names))


def _should_skip(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden or is an inline advert, which has no block of its own.

    ``html`` and ``body`` are never skipped, since pages only hide them until their scripts have run.
    """
    if not attributes or tag in ("html", "body"):
        return False
    if tag in _INLINE_TAGS and name_words(attributes.get("class", "")) & ADVERT_NAMES:
        return True
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )
