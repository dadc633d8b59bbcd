"""Detect boilerplate blocks from HTML tags, attributes, headings and repeated structure."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

from haulkpi.llm.html_blocks import (
    ADVERT_NAMES,
    HEADINGS,
    Element,
    name_words,
    parse_blocks,
)

# Element roles. A FRAME name such as "sidebar-left" may also appear on a content wrapper.
BOILERPLATE = "boilerplate"
FRAME = "frame"
HEADER = "header"
MAIN = "main"
ARTICLE = "article"
CONTENT = "content"
_CONTENT_ROLES = (MAIN, ARTICLE, CONTENT)

ROOT_TAGS = ("", "html", "body")

# Minimum number of non-link characters for a block to count as a paragraph.
PARAGRAPH_CHARS = 80

_ROLES_BY_TAG = {
    **dict.fromkeys(["aside", "dialog", "footer", "form", "menu", "nav"], BOILERPLATE),
    "header": HEADER,
    "main": MAIN,
}

# Keywords in class, id or role attributes that identify page sections.
_BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "alert banner brand breadcrumb breadcrumbs comment commentlist comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus gdpr login logo masthead modal newsletter "
    "notice pager pagination popup promo recommended related replies reply respond search share "
    "sharing signup social subscribe toolbar topbar widget".split()
)
_FRAME_NAMES = frozenset("foot footer menu nav navbar navigation side sidebar".split())
_ARTICLE_NAMES = frozenset("article entry post story".split())
_CONTENT_NAMES = _ARTICLE_NAMES | {"content", "main"}
_FILLER_NAMES = frozenset("blog body text".split())
# Keywords indicating that a name describes a layout or topic, not a role, as in "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())

# Comment section headings and comment bylines in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? |user )?(comments|responses|replies|kommentare|commentaires|comentarios)"
    r"( \(\d+\))?:?|1 comment|leave a (comment|reply)",
    re.IGNORECASE,
)
_BYLINE = re.compile(
    r"\b(wrote|writes|says|said|schrieb|a écrit|escribió) ?:$|\d{4}-\d\d-\d\d|\d \w+ ago\b"
)

_CARD_TAGS = ("article", "div", "li", "section")
_CARD_BLOCKS = 8
_MENU_LINKS = 3
_WRAPPER_CHARS = 250


class BlockPrefixSums:
    """Prefix sums for totaling a per-block metric over the blocks in any element."""

    def __init__(self, values: Iterable[float]) -> None:
        self._before = [0, *accumulate(values)]

    def __call__(self, element: Element) -> float:
        return self._before[element.end] - self._before[element.start]


class Page:
    """A parsed page: ``elements`` with their ``roles``, and ``blocks`` with their ``tags``."""

    def __init__(self, html: str) -> None:
        self.elements, self.blocks = parse_blocks(html)
        self.roles = [_infer_role(element) for element in self.elements]
        self.tags = [self.elements[block.element].tag for block in self.blocks]
        self._links = BlockPrefixSums(block.is_link for block in self.blocks)

    def has_menu(self, element: Element) -> bool:
        """Return whether an element contains enough link blocks to form a menu."""
        return self._links(element) >= _MENU_LINKS

    def outwards(self, idx: int) -> Iterator[int]:
        """Yield the indices of an element and its ancestors, up to the root."""
        while idx:
            yield idx
            idx = self.elements[idx].parent
        yield 0

    def holding(self, *roles: str) -> list[bool]:
        """Return a mask of elements that have one of ``roles`` or a descendant that does."""
        contains_role = [role in roles for role in self.roles]
        for idx in range(len(contains_role) - 1, 0, -1):
            contains_role[self.elements[idx].parent] |= contains_role[idx]
        return contains_role

    def within(self, spans: Iterable[tuple[int, int]]) -> list[bool]:
        """Return a mask of blocks covered by any of the half-open ``spans``."""
        deltas = [0] * (len(self.blocks) + 1)
        for start, end in spans:
            deltas[start] += 1
            deltas[end] -= 1
        return [depth > 0 for depth in accumulate(deltas[:-1])]


def flag_boilerplate_blocks(page: Page) -> list[bool]:
    """Return a mask of blocks that the page structure identifies as non-article content."""
    flags = _flag_boilerplate_elements(page, wrappers=page.holding(MAIN))
    has_unflagged_content = any(
        not is_flagged and (role in _CONTENT_ROLES or element.tag == "h1")
        for element, role, is_flagged in zip(page.elements, page.roles, flags)
    )
    if not has_unflagged_content:
        role_content_pairs = zip(page.roles, page.holding(ARTICLE, CONTENT))
        flags = _flag_boilerplate_elements(
            page,
            wrappers=[
                role == FRAME and has_content
                for role, has_content in role_content_pairs
            ],
        )
    spans = (
        element.span for element, is_flagged in zip(page.elements, flags) if is_flagged
    )
    return page.within(
        [*spans, *_find_comment_sections(page), *_find_cards(page, flags)]
    )


def _infer_role(element: Element) -> str | None:
    if element.tag in _ROLES_BY_TAG or element.tag in ROOT_TAGS:
        return _ROLES_BY_TAG.get(element.tag)
    names = [
        words
        for words in map(name_words, element.names.split())
        if not words & _QUALIFIERS
    ]
    if any(words & _BOILERPLATE_NAMES for words in names):
        return BOILERPLATE
    if any(words & _FRAME_NAMES for words in names):
        return FRAME
    if any("header" in words and not words & _ARTICLE_NAMES for words in names):
        return HEADER
    if element.tag == "article":
        return ARTICLE
    keyword_sets = (words - _FILLER_NAMES for words in names)
    return (
        CONTENT
        if any(words and words <= _CONTENT_NAMES for words in keyword_sets)
        else None
    )


def _flag_boilerplate_elements(page: Page, wrappers: list[bool]) -> list[bool]:
    """Return a mask of elements that have a boilerplate role or inherit one from an ancestor.

    The role is ignored on elements that wrap the whole article (as some forms do) or its title.
    """
    prose = BlockPrefixSums(block.prose for block in page.blocks)
    titles = BlockPrefixSums(tag == "h1" for tag in page.tags)
    headings = BlockPrefixSums(tag in HEADINGS for tag in page.tags)
    min_chars = max(_WRAPPER_CHARS, prose(page.elements[0]) / 2)
    first_header = page.roles.index(HEADER) if HEADER in page.roles else 0

    flags = [False] * len(page.elements)
    content_roles = [None] * len(page.elements)
    for idx, (element, role) in enumerate(zip(page.elements, page.roles)):
        flags[idx], outer_role = flags[element.parent], content_roles[element.parent]
        content_roles[idx] = (
            role if role in _CONTENT_ROLES and outer_role != ARTICLE else outer_role
        )
        if flags[idx] or wrappers[idx] or role not in (BOILERPLATE, FRAME, HEADER):
            continue
        is_wrapper = prose(element) >= min_chars and (
            titles(element) or element.tag == "form"
        )
        if outer_role == ARTICLE:
            has_title = (headings if role == HEADER else titles)(element)
        elif role == HEADER and not page.has_menu(element):
            has_title = (
                headings(element)
                if outer_role
                else idx > first_header and titles(element)
            )
        else:
            has_title = False
        flags[idx] = not (is_wrapper or has_title)
    return flags


def _find_comment_sections(page: Page) -> Iterator[tuple[int, int]]:
    """Yield the span from each comment section label to the end of its enclosing element.

    A label that is not a heading must be the element's first block, to avoid matching a comment
    count below the title.
    """
    titles = BlockPrefixSums(tag == "h1" for tag in page.tags)
    for idx, block in enumerate(page.blocks):
        if block.is_link or not _COMMENTS_HEADING.fullmatch(block.text):
            continue
        ancestors = (
            page.elements[element_idx] for element_idx in page.outwards(block.element)
        )
        section = next(
            (elem for elem in ancestors if elem.end - elem.start > 1), page.elements[0]
        )
        if page.tags[idx] in HEADINGS[1:] or (
            section.start == idx and not titles(section)
        ):
            yield idx, section.end


def _find_cards(page: Page, boilerplate_flags: list[bool]) -> Iterator[tuple[int, int]]:
    """Yield spans of teasers and comments: small containers with a link or byline at either end.

    A match requires at least two similar siblings, or a single paragraph under a linked heading
    that is not the page title.
    """
    titles = BlockPrefixSums(
        tag == "h1" and not (block.is_link or boilerplate_flags[block.element])
        for tag, block in zip(page.tags, page.blocks)
    )
    paragraphs = BlockPrefixSums(
        block.prose >= PARAGRAPH_CHARS for block in page.blocks
    )
    sibling_spans = defaultdict(list)
    for element in page.elements:
        is_small = 1 < element.end - element.start <= _CARD_BLOCKS
        if not is_small or element.tag not in _CARD_TAGS or titles(element):
            continue
        first = page.blocks[element.start]
        last = page.blocks[element.end - 1]
        is_short = len(first.text) < PARAGRAPH_CHARS
        has_byline = is_short and (first.link_share or _BYLINE.search(first.text))
        has_heading = page.tags[element.start] in HEADINGS
        if (
            has_heading
            and first.is_link
            and paragraphs(element) < 2
            and titles(page.elements[0])
        ):
            yield element.span
        elif first.is_link or (not has_heading and (has_byline or last.is_link)):
            sibling_spans[element.parent, element.tag].append(element.span)
    for spans in sibling_spans.values():
        if len(spans) > 1 and not _has_dominant_span(page, spans):
            yield from spans


def _has_dominant_span(page: Page, spans: list[tuple[int, int]]) -> bool:
    """Return whether one span has over 90% of the prose, e.g. an article between two menus."""
    prose_lengths = [
        sum(block.prose for block in page.blocks[start:end]) for start, end in spans
    ]
    return max(prose_lengths) > 0.9 * sum(prose_lengths)
