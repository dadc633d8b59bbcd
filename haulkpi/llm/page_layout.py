"""Estimate where the article is on a page. The results are block features, not final labels."""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, pairwise

from haulkpi.llm.html_blocks import HEADINGS, Element
from haulkpi.llm.page_marks import (
    ARTICLE,
    CONTENT,
    MAIN,
    PARAGRAPH_CHARS,
    ROOT_TAGS,
    Page,
    BlockPrefixSums,
    flag_boilerplate_blocks,
)

_CONTAINER_TAGS = frozenset(
    "article body center div form html main section table tbody td tr".split()
)

# Minimum prose length for several paragraphs next to a title to count as an article, not a summary.
_ARTICLE_CHARS = 400


class Layout:
    """Per-block layout flags: ``marked`` (boilerplate), ``in_article`` and ``in_body``.

    The article spans from the block at index ``title``, if any, through the body, which contains
    most of its prose. ``is_loose`` is true if the body has no dedicated container element.
    """

    def __init__(self, page: Page) -> None:
        self._page, self._elements = page, page.elements
        self.marked = flag_boilerplate_blocks(page)
        self._lengths = [
            0 if skip else block.prose for block, skip in zip(page.blocks, self.marked)
        ]
        self._totals = BlockPrefixSums(self._lengths)
        self._all_paragraphs = BlockPrefixSums(
            length >= PARAGRAPH_CHARS for length in self._lengths
        )

        # Track the paragraphs, prose length and headings directly inside each element.
        self._paragraphs = Counter()
        self._own_prose = Counter()
        self._headed = set()
        for block, tag, length in zip(page.blocks, page.tags, self._lengths):
            owner = (
                block.element
                if tag in _CONTAINER_TAGS
                else page.elements[block.element].parent
            )
            if length and tag in HEADINGS:
                self._headed.add(owner)
            elif length:
                self._paragraphs[owner] += length >= PARAGRAPH_CHARS
                self._own_prose[owner] += length
        self._chapters = Counter(
            self._kind(idx) for idx in self._headed if self._paragraphs[idx]
        )

        self.title = self._find_title()
        container = (
            self._untitled_home() if self.title is None else self._home_of(self.title)
        )
        explicit_article = self._largest(ARTICLE, container)
        body = explicit_article or self._innermost_body(container)
        spans = [part.span for part in self._with_sequels(body)]
        self.in_body = page.within(spans)
        self.is_loose = self._elements[body].tag in ROOT_TAGS

        if self.title is None:
            self.title = self._heading_of(body)
        elif not explicit_article:
            spans.extend(part.span for part in self._with_sequels(container))
        if self.title is not None and self.title < self._elements[body].start:
            spans.append((self.title, self._elements[body].start))
        self.in_article = page.within(spans)

    def _prose(self, idx: int) -> float:
        return self._totals(self._elements[idx])

    def _kind(self, idx: int) -> tuple[int, str, str]:
        element = self._elements[idx]
        return element.parent, element.tag, element.names

    def _is_chapter(self, idx: int) -> bool:
        """Return whether an element is one of several similar siblings with a heading and text."""
        return idx in self._headed and self._chapters[self._kind(idx)] > 1

    def _is_running_text(self, idx: int) -> bool:
        """Return whether an element has several direct paragraphs or is mostly paragraphs."""
        element = self._elements[idx]
        total = self._all_paragraphs(element)
        return self._paragraphs[idx] > 1 or total > max(
            1, (element.end - element.start) * 2 / 3
        )

    def _find_title(self) -> int | None:
        """Find the ``h1`` block followed by the most prose, ignoring site names in menus."""
        page = self._page

        def is_site_name(block_idx: int) -> bool:
            parent = self._elements[
                self._elements[page.blocks[block_idx].element].parent
            ]
            return page.has_menu(parent) and not (
                self._all_paragraphs(parent) or parent.tag in ROOT_TAGS
            )

        candidates = [
            i for i, tag in enumerate(page.tags) if tag == "h1" and self._lengths[i]
        ]
        spans = pairwise(
            [*(i for i in candidates if not is_site_name(i)), len(page.blocks)]
        )
        return max(
            spans, key=lambda span: sum(self._lengths[slice(*span)]), default=[None]
        )[0]

    def _heading_of(self, body: int) -> int | None:
        """Find a heading of any level at the start of the body or immediately before it."""
        start = self._elements[body].start
        tags = self._page.tags
        candidates = (
            block_idx for block_idx in (start, start - 1) if 0 <= block_idx < len(tags)
        )
        return next(
            (i for i in candidates if tags[i] in HEADINGS and not self.marked[i]), None
        )

    def _home_of(self, title: int) -> int:
        """Find the smallest element containing the title and body text, not just a summary."""
        roles, elements = self._page.roles, self._elements
        ancestors = list(self._page.outwards(self._page.blocks[title].element))
        if explicit_article := next(
            (idx for idx in ancestors if roles[idx] == ARTICLE), None
        ):
            return explicit_article
        cumulative_counts = list(
            accumulate(map(self._is_running_text, range(len(elements))))
        )

        def has_body_text(idx: int) -> bool:
            prose_length = (
                sum(map(self._totals, self._with_sequels(idx))) - self._lengths[title]
            )
            if prose_length > 0 and roles[idx] in (MAIN, CONTENT):
                return True
            count_at_end = cumulative_counts[elements[idx].last]
            text_follows = (
                cumulative_counts[elements[elements[idx].parent].last] > count_at_end
            )
            if (
                text_follows
                and prose_length < _ARTICLE_CHARS
                and self._paragraphs[idx] < 2
            ):
                return False
            is_long = prose_length >= _ARTICLE_CHARS and self._paragraphs[idx] > 1
            is_last = self._paragraphs[idx] and cumulative_counts[-1] == count_at_end
            return is_long or is_last or prose_length >= self._prose(0) / 4

        return next(filter(has_body_text, ancestors), 0)

    def _untitled_home(self) -> int:
        """Find the content element by role, or else by most direct prose if it has a heading."""
        main = self._largest(MAIN, 0) or 0
        if explicit_content := self._largest(CONTENT, main) or main:
            return explicit_content
        best = max(self._own_prose, key=self._own_prose.get, default=0)
        is_section = self._is_chapter(best) or self._elements[best].tag == "section"
        return best if best in self._headed and not is_section else 0

    def _largest(self, role: str, container: int) -> int | None:
        """Find the largest ``role`` element in ``container`` with at least 25% of its prose."""
        subtree = range(container, self._elements[container].last + 1)
        candidates = (idx for idx in subtree if self._page.roles[idx] == role)
        best = max(candidates, key=self._prose, default=0)
        return (
            best
            if best and self._prose(best) >= max(self._prose(container) / 4, 1)
            else None
        )

    def _innermost_body(self, container: int) -> int:
        """Descend through containers with most of the prose, stopping at a heading with text."""
        body = container
        for idx in range(container + 1, self._elements[container].last + 1):
            if body in self._headed and self._paragraphs[body]:
                break
            element = self._elements[idx]
            is_container = element.tag in _CONTAINER_TAGS and element.last > idx
            if is_container and self._prose(idx) > self._prose(container) * 2 / 3:
                if (
                    self._is_chapter(idx)
                    and self._elements[element.parent].tag not in ROOT_TAGS
                ):
                    break
                body = idx
        return body

    def _with_sequels(self, idx: int) -> Iterator[Element]:
        """Yield an element and the matching siblings that continue its text.

        Matching sections always qualify. Other elements need two of three signals: a shared name,
        multiple paragraphs, and immediately preceding boilerplate that explains the split.
        """
        first = previous = self._elements[idx]
        yield first
        if not idx or self._page.roles[idx] == ARTICLE:
            return
        while (idx := previous.last + 1) <= self._elements[first.parent].last:
            sibling = self._elements[idx]
            if (sibling.tag, sibling.names) == (
                first.tag,
                first.names,
            ) and self._paragraphs[idx]:
                follows_boilerplate = (
                    previous.start < previous.end and self.marked[previous.start]
                )
                num_signals = (
                    bool(first.names)
                    + (self._paragraphs[idx] > 1)
                    + follows_boilerplate
                )
                if first.tag == "section" or num_signals > 1:
                    yield sibling
            previous = sibling
