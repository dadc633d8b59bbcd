"""Extract the main text of web pages using minimum-cut labelling.

A log-linear classifier scores each text block with its log-odds of being content. The score sets
the capacity of the block's edge to the source (content) or the sink (boilerplate). Edges between
adjacent blocks, and between siblings in the element tree, penalize labelling them differently. The
minimum cut is then the globally optimal labelling of the page: a short line inside the article is
kept, while a long teaser surrounded by links is dropped.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType

from haulkpi.llm.batches import apply_text_udf
from haulkpi.llm.columns import with_struct_fields
from haulkpi.llm.html_blocks import TextBlock, Element
from haulkpi.llm.min_cut import compute_min_cut
from haulkpi.llm.page_layout import Layout
from haulkpi.llm.page_marks import Page

# Matches common phrases in legal notices, cookie banners and advert labels.
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|\b(uses?|using|accept|accept all|of) cookies\b|\bour newsletter\b"
    r"|^(advertisement|sponsored|anzeige|werbung|publicité|publicidad)\b",
    re.IGNORECASE,
)
_SENTENCE_ENDS = tuple(".!?:。！？")

_MAX_NOTICE_CHARS = 300
_MAX_TREE_DISTANCE = 8
_CAPACITY_UNITS = 100

_RESULT_SCHEMA = StructType().add("text", StringType()).add("n_chars", LongType())


@dataclass(frozen=True)
class ExtractionWeights:
    """Feature weights for a block's log-odds of being content, and penalties for cutting edges."""

    bias: float = -2.2
    log_length: float = 0.6
    ends_sentence: float = 0.5
    link_share: float = -5.0
    reads_like_notice: float = -2.0
    stray_notice: float = -6.0
    is_title: float = 3.0
    in_body: float = 4.5
    outside_article: float = -6.0
    marked_boilerplate: float = -15.0
    adjacent: float = 1.5
    sibling: float = 0.5


def extract_main_text(
    pages: DataFrame, weights: ExtractionWeights = ExtractionWeights()
) -> DataFrame:
    """Extract the article from ``html`` into ``text``, with its code point count in ``n_chars``.

    Character references are decoded, whitespace is collapsed within each block, and blocks are
    joined with newlines in document order. Null or empty pages, and pages without an article, yield
    an empty string. Pages are never truncated. Ties between equal-cost labellings go to the one
    with the least content.

    Produces one output row per input row without a shuffle, so duplicates are preserved and empty
    input gives empty output. Existing ``text`` and ``n_chars`` columns are overwritten, and all
    other columns pass through.
    """

    def extract_batch(htmls: pa.Array) -> pa.StructArray:
        texts = pa.array(
            [extract_page_text(html or "", weights) for html in htmls.to_pylist()],
            "string",
        )
        lengths = pc.utf8_length(texts).cast(pa.int64())
        return pa.StructArray.from_arrays([texts, lengths], _RESULT_SCHEMA.names)

    return with_struct_fields(
        pages, apply_text_udf(extract_batch, _RESULT_SCHEMA, "html"), _RESULT_SCHEMA
    )


def extract_page_text(
    html: str, weights: ExtractionWeights = ExtractionWeights()
) -> str:
    """Return the text of the page's blocks that the minimum cut labels as content."""
    page = Page(html)
    terminal_caps = [
        round(log_odds * _CAPACITY_UNITS)
        for log_odds in _content_log_odds(page, weights)
    ]
    edges = [
        (u, v, round(cost * _CAPACITY_UNITS))
        for u, v, cost in _smoothness_edges(page.elements, page.blocks, weights)
    ]
    is_content = compute_min_cut(terminal_caps, edges)
    return "\n".join(block.text for block, keep in zip(page.blocks, is_content) if keep)


def _content_log_odds(page: Page, weights: ExtractionWeights) -> Iterator[float]:
    layout = Layout(page)
    for index, block in enumerate(page.blocks):
        text = block.text
        is_notice = len(text) < _MAX_NOTICE_CHARS and bool(_NOTICE_PATTERN.search(text))
        is_unstructured = layout.is_loose or page.tags[index] == "div"
        yield (
            weights.bias
            + weights.log_length * math.log(len(text))
            + weights.ends_sentence * text.endswith(_SENTENCE_ENDS)
            + weights.link_share * block.link_share
            + weights.reads_like_notice * is_notice
            + weights.stray_notice * (is_notice and is_unstructured)
            + weights.is_title * (index == layout.title)
            + weights.in_body * layout.in_body[index]
            + weights.outside_article * (not layout.in_article[index])
            + weights.marked_boilerplate * layout.marked[index]
        )


def _smoothness_edges(
    elements: list[Element], blocks: list[TextBlock], weights: ExtractionWeights
) -> Iterator[tuple[int, int, float]]:
    """Yield edges to the next block, decaying with tree distance, and to the previous sibling."""
    for index, (block, next_block) in enumerate(pairwise(blocks)):
        distance = _tree_distance(elements, block.element, next_block.element)
        yield index, index + 1, weights.adjacent / (1 + distance / 2)
    last_block_by_parent: dict[int, int] = {}
    for index, block in enumerate(blocks):
        parent = elements[block.element].parent
        if parent in last_block_by_parent:
            yield last_block_by_parent[parent], index, weights.sibling
        last_block_by_parent[parent] = index


def _tree_distance(elements: list[Element], u: int, v: int) -> int:
    for distance in range(_MAX_TREE_DISTANCE):
        if u == v:
            return distance
        u, v = min(u, v), elements[max(u, v)].parent
    return _MAX_TREE_DISTANCE
