"""Tests for main text extraction. All pages and reader comments are synthetic."""

import random
from itertools import combinations, product

import pytest

from haulkpi.llm.html_blocks import parse_blocks
from haulkpi.llm.main_text import (
    ExtractionWeights,
    extract_main_text,
    extract_page_text,
)
from haulkpi.llm.min_cut import compute_min_cut
from tests.llm.corpus import prose
from tests.llm.frames import frame

FIRST, SECOND, THIRD, OTHER = (prose(seed, 40) + "." for seed in range(4))
ARTICLE = f"Title\n{FIRST}\nYes\n{SECOND}\n{THIRD}"
BODY = f"<p>{FIRST}</p><p>Yes</p><p>{SECOND}</p><p>{THIRD}</p>"
LINKS = "".join(f'<li><a href="/{n}">{prose(n, 3)}</a>' for n in range(6))
COMMENTS = (
    f'<div><div><a href="/u">Reader</a> 2024-03-01</div><p>{OTHER}</p></div>' * 12
)
TEASER = f'<h3><a href="/more">More</a></h3><p>{OTHER} {OTHER}</p>'
HALVES = f"<h1>Title</h1><p>{FIRST}</p>", f"<p>Yes</p><p>{SECOND}</p><p>{THIRD}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><h1>Title</h1>
        {BODY}<section id="comments"><article><p>{OTHER * 9}</p></article></section></article>
        <aside><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>""",
    "named": f"""<div class="cookie-notice">{OTHER}</div><div class="page has-sidebar">
        <div class="entry-header"><h1>Title</h1></div><div class="text"><p>{FIRST}<p>Yes
        <div class="adSlot">{OTHER}</div><p>{SECOND}<p>{THIRD}</div>
        <div id="side_bar">{OTHER}</div></div>""",
    "unnamed": f"""<div><ul>{LINKS}</ul></div><div><h1>Title</h1>{BODY}</div>
        <div><div><b>Reader</b><p>{OTHER}</p></div><div><p>{OTHER}</p></div></div>
        <div>&copy; Someone. All rights reserved.</div>""",
    "comments by their heading": f"""<div><h1>Title</h1>{BODY}
        <div><h3>2 Comments</h3><div>{OTHER}</div><div>{OTHER}</div></div></div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{FIRST}<br>Yes<br>{SECOND}
        <br><br>{THIRD}<tr><td><a href="/a">Imprint</a></table>""",
    "inside a form": f"""<form><nav>{LINKS}</nav><div><h1>Title</h1>{BODY}</div></form>
        <form><p>{OTHER}</p><button>Send</button></form>""",
    "without a heading": f"<ul>{LINKS}</ul><div><h2>Title</h2>{BODY}</div><ul>{LINKS}</ul>",
    "hidden parts": f"""<title>Tab</title><style>p{{}}</style><article><header><h1>Title</h1>
        </header><script>x="</p>"</script><!-- <p>no</p> --><p hidden>{OTHER}{BODY}
        <div style="display: none"><div>{OTHER}</div>{OTHER}</div><ul>{LINKS}</ul>""",
    "the site's name as a heading": f"""<div><h1>Site</h1><ul>{LINKS}</ul></div>
        <div><h1>Title</h1>{BODY}</div><div><p>{OTHER}</p></div>""",
    "a linked logo and a lesser title": f"""<div><h1><a href="/">Site</a></h1></div>
        <div><h2>Title</h2>{BODY}</div><div><p>{OTHER}</p></div>""",
    "a linked title": f"""<div><h1>Site</h1><ul>{LINKS}</ul></div>
        <article><header><h2><a href="/this">Title</a></h2></header>{BODY}</article>""",
    "a wrapper named after its sidebar": f"""<div class="sidebar-right">
        <div class="content"><h2>Title</h2>{BODY}</div><div class="sidebar">{OTHER}</div></div>""",
    "content by its role": f"""<div><p>{OTHER}</p></div><h2>Title</h2>
        <div itemprop="articleBody">{BODY}</div><div><p>{OTHER}</p><p>{OTHER}</p></div>""",
    "a title in a second header": f"""<header><h1>Site</h1></header>
        <div><header><h1>Title</h1></header><div>{BODY}</div></div>""",
    "a summary under the title": f"<div><div>{HALVES[0]}</div><div>{HALVES[1]}</div></div>",
    "sections": f"<main><section>{HALVES[0]}</section><section>{HALVES[1]}</section></main>",
    "split by an advert": f"""<div class="t">{HALVES[0]}</div><div><a href="/buy">Buy</a></div>
        <div class="t">{HALVES[1]}</div><div class="f"><p>{OTHER}</p></div>""",
    "more comments than article": f"<div><h1>Title</h1>{BODY}<div>{COMMENTS}</div></div>",
    "comments without a box": f"<div><h1>Title</h1>{BODY}<h3>3 Kommentare</h3><p>{OTHER}</div>",
    "teasers": f"<main><h1>Title</h1>{BODY}{f'<div>{TEASER}</div>' * 5}</main>",
    "a teaser as the only article": f"<div><h1>Title</h1>{BODY}</div><article>{TEASER}</article>",
    "adverts within the text": f"""<article>{HALVES[0]}<div>Advertisement</div>
        <ins class="adsbygoogle">{OTHER}</ins><p>Y<span class="ad">{OTHER}</span>es
        <p>{SECOND}<p>{THIRD}<div aria-label="advert">{OTHER}</div></article>""",
    "notices beside loose text": f"""<ul>{LINKS}</ul><h1>Title</h1>{BODY}
        <p>We use cookies to improve this site.<p>&copy; 2024 Someone. All rights reserved.""",
    "a heading named by its topic": f"""<article>{HALVES[0]}<section>
        <h2 id="search-dog"><a href="#search-dog">Yes</a></h2><p>{SECOND}</section><p>{THIRD}""",
    "unknown declarations": f"<article><h1>Title</h1><![if !IE]><![odd[ x ]]>{BODY}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == ARTICLE


def test_decodes_html_entities_and_normalizes_whitespace():
    html = "<article><p> Caf&eacute;\n &amp;&#32;<b>b</b>ar&nbsp; &lt;p&gt; <p><i>&#x1F600; end"
    assert extract_page_text(html) == "Café & bar <p>\n😀 end"


def test_decodes_numeric_character_references_of_any_length():
    assert (
        extract_page_text(f"<article>&#{'0' * 5000}65; &#{'9' * 5000};") == "A \ufffd"
    )


def test_keeps_all_chapters_of_unequal_length():
    chapters = f"<div><h2>One</h2><p>{OTHER}</p></div><div><h2>Title</h2>{BODY}</div>"
    assert (
        extract_page_text(f"<ul>{LINKS}</ul><div>{chapters}</div>")
        == f"One\n{OTHER}\n{ARTICLE}"
    )


def test_fuzzed_markup_yields_subsequence_of_blocks():
    tags = "a article aside div h1 h2 header li main p section svg td ul".split()
    fragments = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag}>" for tag in tags),
        FIRST,
        "Comments",
    ]
    fragments += [
        '<a href="/">',
        '<div class="sidebar">',
        '<div id="content">',
        "<br>",
        "<![",
        "&#",
    ]
    for seed in range(2000):
        rng = random.Random(seed)
        html = "".join(rng.choices(fragments, k=rng.randrange(40)))
        blocks = (block.text for block in parse_blocks(html)[1])
        assert all(line in blocks for line in extract_page_text(html).splitlines())


def test_page_without_article_returns_empty_text():
    assert extract_page_text(f"<nav>{LINKS}</nav><footer>{OTHER * 5}</footer>") == ""


def test_neighbour_weights_keep_link_block_between_paragraphs():
    html = f'<article><p>{FIRST}</p><p><a href="/x">See here</a></p><p>{SECOND}</p></article>'
    assert "See here" in extract_page_text(html)
    assert "See here" not in extract_page_text(
        html, ExtractionWeights(adjacent=0, sibling=0)
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    lines = [f"Line number {number}." for number in range(20_000)]
    html = (
        "<div>" * 5000
        + "<article><p>"
        + "<p>".join(lines)
        + "</article><footer>End</footer>"
    )
    assert extract_page_text(html).split("\n") == lines


def test_min_cut_minimizes_cost_then_selected_node_count():
    for seed in range(150):
        rng = random.Random(seed)
        terminals = [rng.randint(-6, 6) for _ in range(7)]
        pairs = rng.choices([*combinations(range(7), 2)], k=9)
        edges = [(*pair, rng.randint(0, 4)) for pair in pairs]

        def cost(labels):
            unary_cost = sum(
                abs(odds)
                for odds, label in zip(terminals, labels)
                if (odds > 0) != label
            )
            return unary_cost + sum(
                c for a, b, c in edges if labels[a] != labels[b]
            ), sum(labels)

        expected = min(product([False, True], repeat=7), key=cost)
        assert tuple(compute_min_cut(terminals, edges)) == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    page = "<article>😀 ok</article>"
    rows = [
        (None, None, "x", 9),
        (1, "", "x", 9),
        (2, page, None, 9),
        (2, page, "x", None),
    ]
    pages_df = frame(
        spark, rows, "page_id bigint, html string, text string, N_CHARS int"
    )
    result = extract_main_text(pages_df).drop("html").collect()
    assert list(map(tuple, result)) == [
        (None, "", 0),
        (1, "", 0),
        (2, "😀 ok", 4),
        (2, "😀 ok", 4),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
