"""Tests for main-text extraction across a variety of HTML layouts. All pages are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.html_text import (
    extract_main_text,
    extract_article_text,
    smooth,
    threshold,
)
from starloom.sources.tables import read_table
from tests.llm.corpus import generate_text
from tests.support import table, collect_tuples

PARAGRAPHS = [
    generate_text(1, 60),
    "Short.",
    generate_text(2, 45),
    generate_text(3, 30),
    "End.",
]
ARTICLE = "\n\n".join(["The title", *PARAGRAPHS])
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
TITLE = "<h1>The title</h1>"
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">{generate_text(number, 2)}</a></li>'
        for number in range(8)
    )
    + "</ul>"
)
BLURB = generate_text("blurb", 18)
RANT = generate_text("rant", 300)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><main><article><header>{TITLE}</header>{BODY}
        <footer>{BLURB}</footer></article><section id="comments"><article><p>{RANT}</p></article></section></main>
        <aside><p>{RANT}</p></aside><form><label>{BLURB}</label></form><footer>{BLURB}</footer>""",
    "named divs": f"""<div class="page has-sidebar"><div id="header">{BLURB}</div>
        <div class="cookieNotice">{BLURB}</div><div class="post">{TITLE}{BODY}<div class="ad-slot">{BLURB}</div></div>
        <div class="sidebar">{RANT}</div></div>""",
    "nameless divs": f"""<div class="x1">{MENU}</div><div class="x2">{BLURB}</div><div class="x3">{TITLE}{BODY}</div>
        <div class="x4">{f'<div class="x5"><b>Name</b><p>{BLURB}</p></div>' * 12}</div><div class="x6">{BLURB}</div>""",
    "bare divs": f"<div>{MENU}</div><div>{BLURB}</div><div>{TITLE}{BODY}</div><div>{MENU}</div><div>{BLURB}</div>",
    "headline apart": f'<div class="a">{MENU}</div><div class="b">{TITLE}</div><div class="c">{BODY}{MENU}</div>',
    "only the headline in an article": f"<nav>{MENU}</nav><article>{TITLE}</article><div>{BODY}</div>",
    "a headline article in a wrapper": f"<main><article>{TITLE}</article><div>{BODY}</div></main><div>{BLURB}</div>",
    "a div per paragraph": f"{MENU}<div>{TITLE}{BODY.replace('<p>', '<div><p>').replace('</p>', '</p></div>')}</div>",
    "table": f'<table><tr><td class="l">{MENU}<td>{TITLE}{BODY}<tr><td class="f">{BLURB}</table>',
    "no container": f"{MENU}{TITLE}{BODY}{MENU}",
    "unclosed": f'<nav>{MENU}</nav><article>{TITLE}<p class="promo">{BLURB}{BODY.replace("</p>", "<b><br>")}',
    "teasers": f"<div><article><h2>Other</h2><p>{RANT}</p></article></div><article>{TITLE}{BODY}</article>",
    "hidden": f'<article>{TITLE}<p hidden>{RANT}</p><div style="display: none">{RANT}</div>{BODY}<!-- x --></article>',
    "all in a form": f"<form><nav>{MENU}</nav><div>{TITLE}{BODY}</div></form>",
    "a form after a notice": f"<div>{BLURB}</div><form><nav>{MENU}</nav><article>{TITLE}{BODY}</article></form>",
    "a wrapper named after its sidebar": f"""<div class="content-sidebar-wrap"><div class="post">{TITLE}{BODY}</div>
        <div class="sidebar"><h1>About</h1><p>{RANT}</p></div></div>""",
    "an article open to comments": f'<nav>{MENU}</nav><article class="post comments-open">{TITLE}{BODY}</article>',
    "comments as inner articles": f"""<article>{TITLE}{BODY}
        <section><h3>One response</h3><article><p>{RANT}</p></article></section></article>""",
    "a box of links": f"<article>{TITLE}{BODY}<div><h3>Read on</h3>{MENU}</div></article>",
    "long comments under a headline": f"""<div>{TITLE}{BODY}</div>
        <div class="post-comments"><h1>Comments</h1><p>{RANT}</p></div>""",
}
TAGS = sorted(set(re.findall("<[^>]*>", "".join(LAYOUTS.values()))))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = f'<head><title>{BLURB}</title><style>p{{}}</style><script>x="</p>{BLURB}"</script></head>'
    assert (
        extract_article_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = f"""<article><h1> A &amp;\n B </h1>
        <p>{BLURB} <a href="x">li<i>nk</i></a>&#33;<br>&lt;p&gt;&eacute;&#x1F600;</p>
        <ul><li>one<li>two</ul><table><tr><td>1<td>2</table></article>"""
    assert extract_article_text(page).split("\n\n") == [
        "A & B",
        f"{BLURB} link! <p>é😀",
        "one",
        "two",
        "1",
        "2",
    ]


def test_preserves_syntax_highlighted_comments_in_code_blocks():
    code_block = '<pre><code>x = 1 <span class="comment"># one</span></code></pre>'
    assert (
        extract_article_text(f"<article>{TITLE}{BODY}{code_block}</article>")
        == f"{ARTICLE}\n\nx = 1 # one"
    )


@pytest.mark.parametrize(
    "box", ["<form>{}<label>{}", '<div class="page-header">{}<p>{}', "<aside>{}<p>{}"]
)
def test_ignores_boilerplate_containing_a_headline(box):
    assert extract_article_text(box.format(TITLE, BLURB)) == ""


def test_smoothing_keeps_short_line_but_excludes_menu():
    ratios = np.array([0, 0, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0, 0, 0], float)
    smoothed = smooth(ratios, 1)
    assert np.flatnonzero(smoothed > threshold(smoothed)).tolist() == [5, 6, 7, 8, 9]
    assert threshold(np.array([4.0, 5, 6])) < 4


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from([*TAGS, "<![x", "<", "&#", "9" * 5000, " a "])))
def test_malformed_html_yields_normalized_blocks(fragments):
    text = extract_article_text("".join(fragments))
    assert text == "" or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_extracts_exact_article_text_from_generated_pages(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages")

    def extract_expected_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    assert collect_tuples(extract_main_text(pages)) == [
        (page_id, url, extract_expected_text(page))
        for page_id, url, page in collect_tuples(pages)
    ]


def test_handles_edge_case_pages_and_empty_input(spark):
    schema = "page_id long, url string, html string, text string"
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "plain": "plain",
        "<div>" * 20_000 + BLURB: BLURB,
    }
    expected_by_html[f"<p>{RANT}" * 2_000] = "\n\n".join([RANT] * 2_000)
    pages = table(
        spark, schema, [(None, None, page, "a clash") for page in expected_by_html] * 2
    )

    assert Counter(collect_tuples(extract_main_text(pages))) == Counter(
        [(None, None, text) for text in expected_by_html.values()] * 2
    )
    assert extract_main_text(table(spark, schema, [])).count() == 0
