"""Tests for article extraction. All pages are synthetic, and some are intentionally malformed."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revlake.llm import queries
from revlake.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    extract_page_text,
    smooth,
)
from revlake.llm.tables import read_table
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_rows, sample_dir

RANDOM = Random(5)
BLOCKS = [
    generate_text(RANDOM, 60),
    "Short.",
    generate_text(RANDOM, 90),
    generate_text(RANDOM, 25),
    "The end.",
]
ARTICLE = " ".join(["Headline", *BLOCKS])
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS)
MENU = "<ul>" + '<li><a href="/x">Section</a>' * 8 + "</ul>"
NOISE = generate_text(RANDOM, 30)
COMMENTS = f'<div><a href="/u">Reader</a><p>{generate_text(RANDOM, 70)}</p></div>' * 6

LAYOUTS = {
    "declared": f"<header>{MENU}<h1>Site</h1></header><article><header><h1>Headline</h1><p>By us</p></header>"
    f"{PARAGRAPHS}<article>{NOISE}</article></article><aside>{NOISE}</aside><div>{NOISE}</div><footer>Ours</footer>",
    "named": f'<div id="cookieNotice">{NOISE}</div><div><h1>Headline</h1>{PARAGRAPHS}<div class="ad slot">{NOISE}</div>'
    f'<div class="user-comments">{COMMENTS}</div><form><label>Mail</label><input></form></div>',
    "nameless": f"<div>{MENU}</div><div>{NOISE}</div><div><h1>Headline</h1>{PARAGRAPHS}</div>"
    f"<div><h3>Readers say</h3>{COMMENTS}</div><div><p>{NOISE}</p><p>{NOISE}</p></div>",
    "boxes": f"<div>{MENU}</div><div><h1>Headline</h1>"
    + "".join(f'<div class="k">{block}</div>' for block in BLOCKS)
    + '<div class="z">Buy now</div></div>',
    "table": f"<table><tr><td>{MENU}<td><h1>Headline</h1>{'<br><br>'.join(BLOCKS)}<td><p>{NOISE}<p>{NOISE}"
    "<tr><td>All rights ours</table>",
    "split": f'{MENU}<div><h1>Headline</h1><div class="p"><p>{BLOCKS[0]}<p>{BLOCKS[1]}</div><div>{MENU}</div>'
    f'<div class="p"><p>{"<p>".join(BLOCKS[2:])}</div></div><div>{NOISE}</div>',
    "wrapped": f'<form><div class="has-sidebar"><nav>{MENU}</nav><div><h1>Headline</h1>{PARAGRAPHS}</div></div></form>',
    "bare": f"<title>Tab</title>{MENU}<h1>Headline</h1>{PARAGRAPHS}<div>Buy now</div><p hidden>{NOISE}</p>",
    "described": f'<div class="post tag-social comments-open"><h1>Headline</h1>{PARAGRAPHS}</div>'
    f'<div id="comments">{COMMENTS}</div>',
    "misnamed": f'<article class="share"><h1>Headline</h1>{PARAGRAPHS}</article><div id="comments">{COMMENTS}</div>',
    "headline above": f"<main><h1>Headline</h1><article>{PARAGRAPHS}</article><section>{COMMENTS}</section></main>",
    "own header": f'{MENU}<div><div class="post-header"><h1>Headline</h1></div><div>{PARAGRAPHS}</div></div>',
    "thread inside": f"<article><h1>Headline</h1>{PARAGRAPHS}<div>{COMMENTS}</div></article>",
    "links inside": f"<article><h1>Headline</h1><div><p><a href=/ad>Buy now</a></div>{PARAGRAPHS}"
    f"<div><h3>Read on</h3>{MENU}</div></article>",
    "announced": f"<div><h1>Headline</h1>{PARAGRAPHS}</div><div><h3>90 Comments</h3>{f'<p>{NOISE}' * 90}</div>",
    "unlike boxes": f"{MENU}<div><h1>Headline</h1>"
    + "".join(
        f'<div class="k{index}"><p>{block}</div>' for index, block in enumerate(BLOCKS)
    ),
    "lead": f'{MENU}<div><h1>Headline</h1><div class="lead"><p>{BLOCKS[0]}<p>{BLOCKS[1]}</div>'
    f'<div class="body"><p>{"<p>".join(BLOCKS[2:])}</div></div>{MENU}',
}

WITHOUT_HEADLINE = {
    "described": f'<div class="with-sidebar"><div>{PARAGRAPHS}</div><div class="sidebar">{NOISE}</div></div>{MENU}',
    "in a form": f"<form><nav>{MENU}</nav><div>{PARAGRAPHS}</div><footer>Ours</footer></form>",
    "declared": f"<header><h1>Site</h1></header><article>{PARAGRAPHS}</article><div>{f'<p>{NOISE}' * 20}</div>",
    "long thread": f"<div>{PARAGRAPHS}</div><div>{f'<div><b>Reader</b><p>{NOISE * 9}</div>' * 3}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == ARTICLE


@pytest.mark.parametrize("layout", WITHOUT_HEADLINE)
def test_extracts_article_without_headline(layout):
    assert extract_page_text(WITHOUT_HEADLINE[layout]) == " ".join(BLOCKS)


@pytest.mark.parametrize(
    "introduction, title", [("", "<b>Part</b>"), (BLOCKS[3], "<h2>Part</h2>")]
)
def test_article_sections_are_not_classified_as_comments(introduction, title):
    page = f"<article><h1>Headline</h1><p>{introduction}</p>{f'<div>{title}<p>{BLOCKS[0]}</div>' * 3}</article>"
    assert (
        extract_page_text(page).split()
        == f"Headline {introduction} {f'Part {BLOCKS[0]} ' * 3}".split()
    )


@pytest.mark.parametrize(
    "body", ["{}", '<div class="k">{}</div>', "{}<div>Buy now</div>" + COMMENTS]
)
def test_title_identifies_short_article_among_longer_blocks(body):
    article = (
        f"<div><h2>The headline</h2>{body.format(f'<p>{BLOCKS[3]}<p>Short.</p>')}</div>"
    )
    page = f"<title>The headline | Site</title><div><h1>Site</h1>{NOISE}</div>{article}<div>{COMMENTS}</div>"
    assert extract_page_text(page) == f"The headline {BLOCKS[3]} Short."


def test_strips_markup_and_normalizes_whitespace():
    page = """<article><h1>A&amp;B</h1><script>var end = "</p>";</script><style>p {}</style><!-- note -->
        <p><b>un</b>broken &lt;i&gt;\n  caf&#xe9;<br>next <a href="/">link</a><ul><li>one<li>two</ul>
        <table><tr><td>1<td>2</table></article>"""
    assert extract_page_text(page) == "A&B unbroken <i> café next link one two 1 2"


def test_boilerplate_only_page_returns_empty_text():
    assert extract_page_text(f"<nav>{MENU}</nav>{MENU}<footer>{NOISE}</footer>") == ""


def test_smoothing_preserves_sum_and_threshold_separates_clusters():
    smoothed = smooth(np.array([0.0, 0, 0, 6, 0, 0, 0]), 1.0)
    assert (
        smoothed.sum() == pytest.approx(6)
        and smoothed.argmax() == 3
        and smoothed[2] == smoothed[4] > smoothed[1]
    )
    assert cluster_threshold(np.array([0.5, 5.0, 1.0, 4.0, 0.2])) == 4.0


PIECES = "< > </ <p> </p> <div> </div> <td> <li> <nav> <article> <main> <h1> <![x <!-- &# & word <svg/>".split()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*PIECES, " ", "<a href=x>", "&#" + "9" * 5000]), max_size=40
    )
)
def test_malformed_html_returns_normalized_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    long_text = generate_text(RANDOM, 100_000)
    pages = [
        (1, None),
        (2, ""),
        (None, "plain"),
        (None, "plain"),
        (3, "<div>" * 20_000 + long_text),
        (4, "<p>🙂 é"),
    ]
    schema = "id long, html string, text string, url string"
    df = spark.createDataFrame([(*page, "mine", None) for page in pages], schema)
    assert collect_sorted_rows(
        extract_main_text(df), "id", "url", "text", "n_chars"
    ) == [
        (None, None, "plain", 5),
        (None, None, "plain", 5),
        (1, None, "", 0),
        (2, None, "", 0),
        (3, None, long_text, len(long_text)),
        (4, None, "🙂 é", 3),
    ]
    assert extract_main_text(df.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark):
    data_dir = sample_dir("sf0.01")
    article_expr = "regexp_replace(regexp_extract(html, '(?s)<article>(.*)</article>'), '(<[^>]*>|\\\\s)+', ' ')"
    decoded_expr = (
        f"""trim(replace(replace({article_expr}, '&quot;', '"'), '&amp;', '&'))"""
    )
    expected = read_table(spark, data_dir, "pages").selectExpr("page_id", decoded_expr)
    assert collect_sorted_rows(
        queries.page_texts(spark, data_dir), "page_id", "text"
    ) == collect_sorted_rows(expected)
