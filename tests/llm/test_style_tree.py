"""Tests for HTML main text extraction. All pages are synthetic; some are deliberately malformed."""

import html
import re

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.samples import generate_text, with_clashing_columns
from viewledger.llm import queries, storage
from viewledger.llm.markup import content_weights, parse_page
from viewledger.llm.style_tree import extract_main_text
from viewledger.sources.frames import create_small_df


def make_pages_df(spark, rows):
    df = create_small_df(spark, rows, "page_id bigint, url string, html string")
    return with_clashing_columns(df.coalesce(2))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a\n <b>b</b>c &amp;lt; &#233;&nbsp;<p>d<br>e", ["a bc &lt; é", "d", "e"]),
        (
            '<script>var end = "</p>";</SCRIPT>a<!-- <p>b --><style>p {}</style>c',
            ["ac"],
        ),
        ("<p title='>' class=\"a>b\">1 < 2 <3</p></div></p>x<p", ["1 < 2 <3", "x"]),
        (
            "<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        ("<svg/>a<button>b</button><video>c<script>d", ["ac"]),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000 + "<a x='" * 20_000, ["deep"]),
        (
            "<p>a<i hidden>b<i>c</i>d</i><img hidden>e<b style='display: none'>f<p>g",
            ["ae", "g"],
        ),
    ],
    ids=["inline", "unshown", "stray", "implied", "unclosed", "deep", "hidden"],
)
def test_parses_text_blocks_from_malformed_html(page, expected):
    assert [block.text for block in parse_page(page)[1]] == expected


def test_block_weights_are_derived_from_markup():
    page = """<form><header>site</header><div class="page has-sidebar"><p>outside</p><main><article>
        <header><h1><a href="/">title</a></h1></header><p>body with a <a href="/">link</a></p>
        <div class="shareBox">share</div><p hidden>secret</p><ul><li><a href="/">next</a></ul>
        </article><section id="comments"><article>comment</article></section></main></div></form>"""
    blocks = parse_page(page)[1]
    weights = {block.text: w for block, w in zip(blocks, content_weights(blocks)) if w}
    assert weights == {"outside": 0.25, "title": 1.0, "body with a link": 1.0}


@pytest.mark.parametrize(
    "page",
    [
        '<div class="post comments-open"><h1>title</h1><p>the body<div id="comments"><p>hi</div>',
        "<article><h1>title</h1><p>the body<article><p>a long comment on it</article></article>",
        '<div id="header"><h1>site</h1><p>motto</div><div><h1>title</h1><p>the body</div>',
    ],
)
def test_distinguishes_article_from_comments_and_site_header(page):
    blocks = parse_page(page)[1]
    assert [b.text for b, weight in zip(blocks, content_weights(blocks)) if weight] == [
        "title",
        "the body",
    ]


@pytest.mark.parametrize(
    "page",
    [
        "<section><h1>title</h1><p>the longest part</section><section><h2>more</h2><p>rest",
        '<div class="part"><h1>title</h1><p>the longest part</div><div class="part"><p>rest</div>',
        '<div class="top"><h1>title</h1><p>by</div><div class="body"><p>the longest part</div>',
        "<div><h1>title</h1><p>lead</div><pre>a listing that is far longer than the lead</pre>",
        "<div><p>the longest part, without a title</div><div><p>rest</div>",
    ],
)
def test_keeps_all_sections_of_untagged_article(page):
    assert set(content_weights(parse_page(page)[1])) == {1.0}


def test_removes_varying_boilerplate_around_untagged_article(spark):
    rows, expected = [], []
    for n in range(12):
        title, *body = (
            generate_text(10 * n + part, num_words)
            for part, num_words in enumerate((4, 60, 40))
        )
        advert, teaser, comment = (
            generate_text(10 * n + part, 15) for part in (3, 4, 5)
        )
        page = f"""<div class="k1">{advert}</div><table><tr><td><p>{teaser}<td>
            <div class="k2"><h1>{title}</h1><div><p>{"<p>".join(body)}</div></div>
            <div class="k3"><div><p>{comment}</div></div></table>"""
        rows.append((n, f"http://site{min(n, 2)}.example/{n}", page))
        expected.append((n, "\n".join([title, *body])))
    assert_rows_equal(
        extract_main_text(make_pages_df(spark, rows)).select("page_id", "text"),
        expected,
    )


def make_templated_page(page_id: int) -> tuple[str, str]:
    """Return a page with no semantic markup, along with its expected article text."""
    title = generate_text(page_id, 4)
    body = [generate_text(100 * page_id + n, 30) for n in range(1, 2 + page_id % 5)]
    body.append("A line that ends every article.")
    page = f"""<div><div>Home</div><div>About us</div></div>
        <div class="c1"><h1>{title}</h1><h2>Summary</h2><p>{"<p>".join(body)}</p>
        <div class="c2">Sign up for our weekly letter.</div></div>
        <div><p>Special offer number {page_id % 2}</p></div><div><p>All rights reserved.</div>"""
    return page, "\n".join([title, "Summary", *body])


def test_entropy_alone_removes_site_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(storage, "BROADCAST_BYTES", 0)
    page_ids = [*range(1, 25), *[1] * 12]
    rows = [
        (n, f"https://user@Site.example:80/{n}", make_templated_page(n)[0])
        for n in page_ids
    ]
    other_site_row = (0, "http://other.example", "<div><p>All rights reserved.</div>")
    extracted_df = extract_main_text(
        make_pages_df(spark, [*rows, other_site_row]), use_markup=False
    ).select("page_id", "text")
    assert_rows_equal(
        extracted_df,
        [
            *[(n, make_templated_page(n)[1]) for n in page_ids],
            (0, "All rights reserved."),
        ],
    )


def test_handles_edge_case_pages(spark):
    long_text = generate_text(1, 50_000)
    article_template = (
        "<div class=ad>advert {}</div><article><h1>Title</h1><p>One text</p></article>"
    )
    cases = [
        (1, None, None, ""),
        (2, "http://a.example", "", ""),
        (None, "not a url", "plain 😀 text", "plain 😀 text"),
        (
            3,
            "http://b.example",
            "<nav>only a menu</nav><footer>and a footer</footer>",
            "",
        ),
        *[(4, "http://c.example", f"<nav>menu</nav><p>{long_text}", long_text)] * 2,
        *[
            (5, "http://d.example", article_template.format(n), "Title\nOne text")
            for n in range(30)
        ],
    ]
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_rows_equal(
        extract_main_text(make_pages_df(spark, [case[:3] for case in cases])), expected
    )
    assert_rows_equal(extract_main_text(make_pages_df(spark, [])), [])


def test_query_extracts_articles_from_sample_data(spark, data_dirs):
    expected = []
    for page in queries.read_table(spark, data_dirs["sample"], "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(queries.html_main_text(spark, data_dirs["sample"]), expected)
