"""Main-text extraction removes boilerplate and preserves content. All test pages are synthetic."""

from __future__ import annotations

import html
import math
import re

import pytest

from tests.llm.support import generate_text, read_sample_rows, add_conflicting_columns
from tests.support import assert_rows_equal, make_df, get_sample_data_dir
from voltreel.llm import jobs
from voltreel.llm.page_outline import Outline
from voltreel.llm.style_tree import (
    extract_main_text,
    parse_page_outlines,
    build_style_tree,
)


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )


def collect_main_texts(spark, html_pages: list, urls: list | None = None) -> list[str]:
    urls = urls or [f"https://site.example/{n}" for n in range(len(html_pages))]
    pages_df = make_pages_df(spark, zip(range(len(html_pages)), urls, html_pages))
    return [row.text for row in sorted(extract_main_text(pages_df).collect())]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a<b>b</b>c<br>d\n\t e<p>f</div></p>g", ["abc d e", "f", "g"]),
        (
            "<P title='x>y'>&lt;p&gt; &amp;amp; &#233;&eacute &am 1 < 2",
            ["<p> &amp; éé &am 1 < 2"],
        ),
        ('<script>a="</p><p>"</SCRIPT >x<!-- <p>no -->y<style>p{}', ["xy"]),
        (
            "<!DOCTYPE html><title>no</title><svg/><ul><li>a<li>b</ul>c<a href='cut",
            ["a", "b", "c"],
        ),
        ("<div>" * 50_000 + "deep", ["deep"]),
        ("&#" + "9" * 5_000 + ";" + "<" * 50_000, ["\ufffd" + "<" * 50_000]),
    ],
    ids=range(6),
)
def test_parses_malformed_html_like_a_browser(markup, blocks):
    assert [text for _, text in Outline("site", markup).blocks] == blocks


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <span hidden>x<span>y</span>z</span> b <ins class=ad>buy</ins>c",
            ["a b c"],
        ),
        ("<cookie-notice><p>We use cookies</p></cookie-notice><p>a", ["a"]),
        ("<video><source src=x><p>No player</p></video><label>Name</label>a", ["a"]),
        ("<p>a <span class=share>never closed<p>b", ["a", "b"]),
        ("<body class=sidebar><img class=banner>a <i class='icon-menu'/>b", ["a b"]),
    ],
    ids=range(5),
)
def test_strips_inline_boilerplate_from_blocks(markup, blocks):
    assert [text for _, text in Outline("site", markup).blocks] == blocks


def test_preserves_articles_with_boilerplate_like_classes_and_ids(spark):
    body = "<h1>Title</h1><h2 id=related-work>Work</h2><pre>x <span class=comment># y</span></pre>"
    comments = "<div class=comments><article><h2>Reply</h2>Nice</article></div>"
    html_pages = [
        f"<div class='wrap sidebar-left'><article>{body}</article>{comments}</div>",
        f"<header><h1>Site</h1></header><article class='post comments-open'>{body}</article>",
        f"<div class=sidebar><article><h1>Teaser</h1></article></div><main>{body}</main>",
    ]
    assert collect_main_texts(spark, html_pages, 3 * [None]) == 3 * ["Title Work x # y"]


def test_entropy_detects_boilerplate_without_semantic_markup(spark, at_scale):
    articles = [
        [
            generate_text(n, 4),
            *(generate_text(100 * n + part, 40) for part in range(1 + n % 3)),
        ]
        for n in range(12)
    ]
    html_pages = [
        f"<div>Home News Contact</div><div><div><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</div>"
        f"<div><p>{generate_text(-1, 300)}<div>Visitor {n}</div><div>{generate_text(n + 50, 2)}</div></div></div>"
        f"<div>Buy {'shoes' if n % 2 else 'hats'} now</div>Printed on day {n}"
        for n, (title, *paragraphs) in enumerate(articles)
    ]
    assert collect_main_texts(spark, html_pages) == list(map(" ".join, articles))


def test_repeated_blocks_are_detected_per_site(spark):
    html_pages = [
        f"<div>Shared words</div><div>{generate_text(n, 30)}</div>" for n in range(6)
    ]
    urls = [
        "http://a.example/1",
        "HTTPS://A.example?x",
        "//me@a.example",
        "http://b.example",
    ]
    texts = collect_main_texts(spark, html_pages, [*urls, None, None])
    assert [text.startswith("Shared") for text in texts] == 3 * [False] + 3 * [True]


def test_style_tree_computes_presentation_and_content_entropy(spark):
    html_pages = ["<p>same", "<p>same", "<p>own<p>more", "<p>same<p>else"]
    pages_df = make_pages_df(
        spark, [(n, "http://a.example", markup) for n, markup in enumerate(html_pages)]
    )
    paragraphs, root = (
        build_style_tree(parse_page_outlines(pages_df)).orderBy("styles").collect()
    )
    assert root.presentation == pytest.approx(1 - math.log(2, 4) * 3 / 4)
    assert paragraphs.content == pytest.approx(1 - math.log(3, 4) / 4 * 3 / 4, abs=1e-6)


def test_semantic_markup_removes_varying_boilerplate_and_keeps_duplicate_articles(
    spark,
):
    def make_page(seed: int) -> str:
        noise = generate_text(seed, 50)
        return (
            f"<header>{noise}</header><div id=cookie-notice>{noise}</div><form>"
            "<div class='has-sidebar'><article><header><h1>Title</h1></header><p>One <a href=x>two"
            f"</a>.<aside>{noise}</aside><ul><li>Three</ul><form>{noise}</form><p hidden>{noise}"
            f"<section class='comments'><article>{noise}</article></section></article>{noise}"
            f"</div></form><footer>{noise}</footer>"
        )

    urls = [*5 * ["http://copies.example"], "http://alone.example"]
    assert collect_main_texts(spark, list(map(make_page, range(6))), urls) == 6 * [
        "Title One two. Three"
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "x", "<nav>menu</nav>"),
        *2 * [(None, "y", long_text)],
    ]
    expected = [(1, None, ""), (2, "", ""), (3, "x", ""), *2 * [(None, "y", long_text)]]
    assert_rows_equal(extract_main_text(make_pages_df(spark, rows)), expected)
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_page_texts_job_extracts_sample_articles(spark):
    expected = []
    for page in read_sample_rows("pages", "sf0.1"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(jobs.page_texts(spark, get_sample_data_dir("sf0.1")), expected)
