"""Test main content extraction with and without markup hints. All pages are synthetic."""

import html
import math
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    to_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)
from visitloom.llm import queries
from visitloom.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    measure_densities,
)
from visitloom.llm.html_tree import parse

ARTICLE_TEXTS = [generate_text(seed, 60) for seed in range(4)]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in ARTICLE_TEXTS)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href=/{n}>{generate_text(n, 3)}</a>" for n in range(12))
    + "</ul>"
)


def test_composite_density_matches_manual_calculation():
    elements = parse(
        "<div><p>twelve chars</p><p><a href=x>link</a></p></div><p>rest</p>"
    )
    measure_densities(elements)
    div = elements[1]
    log_base = math.log(16 / 12 * 4 + 4 / 20 * 16 + math.e)
    assert div.density == pytest.approx(16 / 3 * math.log(16 / 4 * 3 / 1, log_base))
    assert div.density_sum == pytest.approx(
        sum(child.density for child in div.children())
    )


def test_extracts_article_by_density_alone():
    page = f"""<div>{LINKS}</div><div><div><h2>Title</h2>{PARAGRAPHS}<p>End.</p>{LINKS}</div>
        <div><h3>Popular</h3>{LINKS}</div></div><div>Example Ltd <a href=/>Imprint</a></div>"""
    assert extract_page_text(page) == "\n".join(["Title", *ARTICLE_TEXTS, "End."])


def test_keeps_second_block_that_meets_density_threshold():
    page = f"<div>{PARAGRAPHS}</div><div>{LINKS}</div><div>{PARAGRAPHS}</div><div>Small print</div>"
    assert extract_page_text(page) == "\n".join(ARTICLE_TEXTS * 2)


@pytest.mark.parametrize("title", [[], ["Title"]])
@pytest.mark.parametrize("short", ["article", "div"])
@pytest.mark.parametrize("long", ["article", "div"])
def test_keeps_content_blocks_of_very_different_lengths(long, short, title):
    headline = "".join(f"<h1>{text}</h1>" for text in title)
    opening = generate_text(5, 60)
    ending = generate_text(6, 60)
    page = f"""<div>{LINKS}</div><{short}><p>{opening}</p></{short}>
        <{long}>{headline}{PARAGRAPHS * 3}</{long}><div>{LINKS}</div>
        <{short}><p>{ending}</p></{short}><div>Small print</div>"""
    assert extract_page_text(page) == "\n".join(
        [opening, *title, *ARTICLE_TEXTS * 3, ending]
    )


@pytest.mark.parametrize("wrapper", ["article", "div", "main"])
def test_keeps_sections_under_headline_and_drops_unlabelled_comments(wrapper):
    comment = f"<div><a href=/u>user</a> <time>today</time><p>{generate_text(8, 25)}</p></div>"
    page = f"""<div>{LINKS}</div><{wrapper}><h1>Title</h1><section>{PARAGRAPHS}</section>
        <section><h2>Last</h2><p>End.</p></section></{wrapper}><div>{comment * 6}</div>"""
    assert extract_page_text(page) == "\n".join(
        ["Title", *ARTICLE_TEXTS, "Last", "End."]
    )


@pytest.mark.parametrize(
    "wrapper", ["article", "div", "form", "div class='has-sidebar'"]
)
def test_removes_labelled_boilerplate_regardless_of_length(wrapper):
    noise = f"<p>{generate_text(9, 400)}</p>" * 3
    page = f"""<title>Tab</title><header><h1>Site</h1></header><div id=cookieNotice>{noise}</div>
        <{wrapper}><h1>Title</h1><div class="ad slot">{noise}</div>{PARAGRAPHS}<p hidden>No</p>
        <script>var t = "</p>";</script><aside>{noise}</aside></{wrapper.split()[0]}>
        <form>{noise}</form><section class=comments><article>{noise}</article></section>
        <footer>{noise}</footer>"""
    assert extract_page_text(page) == "\n".join(["Title", *ARTICLE_TEXTS])


@pytest.mark.parametrize(
    "classes", ["post category-social", "tag-cookies", "has-comments no-ads"]
)
def test_keeps_article_with_descriptive_css_classes(classes):
    page = f"<nav>{LINKS}</nav><article class='{classes}'><h2>Title</h2>{PARAGRAPHS}</article>"
    assert extract_page_text(page) == "\n".join(["Title", *ARTICLE_TEXTS])


def test_heading_anchors_and_highlighted_code_are_not_boilerplate():
    page = f"""<article><h1>Title</h1>{PARAGRAPHS}<h2 id=related-work>Related work</h2>
        <pre><code>x = 1 <span class=hl-comment># one</span></code></pre></article>"""
    assert extract_page_text(page) == "\n".join(
        ["Title", *ARTICLE_TEXTS, "Related work", "x = 1 # one"]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b\n &lt;c&gt;&nbsp;&#233;<b>d</b> <i>e</i> </p><p></p>",
            "a&b <c> éd e",
        ),
        (
            "<article><h1>T</h1><p><b>open<br><p>next <a href=x>link</a>",
            "T\nopen\nnext link",
        ),
        (
            "<div>one<br>two<ul><li>three<li>four</ul>five</div>",
            "one\ntwo\nthree\nfour\nfive",
        ),
        ("<table><tr><td>only cell", "only cell"),
        ("plain text", "plain text"),
        ("<![if IE]><![nonsense]></div></span><p>kept</p><!-- open", "kept"),
        (f"<nav>{LINKS}</nav><footer>Example Ltd</footer>", ""),
        (f"<div>{LINKS}</div>", ""),
    ],
)
def test_block_elements_and_malformed_html(page, text):
    assert extract_page_text(page) == text


def test_edge_case_rows(spark):
    def make_pages_df(rows):
        column_types = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
        return with_conflicting_columns(table(spark, rows, **column_types)).selectExpr(
            "*", "1 as text"
        )

    long_text = "\n".join(ARTICLE_TEXTS * 2000)
    cases = [(None, None, None, ""), (1, "u", "", ""), *[(2, "u", "<p>😀", "😀")] * 2]
    cases += [
        (3, "u", "<div>" * 20_000 + "deep", "deep"),
        (4, "u", PARAGRAPHS * 2000, long_text),
    ]
    result_df = extract_main_text(make_pages_df([case[:3] for case in cases]))
    assert to_multiset(result_df) == to_multiset(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert extract_main_text(make_pages_df([])).isEmpty()


def test_query_extracts_article_from_every_sample_page(spark, sample):
    expected = {}
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    assert (
        dict(queries.page_texts(spark, sample).select("page_id", "text").collect())
        == expected
    )
