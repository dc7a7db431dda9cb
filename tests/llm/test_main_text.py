"""Tests for HTML main text extraction. All pages defined here are synthetic."""

import html
import math
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftwell.llm import queries
from driftwell.llm.html_tree import Node
from driftwell.llm.main_text import composite_density, extract, extract_main_text
from tests.helpers import assert_rows, table
from tests.llm.corpus import create_df, generate_text

FIRST, SECOND, THIRD = (generate_text(60, seed) for seed in range(3))
HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<a href>",
    "</a>",
    "<nav>",
    "<li>",
    "<article>",
    "</div>",
    "<",
    "x",
    " ",
    '"',
]
LINKS = "".join(f'<li><a href="/{i}">section {i}</a></li>' for i in range(12))


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in table(sample_dir, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(" ".join(block) for block in blocks if block)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_main_texts(spark, sample_dir), expected)


def test_composite_density_matches_formula():
    node = Node("div", None, {})
    body = Node("body", None, {})
    (
        node.chars,
        node.link_chars,
        node.tags,
        node.link_tags,
        body.chars,
        body.link_chars,
    ) = (100, 20, 4, 2, 400, 100)
    assert composite_density(node, body) == pytest.approx(
        25 * math.log(10) / math.log(math.log(25 + 25 + math.e))
    )


def test_extracts_content_by_density_without_semantic_markup():
    page = f"""<div><ul>{LINKS}</ul></div><div><h2>Title</h2><p>{FIRST}<p>See <a href=x>this</a>.<p>{SECOND}</div>
               <div><a href=a>About</a> | <a href=b>Terms</a> | 2020</div>"""
    assert extract(page) == f"Title\n{FIRST}\nSee this.\n{SECOND}"


def test_keeps_second_region_that_meets_density_threshold():
    page = f"<div><p>{FIRST}<p>{SECOND}</div><div><ul>{LINKS}</ul></div><div><p>{THIRD}</div>"
    assert extract(page) == f"{FIRST}\n{SECOND}\n{THIRD}"


def test_removes_marked_boilerplate_even_when_longer_than_article():
    page = f"""<header><h1>Site</h1></header><div id="cookieNotice">{FIRST}</div><aside><p>{SECOND}</aside>
               <article class="post tag-social"><header><h1>News</h1></header><p>Short.</p>
               <div class="ad-slot">Buy</div><p hidden>unseen</p><form>Sign up</form>
               <p>End.<button>Like</button></p></article>
               <section class="comments"><article><p>{THIRD}</p></article></section><footer>{FIRST}</footer>"""
    assert extract(page) == "News\nShort.\nEnd."


def test_page_wrapper_is_not_treated_as_boilerplate():
    assert (
        extract(
            f'<form><div class="layout-sidebar"><h1>Title</h1><p>{FIRST}</div></form>'
        )
        == f"Title\n{FIRST}"
    )


def test_detects_content_wrapper_when_h1_is_site_name():
    page = f"""<header><h1>Site</h1></header><div class="content-sidebar-wrap"><article><h2>Title</h2><p>{FIRST}
               </article><div class="comments"><article><h2>A reader</h2><p>{SECOND} {THIRD}</article></div></div>"""
    assert extract(page) == f"Title\n{FIRST}"


def test_heading_anchor_id_is_not_a_boilerplate_signal():
    page = f'<article><p>{FIRST}<h2 id="related-work">Related work</h2><p>{SECOND}<h3 class="share">Share</article>'
    assert extract(page) == f"{FIRST}\nRelated work\n{SECOND}"


def test_markup_and_entity_parsing_matches_browsers():
    page = """<title>no</title><script>x="</p><p>no"</script><!-- <p>no -->
              <article><P title="a>b">1 &lt; 2 < 3&nbsp;&amp;amp;
              un<b>bro</b>ken<br>line &#x1F642;<ul><li>a<li>b</ul>tail</span><style>p{}</style></article>"""
    assert extract(page) == "1 < 2 < 3 &amp; unbroken line 🙂\na\nb\ntail"


def test_removes_hidden_inline_text_and_media_fallbacks():
    page = """<article><p>one <span style="display: none">no <span>no</span> no</span>two<img hidden> three
              <video><source src=a>Your browser cannot play this.</video><p><i hidden>never closed<p>four</article>"""
    assert extract(page) == "one two three\nfour"


def test_unmatched_closing_p_tag_separates_blocks():
    assert extract("<article>one</p>two</article>") == "one\ntwo"


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "</div>", "<!--", "<a href='", '<p a="', "<", "&#1", "<script>", "9"],
)
def test_pathological_html_is_processed_in_linear_time(unit):
    start_time = time.process_time()
    extract("&#" + unit * 50_000)
    assert time.process_time() - start_time < 10


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_produces_trimmed_blocks(fragments):
    text = extract("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    long_page = "<p>many words here" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, "bare text"),
        (3, "bare text"),
        (None, "<nav>menu</nav>"),
        (4, long_page),
    ]
    result = extract_main_text(
        create_df(spark, rows, "page_id long, html string", clashing=["text", "result"])
    )
    expected_texts = [
        "",
        "",
        "bare text",
        "bare text",
        "",
        "\n".join(["many words here"] * 30_000),
    ]
    assert_rows(
        result.select("page_id", "text"),
        [(row[0], text) for row, text in zip(rows, expected_texts)],
    )
    assert extract_main_text(create_df(spark, [], "html string")).count() == 0
