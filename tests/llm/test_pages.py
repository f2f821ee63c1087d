"""Tests for HTML main-text extraction. The hand-written pages are synthetic test data."""

import html
import re
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starhouse.llm.pages import extraction, tree_model
from starhouse.llm.pages.blocks import parse_page
from starhouse.llm.pages.layouts import labelled_page
from tests.llm.corpus import LONG_TEXT

TITLE = "Rivers & how they bend"
FIRST_PARAGRAPH = "A river bends where its bank gives way, and every flood takes a little more of the outer side with it."
SECOND_PARAGRAPH = "Over the centuries the loops grow until the water cuts through their neck and leaves a lake behind."
ARTICLE_HTML = f"<h1>Rivers &amp; how they bend</h1><p>{FIRST_PARAGRAPH}</p><h2>Lakes</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Sand<li>Silt</ul>"
MAIN_TEXT = "\n".join(
    [TITLE, FIRST_PARAGRAPH, "Lakes", SECOND_PARAGRAPH, "Sand", "Silt"]
)
NAV_MENU_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/a">About us</a></li></ul>'
READER_COMMENT = (
    "I grew up beside such a lake and always wondered how it had got there, so thank you for this piece. "
    * 3
)
LAYOUTS = {
    "semantic": f"""<header><h1>Daily Water</h1><nav>{NAV_MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <aside>Read our guide to canals as well.</aside><section id="comments"><article><p>{READER_COMMENT}</p></article>
        </section></article></main><footer><p>Printed on recycled electrons.</p></footer>""",
    "named": f"""<div class="cookieNotice">This site stores small files on your device.</div><div id="nav">{NAV_MENU_HTML}</div>
        <div class="layout has-sidebar"><div class="post">{ARTICLE_HTML}<div class="ad-slot">Boots at half price!</div></div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div><div class="comment-list">{f"<p>{READER_COMMENT}</p>" * 30}</div>""",
    "opaque": f"""<div class="a1">{NAV_MENU_HTML}</div><div class="b2"><div class="c3">{ARTICLE_HTML}</div><div class="d4">
        {f'<div class="e5"><b>reader</b><p>{READER_COMMENT}</p></div>' * 4}</div></div><div class="f6">© Daily Water</div>""",
    "table": f"""<form><table><tr><td>{NAV_MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Copyright Daily Water</table></form>""",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def weights(spark):
    return extraction.train(extraction.generate_synthetic_pages(spark))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(weights, layout):
    assert list(
        extraction.extract_main_texts(
            [f"<title>Daily Water</title>{LAYOUTS[layout]}"], weights
        )
    ) == [MAIN_TEXT]


def test_held_out_layouts_are_extracted_accurately(weights):
    htmls, texts = zip(*map(labelled_page, range(-400_000, -399_700)))
    extracted = extraction.extract_main_texts(htmls, weights)
    word_sets = [
        (set(actual.split()), set(expected.split()))
        for actual, expected in zip(extracted, texts)
    ]
    assert (
        np.mean(
            [
                2 * len(actual & expected) / (len(actual) + len(expected))
                for actual, expected in word_sets
            ]
        )
        > 0.94
    )


def test_extracts_exact_article_text_from_sample_pages(weights, medium_feeds):
    htmls = pq.read_table(Path(medium_feeds, "pages.parquet"))["html"].to_pylist()
    articles = (
        re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        for page in htmls
    )
    expected = [
        "\n".join(filter(None, (" ".join(html.unescape(run).split()) for run in runs)))
        for runs in articles
    ]
    assert list(extraction.extract_main_texts(htmls, weights)) == expected


def test_parses_malformed_html_like_a_browser():
    page = """<p>a<b>b</b> \n c&nbsp;&#233;<script>"</p>"</script>d<span hidden>no</span><br>e<p>f</i></div>
        <!-- no --><![odd]><ul><li>g<li>h</ul><div style="display: none"><p>no</div>i &lt;j&gt; 1 < 2"""
    assert [node.text for node in parse_page(page).nodes if node.text] == [
        "ab c éd",
        "e",
        "f",
        "g",
        "h",
        "i <j> 1 < 2",
    ]


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(15)
    parents = [-1, 0, 1, 1, 0, -1]
    weights = rng.normal(size=tree_model.WEIGHTS_SHAPE)
    features = rng.integers(9, size=(6, 2))
    expected = np.zeros((6, 3))
    for states in product(range(3), repeat=6):
        score = sum(
            weights[features[node], state].sum() for node, state in enumerate(states)
        )
        score += sum(
            weights[states[parent] - 3, state]
            for parent, state in zip(parents, states)
            if parent >= 0
        )
        expected[range(6), states] += np.exp(score)
    marginals, _ = tree_model.Forest(features, parents).marginals(weights)
    assert marginals == pytest.approx(expected / expected.sum(axis=1, keepdims=True))


def test_preserves_rows_for_edge_case_pages(table, weights):
    nested_html = "<div>" * 3000 + f"<article>{ARTICLE_HTML}</article>"
    htmls = [
        None,
        "",
        "<<>&#" + "9" * 5000,
        f"<nav>{NAV_MENU_HTML}</nav>",
        ARTICLE_HTML,
        ARTICLE_HTML,
        nested_html,
        f"<article><p>{LONG_TEXT}",
    ]
    schema = {"page_id": pa.int64(), "html": pa.string(), "text": pa.string()}
    pages = table(((None, page, "old") for page in htmls), schema)
    null_result, empty_result, _, *other_results = (
        row.text for row in extraction.extract_text(pages, weights).collect()
    )
    assert [null_result, empty_result, *other_results] == [
        "",
        "",
        "",
        MAIN_TEXT,
        MAIN_TEXT,
        MAIN_TEXT,
        LONG_TEXT,
    ]
    assert list(extraction.extract_main_texts(["", " "], weights)) == ["", ""]
    assert extraction.extract_text(pages.filter("false"), weights).collect() == []
