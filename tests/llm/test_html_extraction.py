"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re
import time
from itertools import product

import numpy as np
import pytest

from tabletrend.llm import jobs
from tabletrend.llm.html_extraction import extract_main_text, train_extractor
from tabletrend.llm.page_tree import PageTrees
from tabletrend.llm.starter_pages import generate_starter_pages
from tabletrend.llm.tree_model import Forest, TreeModel
from tests.brute_force import select_columns
from tests.support import to_dicts, read_input_rows, to_tuples

TITLE = "Rivers of the north"
PARAGRAPHS = [
    "The thaw came early this year, and the rivers rose within a week of the first warm day.",
    "No.",
    "By May the water had gone down again, leaving silt on every field between the two bridges.",
]
ARTICLE = f"<h1>{TITLE}</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
NAV_LINKS = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"
READER_COMMENT = "<p>I have lived by that river for thirty years and never seen anything like it, nor has my neighbour.</p>"
LAYOUTS = [
    f"<header><h1><a href='/'>Daily</a></h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE}</article>"
    f"<section id='comments'><h2>Comments</h2>{f'<article>{READER_COMMENT}</article>' * 9}</section></main>"
    f"<aside>{READER_COMMENT}</aside><footer><p>All rights reserved.</p></footer>",
    f"<div class='cookie-bar'>We use cookies to count our readers.</div><div id='menu'>{NAV_LINKS}</div>"
    f"<div class='wrap has-sidebar'><div class='postBody'>{ARTICLE}<div class='ad-unit'>{READER_COMMENT}</div></div>"
    f"<div class='sidebar'>{READER_COMMENT * 2}</div></div><div id='footer'>Printed on recycled bytes.</div>",
    f"<div class='x1'>{NAV_LINKS}</div><div class='x2'>{ARTICLE}</div><div class='x3'>{NAV_LINKS}Since 1999</div>",
    f"<TABLE><TR><TD>{NAV_LINKS}<TD>{ARTICLE}</TABLE><form><p>Get our letter every week.</p><input></form>",
    f"<nav>{NAV_LINKS}</nav><article>{ARTICLE}<aside>{READER_COMMENT}</aside><div class='comments'>{READER_COMMENT * 4}</div></article>",
    f"<div><div><div><div><div>{NAV_LINKS}</div><div><div>{ARTICLE}</div></div></div></div></div></div>",
    f"<form id='page'><div id='top'><h1>Daily</h1>{NAV_LINKS}</div><div class='story'>{ARTICLE}"
    f"<p class='advert'>Buy two pairs of boots and get a third pair free.</p></div>"
    f"<ol class='commentlist'>{f'<li><cite>Kim</cite>{READER_COMMENT}</li>' * 5}</ol></form>",
    f"<table><tr><td colspan=2 class='head'>The Daily River</td><tr><td class='nav'>{NAV_LINKS}<td class='main'>{ARTICLE}"
    f"<td class='side'>{READER_COMMENT}<tr><td class='foot'>All rights reserved.</table>",
    f"<div class='c1'>We use cookies. <a href='/ok'>Accept</a></div><div class='c2'>{NAV_LINKS}</div><div class='c3'>"
    f"{ARTICLE}</div><div class='c4'><h3>Comments</h3>{f'<div><span>Kim</span>{READER_COMMENT}</div>' * 4}</div>",
    f"<div class='menu'>{NAV_LINKS}</div>{ARTICLE}<div class='comment'>{READER_COMMENT}</div><p class='copyright'>Ours.</p>",
    f"<html><head><title>Not this</title></head><body>{ARTICLE}",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_starter_pages(spark))


def _extract_main_text(spark, model, pages: list) -> list[str]:
    pages_df = spark.createDataFrame(list(enumerate(pages)), "text int, html string")
    return [
        text
        for _, text in to_tuples(
            pages_df.select("text", extract_main_text("html", model).alias("main")),
            order="text",
        )
    ]


def test_page_texts_extracts_article_text(spark, sample_dir):
    actual_by_id = {
        row["page_id"]: row for row in to_dicts(jobs.page_texts(spark, sample_dir))
    }
    for page in read_input_rows(sample_dir, "pages"):
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split(r"<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert actual_by_id.pop(page["page_id"]) == select_columns(
            page, "page_id", "url"
        ) | {"text": text, "n_chars": len(text)}
    assert not actual_by_id


def test_generalizes_to_unseen_layouts(spark, model):
    assert _extract_main_text(spark, model, LAYOUTS) == [
        "\n".join([TITLE, *PARAGRAPHS])
    ] * len(LAYOUTS)


@pytest.mark.parametrize(
    "insert, kept",
    [
        ("<span class='ad'>Buy two pairs of boots</span>", []),
        ("<a class='advert' href='/shop'>Buy two pairs of boots</a>", []),
        ("<amp-ad>Buy two pairs of boots</amp-ad>", []),
        ("<form><button>Send</form>", []),
        (
            "<p>See <a href='/report'>the long report on rivers</a>.</p>",
            ["See the long report on rivers."],
        ),
        ("<h2><a href='#summer'>The dry summer</a></h2>", ["The dry summer"]),
    ],
)
def test_drops_only_boilerplate_between_paragraphs(spark, model, insert, kept):
    page = f"<nav>{NAV_LINKS}</nav><article>{ARTICLE}{insert}<p>{PARAGRAPHS[0]}</p></article>"
    assert _extract_main_text(spark, model, [page]) == [
        "\n".join([TITLE, *PARAGRAPHS, *kept, PARAGRAPHS[0]])
    ]


def test_precision_and_recall_on_held_out_pages(spark, model):
    pages, expected_texts = zip(*to_tuples(generate_starter_pages(spark, 1400))[1000:])
    word_sets = [
        (set(actual.split()), set(expected.split()))
        for actual, expected in zip(
            _extract_main_text(spark, model, pages), expected_texts
        )
    ]
    true_positives = sum(len(actual & expected) for actual, expected in word_sets)
    assert true_positives > 0.97 * sum(len(actual) for actual, _ in word_sets)
    assert true_positives > 0.97 * sum(len(expected) for _, expected in word_sets)


def test_handles_null_empty_and_very_long_pages(spark, model):
    long_page = f"<nav>{NAV_LINKS}</nav><article>{ARTICLE}{f'<p>{PARAGRAPHS[0]}' * 30_000}</article>"
    long_text = "\n".join([TITLE, *PARAGRAPHS, *[PARAGRAPHS[0]] * 30_000])
    assert _extract_main_text(
        spark, model, [None, "", f"<nav>{NAV_LINKS}</nav>", long_page]
    ) == ["", "", "", long_text]
    assert _extract_main_text(spark, model, []) == []


def test_training_labels_determine_extracted_content(spark):
    rows = [
        (f"<article><p>Story {n}</article><aside><p>Note {n}</aside>", f"Note {n}")
        for n in range(20)
    ]
    model = train_extractor(
        spark.createDataFrame([*rows, (None, "x")], "html string, text string")
    )
    assert _extract_main_text(
        spark, model, ["<article><p>Long story</article><aside><p>Wanted</aside>"]
    ) == ["Wanted"]


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a<b>b</b> \n c&nbsp;&amp;&#x41;&#00000000066; 1 < 2<br>d<p>e",
            ["ab c &AB 1 < 2", "d", "e"],
        ),
        (
            "<p title='a>b'>x<script>'</p>'</script><!-- <p>no -->y</p><style>p{}",
            ["xy"],
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<div style='display: none'><p>f</div>g",
            ["ae", "g"],
        ),
        ("</div>a<svg/>b<div class='hidden-xs'>c<a href=", ["ab", "c"]),
        ("<p hidden><b>a<p>c", ["c"]),
        ("<form><button>a</form>b<div><select><option>c</div>d", ["b", "d"]),
        (
            "<script>a</script b>c<!-- d --!>e<script src=/f/>g</script><script src='h'/>i",
            ["cei"],
        ),
        (
            "<p>a<svg><svg><path/></svg><text>b</text></svg>c<noframes>d</noframes>",
            ["ac"],
        ),
        ("<p>a<b hidden>b</b><font style='display:none'>c</font><img hidden>d", ["ad"]),
        (
            "<p><label>a</label> <math><mi>b</mi></math> <x-term>c</x-term></p><x-box>d</x-box>e",
            ["a b c", "d", "e"],
        ),
        (
            "<p>a <span class='notice'>b</span></p><span class='ad'>c</span>d",
            ["a b", "c", "d"],
        ),
    ],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert PageTrees.of([page]).texts == blocks


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<a b='", "<!--", "<script ", "</p>", "<", "&#1111", "<svg>", "<x> "],
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    PageTrees.of([piece * 50_000, "&#" + "9" * 5000])
    assert time.process_time() - start_time < 10


def test_message_passing_computes_exact_marginals():
    rng = np.random.default_rng(1)
    parent = np.array([-1, 0, 1, 1, 0, -1, 5])
    features = rng.normal(size=(7, 4))
    model = TreeModel(rng.normal(size=(3, 4)), rng.normal(size=(3, 3, 4)))
    nodes = np.arange(7)
    children = np.flatnonzero(parent >= 0)
    node_beliefs = np.zeros((3, 7))
    edge_beliefs = np.zeros((3, 3, 7))
    for states in map(np.array, product(range(3), repeat=7)):
        edges = states[parent[children]], states[children], children
        weight = np.exp(
            (model.node @ features.T)[states, nodes].sum()
            + (model.edge @ features.T)[edges].sum()
        )
        node_beliefs[states, nodes] += weight
        np.add.at(edge_beliefs, edges, weight)
    actual = model.marginals(Forest(parent, np.array([0, 1, 2, 2, 1, 0, 1])), features)
    normalizer = node_beliefs[:, 0].sum()
    assert np.allclose(actual[0], node_beliefs / normalizer) and np.allclose(
        actual[1], edge_beliefs / normalizer
    )
