"""Test HTML parsing, boosting, decoding and end-to-end text extraction on synthetic pages."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm.boosting import fit_trees
from shelfmark.llm.dom import parse
from shelfmark.llm.html_extraction import (
    decode,
    extract_batch,
    extract_main_text,
    train_extractor,
)
from shelfmark.llm.node_features import Forest
from shelfmark.llm.page_examples import example, generate_synthetic_pages
from tests.helpers import rows
from tests.llm.corpora import documents, prose

FIRST, SECOND, OTHER = (" ".join(prose(n, 70).split()) for n in range(3))
ARTICLE_HTML = f"<h1>Tea &amp; cake</h1><p>{FIRST}</p>{{inset}}<p>No.<p>{SECOND}"
MAIN_TEXT = f"Tea & cake {FIRST} No. {SECOND}"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/n">News</a></ul>'

LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1><nav>{NAV_LINKS_HTML}</nav></header>
        <div class="cookie-banner">We use cookies.<button>OK</button></div>
        <main><article>{ARTICLE_HTML.format(inset='<aside>Read more</aside><div class="ad">Buy</div>')}
        <footer>Filed under food</footer></article>
        <section id="comments"><article><p>{OTHER * 5}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><form><label>Email</label></form>
        <footer>&copy; Site</footer>""",
    "named": f"""<div id="page" class="has-sidebar"><div class="topNav">{NAV_LINKS_HTML}</div>
        <div class="post-body">{ARTICLE_HTML.format(inset='<div style="display: none">secret</div>')}</div>
        <div class="comment"><p>{OTHER}</p></div><div id="sidebar"><p>{OTHER}</p></div></div>""",
    "bare": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.format(inset='')}</div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML.format(inset='')}</table>",
    "in a form": f"<form><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML.format(inset='')}</article></form>",
    "no container": ARTICLE_HTML.format(
        inset="<script>let a = '</p><p>code';</script>"
    ),
}


@pytest.fixture(scope="module")
def trees(spark):
    return train_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a<b>b</b> c<br>d<P>e\n\t f</p>g", ["ab c d", "e f", "g"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600; 1 < 2", ["<p> &amp; é😀 1 < 2"]),
        (
            "<title>t</title><style>p{}</style>a<SCRIPT>'<p>'</SCRIPT >b<!-- <p>c -->",
            ["ab"],
        ),
        ("""<a title="x > y" href='>'>a</a></span></div>b""", ["a", "b"]),
        ("a<script>never closed <p>b", ["a"]),
        ('a<div class="never closed', ["a"]),
        ("a" + "<a " * 50_000, ["a"]),
    ],
    ids=range(7),
)
def test_parser_matches_browser_behaviour(html, blocks):
    assert [node.text for node in parse(html) if node.text] == blocks


def test_omitted_end_tags_do_not_nest():
    nodes = parse("<ul><li><p>a<li>b</ul><p>c<div>d")
    parents = [
        (node.tag, nodes[node.parent].tag) for node in nodes[1:] if not node.text
    ]
    assert parents == [("ul", "body"), ("li", "ul"), ("p", "li"), ("li", "ul")] + [
        ("p", "body"),
        ("div", "body"),
    ]


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    predictions = (
        fit_trees(features[:2000], labels[:2000], trees=20).log_odds(features[2000:])
        > 0
    )
    assert np.mean(predictions == labels[2000:]) > 0.95


@pytest.mark.parametrize("seed", range(30))
def test_decoder_finds_optimal_consistent_node_mask(seed):
    forest = Forest.of(["<div>a<p>b</p><div></div></div><ul><li>c</li>d</ul>"])
    log_odds = np.random.default_rng(seed).normal(size=len(forest.nodes))

    def is_consistent(mask: np.ndarray) -> bool:
        has_child = np.isin(np.arange(len(mask)), forest.parents[1:][mask[1:]])
        is_text = [bool(node.text) for node in forest.nodes]
        return bool(np.all(mask[forest.parents][mask] & (has_child | is_text)[mask]))

    masks = filter(
        is_consistent, map(np.array, product([False, True], repeat=len(log_odds)))
    )
    assert decode(forest, log_odds).tolist() == max(masks, key=log_odds.dot).tolist()


def test_exact_match_rate_on_held_out_pages(trees):
    rng = Random(99)
    held_out = [example(rng) for _ in range(400)]
    texts = extract_batch(pa.array([page["html"] for page in held_out]), trees)
    assert (
        np.mean(
            [text == " ".join(page["blocks"]) for text, page in zip(texts, held_out)]
        )
        > 0.9
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_main_text_from_every_layout(trees, layout):
    assert extract_batch(pa.array([LAYOUTS[layout]]), trees) == [MAIN_TEXT]


@pytest.mark.parametrize(
    "name",
    ["discussion", "side-effects", "related-work", "social-life", "binary-search"],
)
@pytest.mark.parametrize(
    "section",
    [
        '<section id="{}"><h2>More</h2><p>{}</p></section>',
        '<div id="{}"><h2>More</h2><p>{}</p></div>',
        '<h2 id="{}">More</h2><p>{}</p>',
    ],
)
def test_keeps_article_section_and_drops_boilerplate_with_same_id(trees, section, name):
    article = ARTICLE_HTML.format(inset="") + section.format(name, OTHER)
    page = f'<nav>{NAV_LINKS_HTML}</nav><article>{article}</article><div id="{name}"><p>{FIRST}</p></div>'
    assert extract_batch(pa.array([page]), trees) == [f"{MAIN_TEXT} More {OTHER}"]


@pytest.mark.parametrize(
    "sentence, text",
    [
        (
            'Tea <span class="ad">Buy <span>now</span> today</span> is hot.',
            "Tea is hot.",
        ),
        ("Tea<span hidden>secret</span>pots are hot.", "Teapots are hot."),
        (
            '<b style="display:none">No </b>Tea is <a class="promo" href="/">on sale</a>',
            "Tea is",
        ),
        ('Tea is <span class="comment">hot</span><img class="ad">.', "Tea is hot."),
        ("Tea is hot. <span hidden>never closed", "Tea is hot."),
    ],
)
def test_removes_inline_ads_and_hidden_text_without_splitting_sentence(
    trees, sentence, text
):
    page = f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML.format(inset=f'<p>{sentence}')}</article>"
    assert extract_batch(pa.array([page]), trees) == [
        MAIN_TEXT.replace(" No. ", f" {text} No. ")
    ]


def test_handles_edge_case_pages(spark, trees):
    long_html = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{FIRST}' * 3000}</article>"
    nested_html = "<div>" * 5000 + f"<article><p>{FIRST}"
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (4, long_html),
        (None, nested_html),
        (None, nested_html),
    ]
    texts_df = documents(spark, pages).select(
        "doc_id", extract_main_text("text", trees).alias("main")
    )
    expected = [(None, FIRST)] * 2 + [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, " ".join([FIRST] * 3000)),
    ]
    assert rows(texts_df) == expected
    assert rows(documents(spark, []).select(extract_main_text("text", trees))) == []


def test_training_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="labelled page"):
        train_extractor(generate_synthetic_pages(spark, 5).limit(0))
