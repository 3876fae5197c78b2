"""Tests for HTML parsing and main content extraction. All pages defined here are synthetic."""

import html
import re
from random import Random

import numpy as np
import pytest

from footfall.llm.html.blocks import parse_blocks
from footfall.llm.html.extraction import (
    extract_main_text,
    extract_batch_texts,
    train_labeller,
)
from footfall.llm.html.features import block_vectors
from footfall.llm.html.layouts import compose_page
from footfall.llm.html.lstm import BiLSTM
from footfall.sources.tables import read_table, table_from_rows
from tests.llm.corpus import prose
from tests.support import to_multiset, physical_plan

PAGES_SCHEMA = "page_id bigint, url string, html string, text string, n_chars string"
ARTICLE = [
    "River levels fall",
    "After three weeks of rain the river began to drop on Monday, and the ferry will run again by the weekend.",
    "Not everywhere.",
    "Farmers on the lower meadows say that it will be a month before they can bring their cattle back, and "
    "that the spring sowing is lost. The council has promised to look at the old dyke before the autumn.",
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text}</p>" for text in ARTICLE[1:])
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Sport")
    )
    + "</ul>"
)
READER_COMMENT = "I have lived by that river for forty years and have never seen the council keep a promise like this."
LAYOUTS = {
    "landmarks": f"""<header><h1>The Courier</h1><nav>{LINKS}</nav></header><main><article>{BODY}
        <aside>Buy two boots and get a third for free.</aside><footer>Filed under weather</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{READER_COMMENT}</p></article></section></main>
        <form><label>Your address</label><input><button>Subscribe</button></form><footer>Imprint</footer>""",
    "classes": f"""<div class="cookieBanner">We use cookies to improve your visit.</div><div id=top>{LINKS}</div>
        <div class="post-body">{BODY.replace("<p>Not", '<div class="ad-slot">Cheap flights.</div><p>Not')}</div>
        <div class="sidebar"><h3>About us</h3><p>{READER_COMMENT}</p></div>
        <div class="comment-list"><div class="comment"><p>{READER_COMMENT}</p></div></div><div class=legal>Terms</div>""",
    "anonymous": f"""<div class=x1>{LINKS}</div><div class=x2><div class=x3>{BODY}</div>
        <div class=x4><h3>More</h3>{LINKS}</div></div><div class=x5>&copy; The Courier. All rights reserved.</div>""",
    "table": f"<table><tr><td>{LINKS}<td><div>{BODY}</div></table><div>&copy; The Courier</div>",
    "bare": BODY,
}


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return train_labeller(read_table(spark, small_dir, "pages"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d</p><P>e<br>f", ["a bc d", "e", "f"]),
        (
            "&lt;b&gt; &amp;amp; &#233;&#xE9;&nbsp;&nosuch; 1 < 2",
            ["<b> &amp; éé &nosuch; 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            '<a title="x>y" b=it\'s>a</a><p hidden>b<p style="display: none">c<p>d<svg/>e<svg>f</svg>',
            ["a", "de"],
        ),
        ("</div></b>a<ul><li>b<li>c</ul>d<div class='cut", ["a", "b", "c", "d"]),
        ("a<script>never closed", ["a"]),
        pytest.param("&#" + "9" * 5000 + ";", ["\ufffd"], id="endless reference"),
        pytest.param(
            "<div><span>" * 5000 + "deep" + "</i>" * 5000, ["deep"], id="deep nesting"
        ),
    ],
)
def test_parse_blocks_returns_visible_text(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLSTM(5, 3, rng)
    offsets = np.array([0, 2, 2, 7, 8, 10])
    model.weights = {
        name: value + rng.normal(0, 0.1, value.shape)
        for name, value in model.weights.items()
    }
    vectors = rng.normal(size=(10, 5))
    labels = rng.random(10) < 0.5

    def compute_perturbed_loss(name, delta):
        model.weights[name] += delta
        probs = model.predict(vectors, offsets)
        model.weights[name] -= delta
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, grad in model.gradients(vectors, offsets, labels).items():
        delta = rng.normal(0, 1e-6, grad.shape)
        assert (
            compute_perturbed_loss(name, delta) - compute_perturbed_loss(name, -delta)
        ) / 2 == pytest.approx((grad * delta).sum(), rel=1e-4)


def test_predictions_use_bidirectional_context_from_same_page_only():
    rng = np.random.default_rng(0)
    model = BiLSTM(4, 8, rng)
    vectors = rng.normal(size=(9, 4))
    offsets = np.array([0, 5, 9])
    for block_idx in (0, 4):
        perturbed = vectors + 3 * (np.arange(9) == block_idx)[:, None]
        is_changed = model.predict(perturbed, offsets) != model.predict(
            vectors, offsets
        )
        assert is_changed.tolist() == [True] * 5 + [False] * 4


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    assert extract_batch_texts([LAYOUTS[layout]], labeller) == ["\n".join(ARTICLE)]


def test_block_accuracy_on_held_out_layouts_in_unseen_language(labeller):
    rng = Random(99)
    words = prose(rng, 3000).split()
    pages, labels = zip(*(compose_page(words, rng) for _ in range(200)))
    assert (
        (labeller.predict(*block_vectors(pages)) >= 0.5) == np.concatenate(labels)
    ).mean() > 0.98


def test_page_exact_match_rate_on_held_out_layouts(labeller):
    rng = Random(7)
    words = prose(rng, 3000).split()
    pages, labels = zip(*(compose_page(words, rng) for _ in range(1000)))
    vectors, offsets = block_vectors(pages)
    is_correct = (labeller.predict(vectors, offsets) >= 0.5) == np.concatenate(labels)
    assert np.logical_and.reduceat(is_correct, offsets[:-1]).mean() > 0.96


def test_extracts_exact_article_text_from_held_out_crawl_pages(
    spark, medium_dir, labeller
):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages_df = read_table(spark, medium_dir, "pages")
    extracted_df = extract_main_text(pages_df, labeller)
    assert to_multiset(extracted_df.select("page_id", "text")) == to_multiset(
        (row.page_id, extract_article(row.html)) for row in pages_df.collect()
    )
    assert "Exchange" not in physical_plan(extracted_df)


def test_returns_text_for_every_edge_case_row(spark, labeller):
    paragraphs = [f"{ARTICLE[1]} 🙂 {i}." for i in range(3000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    cases = [
        (None, ""),
        ("", ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (long_page, "\n".join(paragraphs)),
    ]
    pages_df = table_from_rows(
        spark, [(None, None, page, "other", "other") for page, _ in cases], PAGES_SCHEMA
    )
    assert to_multiset(extract_main_text(pages_df, labeller)) == to_multiset(
        (None, None, text, len(text)) for _, text in cases
    )


def test_trains_labeller_on_empty_crawl(spark):
    pages_df = table_from_rows(spark, [], PAGES_SCHEMA)
    labeller = train_labeller(pages_df)
    assert extract_main_text(pages_df, labeller).collect() == []
    assert extract_batch_texts([LAYOUTS["landmarks"]], labeller) == ["\n".join(ARTICLE)]
