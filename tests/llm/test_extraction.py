"""Tests for HTML main text extraction. All pages are synthetic, and some deliberately malformed."""

import random
from itertools import product

import numpy as np
import pytest

from cohortkit.llm.crf import ChainFeatures, LinearChainCRF, fit_crf
from cohortkit.llm.extraction import extract_main_text, train_extractor
from cohortkit.llm.html_blocks import leaf_blocks
from cohortkit.llm.starter_pages import generate_synthetic_pages
from cohortkit.sources.literals import create_literal_df
from tests.llm.making import with_conflicting_columns

FIRST_PARAGRAPH = (
    "The harbour opened again on Monday after a winter of repairs to its northern wall."
)
SECOND_PARAGRAPH = "Fishing boats returned first, and the ferry is expected to follow within the month."
READER_COMMENT = "I have lived here for thirty years and never seen work go on for as long as this did."
MENU_HTML = '<a href="/">Home</a> <a href="/n">News</a> <a href="/s">Sport</a>'
BODY_HTML = f"<p>{FIRST_PARAGRAPH}<h2>What next</h2><ul><li>Boats<li>Ferry</ul><p>{SECOND_PARAGRAPH}</p><p>Good.</p>"
EXPECTED_ARTICLE_TEXT = f"Harbour & town\n{FIRST_PARAGRAPH}\nWhat next\nBoats\nFerry\n{SECOND_PARAGRAPH}\nGood."
TITLE_HTML = "<h1>Harbour &amp; town</h1>"
PAGE_LAYOUTS = [
    f"""<header><h1>The Gazette</h1><nav>{MENU_HTML}</nav></header>
    <main><article><header>{TITLE_HTML}</header>{BODY_HTML}<footer>Filed under news</footer></article>
    <section id="comments"><h3>Comments</h3>
    {f"<article><p>{READER_COMMENT}</p></article>" * 9}</section></main><aside><p>{READER_COMMENT}</aside>""",
    f"""<form><div class="page with-sidebar"><div id="cookieNotice">We use cookies here.</div>
    <div class="top-menu">{MENU_HTML}</div><div class="post">{TITLE_HTML}<div class="post-body">
    {BODY_HTML.replace("<h2>", f'<div class="ad-slot">{READER_COMMENT}</div><h2>')}</div></div>
    <div class="foot">&copy; The Gazette</div></div></form>""",
    f"""<div class="a1">{MENU_HTML}</div><div class="b2"><div class="c3">{TITLE_HTML}{BODY_HTML}</div>
    <div class="d4"><h3>More</h3><ul><li><a href="/1">{READER_COMMENT}</a></ul></div></div>
    <div>&copy; 2020 Gazette</div>""",
    f"<table><tr><td>{MENU_HTML}<td>{TITLE_HTML}{BODY_HTML}<tr><td>&copy; The Gazette</table>",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark))


def extract_texts(spark, model, pages):
    df = create_literal_df(
        spark,
        [(None, html, "old") for html in pages],
        "url string, html string, text string",
    )
    return [
        row["text"]
        for row in extract_main_text(with_conflicting_columns(df), model).collect()
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t&nbsp;d<p>&lt;e&gt; &#233;&eacute", ["a bc d", "<e> éé"]),
        ("<p><b>a<br>b<br> <br>c<p>d</b></i>e", ["a b", "c", "de"]),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<div>a<span hidden>b</span><p style="display: none">c</p><p>d</p>e</div>',
            ["a", "d", "e"],
        ),
        ("<p hidden>a<p>b<svg><text>c</text></svg>d", ["bd"]),
        (f'<![odd]><p>a &#{"9" * 5000}; <a href="cut', ["a \ufffd"]),
        ("<div>" * 20_000 + "<i>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(7),
)
def test_leaf_blocks_returns_visible_text(html, blocks):
    assert [block.text for block in leaf_blocks(html)] == blocks


def test_viterbi_decoding_matches_brute_force():
    rng = np.random.default_rng(0)
    for length in [*range(7)] * 10:
        chain = ChainFeatures(
            rng.choice(list("abcz"), (length, 2)).tolist(), rng.integers(2, size=length)
        )
        model = LinearChainCRF(
            dict(zip("abc", rng.normal(size=3))), rng.normal(size=(2, 2, 2))
        )
        scores = {
            labels: sum(
                model.transitions[edge_type][prev_label][label]
                + label * sum(model.weights.get(feature, 0) for feature in features)
                for features, edge_type, prev_label, label in zip(
                    *chain, (0, *labels), labels
                )
            )
            for labels in product((0, 1), repeat=length)
        }
        assert tuple(model.decode(chain)) == max(scores, key=scores.get)


def test_crf_learns_labels_that_depend_only_on_neighbors():
    rng = random.Random(0)
    labels = [[i % 2] * rng.randint(1, 6) for i in range(60)]
    chains = [
        ChainFeatures([[f"cue{seq[0]}"]] + [["?"]] * (len(seq) - 1), [1] * len(seq))
        for seq in labels
    ]
    model = fit_crf(chains, labels)
    assert list(map(model.decode, chains)) == labels


def test_extracts_article_from_handwritten_layouts(spark, model):
    assert extract_texts(spark, model, PAGE_LAYOUTS) == [EXPECTED_ARTICLE_TEXT] * len(
        PAGE_LAYOUTS
    )


def test_extracts_main_text_from_held_out_pages(spark, model):
    pages = extract_main_text(
        generate_synthetic_pages(spark, 300, first_seed=10_000), model
    ).collect()
    line_sets = [
        (set(page["text"].split("\n")), set(page["main_text"].split("\n")))
        for page in pages
    ]
    assert (
        sum(len(a & b) for a, b in line_sets) / sum(len(a | b) for a, b in line_sets)
        > 0.95
    )


def test_handles_edge_case_and_long_pages(spark, model):
    long_page = (
        f"<nav>{MENU_HTML}</nav><article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    )
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{MENU_HTML}</nav>",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        long_page,
    ]
    assert extract_texts(spark, model, pages) == [
        "",
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert extract_texts(spark, model, []) == []


def test_training_requires_a_page_with_text(spark):
    with pytest.raises(ValueError, match="no labelled"):
        train_extractor(
            create_literal_df(spark, [(None, None)], "html string, main_text string")
        )
