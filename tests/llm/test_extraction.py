"""Tests for HTML leaf block parsing, CRF inference and text extraction from unseen layouts."""

import random
from itertools import product

import numpy as np
import pytest

from limnostar.llm.crf import ChainCrf, compute_marginals
from limnostar.llm.extraction import fit_extractor, label_by_landmarks
from limnostar.llm.html_blocks import leaf_blocks
from limnostar.sources.tables import read_table
from tests.llm.corpora import generate_random_words
from tests.support import collect_tuples

# All pages in this file are synthetic test data.
FIRST, SECOND, OTHER = (
    " ".join(generate_random_words(random.Random(seed), 40)) + "." for seed in range(3)
)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
LAYOUTS = {
    "landmarks with comments inside the article": (
        f"<body class='has-sidebar'><header><h1>Site</h1>{MENU}</header>"
        f"<div id='cookieNotice'><p>{OTHER}</p></div><main><article><header><h1>Title</h1></header>"
        f"<p>{FIRST}<div class='ad-slot'>{OTHER}</div><h2>Part</h2>{MENU}<p>{SECOND}</p>"
        f"<section class='comments'><article><p>{OTHER}</p></article></section></article>"
        f"<form><p>{OTHER}</p><input></form></main><aside><p>{OTHER}</p></aside><p>{OTHER}</p>",
        ["Title", FIRST, "Part", "Home", "News", SECOND],
    ),
    "named divisions": (
        f"<div id='nav'>{MENU}</div><div class='post-body'><h2>Title</h2><div>{FIRST}</div>"
        f"<table><tr><td>1<td>2</table></div><div class='sidebar'><p>{OTHER}</div>",
        ["Title", FIRST, "1", "2"],
    ),
    "no names at all": (
        f"<div>{MENU}</div><div><h1>A title of several words</h1><p>{FIRST}<p>{SECOND}</div>"
        "<div>&copy; Example site</div>",
        ["A title of several words", FIRST, SECOND],
    ),
    "nothing but divisions": (
        f"<div>{MENU}</div><div><div>{FIRST}</div><div>{SECOND}</div></div>"
        "<div><a href='/terms'>Terms</a> | <a href='/privacy'>Privacy</a></div>",
        [FIRST, SECOND],
    ),
    "a form and wrappers around everything": (
        f"<form><p>{OTHER}</p><div class='content-sidebar-wrap'><article><p>{FIRST}</article>"
        f"<aside><article>{OTHER}</article></aside></div></form><div id='content'>{OTHER}</div>",
        [FIRST],
    ),
    "boilerplate only": (f"<nav>{MENU}</nav><footer><p>{OTHER}</p></footer>", []),
}


@pytest.fixture(scope="module")
def extractor(spark, small_data):
    return fit_extractor(label_by_landmarks(read_table(spark, small_data, "pages")))


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a<b>b</b> \n c<br>d<p>e&amp;lt;&#233;&nbsp;f", ["ab c d", "e&lt;é f"]),
        (
            "<title>t</title><script>x='</p>'</script><!-- c --><style>p{}</style>a",
            ["a"],
        ),
        ("<div>a<p>b</p>c</div></span></div>d", ["a", "b", "c", "d"]),
        (
            "<b><p>a</b>b</p><p hidden>c<p>d<span style='display: none'>e</span>",
            ["ab", "d"],
        ),
        ("<![odd[ x ]]>a < b", ["a < b"]),
        pytest.param("<div>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"], id="deep"),
        pytest.param(f"a&#{'9' * 5000};b", ["a\ufffdb"], id="endless reference"),
        (None, []),
    ],
)
def test_leaf_blocks(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


@pytest.mark.parametrize("length", [1, 2, 6])
def test_crf_decoding_and_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    for _ in range(20):
        emissions = rng.normal(size=8)
        transitions = rng.normal(size=(2, 2))
        label_sequences = np.array(list(product((0, 1), repeat=length)))
        transition_scores = transitions[
            label_sequences[:, :-1], label_sequences[:, 1:]
        ].sum(axis=1)
        potentials = np.exp(label_sequences @ emissions[:length] + transition_scores)
        probabilities = potentials / potentials.sum()

        crf = ChainCrf(dict(enumerate(emissions)), transitions.tolist())
        assert (
            crf.decode([[i] for i in range(length)])
            == label_sequences[potentials.argmax()].tolist()
        )
        unary, pairwise = compute_marginals(
            emissions[None], transitions, np.arange(8)[None] < length
        )
        zero_to_one_counts = (np.diff(label_sequences) == 1).sum(axis=1)
        assert unary[0, :length] == pytest.approx(probabilities @ label_sequences)
        assert (pairwise[0, 1], pairwise.sum()) == pytest.approx(
            (probabilities @ zero_to_one_counts, length - 1)
        )


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(extractor, name):
    html, expected_lines = LAYOUTS[name]
    assert extractor.main_text(html) == "\n".join(expected_lines)


def test_learns_from_manual_labels_without_landmarks(spark):
    def make_page(seed):
        quote, boilerplate = (
            " ".join(generate_random_words(random.Random(seed + offset), 30))
            for offset in (0, 0.5)
        )
        return (
            f"<p>{boilerplate}</p><blockquote>{quote}</blockquote><p>{boilerplate}</p>",
            quote,
        )

    rows = [*map(make_page, range(20)), (None, "a"), ("<p>a", None)]
    trained = fit_extractor(
        spark.createDataFrame(rows, "html string, main_text string")
    )
    html, quote = make_page(99)
    assert trained.main_text(html) == quote


def test_handles_edge_case_pages(spark, extractor):
    long_html = "<article>" + f"<p>{FIRST}</p>" * 3000
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, long_html, "old"),
        (None, long_html, "old"),
    ]
    extracted_df = extractor.extract(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    full_text = "\n".join([FIRST] * 3000)
    assert collect_tuples(extracted_df.drop("html")) == [
        (1, ""),
        (2, ""),
        (None, full_text),
        (None, full_text),
    ]


def test_falls_back_to_markup_without_training_data(spark):
    pages_df = spark.createDataFrame([], "html string")
    untrained = fit_extractor(label_by_landmarks(pages_df))
    assert untrained.extract(pages_df).count() == 0
    assert untrained.main_text("<nav>a</nav><p>b</p>") == "b"
