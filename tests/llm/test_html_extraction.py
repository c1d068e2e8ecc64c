"""Tests for main-text extraction on unseen layouts and for the BiLSTM's numerical correctness."""

import html
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from kitline.llm import queries
from kitline.llm.bilstm import BiLstm
from kitline.llm.html_extraction import extract_main_text, train_block_labeller
from kitline.llm.html_leaves import parse_blocks
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, make_df, read_rows
from tests.llm.pages import ARTICLE, LAYOUTS, PARAGRAPHS
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def labeller(spark, small_plant):
    return train_block_labeller(queries.read_table(spark, small_plant, "pages"))


@pytest.fixture(scope="module")
def extract(spark, labeller):
    def extract_texts(pages):
        pages_df = make_df(spark, list(enumerate(pages)), "page_id long, html string")
        pages_with_conflicts = pages_df.withColumns(
            dict.fromkeys(["text", *CONFLICTING_COLUMN_NAMES], lit("mine"))
        )
        return [
            text
            for _, text in collect_sorted_rows(
                extract_main_text(pages_with_conflicts, labeller), "page_id", "text"
            )
        ]

    return extract_texts


def test_extracts_article_from_unseen_layouts(extract):
    assert dict(zip(LAYOUTS, extract(LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, ARTICLE
    )


def test_returns_empty_text_for_pages_without_article(extract):
    pages = [
        None,
        "",
        " \n",
        "<script>only()</script>",
        "<nav><a>Home</a></nav><footer>Made up, 2020.</footer>",
    ]
    assert extract(pages) == [""] * len(pages)
    assert extract([]) == []


def test_long_and_deeply_nested_pages_are_not_truncated(extract):
    long_page = f"<nav><a>Home</a></nav><article>{f'<p>{PARAGRAPHS[0]}' * 20_000}</article><footer>The end</footer>"
    nested_page = f"<article>{'<div><b>' * 20_000}<p>{PARAGRAPHS[0]}"
    assert extract([long_page, long_page, nested_page]) == [
        "\n\n".join([PARAGRAPHS[0]] * 20_000)
    ] * 2 + [PARAGRAPHS[0]]


def test_labeller_trains_on_synthetic_pages_only(spark):
    synthetic_labeller = train_block_labeller(
        spark.createDataFrame([], "html string"), composed_pages=300, steps=100
    )
    pages = make_df(spark, [(LAYOUTS["semantic"],)], "html string")
    assert collect_sorted_rows(
        extract_main_text(pages, synthetic_labeller), "text"
    ) == [(ARTICLE,)]


def test_extracts_exact_article_text_from_sample_pages(spark, medium_plant):
    def get_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected_texts = sorted(
        (row["page_id"], get_article_text(row["html"]))
        for row in read_rows(medium_plant, "pages")
    )
    extracted = collect_sorted_rows(
        queries.page_texts(spark, medium_plant), "page_id", "text", "n_chars"
    )
    assert extracted == [(page_id, text, len(text)) for page_id, text in expected_texts]


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p> a\n\tb&nbsp;&amp;lt; &#x1F529;<P>un<b>believ</b>able",
            ["a b &lt; 🔩", "unbelievable"],
        ),
        ("one<br>two<br/> <br>three<hr>1 < 2 &amp", ["one two", "three", "1 < 2 &"]),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>c --><a title="a>b">x</a>',
            ["x"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div><![odd[ x ]>d", ["a", "b", "c", "d"]),
        ("&#" + "9" * 5000 + ";<p>kept<!-- never closed <p>lost", ["�", "kept"]),
    ],
    ids=["white space", "breaks", "unrendered", "misnested", "endless"],
)
def test_parse_blocks_handles_malformed_html(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = BiLstm(
        *[
            rng.normal(size=param.shape)
            for param in vars(BiLstm.untrained(3, 2, rng)).values()
        ]
    )
    features = rng.normal(size=(8, 3))
    lengths = np.array([3, 0, 4, 1])
    labels = np.arange(8.0) % 2

    def compute_loss():
        return -np.log(1 - abs(labels - network.predict(features, lengths))).mean()

    for weights, gradient in zip(
        vars(network).values(), network.gradients(features, lengths, labels)
    ):
        for index in np.ndindex(weights.shape):
            baseline_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_context_is_bidirectional_and_does_not_leak_across_pages():
    rng = np.random.default_rng(2)
    network = BiLstm.untrained(3, 4, rng)
    features = rng.normal(size=(9, 3))
    lengths = np.array([2, 5, 2])
    baseline = network.predict(features, lengths)
    features[4] += 1
    assert (
        list(network.predict(features, lengths) != baseline)
        == [False] * 2 + [True] * 5 + [False] * 2
    )
