from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import random_sentence, with_conflicting_columns
from tests.support import collect_sorted_rows
from wavefold.cluster import create_local_df
from wavefold.llm.html_extraction import (
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from wavefold.llm.html_tree import Forest
from wavefold.llm.tree_crf import Trees, sum_product

PAGES_SCHEMA = "page_id long, url string, html string"
LABELLED_SCHEMA = "html string, main_text string"


def page(seed, n_paragraphs=None):
    """Generate a synthetic HTML page and its main text. Comments and article share the same text distribution."""
    rng = random.Random(seed)

    def generate_paragraphs(n):
        return [
            random_sentence(rng.random(), rng.choice([2, 10, 50])) for _ in range(n)
        ]

    blocks = [
        random_sentence(seed, 4),
        *generate_paragraphs(n_paragraphs or rng.randint(1, 8)),
    ]
    article = [f"<h1>{blocks[0]}</h1>", *(f"<p>{block}</p>" for block in blocks[1:])]
    article.insert(
        rng.randint(1, len(article)),
        f"<div class='ad'>{generate_paragraphs(1)[0]}</div>",
    )
    comments = "".join(
        f"<div><p>{text}</div>" for text in generate_paragraphs(rng.randint(0, 9))
    )
    menu = "<nav><a href=/>Up</a></nav>"
    sections = [
        f"<article>{''.join(article)}</article>",
        f"<div id=comments>{comments}</div>",
        menu,
    ]
    rng.shuffle(sections)
    return (
        f"<title>{blocks[0]}</title>{''.join(sections)}<footer>{generate_paragraphs(1)[0]}",
        "\n".join(blocks),
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled_df = create_local_df(
        spark, [*map(page, range(80)), (None, "x"), ("x", None)], LABELLED_SCHEMA
    )
    return train_extractor(labelled_df, max_pages=60)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n\tb&nbsp;<b>c</b>d &amp;lt; &#233;&copy </p>", ["a b cd &lt; é©"]),
        (
            '<script>"</p>"</script><STYLE>p{}</STYLE><!-- <p>x -->a<p title="b>c">d',
            ["a", "d"],
        ),
        ("<p><b>a<br><p>b</i></div><ul><li>c<li>d</ul>e", ["a", "b", "c", "d", "e"]),
        ("1 < 2 <svg><text>x</text></svg><div><button>go</div>on<p", ["1 < 2", "on"]),
        ("a<script>never closed", ["a"]),
    ],
)
def test_parses_text_blocks(html, blocks):
    assert [node.text for node in Forest.parse([html]).nodes if node.text] == blocks


def test_implied_end_tags_keep_siblings_at_same_depth():
    nodes = Forest.parse(
        ["<table><tr><td>a<td><ul><li><p>b<li><p>c</ul><tr><td>d"]
    ).nodes
    assert {node.text: node.depth for node in nodes if node.text} == {
        "a": 4,
        "b": 7,
        "c": 7,
        "d": 4,
    }


def test_sum_product_matches_brute_force():
    parent = np.array([0, 0, 1, 1, 0, 5, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(1).normal(size=(7, 2, 2))
    unnormalized_marginals = np.zeros_like(potentials)
    normalizer = 0
    for states in map(np.array, product((0, 1), repeat=7)):
        indices = np.arange(7), np.where(depth == 0, 1, states[parent]), states
        unnormalized_marginals[indices] += np.exp(potentials[indices].sum())
        normalizer += np.exp(potentials[indices].sum())
    beliefs, log_partition = sum_product(
        Trees(parent, depth, np.zeros((7, 1), int), 1), potentials
    )
    assert np.allclose(beliefs, unnormalized_marginals / normalizer) and np.isclose(
        log_partition, np.log(normalizer)
    )


def test_extracts_main_text_from_held_out_pages(model):
    pages, expected = zip(*map(page, range(1000, 1100)), strict=True)
    assert predict_main_texts(list(pages), model)[0] == list(expected)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>x",
                "<p>",
                "</p>",
                "<li>",
                "<h1>",
                "<a href>",
                "<svg>",
                "<!--",
                '="',
                "&#0;",
            ]
        )
    )
)
def test_handles_malformed_html(model, fragments):
    assert 0.5 <= predict_main_texts(["".join(fragments), ""], model)[1].min() <= 1


def test_handles_edge_case_rows(spark, model):
    (html, text), (long_html, long_text) = page(1), page(2, n_paragraphs=5000)
    rows = [
        (None, None, html),
        (1, "u", None),
        (2, "u", ""),
        (3, "u", html),
        (3, "u", html),
        (4, "u", long_html),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, [*rows, (5, "u", "<div>" * 5000)], PAGES_SCHEMA), "text"
    )
    actual = collect_sorted_rows(
        extract_main_text(pages_df, model).select("page_id", "text", "n_chars")
    )
    assert [row[1:] for row in actual] == [
        (main_text, len(main_text))
        for main_text in (text, "", "", text, text, long_text, "")
    ]
    assert extract_main_text(pages_df.limit(0), model).count() == 0


def test_training_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(create_local_df(spark, [], LABELLED_SCHEMA))
