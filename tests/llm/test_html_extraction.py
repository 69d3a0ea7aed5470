"""Leaf blocks, the conditional random field and article extraction. All pages are made up for the tests."""

import time
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from malthouse.llm import crf
from malthouse.llm.corpus import SCHEMAS
from malthouse.llm.crf import LinearChainCRF, fit_crf
from malthouse.llm.html_blocks import extract_text_blocks
from malthouse.llm.html_extraction import (
    extract_article_text,
    extract_articles,
    fit_extractor,
)
from tests.llm.support import prose, with_colliding_columns
from tests.support import frame, get_physical_plan, collect_sorted_rows

LABELLED_SCHEMA = "html string, main_text string"


def make_labelled_page(seed: int, class_names: dict[str, str]) -> tuple[str, str]:
    rng = Random(seed)

    def make_text(max_words: int) -> str:
        return prose(rng.random(), rng.randint(2, max_words)) + "."

    def join_random_subset(*parts: str) -> str:
        return "".join(
            part for part in rng.sample(parts, len(parts)) if rng.random() < 0.6
        )

    def make_div(kind: str) -> str:
        return f'<div class="{class_names[kind]}"><p>{make_text(60)}</p></div>'

    lines = [make_text(8), *(make_text(60) for _ in range(rng.randint(1, 6)))]
    paragraphs = "".join(
        f"<p>{line}" + make_div("advert") * (rng.random() < 0.2) for line in lines[1:]
    )
    body = f"<h1>{lines[0]}</h1>{paragraphs}"
    article = rng.choice(
        [
            f"<article>{body}</article>",
            f'<div id="{class_names["article"]}">{body}</div>',
        ]
    )
    menu = f'<nav><ul><li><a href="/">{make_text(2)}</a><li><a href="/">{make_text(2)}</a></ul></nav>'
    before = join_random_subset(
        menu, f"<header><h1>{make_text(3)}</h1></header>", make_div("notice")
    )
    footer = f"<footer>&copy; {make_text(9)}</footer>"
    after = join_random_subset(
        make_div("comments"),
        f"<aside>{make_text(40)}</aside>",
        footer,
        f"<form>{make_text(5)}</form>",
    )
    return (
        f"<html><head><title>t</title></head><body>{before}{article}{after}",
        "\n".join(lines),
    )


@pytest.fixture(scope="module")
def model(spark):
    class_names = {
        "article": "content",
        "advert": "ad",
        "notice": "cookie-notice",
        "comments": "comments",
    }
    pages = [make_labelled_page(seed, class_names) for seed in range(300)] + [
        (None, "x"),
        ("<p>x", None),
    ]
    return fit_extractor(frame(pages, LABELLED_SCHEMA), max_pages=200)


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e</p>f<hr>g", ["a bc d e", "f", "g"]),
        ("<P><b>open<br><p>next<li>one<li>two", ["open", "next", "one", "two"]),
        ("&lt;p&gt; &amp;amp; &#233;&nbsp;&#x1F37A;", ["<p> &amp; é 🍺"]),
        (
            '<script>var t="</p>"</SCRIPT ><style>p{}</style><!-- <p>no -->yes<svg/> too',
            ["yes too"],
        ),
        ("<!DOCTYPE html><a title=\"x > y\" alt='<'>1 < 2</a></span></div>", ["1 < 2"]),
        ("text<script>never closed", ["text"]),
        ('text<a href="cut off', ["text"]),
    ],
)
def test_extracts_text_blocks(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


def test_omitted_end_tags_do_not_increase_nesting_depth():
    blocks = extract_text_blocks(
        "<article><p><b>a<p>b<ul><li>c<li>d</ul></article><footer>e"
    )
    assert [block.element.box.parent.tag for block in blocks] == [
        "article",
        "article",
        "ul",
        "ul",
        "html",
    ]


def score_label_sequences(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        labels: emissions @ labels + sum(transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(emissions))
    }


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(3)
    for length in [1, 2, 3, 7] * 10:
        emissions, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        scores = score_label_sequences(emissions, transitions)
        crf_model = LinearChainCRF(
            {str(n): weight for n, weight in enumerate(emissions.tolist())},
            transitions.tolist(),
        )
        assert tuple(crf_model.decode([[str(n)] for n in range(length)])) == max(
            scores, key=scores.get
        )

        positions = np.arange(1, length)
        marginals, transition_expectations = crf._forward_backward(
            emissions, transitions, positions[:, None], positions
        )
        probs = np.exp(list(scores.values())) / np.exp(list(scores.values())).sum()
        transition_counts = [
            [list(pairwise(labels)).count(pair) for pair in product((0, 1), repeat=2)]
            for labels in scores
        ]
        assert marginals == pytest.approx(
            probs @ list(scores)
        ) and transition_expectations == pytest.approx(probs @ transition_counts)


def test_crf_uses_transitions_when_features_are_ambiguous():
    sequences = [[["good"], ["plain"], ["plain"]], [["bad"], ["plain"], ["plain"]]] * 20
    crf_model = fit_crf(sequences, [[True] * 3, [False] * 3] * 20)
    assert [crf_model.decode(sequence) for sequence in sequences[:2]] == [
        [True] * 3,
        [False] * 3,
    ]


def test_extracts_articles_from_pages_with_unseen_class_names(model):
    class_names = {
        "article": "storyBody",
        "advert": "sponsored",
        "notice": "consent",
        "comments": "discussion",
    }
    pages = [make_labelled_page(seed, class_names) for seed in range(1000, 1100)]
    extracted_df = extract_articles(
        frame([(n, "u", html) for n, (html, _) in enumerate(pages)], SCHEMAS["pages"]),
        model,
    )
    assert collect_sorted_rows(extracted_df) == [
        (n, "u", text, len(text)) for n, (_, text) in enumerate(pages)
    ]
    assert (
        "Exchange" not in get_physical_plan(extracted_df)
        and get_physical_plan(extracted_df).count("EvalPython") == 1
    )


@pytest.mark.parametrize(
    "wrapper", ["form", 'div class="has-sidebar"', 'div class="post category-social"']
)
def test_article_wrapper_is_not_classified_as_boilerplate(model, wrapper):
    lines = ["A title.", prose(1) + ".", prose(2) + "."]
    html = f"<{wrapper}><article><h1>{lines[0]}</h1><p>{lines[1]}<p>{lines[2]}</article><aside>{prose(3, 9)}</aside>"
    assert extract_article_text(html, model).split("\n") == lines


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<b>x", "<a b='", "<", "<!--", "</i>", "<i><div>x</i>", "<a ccc", "&"],
)
def test_adversarial_markup_is_processed_in_linear_time(model, unit):
    start_time = time.process_time()
    extract_article_text("<i><p>" + unit * 30_000 + "</i>" * 30_000, model)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(model):
    lines = [prose(seed, 20) + "." for seed in range(10_000)]
    large_html = "<article>" + "".join(f"<p>{line}</p>" for line in lines)
    duplicate_row = (4, "u", "<article><h1>Caf&eacute; 🍺</h1></article>")
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<nav><a>Home</a></nav>"),
        (3, None, large_html),
        duplicate_row,
        duplicate_row,
    ]
    assert collect_sorted_rows(
        extract_articles(with_colliding_columns(frame(rows, SCHEMAS["pages"])), model)
    ) == [
        (None, None, "", 0),
        (1, "u", "", 0),
        (2, "u", "", 0),
        (3, None, "\n".join(lines), len("\n".join(lines))),
        *[(4, "u", "Café 🍺", 6)] * 2,
    ]


def test_handles_empty_tables(model):
    assert extract_articles(frame([], SCHEMAS["pages"]), model).isEmpty()
    with pytest.raises(ValueError, match="nothing labelled"):
        fit_extractor(frame([], LABELLED_SCHEMA))
