"""Test main-text extraction: HTML parsing, exact inference and generalization to unseen layouts."""

import html
import itertools
import re

import numpy as np
import pytest

from tests.llm.corpus import sort_null_safe, generate_text, table
from tillbook.llm import plans
from tillbook.llm.dom import parse_page
from tillbook.llm.extraction import extract_main_text, train_extractor
from tillbook.llm.page_labels import SyntheticLayout, label_pages
from tillbook.llm.tree_model import Forest

# The pages below are synthetic test data.
A, B, C = (generate_text(seed, 45) + "." for seed in range(3))
BOILERPLATE = generate_text(9, 40) + "."
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(5))
SITE_TEMPLATES = [
    f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><div role=dialog><p>{BOILERPLATE}</div>
    <main><article><header><h1>Title</h1></header><p>{A}<div class="ad-slot">{BOILERPLATE}</div><p>{B}
    <ul><li>One<li>Two</ul><p>{C}<footer>Filed under x</footer></article>
    <section id=comments>{f"<article><p>{BOILERPLATE}</p></article>" * 40}</section></main>
    <aside><p>{BOILERPLATE}</aside><footer><p>{BOILERPLATE}</footer>""",
    f"""<div id=cookie-bar>{BOILERPLATE}</div><div class=navbar><ul>{LINKS}</ul></div><div class=wrap>
    <div class=sidebar-left><p>{BOILERPLATE}<p>{BOILERPLATE}</div><div class=blog-post><h1>Title</h1>
    <div class=rich><p>{A}<p>{B}<form><p>{BOILERPLATE}</p><input></form>
    <ul><li>One<li>Two</ul><p>{C}</div></div>
    <div class=comment-list><div><b>kim</b><p>{BOILERPLATE}</div></div></div><div id=foot>x</div>""",
    f"""<div class=q1><ul>{LINKS}</ul></div><div class=q2><div class=q3><h1>Title</h1><p>{A}<p>{B}
    <ul><li>One<li>Two</ul><p>{C}</div><div class=q4><h3>More</h3><ul>{LINKS}</ul></div>
    <div class=q5>{f"<div class=q6><a href=/u>kim</a><p>{BOILERPLATE}</div>" * 5}</div></div>
    <div class=q7>&copy; Example</div>""",
    f"""<table><tr><td><ul>{LINKS}</ul><td><h2>Title</h2>{A}<br><br>{B}<ul><li>One<li>Two</ul>{C}
    </table><center>All rights reserved</center>""",
]


def blocks(markup: str) -> list[str]:
    return [node.text for node in parse_page(markup) if node.text]


@pytest.mark.parametrize(
    "markup, expected",
    [
        ('<title>t</title><script>"</p>"</SCRIPT>a<!-- <p> -->b<style>p{}', ["ab"]),
        (
            "<p>a\n <b>b</b>c &amp;&#233;&nbsp;&lt;i&gt;<p>d<br>e",
            ["a bc &é <i>", "d", "e"],
        ),
        ('<p title="a > b">1 < 2<span hidden>x<span>y</span>z</span>!</p>', ["1 < 2!"]),
        (
            '<div style="display: none"><div>x</div>y</div>z<svg><g/>w</svg><a href="',
            ["z"],
        ),
        ("</div></p>a<select><option>x</select>&#" + "9" * 5000 + ";", ["a�"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(6),
)
def test_parser_extracts_only_visible_text(markup, expected):
    assert blocks(markup) == expected


def test_message_passing_matches_enumeration():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(0).normal(size=(7, 3, 3))
    expected = np.zeros((7, 3, 3))
    for states in map(np.array, itertools.product(range(3), repeat=7)):
        indices = np.arange(7), np.where(parents >= 0, states[parents], 0), states
        expected[indices] += np.exp(potentials[indices].sum())
    expected /= expected[0].sum()
    assert Forest(parents, depths).marginals(potentials) == pytest.approx(expected)


def pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def extractor(spark, data_folder):
    return train_extractor(
        label_pages(plans.read_table(spark, data_folder, "pages"), 100)
    )


def run_extractor(spark, extractor, html_pages) -> list[str]:
    pages_df = pages(
        spark, [(page_id, None, markup) for page_id, markup in enumerate(html_pages)]
    )
    return [
        row.text
        for row in extract_main_text(pages_df, extractor).orderBy("page_id").collect()
    ]


def test_extracts_main_text_from_handwritten_sites(spark, extractor):
    assert run_extractor(spark, extractor, SITE_TEMPLATES) == [
        f"Title\n{A}\n{B}\nOne\nTwo\n{C}"
    ] * len(SITE_TEMPLATES)


def test_handles_deep_nesting_icons_named_sections_and_inline_ads(spark, extractor):
    def make_page(middle: str, before: str = "") -> str:
        article = f"<article><h1>Title</h1><p>{A}</p>{middle}<p>{C}</p></article>"
        return f"<nav><ul>{LINKS}</ul></nav>{before}{article}<footer>{BOILERPLATE}</footer>"

    first_word, rest = B.split(" ", 1)
    html_pages = [
        make_page(f"<p>{B}</p>", before="<div>" * 5000),
        make_page(f"<p>{B}</p>", before="<svg><title/><style/><script/><path/></svg>"),
        make_page(f'<section id="social-impact"><p id="legal">{B}</p></section>'),
        make_page(
            f'<p>{B}</p><section id="reader-comments"><p>{BOILERPLATE}</p></section>'
        ),
        make_page(
            f'<p>{first_word} <span class="advert">Buy <span>now</span>!</span> {rest}</p>'
        ),
    ]
    assert run_extractor(spark, extractor, html_pages) == [
        f"Title\n{A}\n{B}\n{C}"
    ] * len(html_pages)


def test_generalizes_to_held_out_layouts(spark, extractor):
    texts = [generate_text(seed, seed % 70 + 3) for seed in range(500)]
    html_pages, expected = zip(
        *(SyntheticLayout(texts, seed).page() for seed in range(10**6, 10**6 + 300))
    )
    actual = run_extractor(spark, extractor, html_pages)
    assert (
        np.mean(
            [text == expected_text for text, expected_text in zip(actual, expected)]
        )
        >= 0.9
    )


def test_extracts_articles_from_sample_pages(spark, data_folder, extractor):
    pages_df = plans.read_table(spark, data_folder, "pages")
    for row in (
        extract_main_text(pages_df, extractor)
        .join(pages_df.drop("url"), "page_id")
        .collect()
    ):
        article = "".join(
            re.findall(r"<article>(.*)</article>", row.html or "", re.DOTALL)
        )
        lines = (
            re.sub("</?b>", "", line) for line in re.split("</?(?:p|h1|br)>", article)
        )
        expected = [" ".join(html.unescape(line).split()) for line in lines]
        assert row.text == "\n".join(filter(None, expected))


def test_handles_edge_case_rows(spark, extractor):
    long_page = f"<nav><ul>{LINKS}</ul></nav><article><h1>Title</h1>{f'<p>{A}' * 20_000}</article>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (None, "v", A),
        (4, "w", long_page),
    ]
    rows.append((5, "x", long_page.replace(A, "Oh.")))
    texts = [
        "",
        "",
        "",
        A,
        *("\n".join(["Title", *[line] * 20_000]) for line in (A, "Oh.")),
    ]
    actual = (
        extract_main_text(pages(spark, rows), extractor).drop("confidence").collect()
    )
    assert sort_null_safe(actual) == sort_null_safe(
        (*row[:2], text) for row, text in zip(rows, texts)
    )


def test_learns_main_content_from_training_labels(spark):
    def make_example(seed: int) -> tuple[str, str]:
        main_text = generate_text(seed, 20)
        boilerplate = generate_text(1000 + seed, 20)
        parts = [
            f"<div class=yes>{main_text}</div>",
            f"<div class=no>{boilerplate}</div>",
        ]
        return "".join(parts[:: 1 if seed % 2 else -1]), main_text

    rows = [make_example(seed) for seed in range(1, 40)] + [(None, None)]
    model = train_extractor(
        table(spark, rows, "html string, main_text string"), steps=100
    )
    html_pages, expected = zip(make_example(100), make_example(101))
    assert run_extractor(spark, model, html_pages) == list(expected)


def test_handles_empty_input(spark):
    training_df = label_pages(pages(spark, []), layouts=0)
    untrained_model = train_extractor(training_df)
    assert extract_main_text(pages(spark, []), untrained_model).collect() == []
    assert run_extractor(spark, untrained_model, SITE_TEMPLATES[:1]) == [""]


def test_custom_elements_do_not_split_inline_text():
    page = (
        "<x-story><p><x-em>One</x-em> two <x-tip>three</x-tip> four.</p>Five <x-tip>six</x-tip>."
        "</x-story><x-foot>Seven</x-foot><datalist><option>a</datalist><noframes>b</noframes>"
    )
    blocks = [node.text for node in parse_page(page) if node.text]
    assert blocks == ["One two three four.", "Five six.", "Seven"]
