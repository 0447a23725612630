"""Tests for main-text extraction. All pages are synthetic."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundloom.llm.extraction import extract_main_text, sum_product, train_extraction
from fundloom.llm.page_tree import group_nodes_by_depth, parse_pages
from tests.llm.corpus import (
    LONG_TEXT_WORD_COUNT,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

TAGS = "p div h1 li td tr a b nav form article script button br".split()
FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
FRAGMENTS += [
    "text.",
    "<",
    ">",
    "<!--",
    "<![",
    "<?",
    "&",
    "&#" + "9" * 5000,
    "<p hidden>",
    "<b hidden>",
    '<a href="',
]


def page(number):
    """Return a page's HTML and expected main text. Odd-numbered pages have no semantic container tags or classes."""
    rng = random.Random(number)
    title, *paragraphs = (
        generate_text((number, n), rng.randint(3, 70) if n else 4)
        for n in range(rng.randint(3, 8))
    )
    semantic_tags = "nav", "article", 'div class="comments"', "footer"
    menu, article, comments, footer = ("div",) * 4 if number % 2 else semantic_tags

    def render_element(opening_tag, inner_html):
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"

    parts = [
        render_element(
            menu,
            "".join(f'<li><a href="/">{generate_text(n, 1)}</a>' for n in range(5)),
        ),
        render_element(
            article, f"<h1>{title}</h1>" + "".join(f"<p>{text}" for text in paragraphs)
        ),
        render_element(
            comments,
            "".join(
                f"<div><p>{generate_text((n, number, 0), 60)}</p></div>"
                for n in range(rng.randint(0, 5))
            ),
        ),
        render_element(footer, generate_text(-number, 12)),
    ]
    return "".join(parts), "\n\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def model(spark):
    return train_extraction(
        make_df(
            spark, "html string, text string", [*map(page, range(120)), (None, None)]
        ),
        100,
    )


def collect_main_text(spark, model, pages):
    df = with_conflicting_columns(
        make_df(spark, "page_id bigint, html string", enumerate(pages)), ["text"]
    )
    return extract_main_text(df, model).sort("page_id").collect()


def test_sum_product_marginals_match_brute_force():
    parents = np.array([-1, 0, 0, 2, 2, -1, 5])
    depths = np.array([0, 1, 1, 2, 2, 0, 1])
    potentials = np.random.default_rng(0).normal(size=(7, 2, 2))
    nodes = np.arange(7)
    expected = np.zeros((7, 2, 2))
    for labels in itertools.product((0, 1), repeat=7):
        indices = nodes, np.array([*labels, 1])[parents], np.array(labels)
        expected[indices] += np.exp(potentials[indices].sum())
    pair_marginals, log_partition = sum_product(
        potentials, parents, group_nodes_by_depth(depths)
    )
    assert np.allclose(pair_marginals, expected / expected[0].sum()) and np.isclose(
        log_partition, np.log(expected[0].sum())
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a &amp; b&#33;&nbsp;\n c<i>d</i><p><b>e<br>f<br> <br>g<p>h",
            ["a & b! cd", "e f", "g", "h"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c --><div>a<p>b</p>c</div>',
            ["a", "b", "c"],
        ),
        (
            '<p hidden>a<p>b<span style="display: none">c</span><button>d</button></i></div> e',
            ["b e"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        ('<p>a <span class="advert">b <i>c</i></span> d</p>', ["b c", "a d"]),
        ("<p hidden>" + "<b>" * 20 + "a<p>b", ["b"]),
        ('<![bad]><p>a < b &lt;p&gt; <a href="cut', ["a < b <p>"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert list(filter(None, parse_pages([html]).texts)) == blocks


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_batched_features_match_per_page_features(pages):
    per_page_features = np.concatenate([parse_pages([html]).features for html in pages])
    assert np.isfinite(per_page_features).all() and np.array_equal(
        parse_pages(pages).features, per_page_features
    )


def test_held_out_pages_are_extracted_exactly(spark, model):
    pages, texts = zip(*map(page, range(500, 540)))
    actual = collect_main_text(spark, model, pages)
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for text in texts
    ]
    assert all(len(row.marginals) == row.text.count("\n\n") + 1 for row in actual)


def test_edge_case_pages(spark, model):
    html, text = page(500)
    long_text = generate_text(0, LONG_TEXT_WORD_COUNT)
    pages = [
        None,
        "",
        "<div>" * 3000,
        html.replace("</article>", f"<p>{long_text}</article>"),
        html,
        html,
    ]
    assert [row.text for row in collect_main_text(spark, model, pages)] == [
        "",
        "",
        "",
        f"{text}\n\n{long_text}",
        text,
        text,
    ]


def test_empty_inputs(spark, model):
    untrained_model = train_extraction(make_df(spark, "html string, text string", []))
    assert (
        collect_main_text(spark, untrained_model, [page(0)[0]])[0].text == ""
        and collect_main_text(spark, model, []) == []
    )
