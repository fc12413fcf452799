"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re
import time
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfold.llm import queries
from tallyfold.llm.html_blocks import Page
from tallyfold.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_content_blocks,
    extract_main_text,
    fit_weights,
)
from tallyfold.llm.min_cut import find_source_side
from tests.llm.corpus import generate_text
from tests.support import make_df, collect_sorted_rows

ARTICLE = ["A title", generate_text(1, 60) + ".", "Yes.", generate_text(2, 40) + "."]
HTML_FRAGMENTS = {
    "title": f"<h1>{ARTICLE[0]}</h1>",
    "start": f"<p>{ARTICLE[1]}<p>{ARTICLE[2]}</p>",
    "end": f"<p>{ARTICLE[3]}</p>",
    "divs": "".join(f"<div>{text}</div>" for text in ARTICLE[1:]),
    "named_divs": "".join(f"<div class=t>{text}</div>" for text in ARTICLE[1:]),
    "wrapped": "".join(
        f"<div class=w{i}><p>{text}</p></div>" for i, text in enumerate(ARTICLE[1:])
    ),
    "broken": "<br> <br>".join(ARTICLE),
    "links": "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(6))
    + "</ul>",
    "blurb": f"<p>{generate_text(3, 25)}.</p>",
    "long": f"<p>{generate_text(4, 300)}.</p>",
}
LAYOUTS = [
    "<header><h1>Site</h1></header><nav>{links}</nav><article>{title}{start}{end}</article><footer>{blurb}</footer>",
    "<main><article><header>{title}</header>{start}<aside>{blurb}</aside>{end}<footer>{blurb}</footer></article>",
    "<article>{title}{start}<div class='adSlot top'>{blurb}</div>{end}<form>{blurb}</form>{links}</article>",
    "<article>{title}{start}{end}</article><section id=comments><article>{long}</article></section>",
    "<article>{title}{start}{end}<section><h3>2 thoughts</h3><article>{long}</article><article>{blurb}</article>",
    "<div class=cookie-notice>{blurb}</div><div class='post has-sidebar'>{title}{start}{end}</div><div id=side>{long}",
    "<div>{links}</div><div>{blurb}</div><div>{title}{start}{end}</div><div>{blurb}{links}</div><div>© Site</div>",
    "<div><div>{title}{start}{end}</div><div><div><b>Ada</b>{long}</div><div><b>Bo</b>{blurb}</div></div></div>",
    "<div class=a1>{links}</div><div class=x3ad9>{title}<div class=b2>{start}{end}</div></div><div class=c3>{blurb}",
    "<div>{title}<div class=k>{start}</div><div class=z>{blurb}</div><div class=k>{end}</div></div><div>{blurb}</div>",
    "<div>{title}<section>{start}</section><section>{end}</section></div><div>{blurb}</div>",
    "<div>{links}</div><div>{title}{divs}</div><div>{blurb}</div>",
    "<div>{links}</div><div>{title}{named_divs}</div><div>{blurb}</div>",
    "<div>{links}</div><div>{title}{wrapped}</div><div>{blurb}</div>",
    "<div><h1><a href=/>Site</a></h1>{blurb}</div><div>{broken}</div><div>{blurb}</div>",
    "<table><tr><td>{links}<td>{broken}<td>{blurb}</table>",
    "<p>We use cookies.</p>{links}{title}{start}{end}<p>&copy; 2020 Site",
    "<table><tr><td>{links}<td>{title}{start}{end}<td>{blurb}<tr><td>© Site</table>",
    "<form><div class=menu>{links}</div><div>{title}{start}{end}</div></form>",
    "<nav>{links}<div>{title}{start}{end}",
    "<div class='content-sidebar-wrap'><main>{title}{start}{end}</main><aside>{long}</aside></div>",
    "<div id=content><div>{title}{start}{end}</div><div>{blurb}{links}</div></div>",
    "<body class=sidebar-left>{links}{title}{start}<p hidden>x</p><div style='display: none'>{long}</div>{end}",
]


def make_pages_df(spark, *rows):
    return make_df(
        spark,
        "page_id long, url string, html string, blocks int, draw int",
        *((*row, 0, 0) for row in rows),
    )


def main_text(source, weights=PRIOR_WEIGHTS):
    return extract_content_blocks(Page(source), np.array(list(weights.values())))


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 8)), max_size=14
    ),
)
def test_min_cut_minimizes_cost_then_source_side_size(node_scores, edges):
    def compute_cost(labels):
        cut_capacity = sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )
        return cut_capacity - sum(
            score for score, label in zip(node_scores, labels) if label
        ), sum(labels)

    assert tuple(find_source_side(node_scores, edges)) == min(
        product([False, True], repeat=7), key=compute_cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_with_and_without_semantic_markup(layout):
    assert main_text(layout.format(**HTML_FRAGMENTS)) == ARTICLE


def test_smoothing_keeps_link_heavy_sentence_rejected_by_classifier():
    link_paragraph = '<p>See <a href="/x">this older report</a></p>'
    assert "See this older report" in main_text(
        f"<div>{HTML_FRAGMENTS['start']}{link_paragraph}{HTML_FRAGMENTS['end']}</div>"
    )
    assert main_text(f"<div>{link_paragraph}</div>") == []


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a<b>b</b> &amp;&#233;&lt;i&gt;\n\t c<br>d</p>", ["ab &é<i> c d"]),
        (
            "<script>s = '</p><p>x'</script><STYLE>p {}</STYLE><!-- <p>y --><p title='a>b'>1 < 2",
            ["1 < 2"],
        ),
        (
            "<title>t</title><p>a</span>b</i><svg/><button>x</button><svg><text>y</text></svg>c",
            ["ab c"],
        ),
        (
            "<pre>x <span class=comment># why</span></pre><p>cut <a hre",
            ["x # why", "cut"],
        ),
        pytest.param(
            f"&#{'0' * 5_000}65;&#{'9' * 5_000};", ["A\ufffd"], id="endless references"
        ),
        ("<p>a<span hidden><span>x</span>y</span>b<script>never closed", ["ab"]),
    ],
)
def test_strips_markup_and_decodes_entities(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


@pytest.mark.parametrize(
    "piece",
    ["<div>text ", "<p>text.</p>", "<a b='", "<!-- ", "</b", "<script>", '<i x="y>z'],
)
def test_large_and_adversarial_pages_take_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 30_000)
    assert time.process_time() - start_time < 5


def test_weights_fitted_on_semantic_markup_generalize_to_other_layouts(
    spark, medium_folder
):
    weights = fit_weights(
        spark.read.parquet(f"{medium_folder}/pages.parquet"), sample_pages=100
    )
    assert weights != PRIOR_WEIGHTS
    assert [
        main_text(layout.format(**HTML_FRAGMENTS), weights) for layout in LAYOUTS
    ] == [ARTICLE] * len(LAYOUTS)


def test_query_extracts_article_from_each_page(spark, medium_folder):
    expected = []
    for page in pq.read_table(f"{medium_folder}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.html_extraction(spark, medium_folder)) == sorted(
        expected
    )


def test_edge_case_rows_and_empty_tables(spark):
    pages_df = make_pages_df(
        spark,
        (None, None, None),
        (1, "u", ""),
        (2, None, "<nav>x</nav>"),
        *[(3, "u", "plain text")] * 2,
    )
    expected = [
        (None, None, [], 0),
        (1, "u", [], 0),
        (2, None, [], 1),
        *[(3, "u", ["plain text"], 0)] * 2,
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages_df, fit_weights(pages_df)))
        == expected
    )
    assert (
        fit_weights(make_pages_df(spark)) == PRIOR_WEIGHTS
        and extract_main_text(make_pages_df(spark)).count() == 0
    )
