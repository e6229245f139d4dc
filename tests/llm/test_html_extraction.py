"""Tests for main-text extraction on the sample pages and on synthetic layouts not seen in training."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from cardlens.llm import queries
from cardlens.llm.html_blocks import extract_text_blocks
from cardlens.llm.html_extraction import (
    FEATURES,
    build_block_table,
    load_bundled_labels,
    fit_block_tree,
)
from cardlens.runtime import create_local_dataframe
from tests.llm.support import read_table_rows, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = "Rain had fallen all week, and by Friday the lower fields lay under a sheet of brown water as far as the hedge."
BOILERPLATE_TEXT = "Something else entirely, which runs on for quite as long as a paragraph of the article would, and then some."
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">Latest news</a><li><a href="/c">Contact</a></ul>'
BODY = f"<h1>Flood</h1><p>{ARTICLE_TEXT}<p>It passed.<p>{ARTICLE_TEXT}</p>"
LAYOUTS = [
    f"<header>{BOILERPLATE_TEXT}</header><nav>{MENU}</nav><article>{BODY}</article><aside><article>{BOILERPLATE_TEXT}</article></aside>",
    f'<div id="topBar">{MENU}</div><div class="entry-content">{BODY}</div><div class="commentList"><p>{BOILERPLATE_TEXT}</div>',
    f'<article>{BODY}<div class="ad-slot">{BOILERPLATE_TEXT}</div><section id="comments"><p>{BOILERPLATE_TEXT}</section></article>',
    f'<form><div class="page has-sidebar"><main>{BODY}</main><div class="sidebar">{BOILERPLATE_TEXT}</div></div></form>',
    f'<body class="cookies"><p class="notice">{BOILERPLATE_TEXT}<div class="story tag-social">{BODY}<form>{BOILERPLATE_TEXT}</form></div>',
    f"<div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div>All rights reserved</div>",
    f"<table><tr><td>{MENU}<td>{BODY}<tr><td><a href='/t'>Terms of use</a></table>",
    f"<title>x</title><main>{BODY}<p hidden>{BOILERPLATE_TEXT}<script>'<p>no'</script><!-- <p>no --><style>p{{}}</style><a hre",
    BODY.replace("<h1>", '<div class="post-title"><h1>').replace(
        "</h1>", "</h1></div>"
    ),
    f'<div id="content">{BODY}</div><aside><article><h2>Also</h2>{BOILERPLATE_TEXT}</article></aside>',
    f'<main class="beside-nav"><div class="promo"><h1>Sale</h1>{BOILERPLATE_TEXT}</div>{BODY}<h3 class="comments-header">3</h3>',
    BODY.replace("<h1>", '<h1 id="side-effects">'),
    f'<div id="cookiebar">{BOILERPLATE_TEXT}</div><div class="address thread">{BODY}</div><ol class="commentlist"><li>{BOILERPLATE_TEXT}',
    f'<div role="search">{BOILERPLATE_TEXT}</div><div role="alertdialog">{BOILERPLATE_TEXT}</div>{BODY}<div id="sitefooter">{BOILERPLATE_TEXT}</div>',
    f'<div>{BOILERPLATE_TEXT}</div><div itemprop="articleBody">{BODY}</div><div>{BOILERPLATE_TEXT}</div>',
    f'<div>{BOILERPLATE_TEXT}</div><div id="maincontent">{BODY}</div><div>{BOILERPLATE_TEXT}</div>',
    BODY,
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(load_bundled_labels(spark))


def extract_texts(spark, tree, pages):
    pages_df = with_conflicting_columns(
        create_local_dataframe(
            spark, [(None, None, page) for page in pages], PAGE_SCHEMA
        )
    )
    return [row.text for row in tree.extract(pages_df).collect()]


def test_query_returns_exact_article_text(spark, data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(map(tuple, queries.page_texts(spark, data_dir).collect())) == sorted(
        expected
    )


def test_tree_fits_training_labels_and_uses_adjacent_block_features(spark, tree):
    prediction = tree.decision({name: col(name) for name in FEATURES})
    assert load_bundled_labels(spark).where(prediction != col("is_main")).count() <= 2
    assert re.search("'(previous|next)_", repr(tree)) and "'link_density'" in repr(tree)


def test_extracts_article_from_unseen_layouts(spark, tree):
    assert extract_texts(spark, tree, LAYOUTS) == len(LAYOUTS) * [
        f"Flood\n{ARTICLE_TEXT}\nIt passed.\n{ARTICLE_TEXT}"
    ]


def test_keeps_long_inline_link_and_drops_navigation_links(spark, tree):
    sentence = "Farmers have asked <a href=/w>the water board and its new chairman</a> for pumps."
    navbar = "<div>" + " | ".join(4 * ["<a href=/>Section</a>"]) + "</div>"
    pages = [
        f"{navbar}<{tag}>{BODY}<p>{sentence}</{tag}>{navbar}"
        for tag in ("article", "main", "div")
    ]
    expected = f"Flood\n{ARTICLE_TEXT}\nIt passed.\n{ARTICLE_TEXT}\n{re.sub('<.*?>', '', sentence)}"
    assert extract_texts(spark, tree, pages) == 3 * [expected]


def test_extraction_handles_edge_cases(spark, tree):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        (
            "<article> a&amp;lt;b\n\t&#x1F600;&nbsp;<b>bo</b>ld 1 < 2<br>next</i></div>",
            "a&lt;b 😀 bold 1 < 2\nnext",
        ),
        (f"<article><![x]>&#{'9' * 5000};&#{'0' * 5000}65;", "�A"),
        ("<article>" + "<div><b>deep " * 30_000, "\n".join(30_000 * ["deep"])),
    ] * 2
    assert extract_texts(spark, tree, [page for page, _ in cases]) == [
        text for _, text in cases
    ]


def test_tree_can_be_trained_on_custom_labels(spark):
    pages_df = create_local_dataframe(
        spark,
        [(1, None, f"{MENU}<p>after the menu<p>later<p><a href=x>link</a><p>after it")],
        PAGE_SCHEMA,
    )
    labelled_df = build_block_table(pages_df).withColumn(
        "is_main", expr("previous_link_density > 0 AND link_density = 0")
    )
    assert extract_texts(
        spark, fit_block_tree(labelled_df), ["<p>a<p><a href=y>b</a><p>c d<p>e"]
    ) == ["c d"]
    assert extract_texts(
        spark, fit_block_tree(labelled_df.limit(0)), ["<nav>a</nav>b"]
    ) == ["a\nb"]


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-[]?&#;=\"' ax1",
                "<p>",
                "<a href",
                "<script>",
                "</p>",
                "<li>",
                "<h1>",
            ]
        )
    )
)
@settings(deadline=None, max_examples=500)
def test_arbitrary_markup_parses_into_valid_blocks(parts):
    assert all(
        block.text and 0 <= block.link_density <= 1
        for block in extract_text_blocks("".join(parts))
    )
