"""Tests for main text extraction on layouts unseen in training. All pages are synthetic."""

import html
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditroll.llm import main_text, trees
from creditroll.llm.html_blocks import flatten
from creditroll.llm.tables import PAGES_SCHEMA
from tests.llm.corpus import generate_text, table
from tests.support import collect_sorted_rows, get_test_data_dir, read_table_rows

FIRST, SECOND, OTHER = (
    generate_text(Random(seed), num_words)
    for seed, num_words in enumerate((45, 70, 40))
)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World news", "About")
)
BODY_HTML = (
    f"<h1>A headline of six short words</h1><p>{FIRST}<p>Yes.</p><p>{SECOND}</p>"
)
ARTICLE_TEXT = f"A headline of six short words\n{FIRST}\nYes.\n{SECOND}"
LAYOUTS = {
    "semantic tags": f"""<title>Site</title><header><h1>Site</h1><p>{OTHER}</header>
        <nav>{NAV_LINKS_HTML}</nav><main><article>{BODY_HTML}<aside>{OTHER}</aside></article>
        <section id="comments"><article><p>{OTHER}</p></article></section></main>
        <form><p>{OTHER}</p><input name=q><button>Go</button></form><footer>{OTHER}""",
    "class names": f"""<div class="cookie-notice">{OTHER}</div><div class="page has-sidebar">
        <div class="post-body">{BODY_HTML}<div class="adSlot">{OTHER}</div></div>
        <div id="sidebar">{OTHER}</div></div><div class="site-footer">{OTHER}</div>""",
    "only furniture marked": f"""<div class="menu">{NAV_LINKS_HTML}</div><div>{BODY_HTML}</div>
        <div class="comment">{OTHER}</div><div class="footer">All rights reserved</div>""",
    "no hints": f"<ul>{NAV_LINKS_HTML}</ul><table><tr><td>{BODY_HTML}<td><ul>{NAV_LINKS_HTML}</ul></table><div>© Us</div>",
    "inside a form": f"""<form><nav>{NAV_LINKS_HTML}</nav><article>{BODY_HTML}<p hidden>{OTHER}</p>
        <script>write("<p>{OTHER}</p>")</script><!-- <p>{OTHER}</p> --></article></form>""",
}


@pytest.fixture(scope="module")
def extract(spark):
    tree = main_text.fit_block_tree(main_text.create_labelled_blocks(spark))

    def extract_texts(pages):
        df = table(
            spark,
            PAGES_SCHEMA,
            [(page_id, None, page) for page_id, page in enumerate(pages)],
        )
        with_colliding_cols = df.withColumns(
            dict.fromkeys(["blocks", "block", "text"], F.lit(7))
        )
        rows = sorted(main_text.extract_main_text(with_colliding_cols, tree).collect())
        assert all(row.blocks == 7 and row.n_chars == len(row.text) for row in rows)
        return [row.text for row in rows]

    return extract_texts


def test_extracts_only_article_text_from_each_layout(extract):
    assert dict(zip(LAYOUTS, extract(LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, ARTICLE_TEXT
    )


def test_flatten_handles_entities_whitespace_and_inline_markup():
    page = (
        "<p> Caf&eacute;\n &amp;lt;&nbsp; <b>b</b>ar&#x1F3AC; <a href=x>link</a><br>on"
    )
    blocks = flatten(page)
    assert [block.text for block in blocks] == ["Café &lt; bar🎬 link", "on"]
    assert (blocks[0].words, blocks[0].link_density) == (4, 0.25)


def test_handles_missing_malformed_and_large_pages(extract):
    malformed_pages = [
        "<![odd[ x ]]></div></p><a href='",
        f"<nav>&#{'9' * 5_000};",
        "<script>never closed",
    ]
    large_page = "<article>" + f"<div><p>{FIRST}" * 20_000
    texts = extract([None, "", *malformed_pages, large_page, large_page])
    assert texts == [""] * 5 + ["\n".join([FIRST] * 20_000)] * 2
    assert extract([]) == []


def test_decision_tree_sql_matches_python_predictions(spark):
    features = np.random.default_rng(1).normal(size=(200, 2))
    labels = (features[:, 0] > 0.3) & (features[:, 1] < 0.5)
    tree = trees.fit_tree(features, labels, depth=3)
    df = table(spark, "a double, b double", features.tolist())
    sql_predictions = [
        value for (value,) in df.selectExpr(tree.sql(["a", "b"])).collect()
    ]
    assert sql_predictions == list(tree.predict(features)) == list(labels)


def test_extracts_articles_from_sample_pages(spark):
    def extract_article_text(page):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(text).split()) for text in fragments))
        )

    data_dir = get_test_data_dir("sf0.1")
    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_table_rows(data_dir, "pages")
    }
    assert (
        dict(
            collect_sorted_rows(
                main_text.page_main_text(spark, data_dir), "page_id", "text"
            )
        )
        == expected
    )
