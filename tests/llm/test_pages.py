"""Main texts of generated and hand-made pages, all made up for the tests."""

import random
import time

import pytest

from scoreline.llm.dom import FEATURES, Page
from scoreline.llm.page_grammar import ARTICLE_MARK, training_page
from scoreline.llm.page_text import extract_pages, fit_blocks, main_texts

LONG = "A sentence of the story that has, as stories do, a number of words and some stops. " * 3


def test_pages_not_seen_in_training():
    dice, exact = random.Random(99), 0
    for _ in range(100):
        html = training_page(dice)
        page = Page(html)
        expected = [text for owner, text in page.texts if ARTICLE_MARK in page.blocks[owner].attributes]
        exact += main_texts([html], fit_blocks()) == ["\n".join(expected)]
    assert exact >= 95


@pytest.mark.parametrize("html, text", [
    ("<body><nav><a href=/>Home</a></nav><article><h1>T &amp; U</h1><p>" + LONG + "<br>more<p><b>Open</article><footer>f</footer>",
     "T & U\n" + LONG + "more\nOpen"),
    ("<main><p>" + LONG + "</p><div class='ad'><p>Buy &lt;now&gt;</p></div><p>End.</p><div id=comments><p>" + LONG
     + "</p></div></main>", LONG.strip() + "\nEnd."),
    ("<div id=top-menu><ul><li><a>x</a></ul></div><div class=post><p>" + LONG + "</p></div><div class='sidebar'><p>" + LONG
     + "</p></div><form><p>Your mail</p><input></form>", LONG.strip()),
    ("<article><script>var t='</p><p>no</p>';</script><style>p{}</style><!-- <p>no</p> --><p>a\n\t b</p></article", "a b"),
    ("<html><head><title>No</title><meta charset=utf-8><link href=x><body><article><p>" + LONG + "</article>", LONG.strip()),
    ("<article><p>One.<svg width=1 /> Two.</p><svg><text>no</text></svg><p>" + LONG + "<button>no</button></p></article>",
     "One. Two.\n" + LONG.strip()),
    ("<article><p data-x=it's>" + LONG + "</p><p title='a > b' class=\"x>y\">End.</p></article>", LONG.strip() + "\nEnd."),
])
def test_hand_made_pages(html, text):
    assert main_texts([html], fit_blocks()) == [text]


def test_odd_rows(spark):
    story = f"<article><p>{LONG}</p></article>"
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (None, "u", "<", "x"), (3, "u", story, "x"), (3, "u", story, "x"),
            (4, "u", "<div>" * 3000 + story, "x"), (5, "u", "<article>" + f"<p>{LONG}" * 5000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_pages(pages, fit_blocks()).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == texts[2] == "" and texts[3] == texts[4] == LONG.strip()
    assert all(r.n_chars == len(r.text) for r in found) and texts[5].count("\n") == 4999
    assert extract_pages(pages.limit(0), fit_blocks()).count() == 0


@pytest.mark.parametrize("part", ["<p class=\"a>b ", "<p ", "<p a='", "<button>", "<svg ", "<!", "</", "<p a=\"'", "<a b='c\"", "<", "&"])
def test_time_grows_with_the_page_only(part):
    start = time.process_time()
    Page(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


def test_sibling_shares_do_not_depend_on_their_number():
    for n in (998, 1002):
        page = Page("<div>" + "<p>x</p><ul></ul>" * (n // 2) + "</div>")
        assert set(page.features()[2:, FEATURES.index("same_tag")]) == {0.5}
