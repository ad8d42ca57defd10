"""Article text of hand-made pages."""

from __future__ import annotations

import time

import pytest

from carrierlake.llm.main_text import extract_main_text, main_text

FIRST = "The river rose for three days, and on the fourth, before dawn, it reached the lower streets of the town."
SECOND = "People carried chairs, books and lamps upstairs, while the oldest of them, who had seen it before, made tea."
THIRD = "By noon the water stood still, and nobody spoke of leaving any more."
ARTICLE = f"<h1>High water</h1><p>{FIRST}</p>\n<p>{SECOND}</p><p>{THIRD}</p>"
WANTED = f"High water\n\n{FIRST}\n\n{SECOND}\n\n{THIRD}"
MENU = "".join(f'<li><a href="/{k}">Section {k}, news</a></li>' for k in range(30))
COMMENTS = "<p>I was there, too, and it was much worse than you say, believe me, much worse.</p>" * 9


@pytest.mark.parametrize("page", [
    f"<body><nav><ul>{MENU}</ul></nav><article>{ARTICLE}</article><footer>Imprint, contact</footer></body>",
    f"<body><div class='menu'><ul>{MENU}</ul></div><div id=content>{ARTICLE}</div><div class=footer>Imprint</div></body>",
    f"<div id='page'><div><ul>{MENU}</ul></div><div>{ARTICLE}</div></div>",
    f"<article>{ARTICLE}</article><section id='comments'>{COMMENTS}</section>",
    f"<div>{ARTICLE}</div><div class='post-comments'>{COMMENTS}</div>",
    f"<main>{ARTICLE}<aside>{COMMENTS}</aside><form><p>Your mail, please, now.</p></form></main>",
    f"<article>{ARTICLE.replace('</p>', '')}<div class='ad'>Buy now, pay later, or never.</div></article>",
    f"<script>var a = '<p>no, no, no</p>';</script><style>p {{ }}</style><!-- <p>old, text</p> --><div>{ARTICLE}</div>",
])
def test_menus_comments_and_adverts_are_left_out(page):
    assert main_text(f"<html><head><title>High water, a report</title></head>{page}</html>") == WANTED


@pytest.mark.parametrize("page", [
    f"<div class='content-sidebar-wrap'>{ARTICLE}<div class='sidebar'>{COMMENTS[:60]}</div></div>",
    f"<div class='main has-sidebar'>{ARTICLE}</div>",
    f"<form action='/'><div>{ARTICLE}</div><div class='footer'>Imprint</div></form>",
    f"<div class='sidebar'><p>Short, but, beside.</p></div><div>{ARTICLE}</div>",
])
def test_layout_words_around_a_whole_page_do_not_empty_it(page):
    assert main_text(page) == WANTED


def test_titles_and_stray_quotes():
    page = f"<article><div class='entry-header'><h1>High water</h1></div><p class=\"x\"\" id=y>{FIRST}</p></article>"
    assert main_text(page) == f"High water\n\n{FIRST}"


def test_deep_pages_take_linear_time():
    start = time.perf_counter()
    assert main_text("<div>" * 40_000 + f"<p>{FIRST}</p>" + "</div></b>" * 40_000) == FIRST
    assert time.perf_counter() - start < 5


def test_characters_and_white_space():
    page = "<article><p>Fish &amp; chips &#8211; &lt;b&gt;\n\n  <b>5&nbsp;&euro;</b></p><p>a<br>b</p><p> </p></article>"
    assert main_text(page) == "Fish & chips – <b> 5 €\n\na b"


@pytest.mark.parametrize("page", [None, "", " ", "<html></html>", "<nav><a href=x>Home</a></nav>", "<!-- only -->", "<p"])
def test_pages_without_article(page):
    assert main_text(page) == ""


def test_table_of_pages(spark):
    long = "<article>" + f"<p>{FIRST}</p>" * 5000 + "</article>"
    deep = "<div>" * 3000 + f"<p>{FIRST}</p>"
    rows = [(1, "u", f"<article>{ARTICLE}</article>", "x"), (2, None, None, "y"), (None, "w", long, "z"),
            (1, "u", f"<article>{ARTICLE}</article>", "x"), (3, "d", deep, "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_main_text(df).collect()
    assert [(r.page_id, r.url, r.text, r.n_chars) for r in got] == [
        (1, "u", WANTED, len(WANTED)), (2, None, "", 0), (None, "w", "\n\n".join([FIRST] * 5000), 5000 * (len(FIRST) + 2) - 2),
        (1, "u", WANTED, len(WANTED)), (3, "d", FIRST, len(FIRST))]
    assert extract_main_text(df.limit(0)).count() == 0
