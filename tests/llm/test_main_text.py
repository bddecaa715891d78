"""Main text of made-up pages whose comments, forms and names of layouts could hide the article."""

from __future__ import annotations

import pytest

from orchard.llm.main_text import extract_main_text, main_text

TITLE, BODY = "Title", "The article itself is short, but it is the article. " * 5
ARTICLE = f"<h1>{TITLE}</h1><p>{BODY}</p>"
TEXT = f"{TITLE}\n{BODY.strip()}"
REMARKS = "".join(f"<article><p>Remark {i}: " + "many words, really, and more of them. " * 15 + "</p></article>" for i in range(5))

PAGES = {
    "comments beside the article": f"<main><article>{ARTICLE}</article><section id='comments'>{REMARKS}</section></main>",
    "comments within the article": f"<article>{ARTICLE}<div class='comments-area'>{REMARKS}</div></article>",
    "comments named one by one": f"<article>{ARTICLE}</article>" + REMARKS.replace("<article>", "<article class='comment byuser'>"),
    "no article element": f"<div class=content>{ARTICLE}</div><div id=disqus_thread>{REMARKS.replace('article', 'div')}</div>",
    "a layout named after comments": f"<div class='has-comments'><article>{ARTICLE}</article><div class=comments>{REMARKS}</div></div><p>© 2024</p>",
    "a page in a form": f"<form id=main><div class=menu>Home</div><article>{ARTICLE}</article><select><option>x</select><button>Send</button></form>",
    "a form in the article": f"<article>{ARTICLE}<form><p>Sign up for our letter, please.</p><input></form></article>",
    "a layout with a sidebar": f"<div class='with-sidebar'><article>{ARTICLE}</article><div class=sidebar>Links</div></div>",
}


@pytest.mark.parametrize("page", PAGES.values(), ids=PAGES)
def test_the_article_and_nothing_else(page):
    assert main_text(f"<html><body>{page}</body></html>") == TEXT


def test_a_page_of_comments_only_keeps_them():
    assert "Remark 4" in main_text(f"<body><div class=comments>{REMARKS}</div></body>")


def test_every_row_comes_back(spark):
    page = f"<body><article>{ARTICLE}</article></body>"
    rows = [(1, "u", page, 0), (1, "u", page, 0), (None, None, page, 0), (2, "v", None, 0), (3, "w", "", 0), (4, "x", "<p", 0)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    found = [tuple(r) for r in extract_main_text(table).collect()]
    assert found == [(i, u, TEXT if h == page else "", len(TEXT) if h == page else 0) for i, u, h, _ in rows]
    assert extract_main_text(table.limit(0)).count() == 0
