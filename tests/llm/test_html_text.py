"""Whole articles from pages of several shapes. All pages are made up for the tests."""

import pytest

from tollsight.llm.html_text import extract_main_text

LONG = "Some words of the article that go on for a while, with commas and all. " * 3
TEXT = LONG.strip()
SIDES = "<nav><a href=1>Home</a> <a href=2>News</a></nav>{}<div class='sidebar'>Other things <a href=3>to read</a></div><footer>Foot</footer>"
PAGES = {
    "a title and sections in a div": (
        f"<div><h1>Title</h1><section><p>{LONG}</p><p>{LONG}</p></section><section><h2>Two</h2><p>{LONG}</p></section><section><p>Short end.</p></section></div>",
        ["Title", TEXT, TEXT, "Two", TEXT, "Short end."],
    ),
    "a byline and an end around the body": (
        f"<article><h1>Title</h1><span>By me</span><div><p>{LONG}</p><p class='notice-period'>A period.</p><p>{LONG}</p></div><p>Closing.</p></article>",
        ["Title", "By me", TEXT, "A period.", TEXT, "Closing."],
    ),
    "text with marked words in a div": (
        f"<div>Before <b>bold</b> and after<div><p>{LONG}</p><p>{LONG}</p></div><ul><li><a href=4>One</a></li><li><a href=5>Two</a></li></ul><h2><a href=6>Linked title</a></h2></div>",
        ["Before bold and after", TEXT, TEXT, "Linked title"],
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_whole_article(spark, name):
    html, want = PAGES[name]
    pages = spark.createDataFrame([(1, "u", SIDES.format(html), "x"), (1, "u", SIDES.format(html), "x"), (None, None, None, None)], "page_id long, url string, html string, text string")
    text = "\n\n".join(want)
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == [(1, "u", text, len(text))] * 2 + [(None, None, "", 0)]
