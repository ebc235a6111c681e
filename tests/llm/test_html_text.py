"""Main text of made-up pages."""

from __future__ import annotations

import pytest

from watchfloor.llm.html_text import extract_main_text, main_text
from watchfloor.llm.session import prepare

PROSE = "A sentence of the article that goes on for a while, as sentences do. " * 4
AROUND = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Home</a> Site name</header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><div class="ad">Buy now.</div>%s
<aside>Other news</aside><form><input><button>Send</button></form><!-- hidden -->
<div id="comments"><p>Nice article! I liked it very much.</p></div><footer>&copy; 2024</footer></body></html>"""


@pytest.mark.parametrize("body", [
    "<article><h1>Tom &amp; Ann</h1><p><b>{0}</b><br><p>Short one.<ul><li>first<li>second</ul></article>",
    "<div class='page'><h1>Tom &amp; Ann</h1><div class='content'><p>{0}</p><div>Short one.</div>"
    "<p>first</p>second</div></div>",
    "<main><header><h1>Tom &amp;\n Ann</h1></header><p>{0}<p>Short one.<p hidden>no<p>first<p>second</main>",
])
def test_article_without_surroundings(body):
    expected = "\n\n".join(["Tom & Ann", PROSE.strip(), "Short one.", "first", "second"])
    assert main_text(AROUND % body.format(PROSE)) == expected


@pytest.mark.parametrize("body", [
    "<main><h1>Title</h1><article><p>{0}</p><p>Short one.</p></article><article><p>Part two.</p></article></main>",
    "<h1>Title</h1><article><p>{0}</p><p>Short one.</p></article><article><p>Part two.</p></article>",
    "<main><div><h1>Title</h1></div><div><article><section><p>{0}</p></section><section><p>Short one.</p></section>"
    "</article><article><p>Part two.</p></article></div></main>",
])
def test_title_and_parts_beside_the_densest_article(body):
    expected = "\n\n".join(["Title", PROSE.strip(), "Short one.", "Part two."])
    assert main_text(AROUND % body.format(PROSE)) == expected


@pytest.mark.parametrize("frame", [
    '<div class="layout sidebar-right">%s<div class="sidebar"><p>Other news of the day.</p></div></div>',
    '<div class="post share">%s<div class="share-buttons">Send to a friend</div></div>',
    '<form action="/page">%s<input name="state"></form>',
    '%s<article class="card"><h3>Another story</h3><p>What it is about, in one sentence.</p></article>',
    '%s<article><h3><a href="/other">Another story</a></h3><p>Some words on it.</p></article>',
])
@pytest.mark.parametrize("story", ["<article><h1>Title</h1><p>{0}</p><p>The end.</p></article>", "<div><h1>Title</h1><p>{0}</p><p>The end.</p></div>"])
def test_frames_around_the_page_and_teasers_beside_the_article(frame, story):
    expected = "\n\n".join(["Title", PROSE.strip(), "The end."])
    assert main_text(AROUND % (frame % story.format(PROSE))) == expected


def test_long_comments_are_no_frame():
    comments = '<div class="comments">%s</div>' % ("<p>I think so, too, and here is why, at length.</p>" * 20)
    assert main_text(AROUND % (f"<div><h1>Title</h1><p>{PROSE}</p></div>{comments}")) == f"Title\n\n{PROSE.strip()}"


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain &lt;text&gt;\n here", "plain <text> here"), ("<p>cut off <b>in a ta", "cut off in a ta"),
    ("<p>cut off</p><p cla", "cut off"), ("a < b", "a < b"), ("<script>only()</script>", ""),
    ("<div>" * 3000 + "deep", "deep"), ('<a "' * 3000, ""),
])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_table(spark):
    prepare(spark)
    schema = "page_id long, url string, html string, text string"
    pages = spark.createDataFrame([(1, "u", "<p>é 🙂</p>", "x"), (None, None, None, None), (1, "u", "<p>é 🙂</p>", "x")], schema)
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == [
        (1, "u", "é 🙂", 3), (1, "u", "é 🙂", 3), (None, None, "", 0)]
    assert extract_main_text(pages.limit(0)).collect() == []
