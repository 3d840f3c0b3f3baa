"""Main text of made-up pages: declared articles, plain layouts and odd markup."""

from __future__ import annotations

import time

import pytest

from bookloom.llm.page_templates import article_text, extract_articles


def test_declared_article_without_what_surrounds_it():
    html = """<html><head><title>T</title><style>p{}</style></head><body class="with-sidebar"><header>Site</header><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><header><h1>A  title</h1></header><p>One <b>bold</b> w<i>or</i>d &amp; more<br>next<p>Two
    <div class=ad>Buy!</div><script>var t = "</p>";</script><ul><li>first<li>second</ul><form>Search<input></form><span class="share">Share</span> end
    <section id="comments"><p>Nice!</section></article><aside>Other</aside><footer>&copy; me"""
    assert article_text(html, None, None) == "A title One bold word & more next Two first second end"
    assert [article_text(h, None, None) for h in (None, "", "<p>", "plain &lt;text", "<nav>x</nav>")] == ["", "", "", "plain <text", ""]


def test_a_telling_name_alone_does_not_drop_article_text():
    html = """<article><header class="header"><div class="entry-header"><h1 id="search">Title</h1></div></header><h2 id="related-work">Related work</h2>
    <section id="search-algorithms"><p>Trees.</section><div class="related-posts"><a href=x>Another post</a></div><div class="comments">Prose.</div></article>"""
    assert article_text(html, None, None) == "Title Related work Trees."
    assert article_text(html, None, [], []) == "Title Related work Trees. Prose."
    assert article_text(html, None, [], ["/article/div.comments"]) == "Title Related work Trees."


def test_a_teaser_card_does_not_displace_the_story():
    story = "A long story goes on and on. " * 20
    html = f"<body><div><p>{story}</p></div><article class='card'><a href=x>Teaser</a></article>"
    assert article_text(html, None, None) == story.strip()


def test_end_tags_and_the_body_may_be_left_out():
    assert article_text("<html><head><title>T</title><meta name=x><p>Hello <b>there</b><p>More", None, None) == "Hello there More"
    assert article_text("<head><title>T</title>Text at once", None, None) == article_text("<title>T</title>Text at once", None, None) == "Text at once"
    cells = article_text("<table>" + "<tr><th>a<td>b" * 20_000, None, None)
    assert cells == " ".join(["a b"] * 20_000)
    began = time.time()
    assert article_text("<div class=deep>x" * 20_000, None, None) == " ".join("x" * 20_000) and time.time() - began < 10


def test_reader_comments_in_an_article_are_left_out():
    html = """<main><p>The story itself.</p><div id="comments" class="comments-area"><p>Nice one!</p></div>
    <article class="comment"><p>I agree.</p></article><section class="comments-on-method"><p>Method.</p></section></main>"""
    assert article_text(html, None, None) == "The story itself. Method."


def test_a_form_around_the_page_is_no_form_to_fill_in():
    page = "<body><form><div><p>The whole text of this page.</p><form>Search</form></div></form>"
    assert article_text(page, None, None) == "The whole text of this page."
    assert article_text("<body><p>The text of this page.</p><form>Search</form>", None, None) == "The text of this page."


@pytest.fixture
def pages(spark):
    """A host without article tags: fixed wording around a text of its own on each page."""
    layout = ('<body><div class="top">Welcome to our site</div><div class="box"><div class="col"><p>Story {i} begins here, long ago and far away.</p>'
              '<p>It goes on with {i} more words.</p><p>Read more stories like this</p></div></div><div class="end">Printed with care, edition {e}</div>')
    rows = [(i, f"http://site.com/{i}", layout.format(i=i, e="a")) for i in range(12)]
    rows += [(100, None, "<p>No host"), (101, "http://one.com/", "<div>Alone</div>"), (102, "http://site.com/x", None), (0, "http://site.com/0", rows[0][2])]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_template_text_is_told_from_the_slot(pages):
    rows = extract_articles(pages).collect()
    got = {r.page_id: r.text for r in rows}
    assert len(rows) == 16 and all(r.n_chars == len(r.text) for r in rows)
    for i in range(12):
        assert got[i] == f"Story {i} begins here, long ago and far away. It goes on with {i} more words."
    assert (got[100], got[101], got[102]) == ("No host", "Alone", "")


def test_wording_that_a_host_repeats_in_its_articles_is_left_out(spark):
    layout = "<body><article><h1>Title {i}</h1><p>Story {i} begins here, long ago and far away.</p><p>Read more stories like this</p></article>"
    rows = [(i, f"http://site.com/{i}", layout.format(i=i)) for i in range(6)]
    # Versions of one article: most of it is on all pages of the host.
    rows += [(i, f"http://copy.com/{i}", f"<body><article><p>The same long story on every page.</p><p>Version {i}</p></article>") for i in range(6, 10)]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Title {i} Story {i} begins here, long ago and far away." for i in range(6))
    assert all(got[i] == f"The same long story on every page. Version {i}" for i in range(6, 10))


def test_a_page_under_several_urls_keeps_its_text(spark):
    html = "<body><div class='box'><p>The only story of this host.</p></div>"
    rows = [(i, f"http://site.com/{i}", html) for i in range(4)]
    got = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["The only story of this host."] * 4


def test_an_article_in_several_containers_stays_whole(spark):
    layout = ('<body><div class="list"><a href=1>Other tale {i}</a></div><div class="first"><h2><a href=2>Heading {i}</a></h2><p>Opening {i}.</p></div>'
              '<table><tr><td>A long table of figures, number {i}, that holds most of the text of this page by far.</table>'
              '<div class="second"><p>See <a href=3>the long source {i}</a></p><p>The end of {i}.</p></div>')
    rows = [(i, f"http://site.com/{i}", layout.format(i=i)) for i in range(5)] + [(5, "http://one.com/", layout.format(i=5))]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(6):
        assert got[i] == (f"Heading {i} Opening {i}. A long table of figures, number {i}, that holds most of the text of this page by far. "
                          f"See the long source {i} The end of {i}.")


def test_no_pages(pages):
    assert extract_articles(pages.limit(0)).count() == 0
