"""Main text of pages; all pages are made up for the test."""

import time

import pytest

from panelstat.llm.pages import extract_pages, main_text

ARTICLE = "<article class='post'><h1>A &amp; B</h1><p>First, of  two\n lines.</p><div>Last<br>one</div></article>"


@pytest.mark.parametrize("around", [
    "{}", "<body><nav><a href=x>Home</a></nav>{}<footer>&copy; us</footer></body>",
    "<header><h2>Site</h2></header><div id='side-bar' class='sidebar'><p>Long, long, long, long text beside it all.</p></div>{}",
    "<script>var a='<p>no</p>';</script><style>p{{}}</style><!-- <p>no</p> -->{}<section id=comments><p>Nice, really, nice!</p></section>",
    "<div class='cookie-notice'>We use, well, cookies</div><form><p>Name</p><input></form>{}<div class=ad>Buy, buy!</div>",
])
def test_only_the_article_stays(around):
    assert main_text(around.format(ARTICLE)) == "A & B\n\nFirst, of two lines.\n\nLast one"


@pytest.mark.parametrize("page", [
    "<article class='post hentry category-social'>{}</article>", "<div class='content has-sidebar'><article>{}</article></div>",
    "<div class='content has-sidebar'><main>{}</main></div>", "<div class='content has-sidebar'>{}</div>",
    "<article><div class='text widget'>{}</div></article>",
])
def test_names_do_not_discard_the_article(page):
    text = "<p>First, of the lines.</p><p>Second, of the lines.</p>"
    comments = "<div id='comments' class='comments-area'><article class='comment-body'><p>" + "Nice, really, nice! " * 20 + "</p></article></div>"
    for around in ("{}", "<div class='sidebar'><p>Beside it.</p></div>{}" + comments):
        assert main_text(around.format(page.format(text))) == "First, of the lines.\n\nSecond, of the lines."


def test_scored_container_without_article_element():
    page = "<div><div><a href=1>one</a> <a href=2>two</a></div><div><h2>Title</h2><p>Some, longer, text here.<p>And more, of it.</div></div>"
    assert main_text(page).endswith("Title\n\nSome, longer, text here.\n\nAnd more, of it.")


@pytest.mark.parametrize("tag", ["div", "section"])
def test_short_section_beside_a_long_one(tag):
    long = "<p>" + "One, two, three, four, five and more of it. " * 10 + "</p>"
    links = f"<{tag}><a href=1>More of this.</a> <a href=2>And of that.</a></{tag}>"
    page = f"<body><div><{tag}>{long * 10}</{tag}><{tag}><p>A short end.</p></{tag}>{links}</div></body>"
    texts = main_text(page).split("\n\n")
    assert len(texts) == 11 and texts[-1] == "A short end."


@pytest.mark.parametrize("page, text", [
    ('<p class="a"">Text, here.</p><img "x><p>More, of it.</p>', "Text, here.\n\nMore, of it."),
    ("<div class='comments'><p>Only, a comment.</p></div>", ""), ("<div id='cookie-notice'>We use, well, cookies.</div>", ""),
    ("<article><p>One, part.</p></article><article><p>Another, part.</p></article>", "One, part.\n\nAnother, part."),
    ("<p>So <math><mi>a</mi><mo>=</mo><mn>1</mn></math>, then.</p>", "So a=1, then."),
    ("<script src=x />var a, b, c;</script><p>Text, here.</p>", "Text, here."),
    ("<div hidden><p>Not, at all, seen.</p></div><p>Text, here.</p>", "Text, here."),
])
def test_broken_markup_and_what_counts(page, text):
    assert main_text(f"<body>{page}</body>") == text


def test_lists_code_and_tables_beside_a_long_section():
    long = "<section>" + "<p>One, two, three, four, five and more of it.</p>" * 20 + "</section>"
    rest = "<ul><li>first</li><li>second</li></ul><pre>x = 1</pre><table><tr><td>7</td><td>8</td></tr></table>"
    links = "<div><a href=1>More of this</a></div>"
    assert main_text(f"<body><div>{long}{rest}{links}</div></body>").split("\n\n")[20:] == ["first", "second", "x = 1", "7", "8"]


@pytest.mark.parametrize("part", ["<a href=\"x>y ", "<div><b>x ", "<b>", "</i><b><div>y", "<p a='", "<", "<a b=\"'", "<i><div>x</i>", "<!-- ", "<script>"])
def test_time_grows_with_the_page(part):
    began = time.process_time()
    main_text("<i>" + part * (1_000_000 // len(part)))
    assert time.process_time() - began < 20


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p>unclosed <b>bold"), (3, "<<>< &bogus; >"), (4, "<div>" * 3000 + "deep"), (5, "plain")]
    pages = spark.createDataFrame([(*r, 7) for r in rows], "page_id long, html string, text int")
    found = extract_pages(pages)
    assert found.columns == ["page_id", "html", "text"]
    texts = [r.text for r in found.collect()]
    assert texts[:3] == ["", "", "unclosed bold"] and texts[4:] == ["deep", "plain"]
    assert extract_pages(pages.limit(0)).count() == 0
