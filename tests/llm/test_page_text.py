"""The article is kept and everything around it left out; hosts agree on its place."""

from __future__ import annotations

import time

from toponym.llm import page_text

PAGE = """<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head>
<body class="has-sidebar"><header><a href="/">Site</a><h1>Site name</h1></header><nav><ul><li><a>Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><!-- <p>hidden</p> --><div class="wrap"><div class="post-%d content">
<header class="entry-header"><h2>Caf&eacute;&nbsp;opens</h2><span class="byline">by someone</span></header>
<p>First <b>para</b>graph
   of text &lt;here&gt;, long enough.<p>Second one<br>with <a href="x">a link</a> and <span class="ad">BUY</span> more.<ul><li>one<li>two</ul>
<form><p>Your name</p><input></form><section id="comments"><article class="comment"><p>Nice article!</p></article></section></div>
<aside><p>Also read this other long text about other things that is not of interest here at all</p></aside></div><footer>bye</footer></body></html>"""
TEXT = "Café opens\nFirst paragraph of text <here>, long enough.\nSecond one with a link and more.\none\ntwo"


def test_text_without_surroundings():
    assert page_text.main_text(PAGE % 7, None) == TEXT
    assert page_text.main_text(None, None) == page_text.main_text("", ["/x"]) == page_text.main_text("<p", None) == ""
    assert page_text.main_text("just &quot;text&quot;", None) == 'just "text"'
    assert page_text.main_text("<article><p><b>A &amp;amp; b.<br><p>C</article><p>cut &am", None) == "A &amp; b.\nC"


def test_text_beside_the_body():
    body = "<p>" + "long text of the body " * 40 + "</p>"
    links = '<ul><li><a href="/t">a tag</a></li></ul>'
    whole = "Title\nLead\n" + " ".join(["long text of the body"] * 40) + "\nA short last section"
    inner = f'<h1>Title</h1><p>Lead</p><div class="entry-content">{body}</div><section><p>A short last section</p></section>'
    blog = f"<body><div><article>{inner}{links}</article><article><p>Another one</p></article></div></body>"
    plain = f'<body><div class="page"><div class="post">{inner}</div><div class="teasers"><p>Something else</p></div></div></body>'
    assert page_text.main_text(blog, None) == page_text.main_text(plain, None) == whole
    assert page_text.main_text(blog, ["/body/div/article/div.entry-content"]) == whole


BODY = "<p>" + "some words of the article " * 20 + "</p>"
WORDS = " ".join(["some words of the article"] * 20)


def test_class_names_of_wrappers():
    """Names that tell of the layout, or that stand around nearly all text, don't mark surroundings."""
    around = '<nav><a href="/">Home</a></nav>{}<div class="sidebar"><p>Other things</p></div><div class="comments"><p>Nice one</p></div>'
    for kinds in ("content no-sidebar", "has-sidebar", "comments-open", "page-with-menu", "side", "widget search", "layout-sidebar-left"):
        for inner in (f"<article>{BODY}</article>", BODY):
            assert page_text.main_text(around.format(f'<div class="{kinds}">{inner}</div>'), None) == WORDS, kinds
    comments = f'<article><p>A short piece</p></article><section id="comments">{BODY * 9}</section>'
    assert page_text.main_text(comments, None) == "A short piece"


def test_text_right_in_the_article():
    teaser = "<div class='more'><p>Another article, told in a few words to make you read it</p></div>"
    assert page_text.main_text(f"<main><article>{WORDS}<br>The end</article>{teaser}</main>", None) == f"{WORDS} The end"


def test_formulas_and_linked_paragraphs():
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>a=2</annotation></semantics></math>"
    linked = '<p><a href="/x">A paragraph that is one long link</a></p>'
    page = f"<article><h1>Title</h1>{linked}<div class='body'>{BODY}<p>So {formula} holds.</p></div></article>"
    assert page_text.main_text(page, None) == f"Title\nA paragraph that is one long link\n{WORDS}\nSo a=2 holds."


def test_large_pages_take_little_time():
    started = time.monotonic()
    deep = "<div>" * 5_000 + "text in the middle"
    assert page_text.main_text(deep, None) == "text in the middle"
    many = "".join(f'<div class="row-{k}"><p>row {k}</p></div>' for k in range(3_000))
    rows = page_text.main_text(f"<body>{many}</body>", ["/body/div.row-"]).split("\n")
    assert rows == [f"row {k}" for k in range(3_000)]
    assert time.monotonic() - started < 3


def test_host_decides_on_short_pages(spark):
    """On the last page the teasers are longer than the article; the host's other pages say where it is."""
    article = '<div class="c-{0}"><p>{1}</p></div><div class="teasers"><p>{2}</p></div>'
    rows = [(k, f"https://www.Site.org:80/{k}", article.format(k, "long text " * 50, "teaser " * 5)) for k in range(9)]
    rows += [(9, "http://site.org/9", article.format(9, "short text here " * 5, "teaser " * 18)), (10, None, PAGE % 1), (11, "http://site.org/x", None)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string").repartition(3)
    result = {r.page_id: r for r in page_text.extract_pages(pages).collect()}
    assert len(result) == 12
    assert result[9].text == " ".join(["short text here"] * 5) and result[9].n_chars == len(result[9].text)
    assert result[10].text == TEXT and result[11].text == "" and result[11].n_chars == 0
    assert page_text.extract_pages(pages.limit(0)).collect() == []
