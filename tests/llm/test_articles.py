"""Main text of pages made up for the test."""

from pricetide.llm.articles import extract_articles, main_text, text_spans

LONG = "A sentence of an invented article that is long enough to make the text surge here."

MARKED = f"""<!DOCTYPE html><html><head><title>Not this</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="no-comments"><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies. {LONG}</div>
<article><h1>A &amp; B</h1><p><b>First<br>line,  here<p>No.</p><div class="ad">Buy</div><p>5 &lt; 6 &copy; last &am
<section class="comments"><article><p>{LONG}</p></article></section></article><footer>{LONG}</footer>"""

UNMARKED = f"""<div id=top>Home News</div><div><a href=a>{LONG}</a></div>
<div><h1>Title</h1><p>{LONG}</p><ul><li>one<li>two</ul>Short.<script>if (a<b) c()</script> End</div><div>All rights</div>"""


def test_marked_article():
    assert main_text(MARKED) == "A & B\nFirst line, here\nNo.\n5 < 6 © last &am"


def test_article_by_its_text_alone():
    assert main_text(UNMARKED) == f"Title\n{LONG}\none\ntwo\nShort. End"


def test_small_and_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p> <br> </p>") == main_text("<!-- only -->") == ""
    assert main_text("plain words") == "plain words"
    assert main_text("<div class=sidebar><p>All there is") == "All there is"
    assert main_text("</div></p>a</b><p>b") == "a\nb"
    assert main_text("<article>" + "<p>x" * 20_000) == "\n".join("x" * 20_000)


def test_surge_and_dive():
    assert text_spans([5, 0, 50, 3, 40, 0, 0, 9], surge=80) == [(2, 5)]
    assert text_spans([0, 4, 0], surge=80) == [(1, 2)]
    assert text_spans([0, 0]) == text_spans([]) == []


def test_extracted_table(spark):
    pages = spark.createDataFrame([(1, "u", MARKED, "clash"), (None, None, None, None), (1, "u", MARKED, "clash")],
                                  "page_id long, url string, html string, text string")
    rows = extract_articles(pages).orderBy("page_id").collect()
    assert [r.n_chars for r in rows] == [0, 43, 43] and rows[0].text == "" and rows[1].text == main_text(MARKED)
    assert extract_articles(pages.limit(0)).count() == 0
