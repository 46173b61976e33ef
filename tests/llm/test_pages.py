"""Text extraction and URL rules on pages made up for the test."""

from __future__ import annotations

from encore.llm.html_extraction import extract_text, learn_wrappers
from encore.llm.url_filter import judge_urls, train

from tests.llm.rows import words


def _page(i: int) -> tuple[str, str]:
    title, first, second = f"Title {i}", words(20, i), words(9, i + 500)
    html = f"""<!DOCTYPE html><html><head><title>{title}</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head>
<body><header><h2>My site</h2></header><nav><ul><li><a href="/a">{words(2, i)}</a><li>b</ul></nav><!-- <p>no</p> -->
<div class="ad">{words(5, i)}</div><div id="cookie-notice">We use cookies</div><article><h1>{title}</h1><div>Read aloud</div>
<p><b>{first} &amp; more<br><p>  second
 {second}</p><form><input name=q>Send</form><section class="comments"><p>Nice!</p></section></article>
<aside>{words(4, i)}</aside><footer>&copy; {i}</footer>"""
    return html, f"{title}\n{first} & more\nsecond {second}"


def test_article_text_is_all_that_is_left(spark):
    pages = [_page(i) for i in range(40)]
    rows = [(i, f"https://a.test/{i}", html, "x") for i, (html, _) in enumerate(pages)]
    rows += [(100, None, None, "x"), (101, "no scheme", "", "x"), (102, "https://b.test/", "plain &lt;text&gt; <b>here", "x")]
    rows += [(103 + i, "https://copies.test/", "<p>same text</p>", "x") for i in range(9)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(4)).collect()}
    assert [got[i] for i in range(40)] == [text for _, text in pages]
    assert [got[i] for i in range(100, 103)] == ["", "", "plain <text> here"]
    assert {got[103 + i] for i in range(9)} == {"same text"}


def _extracted(spark, htmls, host="https://a.test/"):
    rows = [(i, f"{host}{i}", html) for i, html in enumerate(htmls)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()
    return [r["text"] for r in sorted(got, key=lambda r: r["page_id"])]


def test_names_on_enclosing_elements_drop_nothing(spark):
    forms = [
        '<body class="right-sidebar"><div class="no-sidebar"><h1>T</h1><p>text</p></div><div class="sidebar">x</div>',
        '<body class="no-sidebar"><article class="post has-comments"><h1>T</h1><p>text</p></article>',
        '<body><form action="/"><div><h1>T</h1><p>text</p></div></form>',
        '<body><h1 class="main-title">T</h1><p>text</p>',
        '<body><form><div>T</div><p>text</p></form>',
        '<body><div id="cookie-notice">x</div><h1>T</h1><p>text</p><div class="comment-list"><article>x</article></div>',
        "<div>" * 5000 + "<h1>T</h1><p>text</p>" + "<nav>x</nav>" + "</div>" * 5000,
    ]
    assert _extracted(spark, forms) == ["T\ntext"] * len(forms)


def test_repeated_template_elements_go_whatever_their_length(spark):
    notice = words(200, 1)
    htmls = [
        f"<div><p>Home</p><p>All about us</p></div><div id='post-{i}'><p>{words(9, i)}</p><p>{words(9, i + 900)}</p></div><div><p>{notice}</p></div>"
        for i in range(40)
    ]
    assert _extracted(spark, htmls) == [f"{words(9, i)}\n{words(9, i + 900)}" for i in range(40)]


def test_a_wrapper_does_not_grow_with_the_pages_of_its_host(spark):
    def size(n):
        rows = [(f"https://a.test/{i}", f"<p>Menu</p><div id='x{words(1, i, 10**6)}'><b>{words(5, i)}</b></div>") for i in range(n)]
        return len(learn_wrappers(spark.createDataFrame(rows, "url string, html string").repartition(4)).first()["wrapper"])

    assert size(3000) <= size(100) + 20


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_rules_decide_before_the_model(spark):
    labelled = [(f"https://{w}-{i}.test/", b) for i in range(9) for w, b in (("casino", 1), ("library", 0), ("garden", 0))]
    model = train(spark.createDataFrame([*labelled, (None, None)], "url string, block int"))
    rules = {"org/": "allow", "a.org/x/": "block", "a.org/x/yes": "allow"}
    urls = {
        "https://B.A.org/x/1": ("b.a.org", "/x/1", "a.org/x/", "block"),
        "https://a.org/x/yes?n=://": ("a.org", "/x/yes", "a.org/x/yes", "allow"),
        "https://ba.org/x/1#t": ("ba.org", "/x/1", "org/", "allow"),
        "https://a.org?x": ("a.org", "", None, "allow"),
        "http://casino-77.test/": ("casino-77.test", "/", None, "block"),
        "http://library-77.test/q": ("library-77.test", "/q", None, "allow"),
        "casino": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, model).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == dict(enumerate(urls.values()))
