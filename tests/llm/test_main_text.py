"""Article text of pages made up for these tests."""

from __future__ import annotations

from comanda.llm.main_text import main_text, page_texts

LONG = "This is a paragraph of the article, which goes on for a while, as such paragraphs do."


def page(body, head="<title>Not this</title>"):
    return f"<!DOCTYPE html><html><head><meta charset=utf-8>{head}</head><body>{body}</body></html>"


def test_parts_beside_the_article_are_left_out():
    html = page(
        "<header><h1>Site</h1></header><nav><ul><li><a href='/a'>Home</a></ul></nav>"
        f"<div class='cookie-notice'>{LONG}</div><div class=ad>{LONG}</div>"
        f"<article><h1>Title &amp; more</h1><p>{LONG}</p><script>var t='</p>';</script><style>p{{}}</style>"
        f"<p>Fish\n  &lt;b&gt; <b>and</b> <i>ch</i>ips<br>twice</p><form><input><button>Send</button></form><!-- <p>gone</p> -->"
        f"<blockquote>{LONG}</blockquote><section id=comments><p>{LONG} {LONG} {LONG}</p></section></article>"
        f"<aside><p>{LONG}</p></aside><div class='sidebar left'><p>{LONG}</p></div><footer>&copy; us</footer>")
    assert main_text(html) == f"Title & more\n{LONG}\nFish <b> and chips twice\n{LONG}"


def test_best_container_without_an_article_element():
    links = "".join(f"<li><a href=/{i}>A link to some other page, {i}</a></li>" for i in range(30))
    html = page(f"<div id=wrap><div><ul>{links}</ul></div><div id=story><h2>Title</h2><p>{LONG}<p>{LONG}<ul><li>One<li>Two</ul></div><div>Short.</div></div>")
    assert main_text(html) == f"Title\n{LONG}\n{LONG}\nOne\nTwo"


def test_sections_of_an_article_stay_together():
    html = page("<article>" + "".join(f"<section><h2>Part {i}</h2><p>{LONG}</p></section>" for i in range(3)) + "<section><p>End.</p></section></article>")
    assert main_text(html) == "\n".join(f"Part {i}\n{LONG}" for i in range(3)) + "\nEnd."


def test_broken_markup():
    assert main_text(page(f"<article><p><b>{LONG}<br><p>Next</p><p title=\"x>y\">a < b</p></article>")) == f"{LONG}\nNext\na < b"
    assert main_text(f"<p>{LONG}<a href=\"x") == LONG
    assert main_text(f"<article>{LONG}<script>never ends <p>no</p>") == LONG
    assert main_text("plain text") == "plain text"
    assert main_text("<b><p>one</b> two</p>") == "one two"
    for html in ("", " ", "<", "</", "<!", "</p>", "<html></html>", "<table><tr><td></table>", "<!-- open", "<p>&nbsp;</p>"):
        assert main_text(html) in ("", "<"), html


def test_deep_and_long_pages():
    assert main_text("<div>" * 50_000 + LONG) == LONG
    assert main_text(page("<article>" + f"<p>{LONG}</p>" * 20_000)) == "\n".join([LONG] * 20_000)


def test_pages_of_a_table(spark):
    rows = [(1, "u", f"<article><p>{LONG} \U0001F600</p></article>", "x"), (1, "u", f"<article><p>{LONG} \U0001F600</p></article>", "x"), (2, None, None, "x"), (None, "v", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = page_texts(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    text = f"{LONG} \U0001F600"
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=str)
    assert page_texts(pages.limit(0)).collect() == []
