"""Main text of pages made up for the tests, with and without article markup."""

from __future__ import annotations

import random
import re
from html import escape, unescape

from touchline.llm.main_text import main_texts
from touchline.llm.markup import blocks
from touchline.sources.tables import read_table


def texts(spark, pages):
    frame = spark.createDataFrame([(i, *p, 1) for i, p in enumerate(pages)], "page_id long, url string, html string, host int").repartition(3)
    return {r.page_id: r.text for r in main_texts(frame).collect()}


def sentence(rng, n=12):
    return " ".join(rng.choice(["ora", "bel", "mit & so", "été", "tun", "<3"]) for _ in range(n))


FURNITURE = """<header class="top"><a href="/">Home</a> Daily</header><nav><ul><li>One</li></ul></nav>
<div class="cookie-notice">We bake.</div><form><p>Search</p><input name=q></form><aside><p>{side}</p></aside>"""


def test_article_markup(spark):
    rng = random.Random(1)
    pages, expected = [], {}
    for i in range(40):
        title, parts = sentence(rng, 4), [sentence(rng) for _ in range(rng.randint(1, 5))]
        body = "".join(f"<p><b>{escape(p)}<br>" if rng.random() < 0.3 else f"<P class='x'>{escape(p)}</P>\n" for p in parts)
        comments = "<section id=comments><article class=comment><p>Nice!</p></article></section>"
        page = f"<html><head><title>t</title><script>var t='</p>'</script></head><body class=has-sidebar>{FURNITURE.format(side=sentence(rng))}"
        pages.append((f"http://a.example/{i}", f"{page}<article><header><h1>{escape(title)}</h1></header>{body}<div class=ad>Buy</div>{comments}</article><footer>&copy;</footer>"))
        expected[i] = "\n".join([title, *parts])
    assert texts(spark, pages) == expected


def test_plain_template(spark):
    """Without telling names, the host's pages show what is template and what is text."""
    rng = random.Random(2)
    pages, expected = [], {}
    for i in range(30):
        title, parts = sentence(rng, 5), [sentence(rng, 20) for _ in range(rng.randint(2, 6))]
        links = "".join(f"<li><a href=/{k}>{sentence(rng, 2).replace('<', '')}</a></li>" for k in range(rng.randint(2, 5)))
        extra = "<div class=q9><p>Now in print</p></div>" if i % 3 else ""
        body = "".join(f"<p>{escape(p)}</p>" for p in parts)
        pages.append(("https://b.example/", f"<body><div class=q1><ul>{links}</ul></div>{extra}<div class=q2><h1>{escape(title)}</h1><h2>Read our paper daily</h2>{body}</div><div class=q3>Imprint</div>"))
        expected[i] = "\n".join([title, *parts])
    assert texts(spark, pages) == expected


def test_odd_pages(spark):
    deep = "<div>" * 20_000 + "deep" + "</div>" * 20_000
    pages = [(None, None), ("x", ""), (None, "just text &amp; more"), ("http://c.example", "<p>a  \n b<p>c"), ("http://d.example", deep)]
    pages += [("http://e.example", "<article>same</article>")] * 12 + [("http://f.example", "<a '" * 5000), ("http://g.example", "<script>x" + "<p>" * 10)]
    found = texts(spark, pages)
    assert [found[i] for i in range(5)] == ["", "", "just text & more", "a b\nc", "deep"]
    assert all(found[i] == "same" for i in range(5, 17))
    assert found[18] == ""
    assert texts(spark, []) == {}


def test_block_text():
    page = "<ul><li>one<li><i>t</i>wo</ul><p>a<br>b&nbsp;<!-- no <p> -->c &lt;p&gt; 1 < 2</p></nav><table><tr><td>x<td>y</table>"
    assert [b.text for b in blocks(page)] == ["one", "two", "a b c <p> 1 < 2", "x", "y"]


def test_whole_table(spark, small_root, odd_root):
    """Pages of the tables have their article in one element with flat paragraphs."""
    for root in (small_root, odd_root):
        pages = read_table(spark, root, "pages")
        for r in main_texts(pages).join(pages.select("page_id", "html"), "page_id").collect():
            article = re.search(r"<article>(.*)</article>", r.html or "", re.S)
            parts = [re.sub(r"<[^>]*>", "", p) for p in re.split(r"</?(?:p|h1)>", article[1])] if article else []
            assert r.text == "\n".join(t for p in parts if (t := " ".join(unescape(p).split())))
