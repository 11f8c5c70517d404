"""Main text of made-up pages in several layouts."""

from __future__ import annotations

import numpy as np

from marquee.llm import html

PROSE = "This long paragraph tells the story of the town, its river and the people who lived there for years."

ARTICLE = f"""<!DOCTYPE html><html><head><title>Head &amp; title</title><style>p{{a:b}}</style>
<script>var t="</p>";</script></head><body class="nav-open"><header><p>Site name</p></header>
<nav><ul><li><a href="/a">One</a><li><a href='/b>c'>Two</a></ul></nav><!-- <p>gone</p> -->
<div class="ad top">{PROSE} Buy now.</div><article><header><h1>A  title</h1></header>
<p><b>Fir</b>st &lt;b&gt; &eacute;&#33;<br>line<p>Be.</p><p>See <a href="//x.org">this</a> page.</p>
<form><label>Mail</label><input name=m></form><section id="comments"><p>{PROSE}</p></section>
<p>Last\t one.</p></article><aside>{PROSE}</aside><footer>&copy; {PROSE}</footer></body></html>"""

PLAIN = f"""<body><div><a href=1>Home</a> <a href=2>News</a></div><div id=menu>{PROSE}</div>
<div><p>{PROSE}</p><p>{PROSE}</p></div><div><a href=3>More</a></div>"""


def test_layouts(spark):
    pages = spark.createDataFrame(
        [(1, "u", ARTICLE, "x"), (2, None, PLAIN, "x"), (3, "v", None, "x"), (4, "w", "", "x"),
         (5, "y", "<article>" + "<p>a b</p>" * 20_000 + "<div " * 50, "x"),
         (6, "z", "<nav>only menus", "x")], "page_id bigint, url string, html string, text string")
    rows = {r.page_id: r for r in html.extract_text(pages).collect()}
    assert rows[1].text == "A title First <b> é! line Be. See this page. Last one."
    assert rows[2].text == f"{PROSE} {PROSE}"
    assert (rows[3].text, rows[4].text, rows[6].text) == ("", "", "")
    assert rows[5].text.startswith("a b a b") and rows[5].text.count("a b") == 20_000
    assert html.extract_text(pages.limit(0)).count() == 0


def test_closing_tags_end_elements_opened_long_before():
    page = html.blocks(f"<nav>{'<dd>menu' * 1000}</nav></nav><article>{'<b>x' * 1000}</article><p>{PROSE}</p>")
    assert [b.around for b in page if b.text == PROSE] == [html.OPEN]
    assert [b.around for b in page if b.text.startswith("xx")] == [html.INSIDE]


def test_link_density_and_neighbours_decide_within_an_article():
    tree = html.train(np.array(html.LABELLED)[:, :-1], np.array(html.LABELLED)[:, -1])
    links = "".join(f"<li><a href=/{i}>More of this</a>" for i in range(4))
    plain = links.replace("<a href", "<b id").replace("</a>", "</b>")

    def text(middle):
        return html.main_text(f"<article><p>{PROSE}</p>{middle}<p>{PROSE}</p></article>", tree)

    assert text(f"<ul>{links}</ul>") == f"{PROSE} {PROSE}"
    assert text(f"<ul>{plain}</ul>") == f"{PROSE} {'More of this ' * 4}{PROSE}"
    assert text("<h2><a href=/1>A linked title</a></h2>") == f"{PROSE} A linked title {PROSE}"
    assert text("<h2><a href=/1>A linked title</a></h2><p>By us</p>") == f"{PROSE} A linked title By us {PROSE}"


def test_a_part_that_holds_the_first_article_is_not_beside_it():
    tree = html.train(np.array(html.LABELLED)[:, :-1], np.array(html.LABELLED)[:, -1])
    comments = f"<div class=comments><article>I agree. {PROSE}</article></div>"
    article = f"<article><p>{PROSE}</p></article>"
    assert html.main_text(f'<div class="content no-sidebar">{article}{comments}</div>', tree) == PROSE
    assert html.main_text(f"{article}{comments}", tree) == PROSE
    assert html.main_text(f"<div hidden>{article}</div><nav>{article}</nav>", tree) == ""


def test_tree_learns_its_table():
    table = np.array(html.LABELLED)
    tree = html.train(table[:, :-1], table[:, -1])
    assert (html.classify(tree, table[:, :-1]) == table[:, -1]).all()
    # Without each row in turn, most are still told right.
    right = [html.classify(html.train(np.delete(table, i, 0)[:, :-1], np.delete(table, i, 0)[:, -1]),
                           table[[i], :-1])[0] == table[i, -1] for i in range(len(table))]
    assert np.mean(right) > 0.8
