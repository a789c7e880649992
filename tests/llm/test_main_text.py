"""Main text of pages with known articles; the cut against all labellings. All pages are made up."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from transect.llm.main_text import main_text, separate, with_main_text

PROSE = "The river rose for three days, and the people of the valley moved their animals to the hills above the old mill."
MORE = "Nobody had seen so much water since the bridge was built, and the oldest of them remembered that summer well."


def test_named_parts_are_told_apart():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p > a {{}}</style></head><body class="has-sidebar">
    <header><a href="/">Home</a> {PROSE}</header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
    <div class="cookie-notice">We use cookies. {MORE}</div>
    <article><header><h1>High   water &amp; hills</h1></header><p>{PROSE}<p>Yes.<br>No.
    <div class="ad-box">Buy boots. {PROSE}</div><script>if (a < b) document.write("</p>{MORE}")</script>
    <p title="a > b">5 &lt; 6&nbsp;m, th<b>ick</b> ice.<table><tr><td>one</td><td>two</td></tr></table>
    <section id="comments"><p>First! {PROSE}</p></section></article>
    <aside>{PROSE}</aside><form>Mail <input name=x> {MORE}</form><footer>&copy; us. {PROSE}</footer>"""
    assert main_text(page) == f"High water & hills {PROSE} Yes. No. 5 < 6 m, thick ice. one two"


def test_pages_without_named_parts():
    page = f"""<body><div><a href=/>Home</a> <a href=/x>News</a></div><div><h1>High water</h1><p>{PROSE}</p><p>Yes.</p><p>{MORE}</p></div>
    <div><p><a href=/1>One</a></p><p><a href=/2>Two</a></p><p><a href=/3>Three</a></p></div></body>"""
    assert main_text(page) == f"High water {PROSE} Yes. {MORE}"


def test_odd_pages():
    assert main_text("") == main_text("<p>") == main_text("<nav>Home</nav>") == main_text("<!-- <p>" + PROSE) == ""
    assert main_text(PROSE) == PROSE
    assert main_text(f"<form><article><p>{PROSE}</article></form>") == PROSE
    assert main_text(f"<article><p>{PROSE}<p class='x>cut") .startswith(PROSE)
    assert main_text(f"</div></article><article>{PROSE}<p>cut he<a href=") == f"{PROSE} cut he"
    many = "<div>" * 3000 + f"<article><p>{PROSE}</p>" + "<p>x</p><p>y.</p>" * 3000
    assert main_text(many) == PROSE + " x y." * 3000
    assert main_text("<" * 100_000 + "a" + "<a " * 50_000 + "'") is not None


def test_cut_is_the_cheapest():
    rnd = random.Random(4)
    for _ in range(200):
        n = rnd.randrange(2, 9)
        supplies = [rnd.randrange(-9, 10) for _ in range(n)]
        ties = [(*rnd.sample(range(n), 2), rnd.randrange(1, 6)) for _ in range(rnd.randrange(12))]

        def cost(content):
            return (sum(s for s, c in zip(supplies, content) if s > 0 and not c) - sum(s for s, c in zip(supplies, content) if s < 0 and c)
                    + sum(t for a, b, t in ties if content[a] != content[b]))

        assert cost(separate(supplies, ties)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_pages_table(spark):
    page = f"<nav><a href=/>Home</a></nav><article><p>{PROSE}</p></article><footer>{MORE}</footer>"
    rows = [(1, page, "old", "clash"), (2, None, None, None), (3, "", "x", "y"), (None, page, None, None), (1, page, "old", "clash")]
    got = with_main_text(spark.createDataFrame(rows, "page_id long, html string, text string, _text string"))
    assert got.columns == ["page_id", "html", "_text", "text"]
    assert sorted(got.select("text").collect()) == sorted([(PROSE,)] * 3 + [("",)] * 2)
    assert with_main_text(got.limit(0)).count() == 0
    assert with_main_text(got.select("html"), lambda html: "own").where(F.col("text") == "own").count() == 5
