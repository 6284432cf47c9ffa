"""Main text of small made-up pages."""

import time
import pytest

from tallyscope.llm.html_text import main_text, with_main_text

LONG = "A paragraph with commas, clauses, and enough words to carry an article."
PAGES = {
    "plain": (f"<body><p>{LONG}</p></body>", LONG),
    "open tags": (f"<article><h1>Top</h1><p><b>{LONG}<br><p>More <i>te</i>xt&nbsp;&amp; end.</article>", f"Top {LONG} More text & end."),
    "around": (f"""<html><head><title>T, t</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
        <nav><a href=x>Menu, menu</a></nav><div class="layout"><div id='cookie-notice'>{LONG}</div>
        <div class=post><h2>Head</h2><p>{LONG}</p><ul><li>one</li><li>two</li></ul><script>var t="</p>";</script></div>
        <aside><p>{LONG}</p></aside><div class="comments"><p>{LONG}</p></div></div>
        <form><p>{LONG}</p></form><footer>{LONG}</footer></body></html>""", f"Head {LONG} one two"),
    "links": (f"<div><div><a href=a>{LONG}</a><p><a href=b>{LONG}</a></p></div><div><p>{LONG} x</p></div></div>", f"{LONG} x"),
    "nested body": (f"<article><h1>Top</h1><p>Lead.</p><div><div><p>{LONG}</p><p>{LONG}</p></div></div></article><p>Left over.</p>",
                    f"Top Lead. {LONG} {LONG}"),
    "heading beside": (f"<div><h1>Top</h1><div><p>{LONG}</p></div><p>Menu</p></div>", f"Top {LONG}"),
    "wrapper named after its sidebar": (f"<div class='layout sidebar'><article><p>{LONG}</p></article><div class=sidebar><p>{LONG}</p></div></div>", LONG),
    "wrapper without article": (f"<div class='layout has-sidebar'><div><p>{LONG}</p><p>{LONG}</p></div><div class=sidebar><p>{LONG}</p></div></div>", f"{LONG} {LONG}"),
    "most text": (f"<div class='promo'><p>{LONG}</p><p>{LONG}</p></div><div class=sidebar><p>{LONG}</p></div>", f"{LONG} {LONG}"),
    "header in article": (f"<article><header class='entry-header'><h1>Top</h1></header><p>{LONG}</p></article>", f"Top {LONG}"),
    "more comments than article": (f"<article><p>{LONG}</p></article><div class=comments>" + f"<article class=comment><p>{LONG} {LONG}</p></article>" * 3 + "</div>", LONG),
    "teaser in sidebar": (f"<div><div class=post><p>{LONG}</p><p>{LONG}</p></div><div class=sidebar><article><p>{LONG}</p></article></div></div>", f"{LONG} {LONG}"),
    "short article beside a long notice": (f"<div class=notice><p>{LONG}</p></div><article><p>Short one.</p></article>", "Short one."),
    "lead beside": (f"<div><p>Lead: {LONG}</p><div>" + f"<p>{LONG}</p>" * 9 + "</div><p><a href=x>More stories, all of them here</a></p></div>", " ".join(["Lead:"] + [LONG] * 10)),
    "short section": ("<div><section>" + f"<p>{LONG}</p>" * 12 + f"</section><ul><li>one</li></ul><section><p>End: {LONG}</p></section></div>", " ".join([LONG] * 12 + ["one End:", LONG])),
    "sections with boxes": (f"<div><div><div><p>{LONG}</p><p>{LONG}</p></div></div><div><div><p>{LONG}</p></div></div></div>", " ".join([LONG] * 3)),
    "short": ("<body><nav>menu</nav><article><p>Hi.</article>", "Hi."),
    "comment": (f"<p>{LONG}<!-- <p>no</p> --></p><!-- open {LONG}", LONG),
    "no markup": ("a < b, &lt;c&gt;", "a < b, <c>"),
    "nothing": (None, ""),
    "empty": ("", ""),
    "open quote": ("<p class=\"x>text", "text"),
}


@pytest.mark.parametrize("name", PAGES)
def test_page(name):
    page, text = PAGES[name]
    assert main_text(page) == text


def test_very_long_and_deep_pages():
    assert main_text("<article>" + f"<p>{LONG}</p>" * 20_000) == " ".join([LONG] * 20_000)
    assert main_text("<div>" * 3000 + LONG) == LONG
    assert main_text("<" * 100_000) == "<" * 100_000


def test_table(spark):
    table = spark.createDataFrame([(1, None, 3), (2, f"<p>{LONG}</p>", 3)], "page_id long, html string, text int")
    assert {r.page_id: r.text for r in with_main_text(table).collect()} == {1: "", 2: LONG}
    assert with_main_text(table.limit(0)).count() == 0


def test_broken_and_deep_pages_end_soon():
    began = time.monotonic()
    assert main_text("<p>Hello there, my friends. " + "<b " + "it's " * 1001) == "Hello there, my friends."
    assert main_text("<div>" * 50_000 + "deep text") == "deep text"
    assert main_text("</i>" * 50_000 + "<b>" * 20_000 + "<div>x</div>" * 20_000).startswith("x x")
    assert time.monotonic() - began < 20


def test_names_images_and_hidden_elements_in_an_article():
    text = "A long paragraph about history, with commas, and more words to fill it well."
    page = (f"<article><p>{text}</p><p class='cookie-recipe'>Bake slowly.</p><p class=\"social-history\">un<img src=x>broken</p>"
            "<p hidden>No</p><div style='display: none'>no</div><p class='hidden-gem'>gem</p><p class=ad>Buy</p></article>")
    assert main_text(page) == f"{text} Bake slowly. unbroken gem"
