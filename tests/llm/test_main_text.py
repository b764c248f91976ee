import time

import pytest
from pyspark.sql import functions as F

from sparkworks.llm.main_text import extract_main_text, main_text

LINE = "A sentence long enough to be read as prose, with a few commas and words. " * 4
PROSE = " ".join(LINE.split())
AROUND = ("<html><head><title>T</title><style>p {{}}</style></head><body><header><a href=/>Home</a> Site</header>"
          "<nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav><div class='cookie-notice'>We use cookies, " + LINE + "</div>"
          "<div id=sidebar><p>" + LINE + "</p></div>{}"
          "<div class='comments'><p>" + LINE * 3 + "</p></div><form>Name <input></form><footer>&copy; 2020</footer>"
          "<script>if (a < b) document.write('<p>no</p>');</script></body></html>")


@pytest.mark.parametrize("page,text", [
    (AROUND.format(f"<article><h1>Title &amp; more</h1><p>{LINE}<p>a&nbsp;b\n <b>c</b>d<br>e</p><aside>x</aside></article>"),
     f"Title & more\n{PROSE}\na b cd e"),
    (AROUND.format(f"<div class=content><h2>Head</h2><p>{LINE}</p><p>{LINE}</p><ul><li>one<li>two</ul></div>"),
     f"Head\n{PROSE}\n{PROSE}\none\ntwo"),
    (AROUND.format(f"<div><div><p>{LINE}</p><p>{LINE}</p></div><div><p>{LINE}</p></div></div>"), f"{PROSE}\n{PROSE}\n{PROSE}"),
    (f"<p>{LINE}<table><tr><td>1<td>2<tr><td>3</table>", f"{PROSE}\n1 2\n3"),
    ("only text", "only text"), ("<div></div>", ""), ("", ""), (None, ""), ("<!-- a --><", "<"), ("<b>" * 3000 + "deep", "deep"),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_short_parts_beside_the_text():
    """Title, lead and a short section stand outside the element that holds most of the text."""
    links = "<ul><li><a href=a>One of the other pages</a><li><a href=b>Another of the pages</a></ul>"
    page = (f"<body><div>{links}<h1>A title of about forty characters, no more</h1><p>{LINE[:150]}</p><div>{f'<p>{LINE}</p>' * 5}</div>"
            f"<section><h2>Later</h2><p>One short paragraph.</p></section>See <a href=c>this</a> as well.<h2>More pages</h2>{links}</div></body>")
    assert main_text(page) == "\n".join(["A title of about forty characters, no more", LINE[:150].strip(), *[PROSE] * 5, "Later", "One short paragraph.", "See this as well."])


@pytest.mark.parametrize("wrapper", ["div class='site right-sidebar'", "form action=/", "div role=form", "div class='elementor-widget'"])
@pytest.mark.parametrize("core", ["article", "main", "div"])
def test_wrappers_named_like_clutter(wrapper, core):
    text = f"<{core}><h1>Title</h1><p>{LINE}</p><p>{LINE}</p></{core}>"
    beside = f"<div class=sidebar><p>{LINE}</p></div><div class=comments><article class=comment-body><p>{LINE}</p></article></div>"
    page = f"<body><{wrapper}><div class=widget>{text}</div>{beside if core != 'div' else ''}</{wrapper.split()[0]}></body>"
    assert main_text(page) == f"Title\n{PROSE}\n{PROSE}"


def test_clutter_may_be_longer_than_the_article():
    assert main_text(f"<body><div class=ad>{LINE}</div><article><h1>Title</h1><div class=text-widget><p>Short.</p></div></article></body>") == "Title\nShort."
    assert main_text(f"<body><div><p>{LINE}</p></div><div class=comments><p>{LINE * 5}</p></div></body>") == PROSE


def test_every_row_keeps_its_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "old"), (2, None, None), (2, None, None)], "page_id long, html string, text string")
    assert sorted(extract_main_text(pages).select("page_id", "text").collect()) == [(1, "a"), (2, ""), (2, "")]
    assert extract_main_text(pages.where(F.lit(False))).count() == 0


PARAGRAPHS = "".join(f"<p>{'Sentence of the article, long enough to count. ' * 5}</p>" for _ in range(4))


@pytest.mark.parametrize("wrap", ["<div>{}</div>", "<article>{}</article>"])
def test_page_edges_and_link_lists_are_left_out(wrap):
    # A page made up for this test.
    links = "<h3>Read next</h3><ul>" + "".join(f"<li><a href=/{i}>Another story number {i}</a></li>" for i in range(6)) + "</ul>"
    page = ("<body><div id=header>My site, since 1999</div>" + wrap.format("<h1>The title</h1>" + PARAGRAPHS + links)
            + "<div class=copyright>Copyright, all rights reserved</div><div>Some address line</div></body>")
    text = main_text(page)
    assert text.startswith("The title\nSentence") and text.endswith("count.")
    assert text.count("\n") == 4


def test_header_with_the_title_stays():
    assert main_text(f"<body><div class=header><h1>The title</h1></div><div>{PARAGRAPHS}</div></body>").startswith("The title\n")


@pytest.mark.parametrize("page", ["<b>" * 100_000 + "text" + "</i>" * 100_000, "<i><table><td>" + "<b>" * 100_000 + "text" + "</i>" * 100_000,
                                  "<div>" * 100_000 + "text" + "<p>" * 100_000])
def test_many_unmatched_tags_take_seconds(page):
    start = time.monotonic()
    assert main_text(page) == "text"
    assert time.monotonic() - start < 20
