"""Article text of invented pages that weren't trained on, and of written ones."""

from __future__ import annotations

import random

from thermowatch.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body><div class="cookie-notice"><p>We use cookies, accept them.</p></div><nav><ul><li><a href="/">Home</a></li>
<li><a href="/b">News</a></li></ul></nav><!-- <p>no</p> --><article><h1>A  title &amp; more</h1><p>First <b>bold</b>er
words of the story.<br>Next line,<p>Second &lt;paragraph&gt; of the story, with a <a href="x">link</a>.</p>
<div class="ad">Buy now, cheap.</div><p>Last words of it.</p></article><section class="comments"><h2>Comments</h2>
<div class="comment"><p>I read this story and liked it.</p></div></section><footer>&copy; 2026</footer></body></html>"""
TEXT = (
    "A title & more First bolder words of the story. Next line, "
    "Second <paragraph> of the story, with a link. Last words of it."
)


def test_new_invented_pages():
    rng = random.Random(77)
    right = total = 0
    for _ in range(200):
        page, held = html_text.known_nodes(html_text.invented_page(rng))
        found = page.choose(html_text.trained().log_odds(page.features()))
        assert all(found[page.parents[k]] or not found[k] for k in range(1, len(found)))
        right += int((found == held)[1:].sum())
        total += len(held) - 1
    assert right / total > 0.96


def test_written_pages(spark):
    cut = PAGE[: PAGE.index("Last words") + 4]
    rows = [(1, None, PAGE), (2, "u", None), (3, "u", ""), (4, "u", "<"), (5, "u", cut), (5, "u", cut)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in html_text.extract(pages).collect()}
    assert found[1].text == TEXT and found[1].n_chars == len(TEXT)
    assert found[2].text == found[3].text == ""
    assert found[5].text == TEXT[: TEXT.index("Last") + 4]
    assert html_text.extract(pages.limit(0)).count() == 0


def test_pages_may_leave_out_the_end_of_the_head():
    head = "</head>\n<body>"
    changed = [PAGE.replace(head, x) for x in ("<body>", "\n", "<noscript><link href='x'><body>")]
    changed.append(PAGE.replace("<head>", "<head><head>").replace(head, "<body>"))
    changed.append(PAGE.replace("</head>", "<template><body>no</template></head>"))
    assert html_text.main_texts(html_text.trained(), changed) == [TEXT] * len(changed)
    plain = html_text.Page("<head><title>T</title>\n Some <b>words</b> <p>and more")
    assert plain.text([True] * len(plain.tags)) == "Some words and more"


def test_self_closed_drawings_hide_nothing_after_them():
    for drawing in ("<svg/>", '<svg class="x" />', "<svg><title/><g><path d='M0'/></g>no</svg>"):
        page = html_text.Page(f"<div><p>Before {drawing} and after</p></div>")
        assert page.text([True] * len(page.tags)) == "Before and after"


def test_stray_quotes_in_tags_hide_nothing():
    first, second = "<p>First <b>bold</b>er", "<p>Second &lt;"
    changed = [
        PAGE.replace(first, first.replace("<p>", '<p><img alt="a 5" pipe" src="x">')),
        PAGE.replace(first, first.replace("<p>", "<p class=it's>")).replace(second, "<p title='a > b' x = \">\">Second &lt;"),
        PAGE.replace('<a href="x">', '<a href="x"">'),
    ]
    assert all(page != PAGE for page in changed)
    assert html_text.main_texts(html_text.trained(), changed) == [TEXT] * len(changed)
