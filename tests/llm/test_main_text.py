from __future__ import annotations

import pytest

from cyclometrics.llm.main_text import extract_main_text, main_text

# Pages invented for these tests.
WORDS = "Some sentences of an article that go on for a while, with commas, and then end. "


def page(body, head="<title>T</title><style>p{}</style><script>var t='</p><p>x';</script>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


MENU = "<nav><ul><li><a href='/a'>First</a></li><li><a href=/b>Second link</a></li></ul></nav>"


@pytest.mark.parametrize(
    "source, expected",
    [
        (None, ""),
        ("", ""),
        ("   ", ""),
        ("plain words", "plain words"),
        (page(MENU), ""),
        (page(MENU + "<div class='ad'>Buy this now.</div><article><h1>Title</h1><p>One.</p></article><footer>&copy; me</footer>"), "Title One."),
        (page(f"{MENU}<article><h1>Title</h1><p><b>{WORDS}<br><p>Two &amp; three&nbsp;&lt;4</p></article>"), f"Title {WORDS}Two & three <4"),
        (page(f"<div id=main><p>{WORDS}</p><p>{WORDS}</p></div><div><a href=x>Link</a> <a href=y>Other link</a></div>"), WORDS + WORDS.strip()),
        (page(f"<article><section><p>{WORDS}</p><p>{WORDS}</p></section><section><p>{WORDS}</p></section></article>"), (WORDS * 3).strip()),
        (page(f"<article><p>{WORDS}</p></article><section id='comments'><p>{WORDS * 5}</p></section>"), WORDS.strip()),
        (page(f"<article><p>{WORDS}</p><form><p>{WORDS}</p></form><aside>{WORDS}</aside></article>"), WORDS.strip()),
        (page(f"<header><p>{WORDS}</p></header><main><header><h1>Title</h1></header><p>{WORDS}</p></main>"), "Title " + WORDS.strip()),
        (page(f"<article><section class='form-factor'><p>{WORDS}</p></section><section id=social-history><p>{WORDS}</p></section></article>"), (WORDS * 2).strip()),
        (page(f"<article><p>{WORDS}</p><div class='alert'>Mind the gap.</div><p>{WORDS}</p></article><div role=alert>{WORDS}</div>"), f"{WORDS}Mind the gap. {WORDS.strip()}"),
        (page(f"<main><article><p>{WORDS}</p></article><section class=responses><article><p>{WORDS * 5}</p></article></section></main>"), WORDS.strip()),
        (page(f"<main><article><p>{WORDS}</p></article><section class=talk><p>{WORDS * 5}</p></section></main>"), WORDS.strip()),
        (page(f"<div><p>{WORDS}</p><div class='comment-list'>{WORDS}</div><div id='top-ad-slot-2'>{WORDS}</div></div>"), WORDS.strip()),
        (f"<article><p>{WORDS}</p><footer>&copy; cut off &am", WORDS.strip()),
        (f"<p>{WORDS}</p><!-- no --><p>fo<i>o</i> b<b>ar</b>\n\n x &unknown; &#228;</p", WORDS + "foo bar x &unknown; ä"),
    ],
)
def test_pages(source, expected):
    assert main_text(source) == expected


def test_deep_and_broken_markup_ends():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("</p></div>" * 1000 + "text <a b='c") == "text"


def test_table(spark):
    rows = [(1, page(f"<p>{WORDS}</p>"), "a"), (1, None, None), (None, "<p>Zürich", "b")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, n_chars string"))
    assert got.columns == ["page_id", "html", "text", "n_chars"]
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in got.collect()) == [(0, "Zürich", 6), (1, "", 0), (1, WORDS.strip(), len(WORDS) - 1)]
    assert extract_main_text(spark.createDataFrame([], "html string")).count() == 0
